from pyspark.sql import functions as F

from dealbook import jobs
from dealbook.operators import attach, flatten


def test_tree_children_equal_the_attach_queries(spark, sf001):
    tree = jobs.enriched_lead_tree(spark, sf001)
    scope = jobs.lead_scope(spark, sf001).select("branch", "id")
    contacts = (
        tree.select("branch", "id", F.posexplode("contacts").alias("pos", "c"))
        .select("branch", "id", F.col("pos").cast("int").alias("pos"), F.col("c.id").alias("contact_id"), F.col("c.name").alias("contact_name"), F.col("c.responsible_user").alias("contact_owner_name"))
    )
    attached = jobs.lead_contacts_attach(spark, sf001).join(scope, ["branch", "id"], "left_semi")
    assert contacts.exceptAll(attached).count() == 0 and attached.exceptAll(contacts).count() == 0
    companies = (
        tree.select("branch", "id", F.posexplode("companies").alias("pos", "c"))
        .select("branch", "id", F.col("pos").cast("int").alias("pos"), F.col("c.id").alias("company_id"), F.col("c.name").alias("company_name"), F.col("c.responsible_user").alias("company_owner_name"))
    )
    own = jobs.lead_companies_attach(spark, sf001).join(scope, ["branch", "id"], "left_semi")
    assert companies.exceptAll(own).count() == 0 and own.exceptAll(companies).count() == 0


def test_flatten_has_one_row_per_lead_and_positional_ids(spark, sf001):
    flat = jobs.positional_flatten(spark, sf001)
    assert flat.count() == jobs.lead_scope(spark, sf001).count()
    assert flat.filter(F.col("contacts_0_id").isNull()).count() == 0
    assert "lead_PervichkaVtorichka" in flat.columns and "contacts_0_contact_Telefon" in flat.columns


def _children(spark, ids):
    """Made-up parents, each with its list of child ids."""
    return spark.createDataFrame(
        [("east", n, (kids,)) for n, kids in enumerate(ids)], "branch string, id bigint, lists struct<kids: array<struct<id: bigint>>>"
    )


def test_parents_without_children_are_spread_over_tasks(spark):
    parents = _children(spark, [None] * 500 + [[(1,), (9,), (1,)]])
    kids = spark.createDataFrame([("east", 1, "one")], "_c_branch string, _c_id bigint, name string").hint("shuffle_hash")
    listed = attach.listed_children(parents, ["branch", "id"], "lists.kids")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = attach.join_children(listed, kids, ["branch", "id"]).withColumn("part", F.spark_partition_id())
        rows = joined.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len({r["part"] for r in rows if r["_child_id"] is None}) > 4
    assert sorted((r["pos"], r["name"]) for r in rows if r["id"] == 500) == [(0, "one"), (1, None), (2, "one")]


def test_every_listed_contact_has_its_own_position(spark, odd):
    """`odd` holds contacts with several records; each still fills one position."""
    flat = jobs.branch_lead_extract(spark, odd, branch_labels={"east": "Север"})
    scope = jobs.lead_scope(spark, odd).filter("branch = 'east'").select("branch", "id")
    attached = jobs.lead_contacts_attach(spark, odd).join(scope, ["branch", "id"], "left_semi").select("id", "pos", "contact_id")
    want = {(r["id"], r["pos"]): r["contact_id"] for r in attached.collect()}
    width = 1 + max(pos for _, pos in want)
    assert f"contacts_{width - 1}_id" in flat.columns and f"contacts_{width}_id" not in flat.columns
    got = {(int(r["id"]), n): int(r[f"contacts_{n}_id"]) for r in flat.collect() for n in range(width)}
    assert {k: v for k, v in got.items() if v or k in want} == want
    assert flat.select("klinika").distinct().collect() == [("Север",)]


def test_blank_numbers_are_filled_where_the_column_is_numeric(spark):
    flat = spark.createDataFrame(
        [("1", "5", None, None, "x"), ("2", None, "79", "1.5", None)],
        "id string, price string, contact_Phone string, contacts_0_contact_Score string, lead_Note string",
    )
    fields = {"contacts": {"contact_Phone": "MULTITEXT", "contact_Score": "NUMERIC"}, "leads": {"lead_Note": "NUMERIC"}}
    rows = [tuple(r) for r in flatten.numbers_filled(flat, fields).orderBy("id").collect()]
    assert rows == [("1", "5", None, "0", "x"), ("2", "0", "79", "1.5", None)]
