"""The enriched lead tree: each in-scope lead as one nested record.

lead: core fields, business dates, tags, owner/creator/updater names, pipeline
and stage names, custom cells (map of column identifier to the text the export
writes), contacts (in list order, each with its own custom cells and its
companies) and the lead's own companies. Missing children are placeholders
with id 0.

Companies and contacts are built once per record, by `company_records` and
`contact_records`, and attached by an equi-join on (branch, id).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from dealbook.functions.dates import business_date
from dealbook.operators import custom_fields as cf
from dealbook.operators.attach import join_children, listed_children
from dealbook.operators.lookups import resolve_stages, user_names
from dealbook.operators.schema import normalized_cell


def _with_custom(records: DataFrame, catalogue: DataFrame, entity: str) -> DataFrame:
    """Replace the value array by `custom`: map<column identifier, cell>. Of
    the fields that share an identifier, the last in catalogue order counts.

    records: one row per branch and id. Only these travel with the values; the
    record's other columns are joined to the finished map."""
    values = records.select("branch", "id", "custom_fields_values")
    cells = cf.with_cell_map(values, cf.column_fields(catalogue, entity), "column")
    # Cell by cell, as the rules would otherwise be repeated inside each other.
    cells = cells.withColumn("custom", F.transform_values("custom", lambda _, cell: normalized_cell(cell)))
    return records.drop("custom_fields_values").join(cells, ["branch", "id"])


def _child_list(parents: DataFrame, key_cols: list, list_path: str, children: DataFrame, alias: str) -> DataFrame:
    """Per parent: array of child structs in list order (placeholder id 0 for
    a missing record, one placeholder for an empty list)."""
    shown = F.struct(*[c for c in children.columns if c != "branch"])
    kids = children.select(F.col("branch").alias("_c_branch"), F.col("id").alias("_c_id"), shown.alias("_child"))
    joined = join_children(listed_children(parents, key_cols, list_path), kids, key_cols)
    child = F.coalesce("_child", F.struct(*[_placeholder(f) for f in kids.schema["_child"].dataType.fields]))
    grouped = joined.groupBy(*key_cols).agg(F.collect_list(F.struct("pos", child.alias("child"))).alias("_children"))
    in_order = F.array_sort("_children", lambda a, b: a["pos"] - b["pos"])
    return grouped.select(*key_cols, in_order["child"].alias(alias))


def _placeholder(field: StructField) -> Column:
    return F.lit(0 if field.name == "id" else None).cast(field.dataType).alias(field.name)


def one_record_each(records: DataFrame) -> DataFrame:
    """One record per (branch, id), so that each listed id fills one position:
    of differing records the first by name, then owner, then content."""
    first = Window.partitionBy("branch", "id").orderBy(
        F.col("name").asc_nulls_last(), F.col("responsible_user_id").asc_nulls_last(), F.xxhash64(*records.columns)
    )
    return records.withColumn("_record", F.row_number().over(first)).filter("_record = 1").drop("_record")


def company_records(companies: DataFrame, users: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each company as the tree shows it, with its branch."""
    named = user_names(one_record_each(companies), users, {"responsible_user_id": "responsible_user"})
    return _with_custom(named, catalogue, "companies").select("branch", "id", "name", "responsible_user", "custom")


def contact_records(contacts: DataFrame, companies: DataFrame, users: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each contact as the tree shows it, with its branch; `companies` are
    `company_records`."""
    distinct = one_record_each(contacts)
    named = user_names(distinct.drop("_embedded"), users, {"responsible_user_id": "responsible_user"})
    lists = _child_list(distinct, ["branch", "id"], "_embedded.companies", companies, "companies")
    return (
        _with_custom(named, catalogue, "contacts")
        .select("branch", "id", "name", "responsible_user", "custom")
        .join(lists, ["branch", "id"])
    )


def lead_tree(
    scoped_leads: DataFrame,
    contacts: DataFrame,
    companies: DataFrame,
    users: DataFrame,
    pipelines: DataFrame,
    catalogue: DataFrame,
    branch_labels: dict | None = None,
) -> DataFrame:
    """One nested record per lead of `scoped_leads` (see module doc); contacts
    and companies as `contact_records` and `company_records` give them."""
    named = user_names(
        scoped_leads,
        users,
        {"responsible_user_id": "responsible_user", "created_by": "created_by_name", "updated_by": "updated_by_name"},
    )
    staged = resolve_stages(named, pipelines)
    names = F.col("_embedded.tags.name")
    tags = F.when(F.size(names) > 0, F.array_join(names, ", ", ""))
    with_custom = _with_custom(staged.withColumn("tags", tags).drop("_embedded"), catalogue, "leads")
    label = F.lit(None).cast("string")
    for b, text in (branch_labels or {}).items():
        label = F.when(F.col("branch") == b, F.lit(text)).otherwise(label)
    core = with_custom.select(
        "branch",
        "id",
        "name",
        "price",
        "responsible_user",
        business_date(F.col("created_at")).alias("created_at"),
        F.col("created_by_name").alias("created_by"),
        business_date(F.col("updated_at")).alias("updated_at"),
        F.col("updated_by_name").alias("updated_by"),
        business_date(F.col("closed_at")).alias("closed_at"),
        "tags",
        "pipeline",
        "status_id",
        F.col("stage").alias("etap_sdelki"),
        "custom",
        label.alias("klinika"),
    )
    key = ["branch", "id"]
    contact_lists = _child_list(scoped_leads, key, "_embedded.contacts", contacts, "contacts")
    company_lists = _child_list(scoped_leads, key, "_embedded.companies", companies, "companies")
    return core.join(contact_lists, key).join(company_lists, key)
