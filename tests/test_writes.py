import glob
import os

from pyspark.sql import functions as F

from dealbook import jobs
from dealbook.operators import audits
from dealbook.session import new_run_dir
from dealbook.sources import sinks


def test_csv_export_round_trip(spark):
    # Made-up rows with awkward cells: quotes, separators, line breaks, blanks, spaces.
    rows = [
        ("1", 'say "hi"', "a;b", None),
        ("2", "two\nlines", "  padded  ", ""),
        ("3", "Клиника Лесная", None, "x"),
    ]
    df = spark.createDataFrame(rows, "id string, name string, note string, extra string").repartition(2)
    path = new_run_dir(spark, "csv-test") + "/out"
    sinks.export_csv(df, path)
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    assert parts
    for part in parts:
        with open(part, "rb") as fh:
            head = fh.read(3)
        if os.path.getsize(part) > 0:
            assert head == b"\xef\xbb\xbf"
    back = sinks.load_csv(spark, path)
    assert back.columns == df.columns
    want = sorted(tuple(None if v == "" else v for v in r) for r in rows)
    assert sorted(map(tuple, back.collect())) == want


def test_export_round_trip_on_branch_table(spark, sf001):
    back = jobs.wide_csv_export(spark, sf001, branch="west")
    orig = spark.read.parquet(os.path.join(sf001, "export_west.parquet"))
    norm = orig.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in orig.columns])
    assert back.exceptAll(norm).count() == 0 and norm.exceptAll(back).count() == 0


def test_exports_and_loads_cover_both_branches(spark, sf001):
    rows = {b: spark.read.parquet(os.path.join(sf001, f"export_{b}.parquet")).count() for b in jobs.BRANCHES}
    for job in (jobs.wide_csv_export, jobs.branch_table_load):
        both = job(spark, sf001)
        assert {r["branch"]: r["count"] for r in both.groupBy("branch").count().collect()} == rows
        one = job(spark, sf001, branch="west")
        west = both.filter("branch = 'west'").select(*[F.col(f"`{c}`").cast("string") for c in one.columns])
        kinds = dict(both.dtypes)
        same = one.select(*[F.col(f"`{c}`").cast(kinds.get(c, "string")).cast("string") for c in one.columns])
        assert west.exceptAll(same).count() == 0 and same.exceptAll(west).count() == 0


def test_reference_check_splits_flagged_and_passed(spark, sf001):
    flags = jobs.lead_reference_flags(spark, sf001)
    quarantined = jobs.lead_reference_check(spark, sf001)
    assert quarantined.count() == flags.filter(audits.is_flagged()).count()
    assert quarantined.filter(
        ~(F.col("owner_missing") | F.col("pipeline_missing") | F.col("status_missing") | F.col("after_cutoff") | (F.col("missing_contacts") > 0))
    ).count() == 0


def test_outbox_has_one_message_per_scorecard(spark, sf001):
    out = jobs.daily_report_outbox(spark, sf001)
    cards = jobs.scorecard(spark, sf001)
    assert out.count() == cards.count()
    assert set(out.columns) >= {"clinic", "chat_id", "owner", "message", "date"}


def test_branch_table_load_types(spark, sf001):
    typed = jobs.branch_table_load(spark, sf001, branch="east")
    types = {r["column"]: r["inferred_type"] for r in jobs.column_type_inference(spark, sf001).filter(F.col("table") == "export_east").collect()}
    ddl = {"Int64": "bigint", "Float64": "double", "String": "string", "Boolean": "boolean", "Date": "date"}
    assert {f.name: f.dataType.simpleString() for f in typed.schema.fields} == {c: ddl[t] for c, t in types.items()}


def test_extract_freshness_reads_file_times(spark):
    import datetime
    import time

    from dealbook.operators.audits import extract_freshness

    folder = new_run_dir(spark, "freshness-test")
    # Made-up extract rows.
    spark.createDataFrame([(1,)], "id bigint").write.parquet(folder + "/east")
    today = datetime.datetime.fromtimestamp(time.time() + 3 * 3600, datetime.timezone.utc).date()
    rows = {r["branch"]: r for r in extract_freshness(spark, {"east": folder + "/east"}, run_date=today).collect()}
    assert rows["east"]["files"] >= 1 and rows["east"]["fresh"]
    old = {r["branch"]: r for r in extract_freshness(spark, {"east": folder + "/east"}, run_date=datetime.date(2000, 1, 1)).collect()}
    assert not old["east"]["fresh"]
