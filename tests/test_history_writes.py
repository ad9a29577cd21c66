import datetime

from pyspark.sql import functions as F

from dealbook import jobs
from dealbook.operators import kpi
from dealbook.plans import history as history_table
from dealbook.session import new_run_dir
from dealbook.sources.tables import read_table

DAY = datetime.date(2024, 3, 29)


def _rows_equal(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_append_replaces_only_the_day(spark, sf001):
    original = read_table(spark, sf001, "snapshot_history")
    after = jobs.daily_snapshot_append(spark, sf001, day=DAY)
    cols = [c for c in after.columns if c != "index"]
    snap = jobs.daily_snapshot(spark, sf001, day=DAY)
    assert _rows_equal(after.filter(F.col("date") == DAY).select(*cols), snap.select(*cols))
    assert _rows_equal(
        after.filter(F.col("date") != DAY).select(*after.columns),
        original.filter(F.col("date") != DAY).select(*after.columns),
    )
    base = original.filter(F.col("date") != DAY).agg(F.max("index")).first()[0] or 0
    new = sorted(r["index"] for r in after.filter(F.col("date") == DAY).select("index").collect())
    assert new == list(range(base + 1, base + 1 + len(new)))


def test_append_twice_gives_the_same_history(spark, sf001):
    path = new_run_dir(spark, "history-test") + "/table"
    history_table.import_history(read_table(spark, sf001, "snapshot_history"), path)
    rows = kpi.range_snapshot(jobs._rows(spark, sf001), read_table(spark, sf001, "roster"), DAY, DAY)
    once = history_table.append_days(spark, rows, path, DAY, DAY).collect()
    twice = history_table.append_days(spark, rows, path, DAY, DAY).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice))


def test_empty_day_removes_its_rows(spark, sf001):
    path = new_run_dir(spark, "history-test") + "/table"
    history = read_table(spark, sf001, "snapshot_history")
    history_table.import_history(history, path)
    day = history.agg(F.max("date")).first()[0]
    empty = kpi.range_snapshot(jobs._rows(spark, sf001), read_table(spark, sf001, "roster"), day, day).limit(0)
    after = history_table.append_days(spark, empty, path, day, day)
    assert after.filter(F.col("date") == day).count() == 0
    assert after.count() == history.filter(F.col("date") != day).count()


def test_backfill_days_equal_daily_snapshots(spark, sf001):
    first, last = datetime.date(2024, 3, 25), DAY
    out = jobs.history_backfill(spark, sf001, first=first, last=last)
    cols = [c for c in out.columns if c != "index"]
    for i in range((last - first).days + 1):
        d = first + datetime.timedelta(days=i)
        assert _rows_equal(
            out.filter(F.col("date") == d).select(*cols), jobs.daily_snapshot(spark, sf001, day=d).select(*cols)
        )
    idx = out.filter((F.col("date") >= first) & (F.col("date") <= last)).groupBy("date").agg(
        F.min("index").alias("lo"), F.max("index").alias("hi")
    ).orderBy("date").collect()
    for a, b in zip(idx, idx[1:]):
        assert a["hi"] < b["lo"]
    assert out.select("index").distinct().count() == out.count()


def test_backfill_resumes_after_a_stop(spark, sf001):
    first, last = datetime.date(2024, 3, 20), DAY
    run = new_run_dir(spark, "backfill-test")
    path = run + "/table"
    history_table.import_history(read_table(spark, sf001, "snapshot_history"), path)
    rows = kpi.range_snapshot(jobs._rows(spark, sf001), read_table(spark, sf001, "roster"), first, last)
    history = history_table.read_history(spark, path)
    base = history_table.kept_max_index(history, first, last)
    numbered = history_table.number_rows(spark, rows, base).select(*history_table.COLUMNS)
    # A stop after the first three days.
    early = [first + datetime.timedelta(days=i) for i in range(3)]
    history_table.write_days(spark, numbered, path, early, run + "/progress")
    assert history_table.finished_days(spark, run + "/progress") == set(early)
    resumed = jobs.history_backfill(spark, sf001, first=first, last=last, run_dir=run)
    full = jobs.history_backfill(spark, sf001, first=first, last=last)
    cols = [c for c in full.columns if c != "index"]
    assert _rows_equal(resumed.select(*cols), full.select(*cols))
    assert resumed.select("index").distinct().count() == resumed.count()


def test_one_history_is_kept_over_several_days(spark, sf001):
    path = new_run_dir(spark, "history-test") + "/kept"
    before = DAY - datetime.timedelta(days=1)
    jobs.daily_snapshot_append(spark, sf001, day=before, history_path=path)
    first_rows = spark.read.parquet(f"{path}/rows").count()
    kept = jobs.daily_snapshot_append(spark, sf001, day=DAY, history_path=path)
    # Only the day's own rows were written.
    assert spark.read.parquet(f"{path}/rows").count() - first_rows == kept.filter(F.col("date") == DAY).count()
    cols = [c for c in kept.columns if c != "index"]
    rebuilt = jobs.history_backfill_full(spark, sf001, first=before, last=DAY)
    assert _rows_equal(kept.select(*cols), rebuilt.select(*cols))
    again = jobs.history_backfill_full(spark, sf001, first=before, last=DAY, history_path=path)
    assert _rows_equal(again.select(*cols), rebuilt.select(*cols)) and again.select("index").distinct().count() == again.count()


def test_rows_of_a_run_that_failed_midway_do_not_count(spark, sf001):
    path = new_run_dir(spark, "history-test") + "/table"
    history = read_table(spark, sf001, "snapshot_history")
    history_table.import_history(history, path)
    history_table._write_rows(history.limit(50), path)
    assert _rows_equal(history_table.read_history(spark, path), history.select(*history_table.COLUMNS))


def test_a_history_can_start_empty(spark, sf001):
    path = new_run_dir(spark, "history-test") + "/table"
    rows = kpi.range_snapshot(jobs._rows(spark, sf001), read_table(spark, sf001, "roster"), DAY, DAY)
    history_table.open_history(read_table(spark, sf001, "snapshot_history").limit(0), path)
    after = history_table.append_days(spark, rows, path, DAY, DAY)
    assert after.agg(F.min("index"), F.max("index"), F.count("*")).first()[:] == (1, rows.count(), rows.count())
