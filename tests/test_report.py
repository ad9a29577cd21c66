import pytest

from dealbook import jobs
from dealbook.sources.tables import SCHEMAS

REPORT_QUERIES = [
    "daily_totals",
    "month_revenue",
    "roster_resolution",
    "history_daily_totals_all",
    "history_month_revenue",
    "history_index_audit",
    "scorecard",
    "roster_check",
]


def test_messages_have_one_line_per_figure(spark, sf001):
    cards = jobs.scorecard(spark, sf001)
    msgs = jobs.render_messages(spark, sf001).collect()
    assert len(msgs) == cards.count()
    for m in msgs:
        lines = m["message"].split("\n")
        assert len(lines) == 12
        assert lines[0].startswith("<b>") and "(29.03.2024)" in lines[0]


def test_index_audit_across_buckets(spark):
    from dealbook.operators.history import index_audit

    # Made-up index values: repeats, gaps inside and across small buckets.
    idx = [1, 2, 2, 3, 7, 8, 9, 9, 9, 15, 16, 40]
    df = spark.createDataFrame([(i,) for i in idx], "index bigint")
    got = sorted(tuple(r) for r in index_audit(df, bucket=4).collect())
    assert got == sorted(
        [
            ("repeat", 2, 2, 2),
            ("repeat", 9, 9, 3),
            ("gap", 4, 6, 0),
            ("gap", 10, 14, 0),
            ("gap", 17, 39, 0),
        ]
    )


def _audit_of_indexes(spark, folder, indexes):
    """What the query finds in a stored history with these made-up indexes."""
    history = spark.createDataFrame([{"index": i} for i in indexes], SCHEMAS["snapshot_history"])
    history.write.parquet(f"{folder}/snapshot_history.parquet")
    return sorted(map(tuple, jobs.history_index_audit(spark, str(folder)).collect()))


def test_index_audit_reads_the_stored_history(spark, tmp_path):
    assert _audit_of_indexes(spark, tmp_path, [1, 2, 2, 5]) == [("gap", 3, 4, 0), ("repeat", 2, 2, 2)]


def test_index_audit_of_a_sound_history_is_empty(spark, tmp_path):
    assert _audit_of_indexes(spark, tmp_path, range(1, 50)) == []
