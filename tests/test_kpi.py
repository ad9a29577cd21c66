import pytest
from pyspark.sql import functions as F

from dealbook import expected_sql, jobs
from dealbook.operators import kpi
from tests.compare import assert_same_rows

KPI_QUERIES = [
    "daily_cohort",
    "daily_payments",
    "daily_totals_direct",
    "daily_totals_corrected",
]


@pytest.mark.parametrize("name", KPI_QUERIES)
def test_kpi_matches_expected_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, sf001, expected_sql.text(name))


def test_paired_blocks_equal_plain_left_join(spark):
    # Made-up groups: many created rows and few payers, the reverse, one
    # without payers, and one without created rows. One row is both.
    sides = {"a": (40, 2), "b": (3, 30), "c": (4, 0), "d": (0, 5)}
    rows = [(m, k < n, k >= n) for m, (n, p) in sides.items() for k in range(n + p)] + [("a", True, True)]
    day_rows = spark.createDataFrame(
        [(m, i, c, p) for i, (m, c, p) in enumerate(rows)], "manager string, row bigint, created boolean, paid boolean"
    )
    got = kpi.pair_with_payers(day_rows, ["manager"], block=2)
    payers = day_rows.filter("paid").select("manager", F.col("row").alias("p_row"))
    want = day_rows.filter("created").join(payers, "manager", "left").select("manager", "row", "p_row")
    assert sorted(got.select("manager", "row", "p_row").collect(), key=str) == sorted(want.collect(), key=str)
    sizes = {r["manager"]: r["leads_count"] for r in got.select("manager", "leads_count").distinct().collect()}
    assert sizes == {"a": 41, "b": 3, "c": 4}
