import pytest

from dealbook import expected_sql, jobs
from dealbook.operators import schema
from tests.compare import assert_same_rows

SCHEMA_QUERIES = [
    "column_type_inference",
    "column_coverage",
    "numeric_column_fill",
    "cell_normalization",
    "typed_load_rejects",
    "slots_to_ledger",
]


def test_case_only_twins_stay_apart(spark):
    east = spark.createDataFrame([("1", "a", "5")], "id string, lead_utm_source string, x string")
    west = spark.createDataFrame([("2", "b", "2.5")], "id string, lead_UTM_SOURCE string, x string")
    tables = {"export_east": east, "export_west": west}
    plan = schema.combined_columns(tables, schema.collect_types(schema.infer_types(tables)))
    names = [p[0] for p in plan]
    assert names == ["id", "lead_utm_source", "x", "lead_UTM_SOURCE__2"]
    types = {p[0]: p[2] for p in plan}
    assert types["x"] == "DoubleType" and types["id"] == "LongType"
    rows = schema.aligned_union(tables).orderBy("id").collect()
    assert [r["lead_utm_source"] for r in rows] == ["a", None]
    assert [r["lead_UTM_SOURCE__2"] for r in rows] == [None, "b"]
    assert [r["x"] for r in rows] == [5.0, 2.5]


def test_union_row_count_is_the_sum(spark, sf001):
    tables = jobs._export_tables(spark, sf001)
    combined = schema.aligned_union(tables)
    assert combined.count() == sum(df.count() for df in tables.values())


def test_combined_schema_matches_expected_sql(spark, sf001):
    df = jobs.combined_schema(spark, sf001)
    assert_same_rows(df, sf001, expected_sql.text("combined_schema"))
