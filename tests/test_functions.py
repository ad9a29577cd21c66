import datetime

import pytest
from pyspark.sql import functions as F

from dealbook.functions import dates, numbers
from dealbook.operators import schema


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "stamp, want",
    [
        (1710449999, datetime.date(2024, 3, 14)),
        (1710450000, datetime.date(2024, 3, 15)),
        (None, None),
        (0, None),
        (-1, datetime.date(2011, 11, 11)),
    ],
)
def test_business_date(spark, stamp, want):
    assert _one(spark, dates.business_date, stamp, "bigint") == want


@pytest.mark.parametrize(
    "stamp, want",
    [("0", datetime.date(1970, 1, 1)), ("abc", None), ("-5", datetime.date(2011, 11, 11)), (" 1710450000 ", datetime.date(2024, 3, 15))],
)
def test_business_date_of_text(spark, stamp, want):
    assert _one(spark, dates.business_date_of_text, stamp, "string") == want


@pytest.mark.parametrize(
    "cell, want",
    [
        ("2024/03/15", "2024-03-15"),
        ("2024.03.15", "2024-03-15"),
        ("2024-03-15 10:00", "2024-03-15"),
        ("2024-13-45", "2024-13-45"),
        ("15.03.2024", "15.03.2024"),
        ("12.0", "12"),
        ("-3.00", "-3"),
        ("12.5", "12.5"),
    ],
)
def test_normalized_cell(spark, cell, want):
    assert _one(spark, schema.normalized_cell, cell, "string") == want
    got_sql = spark.createDataFrame([(cell,)], "x string").selectExpr(f"{schema.normalized_cell_sql('x')} AS y").first()["y"]
    assert got_sql == want


@pytest.mark.parametrize(
    "cells, want",
    [
        (["1", "2"], "Int64"),
        (["1", "-2"], "Float64"),
        (["1", "2.5"], "Float64"),
        (["1", None], "String"),
        (["True", None], "Boolean"),
        (["2024-03-15", "x"], "Date"),
    ],
)
def test_type_inference_classes(spark, cells, want):
    df = spark.createDataFrame([(str(i), c) for i, c in enumerate(cells)], "id string, col string")
    got = {r["column"]: r["inferred_type"] for r in schema.infer_types({"t": df}).collect()}
    assert got["col"] == want


def test_data_columns_are_dates(spark):
    df = spark.createDataFrame([("1", None)], "id string, lead_Data_x string")
    got = {r["column"]: r["inferred_type"] for r in schema.infer_types({"t": df}).collect()}
    assert got["lead_Data_x"] == "Date"


def test_decimal_text(spark):
    assert _one(spark, numbers.decimal_or_zero, ".5", "string") == pytest.approx(0.5)
    assert _one(spark, numbers.decimal_or_zero, "abc", "string") == 0
