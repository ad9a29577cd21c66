"""Damaged or changed inputs fail instead of losing rows."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from dealbook.operators.enrich import one_record_each
from dealbook.session import new_run_dir, table_exists
from dealbook.sources.tables import read_table
from dealbook.streaming.merge import merge_batch


def test_missing_column_fails_the_read(spark, sf0001):
    folder = new_run_dir(spark, "changed")
    read_table(spark, sf0001, "leads").drop("updated_at").write.parquet(f"{folder}/leads.parquet")
    with pytest.raises(ValueError, match="updated_at"):
        read_table(spark, folder, "leads")


def test_merge_into_a_damaged_table_fails_and_changes_nothing(spark, sf0001):
    folder = new_run_dir(spark, "damaged")
    # Deliberately no Parquet file.
    with open(f"{folder}/part-0.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises((PySparkException, Py4JJavaError)):
        merge_batch(spark, folder, read_table(spark, sf0001, "leads"))
    with open(f"{folder}/part-0.parquet") as file:
        assert file.read() == "not a table"
    assert not table_exists(spark, folder + "/nothing")


def test_a_contact_with_two_records_fills_one_position(spark):
    rows = [("e", 1, "b", 2), ("e", 1, "a", 3), ("e", 1, None, 1), ("w", 1, "c", 1)]
    df = spark.createDataFrame(rows, "branch string, id long, name string, responsible_user_id long")
    assert sorted((r.branch, r.name) for r in one_record_each(df).collect()) == [("e", "a"), ("w", "c")]
