"""Loading the wide exports into typed tables and the combined table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.operators import schema
from dealbook.sources.sinks import load_csv, replace_table, write_quarantine


def branch_table_load(spark: SparkSession, table: str, export: DataFrame, path: str) -> DataFrame:
    """Infer each column's type over the whole export (one aggregation pass),
    then replace the branch table at `path` with the typed rows."""
    types = schema.collect_types(schema.infer_types({table: export}))
    typed = schema.typed_table(export, table, types)
    return replace_table(typed, path)


def combined_table_refresh(spark: SparkSession, exports: dict, path: str) -> DataFrame:
    """Union the typed branch tables by column name (twins apart, clashes
    settled) and replace the combined table, rows clustered by id per file."""
    combined = schema.aligned_union(exports)
    return replace_table(combined, path, sort_by=[F.coalesce(F.col("id"), F.lit(0))])


def quarantine_rejects(spark: SparkSession, exports: dict, path: str) -> DataFrame:
    """Write the cells that do not fit their inferred type to a quarantine
    table and return them."""
    return write_quarantine(schema.typed_load_rejects(exports), path)


def load_branch_csv(spark: SparkSession, table: str, csv_path: str, path: str) -> DataFrame:
    """Load a delimited branch export (as `export_csv` writes it): read every
    column as text, infer types over all cells, replace the typed table."""
    return branch_table_load(spark, table, load_csv(spark, csv_path), path)
