"""Readers for CRM API pages landed as JSON files.

A page is an envelope `{"_embedded": {"<collection>": [...]}}`, and may carry the
branch, the page number and the time it landed beside it. Pages are read with a
declared schema in FAILFAST mode, so a malformed page fails the read instead of
silently ending the extract, and so does one without its list of records. The list
is unnested into one row per record.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.sources.tables import SCHEMAS

ENVELOPE = "branch string, entity string, page bigint, landed_at string"


def read_pages(
    spark: SparkSession, path: str, collection: str, record_schema: str, branch: str | None = None, one_per_line: bool = False
) -> DataFrame:
    """One row per record of `collection` in the pages under `path`, after the
    page's branch (the given one, if any), entity kind, number, landing time and file.

    A file holds one page, over any number of lines; or, with one_per_line, a page
    on each line, which lets Spark split large files."""
    pages = (
        spark.read.schema(f"{ENVELOPE}, _embedded struct<{collection}: array<struct<{record_schema}>>>")
        .option("mode", "FAILFAST")
        .option("multiLine", not one_per_line)
        .json(path)
    )
    records, file = F.col(f"_embedded.{collection}"), F.col("_metadata.file_path")
    return pages.select(
        (F.lit(branch) if branch else F.col("branch")).alias("branch"),
        "entity",
        "page",
        F.col("landed_at").cast("timestamp").alias("landed_at"),
        file.alias("page_file"),
        F.inline(F.coalesce(records, F.raise_error(F.concat(F.lit(f"a page lacks its list of {collection}: "), file)))),
    )


def _records(spark, path, collection, table, branch, one_per_line, own=("branch",)) -> DataFrame:
    """The pages' records with the columns of the landed table."""
    fields = _without(SCHEMAS[table], own)
    return read_pages(spark, path, collection, fields, branch, one_per_line).select(*_names(spark, SCHEMAS[table]))


def _without(schema: str, own: tuple) -> str:
    """The schema less columns that the page, not the record, carries."""
    for column in own:
        kind = "timestamp" if column == "landed_at" else "bigint" if column == "page" else "string"
        schema = schema.replace(f"{column} {kind}, ", "").removesuffix(f", {column} {kind}")
    return schema


def _names(spark: SparkSession, schema: str) -> list[str]:
    return spark.createDataFrame([], schema).columns


def read_lead_pages(spark: SparkSession, path: str, branch: str | None = None, one_per_line: bool = False) -> DataFrame:
    return _records(spark, path, "leads", "leads", branch, one_per_line, ("branch", "landed_at", "page"))


def read_contact_pages(spark: SparkSession, path: str, branch: str | None = None, one_per_line: bool = False) -> DataFrame:
    return _records(spark, path, "contacts", "contacts", branch, one_per_line)


def read_company_pages(spark: SparkSession, path: str, branch: str | None = None, one_per_line: bool = False) -> DataFrame:
    return _records(spark, path, "companies", "companies", branch, one_per_line)


def read_user_pages(spark: SparkSession, path: str, branch: str | None = None, one_per_line: bool = False) -> DataFrame:
    return _records(spark, path, "users", "crm_users", branch, one_per_line)


def read_pipeline_pages(spark: SparkSession, path: str, branch: str | None = None, one_per_line: bool = False) -> DataFrame:
    return _records(spark, path, "pipelines", "pipelines", branch, one_per_line)


def read_catalogue_pages(
    spark: SparkSession, path: str, branch: str | None = None, entity: str | None = None, one_per_line: bool = False
) -> DataFrame:
    """Custom field definitions, in arrival order (the record's `sort`), of the given
    entity kind or that of their page."""
    fields = _records(spark, path, "custom_fields", "field_catalogue", branch, one_per_line, ("branch", "entity"))
    return fields.withColumn("entity", F.lit(entity)) if entity else fields
