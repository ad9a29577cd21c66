"""Declared schemas of the landed CRM tables and a reader that enforces them.

Reading with a declared schema means a file whose columns do not match fails
the read instead of silently producing nulls or dropping records.
"""

from pyspark.sql import DataFrame, SparkSession

CUSTOM = (
    "array<struct<field_id: bigint, field_name: string, field_code: string, "
    "values: array<struct<value: string, enum_id: bigint>>>>"
)
ID_LIST = "array<struct<id: bigint>>"

SCHEMAS = {
    "leads": (
        "id bigint, branch string, name string, price bigint, "
        "responsible_user_id bigint, created_by bigint, updated_by bigint, "
        "created_at bigint, updated_at bigint, closed_at bigint, "
        "pipeline_id bigint, status_id bigint, "
        f"custom_fields_values {CUSTOM}, "
        f"_embedded struct<tags: array<struct<name: string>>, contacts: {ID_LIST}, "
        f"companies: {ID_LIST}>, "
        "page bigint, landed_at timestamp"
    ),
    "contacts": (
        "id bigint, branch string, name string, responsible_user_id bigint, "
        f"custom_fields_values {CUSTOM}, _embedded struct<companies: {ID_LIST}>"
    ),
    "companies": (
        "id bigint, branch string, name string, responsible_user_id bigint, "
        f"custom_fields_values {CUSTOM}"
    ),
    "crm_users": "id bigint, branch string, name string",
    "pipelines": (
        "id bigint, branch string, name string, is_main boolean, "
        "_embedded struct<statuses: array<struct<id: bigint, name: string, sort: bigint>>>"
    ),
    "field_catalogue": (
        "id bigint, branch string, entity string, name string, type string, "
        "code string, sort bigint"
    ),
    "roster": (
        "line_no bigint, user string, clinic string, chat_id bigint, monthly_plan double"
    ),
    "snapshot_history": (
        "index bigint, date date, oplata_summa double, oplata_credit_summa double, "
        "id bigint, contacts_0_responsible_user string, responsible_user string, "
        "lead_PervichkaVtorichka string, etap_sdelki string, price double, "
        "klinika string, lead_klinika string, lead_Konsdoktor_perv_doktor string, "
        "lead_Data_1oj_konsultatsii date, leads_with_summa bigint, leads_count bigint, "
        "conversion double"
    ),
}

# Later update runs land the same records.
SCHEMAS["lead_updates"] = SCHEMAS["leads"]

# Wide exports have a per-branch column set; every cell is text.
EXPORTS = {"east": "export_east", "west": "export_west"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table. Tables with a declared schema are read with it."""
    path = table_path(data_dir, name)
    if name not in SCHEMAS:
        return spark.read.parquet(path)
    table = spark.read.schema(SCHEMAS[name]).parquet(path)
    # Spark fills a declared column that the files lack with nulls.
    missing = set(table.columns) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return table


def read_export(spark: SparkSession, data_dir: str, branch: str) -> DataFrame:
    """A branch's wide export: its own column set, all text."""
    return spark.read.parquet(table_path(data_dir, EXPORTS[branch]))
