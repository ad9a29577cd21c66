"""The snapshot history table: import, daily append and backfill.

A history is a folder with two tables. `rows` holds the snapshot rows by the run
that wrote them and by date; `days` says which run's rows count for a day, the last
one to name it. A run writes its rows first and then names its days, so readers see
a day either as it was or as it is now, other days stay untouched, and nothing is
ever deleted or copied. A day without rows is named too and thereby empty. Only one
run at a time may write to a history.

New rows are numbered after the largest index kept outside the written days,
without gaps and with earlier days first. Numbering is distributed: the new
rows are globally sorted by day, checkpointed, counted per partition, and each
row's index is its partition's offset plus its position in the partition.
"""

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealbook.functions.dates import to_day
from dealbook.session import checkpointed, table_exists
from dealbook.sources.tables import SCHEMAS

COLUMNS = [
    "index",
    "date",
    "oplata_summa",
    "oplata_credit_summa",
    "id",
    "contacts_0_responsible_user",
    "responsible_user",
    "lead_PervichkaVtorichka",
    "etap_sdelki",
    "price",
    "klinika",
    "lead_klinika",
    "lead_Konsdoktor_perv_doktor",
    "lead_Data_1oj_konsultatsii",
    "leads_with_summa",
    "leads_count",
    "conversion",
]
ROWS = SCHEMAS["snapshot_history"] + ", run string"
DAYS = "date date, run string, number bigint"
_PARTITION_MARK = 33  # monotonically_increasing_id keeps the partition id above bit 33


def _write_rows(rows: DataFrame, path: str) -> str:
    """Adds rows to the history without making them count; returns their run."""
    # The letter keeps a name of digits from being read as a number.
    run = "r" + uuid.uuid4().hex
    rows.select(*COLUMNS).sortWithinPartitions("date", "index").write.partitionBy("date").parquet(f"{path}/rows/run={run}")
    return run


def _name_days(days: DataFrame, path: str, run: str) -> None:
    """From now on, the run's rows are those of the given days."""
    spark, log = days.sparkSession, f"{path}/days"
    last = spark.read.parquet(log).agg(F.max("number")).first()[0] if table_exists(spark, log) else None
    named = days.select("date", F.lit(run).alias("run"), F.lit((last or 0) + 1).cast("long").alias("number"))
    named.coalesce(1).write.mode("append").parquet(log)


def import_history(history: DataFrame, path: str) -> None:
    """Starts a history in the folder `path` with the given rows. Range
    partitioning on (date, index) keeps a very large day spread over several
    tasks while each task writes few day folders."""
    run = _write_rows(history.repartitionByRange("date", "index"), path)
    _name_days(history.select("date").distinct(), path, run)


def open_history(history: DataFrame, path: str) -> str:
    """path, where a history is started with the given rows unless there is one."""
    if not table_exists(history.sparkSession, f"{path}/days"):
        import_history(history, path)
    return path


def read_history(spark: SparkSession, path: str) -> DataFrame:
    days = spark.read.schema(DAYS).parquet(f"{path}/days")
    live = days.groupBy("date").agg(F.max_by("run", "number").alias("run")).withColumnsRenamed({"date": "_day", "run": "_run"})
    rows = spark.read.schema(ROWS).parquet(f"{path}/rows")
    return rows.join(live, F.col("date").eqNullSafe(F.col("_day")) & (F.col("run") == F.col("_run")), "left_semi").select(*COLUMNS)


def kept_max_index(history: DataFrame, first: datetime.date, last: datetime.date) -> int:
    """Largest index among rows dated outside [first, last], 0 when none."""
    outside = history.filter((F.col("date") < F.lit(first)) | (F.col("date") > F.lit(last)))
    value = outside.agg(F.max("index")).first()[0]
    return int(value or 0)


def number_rows(spark: SparkSession, rows: DataFrame, base: int) -> DataFrame:
    """Give rows indexes base + 1 .. base + n without gaps, earlier days first.

    A global sort by date range-partitions the rows; after a checkpoint the
    per-partition counts (one row per partition) give each partition's offset.
    """
    ordered = rows.orderBy("date", "responsible_user", "lead_PervichkaVtorichka", "id")
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    tagged = checkpointed(spark, tagged)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    position = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_MARK)
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        "index", (F.lit(base) + F.col("_offset") + position + 1).cast("long")
    )
    return numbered.drop("_part", "_mid", "_offset")


def finished_days(spark: SparkSession, progress_path: str | None) -> set:
    """Days a previous attempt of the same run already wrote."""
    if progress_path is None or not table_exists(spark, progress_path):
        return set()
    return {r["day"] for r in spark.read.parquet(progress_path).select("day").collect()}


def write_days(spark: SparkSession, numbered: DataFrame, path: str, days: list, progress_path: str | None) -> None:
    """Replace each day's rows with those numbered (possibly none), all days in one
    step, and record them as finished under `progress_path`. Days that a stopped run
    has finished are left as they are."""
    done = finished_days(spark, progress_path)
    left = sorted(set(days) - done)
    if not left:
        return
    run = _write_rows(numbered.filter(F.col("date").isin(left)), path)
    due = spark.createDataFrame([(day,) for day in left], "date date")
    _name_days(due, path, run)
    if progress_path is not None:
        due.withColumnRenamed("date", "day").write.mode("append").parquet(progress_path)


def append_days(
    spark: SparkSession, snapshot_rows: DataFrame, path: str, first, last, progress_path: str | None = None
) -> DataFrame:
    """Replace the history's rows of every day in [first, last] with the
    days' snapshot rows, numbering new rows after the largest kept index.
    Returns the resulting history."""
    first, last = to_day(first), to_day(last)
    history = read_history(spark, path)
    base = kept_max_index(history, first, last)
    staged = snapshot_rows.filter((F.col("date") >= F.lit(first)) & (F.col("date") <= F.lit(last)))
    numbered = number_rows(spark, staged, base).select(*COLUMNS)
    days = [first + datetime.timedelta(days=i) for i in range((last - first).days + 1)]
    write_days(spark, numbered, path, days, progress_path)
    return read_history(spark, path)
