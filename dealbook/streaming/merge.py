"""Upsert of landed lead batches into the current lead table.

The table is partitioned into hash buckets of (branch, id). A merge reads
only the buckets the batch touches, keeps the greatest version per key over
those rows and the batch, cuts lineage with a checkpoint and overwrites just
those bucket partitions. Re-running a batch changes nothing; the result does
not depend on how rows are split into batches or on their order.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealbook.operators.current import VERSION_COLUMNS, latest_versions
from dealbook.session import checkpointed, table_exists

BUCKETS = 64


def landing_batches(leads: DataFrame, batches: int) -> list:
    """The rows cut into up to `batches` ranges of landed_at of similar size,
    earliest first."""
    shares = [n / batches for n in range(1, batches)]
    cuts = leads.agg(F.percentile_approx("landed_at", shares).alias("at")).first()["at"] if shares else None
    number = F.lit(0)
    for cut in sorted(set(cuts or [])):
        number = number + F.coalesce(F.col("landed_at") > F.lit(cut), F.lit(False)).cast("int")
    return [leads.filter(number == n) for n in range(len(set(cuts or [])) + 1)]


def bucket_of(branch: F.Column, lead_id: F.Column, buckets: int = BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(branch, lead_id), F.lit(buckets)).cast("int")


def _latest_per_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """Greatest version per key. Rows are first hash-partitioned by bucket;
    the window's keys include the bucket, so that one shuffle serves both the
    window and the per-bucket write (one file per bucket)."""
    spread = rows.repartition(buckets, "_bucket")
    w = Window.partitionBy("_bucket", "branch", "id").orderBy(*[F.col(c).desc_nulls_last() for c in VERSION_COLUMNS])
    return spread.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def merge_batch(spark: SparkSession, table_path: str, batch: DataFrame, buckets: int = BUCKETS) -> None:
    """Upsert one batch of landed lead rows into the table at `table_path`.

    The batch is first cut to its latest version per lead (the window limit
    drops repeated copies before they shuffle), then merged per bucket."""
    incoming = latest_versions(batch).withColumn("_bucket", bucket_of(F.col("branch"), F.col("id"), buckets))
    if table_exists(spark, table_path):
        current = spark.read.parquet(table_path)
        touched = incoming.select("_bucket").distinct()
        existing = current.join(F.broadcast(touched), "_bucket", "left_semi").select(*incoming.columns)
        merged = _latest_per_bucket(existing.unionByName(incoming), buckets)
    else:
        merged = _latest_per_bucket(incoming, buckets)
    merged = checkpointed(spark, merged)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_bucket")
        .parquet(table_path)
    )


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).drop("_bucket")
