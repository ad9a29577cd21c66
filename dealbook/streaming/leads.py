"""Lead records read as a stream: current version per lead, and paid revenue
per day restated as versions change.

Landed lead files are read with the declared lead schema. A streaming
aggregation keeps, per (branch, id), the greatest version by
(updated_at, landed_at, page) - a late, older version never replaces it and
an exact repeat changes nothing. Each micro-batch writes the keys it changed
to its own folder of a change log (batch=<id>, overwritten when the batch is
replayed), so a restart from the checkpoint neither loses nor doubles
records. The current state is the greatest version per key in the change log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.functions.dates import business_date
from dealbook.operators import custom_fields as cf
from dealbook.sources.tables import SCHEMAS

# Fields of the kept version; the first three order the versions.
VERSION_FIELDS = ["updated_at", "landed_at", "page"]
STATE_FIELDS = [
    "status_id",
    "pipeline_id",
    "responsible_user_id",
    "created_at",
    "price",
    "closed_at",
    "custom_fields_values",
]


def read_landed(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of landed lead files (Parquet, declared schema); a batch
    takes all new files unless their number is limited."""
    reader = spark.readStream.schema(SCHEMAS["leads"])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def latest_versions(stream: DataFrame, fields=STATE_FIELDS) -> DataFrame:
    """Streaming state: per (branch, id) the greatest version."""
    version = F.struct(*[F.col(c) for c in VERSION_FIELDS + list(fields)])
    return stream.groupBy("branch", "id").agg(F.max(version).alias("v"))


def run_to_change_log(latest: DataFrame, checkpoint_dir: str, change_log: str) -> None:
    """Process everything landed so far (availableNow) into the change log."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{change_log.rstrip('/')}/batch={batch_id}")

    query = (
        latest.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_versions(spark: SparkSession, change_log: str) -> DataFrame:
    """Greatest version per (branch, id) over the change log, flattened."""
    log = spark.read.parquet(change_log)
    best = log.groupBy("branch", "id").agg(F.max("v").alias("v"))
    return best.select("branch", "id", "v.*")


def current_state(versions: DataFrame) -> DataFrame:
    return versions.select(
        "branch",
        "id",
        "updated_at",
        "status_id",
        "pipeline_id",
        "responsible_user_id",
        business_date(F.col("created_at")).alias("created_date"),
    )


def paid_revenue(versions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Paid revenue per branch, payment day and owner from the current
    versions' ledgers: a later version's payments replace the earlier ones."""
    ledger = cf.payment_ledger(versions.select("branch", "id", "responsible_user_id", "custom_fields_values"), catalogue)
    paid = ledger.filter((F.col("kind") == "paid") & F.col("pay_date").isNotNull())
    return paid.groupBy("branch", "pay_date", "responsible_user_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.count("amount").cast("long").alias("payments"),
        F.countDistinct("id").cast("long").alias("leads"),
    )


def _contributions(versions: DataFrame, catalogue: DataFrame, sign: int) -> DataFrame:
    """Paid ledger rows of the given versions per (branch, day, owner, lead),
    signed: +1 adds a version's payments, -1 retracts them."""
    ledger = cf.payment_ledger(versions.select("branch", "id", "responsible_user_id", "custom_fields_values"), catalogue)
    paid = ledger.filter((F.col("kind") == "paid") & F.col("pay_date").isNotNull())
    return paid.groupBy("branch", "pay_date", "responsible_user_id", "id").agg(
        (F.coalesce(F.sum("amount"), F.lit(0)) * sign).cast("decimal(18,2)").alias("revenue"),
        (F.count("amount") * sign).cast("long").alias("payments"),
        (F.count(F.lit(1)) * sign).cast("long").alias("rows"),
    )


def run_with_revenue_deltas(latest: DataFrame, catalogue: DataFrame, checkpoint_dir: str, change_log: str, deltas: str) -> None:
    """Process everything landed so far. Each micro-batch writes its changed
    versions to the change log and, to `deltas`, the revenue the batch adds
    (new versions) and retracts (the same leads' versions from earlier
    batches). Both writes overwrite the batch's own folder, and the earlier
    versions come from earlier batches only, so a replayed batch writes the
    same rows again."""
    spark = latest.sparkSession
    log_root = change_log.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_root}/batch={batch_id}")
        new = spark.read.parquet(f"{log_root}/batch={batch_id}").select("branch", "id", "v.*")
        log = spark.read.parquet(log_root).filter(F.col("batch") < batch_id)
        keys = new.select("branch", "id")
        prev = (
            log.join(keys, ["branch", "id"], "left_semi")
            .groupBy("branch", "id")
            .agg(F.max("v").alias("v"))
            .select("branch", "id", "v.*")
        )
        delta = _contributions(new, catalogue, 1).unionByName(_contributions(prev, catalogue, -1))
        delta.write.mode("overwrite").parquet(f"{deltas.rstrip('/')}/batch={batch_id}")

    query = (
        latest.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def revenue_from_deltas(spark: SparkSession, deltas: str) -> DataFrame:
    """Paid revenue per branch, day and owner: the sum of all deltas. A lead
    counts on a day while its net ledger rows there are positive."""
    per_lead = (
        spark.read.parquet(deltas)
        .groupBy("branch", "pay_date", "responsible_user_id", "id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments"), F.sum("rows").alias("rows"))
        .filter(F.col("rows") > 0)
    )
    return per_lead.groupBy("branch", "pay_date", "responsible_user_id").agg(
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        F.sum("payments").cast("long").alias("payments"),
        F.count(F.lit(1)).cast("long").alias("leads"),
    )


def stream_current_state(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, change_log: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the stream over what has landed, then return each lead's current
    version and status."""
    run_to_change_log(latest_versions(read_landed(spark, landing_dir, max_files_per_trigger)), checkpoint_dir, change_log)
    return current_state(current_versions(spark, change_log))


def stream_paid_revenue(
    spark: SparkSession,
    landing_dir: str,
    catalogue: DataFrame,
    checkpoint_dir: str,
    change_log: str,
    deltas: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the stream over what has landed, then return paid revenue per
    branch, payment day and owner, with earlier versions' payments retracted."""
    latest = latest_versions(read_landed(spark, landing_dir, max_files_per_trigger))
    run_with_revenue_deltas(latest, catalogue, checkpoint_dir, change_log, deltas)
    return revenue_from_deltas(spark, deltas)
