"""Changes of paid revenue per landing, from lead records read as a stream.

A landing is all rows with one landed_at. What it changes is the difference
between each lead's payments before and after it. A micro-batch may hold part of
a landing, several landings, or one that lands late: for the leads it touches, the
batch works out the changes of all their landings again and writes only what
differs from before. The sum over all batches is therefore the same however the
stream was cut, and a replayed batch writes the same rows again.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealbook.operators import custom_fields as cf
from dealbook.sources.tables import SCHEMAS
from dealbook.streaming.leads import VERSION_FIELDS

LEAD = ["branch", "id"]
GROUP = ["landed_at", "branch", "pay_date", "responsible_user_id"]
CHANGES = {"revenue_change": "decimal(18,2)", "payments_change": "long", "leads_change": "long"}


def paid_versions(rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """branch, id, landed_at and v: each landed version with its owner and its paid
    amounts by day, also where there are none."""
    records = rows.select(*LEAD, *VERSION_FIELDS, "responsible_user_id", "custom_fields_values").distinct()
    keys = cf.record_keys(records)
    slots = cf.classified_values(records, cf.payment_fields(catalogue)).groupBy(*keys, "payment", "slot").agg(*cf.slot_values())
    paid = (F.col("payment") == "paid") & F.col("pay_date").isNotNull()
    versions = slots.groupBy(*keys).agg(F.array_sort(F.collect_list(F.when(paid, F.struct("pay_date", "amount")))).alias("paid"))
    return versions.select(*LEAD, "landed_at", F.struct(*VERSION_FIELDS, "responsible_user_id", "paid").alias("v"))


def landing_changes(versions: DataFrame, sign: int = 1) -> DataFrame:
    """What each landing changed, per landing, branch, day and owner, times sign.

    Of a lead's landings only those count that brought a newer version; they take
    back the payments of the version before and add their own."""
    landings = versions.groupBy(*LEAD, "landed_at").agg(F.max("v").alias("v"))
    order = Window.partitionBy(*LEAD).orderBy("landed_at")
    before = F.max("v").over(order.rowsBetween(Window.unboundedPreceding, -1))
    newer = landings.withColumn("before", before).filter("before is null or v > before")
    sides = F.array(F.struct(F.lit(sign).alias("sign"), F.col("v")), F.struct(F.lit(-sign).alias("sign"), F.col("before").alias("v")))
    paid = newer.select(*LEAD, "landed_at", F.inline(sides)).select(
        *LEAD, "landed_at", "sign", "v.responsible_user_id", F.inline("v.paid")
    )
    per_lead = paid.groupBy(*GROUP, "id", "sign").agg(F.sum("amount").alias("amount"), F.count("amount").alias("payments"))
    return per_lead.groupBy(*GROUP).agg(
        F.sum(F.coalesce("amount", F.lit(0)) * F.col("sign")).cast("decimal(18,2)").alias("revenue_change"),
        F.sum(F.col("payments") * F.col("sign")).alias("payments_change"),
        F.sum(F.col("sign")).cast("long").alias("leads_change"),
    )


def summed(changes: DataFrame) -> DataFrame:
    """One row per group that has a change."""
    total = changes.groupBy(*GROUP).agg(*[F.sum(c).cast(t).alias(c) for c, t in CHANGES.items()])
    return total.filter(" or ".join(f"{c} <> 0" for c in CHANGES))


def stream_revenue_changes(
    spark: SparkSession, landing_dirs: list[str], catalogue: DataFrame, run_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Reads all that has landed in the folders since the last run, and returns the
    changes of all landings so far.

    run_dir keeps what a restart needs: the stream's checkpoint, the versions seen
    (`versions`) and the changes (`changes`), each batch in a folder of its own that
    a replay overwrites. Downstream jobs read `changes` and sum it up.
    """
    versions, changes = f"{run_dir}/versions", f"{run_dir}/changes"

    def landed(folder: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS["leads"])
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(folder)

    def write_batch(batch: DataFrame, number: int) -> None:
        paid_versions(batch, catalogue).write.mode("overwrite").parquet(f"{versions}/batch={number}")
        log = spark.read.parquet(versions)
        new = log.filter(F.col("batch") == number).drop("batch")
        old = log.filter(F.col("batch") < number).drop("batch").join(new.select(*LEAD).distinct(), LEAD, "left_semi")
        summed(landing_changes(old.unionByName(new)).unionByName(landing_changes(old, -1))).write.mode("overwrite").parquet(
            f"{changes}/batch={number}"
        )

    stream = landed(landing_dirs[0])
    for folder in landing_dirs[1:]:
        stream = stream.unionByName(landed(folder))
    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{run_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return summed(spark.read.parquet(changes))
