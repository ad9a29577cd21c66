"""Daily report totals kept between runs.

The store holds one row per day of the history: a fingerprint of the day's rows
and the totals computed from them. A refresh computes fingerprints, compares them
with the stored ones and aggregates only the days that differ. Each refresh that
changes something adds a new version of the store, so that readers and a run that
fails midway see the last complete one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.operators.kpi import roster_users
from dealbook.operators.exports import SEGMENT_COLUMN
from dealbook.session import table_exists

FIGURES = ["responsible_user", "segment", "leads", "sales", "conversion", "revenue", "planned", "max_planned"]


def day_fingerprints(history: DataFrame) -> DataFrame:
    """date and a fingerprint of its rows that neither their order nor the running
    index changes: their number and the sums of two independent hashes."""
    columns = sorted(c for c in history.columns if c != "index")
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *[F.struct(F.col(c).isNull(), c) for c in columns]).cast("decimal(38,0)"))
    return history.groupBy("date").agg(F.struct(F.count("*"), total(1), total(2)).cast("string").alias("fingerprint"))


def day_totals(history: DataFrame, roster: DataFrame) -> DataFrame:
    """date and figures: the report's totals of each manager and segment."""
    rows = history.join(roster_users(roster), "responsible_user", "left_semi").withColumnRenamed(SEGMENT_COLUMN, "segment")
    totals = rows.groupBy("date", "responsible_user", "segment").agg(
        F.max("leads_count").alias("leads"),
        F.max("leads_with_summa").alias("sales"),
        F.max("conversion").alias("conversion"),
        F.sum("oplata_summa").alias("revenue"),
        F.sum("oplata_credit_summa").alias("planned"),
        F.max("oplata_credit_summa").alias("max_planned"),
    )
    return totals.groupBy("date").agg(F.collect_list(F.struct(*FIGURES)).alias("figures"))


def _latest(spark: SparkSession, store: str) -> DataFrame:
    """The last complete version: date, fingerprint, figures, refreshed and version."""
    versions = spark.read.parquet(store)
    return versions.filter(F.col("version") == versions.agg(F.max("version")).first()[0])


def refresh_totals(history: DataFrame, roster: DataFrame, store: str) -> list:
    """Brings the totals stored in the folder `store` up to date with history and
    returns the days that were aggregated, none if no day changed. Days without
    rows leave the store."""
    spark = history.sparkSession
    current = day_fingerprints(history)
    old, version = None, 0
    if table_exists(spark, store):
        old = _latest(spark, store)
        version = old.agg(F.max("version")).first()[0] + 1
        known = old.select("date", F.col("fingerprint").alias("stored"), "figures")
    else:
        known = spark.createDataFrame([], "date date, stored string, figures array<string>")
    # A handful of values per day, so days are compared on the driver.
    compared = current.join(known.select("date", "stored"), "date", "full").collect()
    changed = [r["date"] for r in compared if r["fingerprint"] is not None and r["fingerprint"] != r["stored"]]
    if old is not None and all(r["fingerprint"] == r["stored"] for r in compared):
        return []
    # Naming the days lets a history that is partitioned by day skip the others.
    days = spark.createDataFrame([(r["date"], r["fingerprint"]) for r in compared if r["date"] in set(changed)], "date date, fingerprint string")
    fresh = days.join(day_totals(history.filter(F.col("date").isin(changed)), roster), "date", "left")
    result = fresh.select("date", "fingerprint", "figures", F.lit(True).alias("refreshed"))
    if old is not None:
        kept = [r["date"] for r in compared if r["fingerprint"] is not None and r["fingerprint"] == r["stored"]]
        result = result.unionByName(old.filter(F.col("date").isin(kept)).select("date", "fingerprint", "figures", F.lit(False).alias("refreshed")))
    result.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").partitionBy("version").parquet(store)
    return changed


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    """The stored totals, one row per date, responsible_user and segment, with
    `refreshed`: whether the last refresh that changed something aggregated the day."""
    return _latest(spark, store).select("date", F.inline("figures"), "refreshed")
