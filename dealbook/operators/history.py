"""Checks over the snapshot history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the index ranges that gap detection sorts independently. A range
# holds at most this many distinct indexes, which bounds every sort task.
INDEX_BUCKET = 1 << 20


def index_audit(history: DataFrame, bucket: int = INDEX_BUCKET) -> DataFrame:
    """Problems of the running index: values held by several rows ('repeat')
    and maximal runs of missing integers between the smallest and largest
    index ('gap').

    Gaps inside a fixed-width index range come from a window partitioned by
    that range; gaps that cross ranges come from each range's min and max,
    a table with one row per range.
    """
    counts = history.groupBy("index").agg(F.count(F.lit(1)).alias("rows"))
    repeats = counts.filter(F.col("rows") > 1).select(
        F.lit("repeat").alias("kind"),
        F.col("index").alias("first_index"),
        F.col("index").alias("last_index"),
        F.col("rows").cast("long").alias("rows"),
    )
    keyed = counts.select("index", F.floor(F.col("index") / F.lit(bucket)).alias("bucket"))
    inner = keyed.withColumn("next_index", F.lead("index").over(Window.partitionBy("bucket").orderBy("index")))
    inner_gaps = inner.filter(F.col("next_index") > F.col("index") + 1).select("index", "next_index")
    bounds = keyed.groupBy("bucket").agg(F.min("index").alias("lo"), F.max("index").alias("hi"))
    across = bounds.select(
        F.col("hi").alias("index"), F.lead("lo").over(Window.orderBy("bucket")).alias("next_index")
    ).filter(F.col("next_index") > F.col("index") + 1)
    gaps = inner_gaps.unionByName(across).select(
        F.lit("gap").alias("kind"),
        (F.col("index") + 1).alias("first_index"),
        (F.col("next_index") - 1).alias("last_index"),
        F.lit(0).cast("long").alias("rows"),
    )
    return repeats.unionByName(gaps)


def drift(stored: DataFrame, current: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Where the stored daily totals no longer match the current ones.

    Both have date, responsible_user, segment, leads, revenue and planned, one row
    for each combination of the first three (a null counts as a value). One row for
    each that only one side has ('history_only', 'export_only'), or whose leads
    differ, or revenue or planned by more than the tolerance ('changed'); there, a
    null counts as 0. The sides are stacked and grouped, which matches nulls as well.
    """
    keys = ["date", "responsible_user", "segment"]
    types = {"leads": "long", "revenue": "double", "planned": "double"}

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.lit(name).alias("side"), *[F.col(c).cast(t).alias(c) for c, t in types.items()])

    def of(name: str, measure: str) -> Column:
        return F.max(F.when(F.col("side") == name, F.col(measure))).alias(f"{name}_{measure}")

    both = side(stored, "history").unionByName(side(current, "export")).groupBy(*keys).agg(
        F.count_if(F.col("side") == "history").alias("in_history"),
        F.count_if(F.col("side") == "export").alias("in_export"),
        *[of(name, measure) for measure in types for name in ("history", "export")],
    )
    apart = lambda c: F.abs(F.coalesce(f"history_{c}", F.lit(0)) - F.coalesce(f"export_{c}", F.lit(0)))
    changed = (apart("leads") > 0) | (apart("revenue") > tolerance) | (apart("planned") > tolerance)
    state = F.when(F.col("in_export") == 0, "history_only").when(F.col("in_history") == 0, "export_only").when(changed, "changed")
    return both.withColumn("state", state).filter("state is not null").select(
        *keys, "state", *[f"{name}_{measure}" for measure in types for name in ("history", "export")]
    )
