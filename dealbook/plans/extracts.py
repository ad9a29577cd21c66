"""The branch extracts, stored and brought up to date from later landings.

The store keeps one row per lead: the version it was extracted from and its cells
as they were before blanks were filled, as later landings can change whether a
column holds only numbers. Each refresh that changes something adds a version of
the store, so that readers and a run that fails midway see the last complete one.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.functions.numbers import DECIMAL_TEXT
from dealbook.operators.current import LEAD_KEY, VERSION_COLUMNS
from dealbook.operators.extract import filled
from dealbook.session import stored, table_exists

CHANGES = "branch string, id bigint, column string, state string, old_cell string, new_cell string"


def _last_version(spark: SparkSession, store: str) -> int:
    """-1 where the store holds no lead yet."""
    return spark.read.parquet(store).agg(F.coalesce(F.max("version"), F.lit(-1))).first()[0]


def _latest(spark: SparkSession, store: str) -> DataFrame:
    """The last complete version: branch, id, seen (the lead's version) and cells."""
    last = F.col("version") == _last_version(spark, store)
    return spark.read.parquet(store).filter(last & F.col("cells").isNotNull()).drop("version")


def _seen() -> F.Column:
    return F.struct(*VERSION_COLUMNS)


def read_extract(spark: SparkSession, store: str) -> DataFrame:
    """The stored extract as `filled` gives it, one row per lead and column."""
    return filled(_latest(spark, store).select(*LEAD_KEY, F.explode("cells").alias("column", "cell")))


def _cell_maps(found: DataFrame) -> DataFrame:
    """One row per lead with the map `fresh` of its columns and cells."""
    if "entries" in found.columns:
        return found.select(*LEAD_KEY, F.map_from_entries("entries").alias("fresh"))
    entries = F.collect_list(F.struct("column", "cell"))
    return found.groupBy(*LEAD_KEY).agg(F.map_from_entries(entries).alias("fresh"))


def store_extract(
    records: DataFrame,
    scope: Callable[[DataFrame], DataFrame],
    cells: Callable[[DataFrame], DataFrame],
    store: str,
) -> None:
    """Writes the extract of records to the new folder `store`, which `refresh_extract`
    brings up to date later. That function explains the parameters."""
    seen = scope(records).select(*LEAD_KEY, _seen().alias("seen"))
    first = seen.join(_cell_maps(cells(scope(records))), LEAD_KEY, "left").withColumnRenamed("fresh", "cells")
    first.write.parquet(f"{store}/version=0")


def refresh_extract(
    records: DataFrame,
    scope: Callable[[DataFrame], DataFrame],
    cells: Callable[[DataFrame], DataFrame],
    store: str,
) -> DataFrame:
    """Brings the extract in the folder `store` up to date with records and returns
    each cell that changed: branch, id, column, state ('added' or 'removed' where only
    the new or old extract has the lead or column, else 'changed'), old_cell and new_cell.

    records: all landed lead records, in any order and repeated at will. scope picks
    the current version of each lead that the extract covers, and cells gives its
    branch, id, column and cell, or one row per lead with the last two in an array
    `entries`. Only leads whose version is not the stored one are extracted again, so
    a renamed user or stage shows once a lead changes. On records that the store has seen already,
    nothing is written and no row returned.
    """
    spark = records.sparkSession
    exists = table_exists(spark, store)
    old = _latest(spark, store) if exists else spark.createDataFrame(
        [], "branch string, id bigint, seen struct<updated_at: bigint, landed_at: timestamp, page: bigint>, cells map<string, string>"
    )
    now = scope(records).select(*LEAD_KEY, _seen().alias("now"))
    compared = old.select(*LEAD_KEY, "seen").join(now, LEAD_KEY, "full")
    touched = stored(spark, compared.filter("not seen <=> now").select(*LEAD_KEY, "now"), "touched-leads")
    if exists and touched.isEmpty():
        return spark.createDataFrame([], CHANGES)
    fresh = _cell_maps(cells(scope(records.join(touched, LEAD_KEY, "left_semi"))))
    # A touched lead without a current version has left the extract.
    changes = touched.join(fresh, LEAD_KEY, "left").withColumn("touched", F.lit(True))
    both = old.join(changes, LEAD_KEY, "full").select(
        *LEAD_KEY,
        F.when(F.col("touched"), F.col("now")).otherwise(F.col("seen")).alias("seen"),
        F.col("cells").alias("before"),
        F.when(F.col("touched"), F.col("fresh")).otherwise(F.col("cells")).alias("after"),
        F.coalesce("touched", F.lit(False)).alias("touched"),
    )
    both = stored(spark, both, "extract-refresh")
    # Compared before the new version is written: a run that fails can be repeated.
    changed = stored(spark, _changed_cells(both), "extract-changes")
    version = _last_version(spark, store) + 1 if exists else 0
    # Leads that left stay for this version without cells, so that it has rows even if all left.
    kept = both.select(*LEAD_KEY, "seen", F.col("after").alias("cells"))
    kept.write.mode("append").parquet(f"{store}/version={version}")
    return changed


def _filled_columns(both: DataFrame) -> DataFrame:
    """The columns of each branch that hold only numbers, so that their blanks are
    filled, in the old extract (old_fills) or the new one (new_fills)."""
    side = lambda old, new, cells: F.struct(F.lit(old).alias("old"), F.lit(new).alias("new"), F.col(cells).alias("cells"))
    # An untouched lead's cells are read once for both extracts.
    sides = F.when(F.col("touched"), F.array(side(True, False, "before"), side(False, True, "after"))).otherwise(
        F.array(side(True, True, "after"))
    )
    cells = both.select("branch", F.inline(sides)).select("branch", "old", "new", F.explode("cells").alias("column", "cell"))
    numbers = cells.filter("cell is not null").withColumn("number", F.col("cell").rlike(DECIMAL_TEXT))
    fills = lambda side: F.coalesce(F.bool_and(F.when(F.col(side), F.col("number"))), F.lit(False)).alias(f"{side}_fills")
    return numbers.groupBy("branch", "column").agg(fills("old"), fills("new")).filter("old_fills or new_fills")


def _changed_cells(both: DataFrame) -> DataFrame:
    """The cells that differ once the blanks of all-number columns are filled.

    Touched leads are compared cell by cell. Of the others only blanks can change,
    in columns that are filled in one of the extracts alone.
    """
    # Once stored, its size is known, and the joins need not move the cells.
    fills = stored(both.sparkSession, _filled_columns(both), "filled-columns")
    present = lambda cells: F.transform_values(
        F.coalesce(cells, F.create_map().cast("map<string, string>")), lambda _, cell: F.struct(cell.alias("cell"))
    )
    pair = F.map_zip_with(present("before"), present("after"), lambda _, old, new: F.struct(old.alias("old"), new.alias("new")))
    touched = both.filter("touched").select(*LEAD_KEY, F.explode(pair).alias("column", "pair")).select(*LEAD_KEY, "column", "pair.*")
    blank = F.struct(F.lit(None).cast("string").alias("cell"))
    others = (
        both.filter("not touched")
        .join(fills.filter("old_fills <> new_fills").select("branch", "column"), "branch")
        .filter(F.map_contains_key("after", F.col("column")) & F.try_element_at("after", F.col("column")).isNull())
        .select(*LEAD_KEY, "column", blank.alias("old"), blank.alias("new"))
    )
    cell = lambda side: F.when(F.col(side).isNotNull(), F.coalesce(f"{side}.cell", F.when(F.col(f"{side}_fills"), F.lit("0"))))
    state = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (
        touched.unionByName(others)
        .join(fills, ["branch", "column"], "left")
        .select(*LEAD_KEY, "column", state.alias("state"), cell("old").alias("old_cell"), cell("new").alias("new_cell"))
        .filter("state <> 'changed' or not old_cell <=> new_cell")
    )
