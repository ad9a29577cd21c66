"""Current lead versions and the daily extract scope.

A lead can land several times: an exact re-landing, or a newer version when the
record changed while the export was paging. The current version of a lead is
the row with the greatest updated_at, then landed_at, then page, per branch and
id (ids are unique only within a branch).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


LEAD_KEY = ["branch", "id"]
VERSION_COLUMNS = ["updated_at", "landed_at", "page"]
# Epoch second the landing run started (2024-04-01 00:00 UTC).
DEFAULT_CUTOFF = 1711929600


def latest_versions(leads: DataFrame) -> DataFrame:
    """One row per (branch, id): its latest landed version.

    The row_number = 1 filter lets Spark cut each key to one row on the map
    side before the shuffle, so a lead landed many times costs one row.
    """
    w = Window.partitionBy(*LEAD_KEY).orderBy(*[F.col(c).desc_nulls_last() for c in VERSION_COLUMNS])
    return (
        leads.withColumn("_version_rank", F.row_number().over(w))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def branch_pipelines(pipelines: DataFrame, chosen: dict | None = None) -> DataFrame:
    """(branch, pipeline_id) pairs the extract covers: the given ids per
    branch, or every pipeline of the branch."""
    if chosen is None:
        return pipelines.select("branch", F.col("id").alias("pipeline_id")).distinct()
    rows = [(b, int(p)) for b, ids in chosen.items() for p in ids]
    spark = pipelines.sparkSession
    return spark.createDataFrame(rows, "branch string, pipeline_id bigint")


def lead_scope(
    leads: DataFrame,
    pipelines: DataFrame,
    cutoff: int = DEFAULT_CUTOFF,
    chosen_pipelines: dict | None = None,
) -> DataFrame:
    """Leads the daily extract covers: rows changed after the cutoff are not
    yet visible, then the latest version per lead, kept when its pipeline is
    one of the branch's extract pipelines."""
    visible = leads.filter((F.col("created_at") <= cutoff) & (F.col("updated_at") <= cutoff))
    current = latest_versions(visible)
    scope = branch_pipelines(pipelines, chosen_pipelines)
    return current.join(scope, ["branch", "pipeline_id"], "left_semi")
