"""Name lookups: users, pipelines and deal stages.

All lookups are keyed by branch, because ids are unique only within a branch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def distinct_users(users: DataFrame) -> DataFrame:
    """One row per (branch, id); repeated rows of a user are copies."""
    return users.select("branch", "id", "name").dropDuplicates(["branch", "id"])


def _user_lookup(users: DataFrame) -> DataFrame:
    """(branch, id) -> name with fixed column names, so that every role's join
    has the same build side and Spark reuses one broadcast for all of them."""
    return distinct_users(users).select(
        F.col("branch").alias("_u_branch"), F.col("id").alias("_u_id"), F.col("name").alias("_u_name")
    )


def user_names(df: DataFrame, users: DataFrame, roles: dict) -> DataFrame:
    """Add a display-name column per role: {id_column: name_column}.

    Id 0 or an id without a user gives null. Namesakes stay apart because the
    join is on ids.
    """
    lookup = _user_lookup(users)
    out = df
    for id_col, name_col in roles.items():
        out = (
            out.join(lookup, (out["branch"] == lookup["_u_branch"]) & (out[id_col] == lookup["_u_id"]), "left")
            .withColumnRenamed("_u_name", name_col)
            .drop("_u_branch", "_u_id")
        )
    return out


def stage_lookup(pipelines: DataFrame) -> DataFrame:
    """One row per pipeline and embedded status; a status id shared by several
    pipelines gives one row per pipeline."""
    return pipelines.select(
        "branch",
        F.col("id").alias("pipeline_id"),
        F.col("name").alias("pipeline_name"),
        F.inline(F.col("_embedded.statuses")),
    ).select(
        "branch",
        "pipeline_id",
        "pipeline_name",
        F.col("id").alias("status_id"),
        F.col("name").alias("status_name"),
        "sort",
    )


def resolve_stages(leads: DataFrame, pipelines: DataFrame) -> DataFrame:
    """Add `pipeline` and `stage` names.

    pipeline: null when pipeline_id is 0 or null; the pipeline's name when the
    branch has it; otherwise the raw id as text. stage: the status name within
    the lead's own pipeline; null when pipeline or status is unknown, 0 or null.
    """
    names = (
        pipelines.select(
            F.col("branch").alias("_p_branch"),
            F.col("id").alias("_p_id"),
            F.col("name").alias("_p_name"),
        ).dropDuplicates(["_p_branch", "_p_id"])
    )
    statuses = (
        stage_lookup(pipelines)
        .select(
            F.col("branch").alias("_s_branch"),
            F.col("pipeline_id").alias("_s_pipeline"),
            F.col("status_id").alias("_s_status"),
            F.col("status_name").alias("_s_name"),
        )
        .dropDuplicates(["_s_branch", "_s_pipeline", "_s_status"])
    )
    out = leads.join(
        names,
        (leads["branch"] == names["_p_branch"]) & (leads["pipeline_id"] == names["_p_id"]),
        "left",
    )
    out = out.join(
        statuses,
        (out["branch"] == statuses["_s_branch"])
        & (out["pipeline_id"] == statuses["_s_pipeline"])
        & (out["status_id"] == statuses["_s_status"]),
        "left",
    )
    no_pipeline = F.col("pipeline_id").isNull() | (F.col("pipeline_id") == 0)
    pipeline = (
        F.when(no_pipeline, F.lit(None).cast("string"))
        .when(F.col("_p_id").isNotNull(), F.col("_p_name"))
        .otherwise(F.col("pipeline_id").cast("string"))
    )
    stage = F.when(
        ~no_pipeline
        & F.col("_p_id").isNotNull()
        & F.col("status_id").isNotNull()
        & (F.col("status_id") != 0),
        F.col("_s_name"),
    )
    return (
        out.withColumn("pipeline", pipeline)
        .withColumn("stage", stage)
        .drop("_p_branch", "_p_id", "_p_name", "_s_branch", "_s_pipeline", "_s_status", "_s_name")
    )
