"""Data-quality audits over the landed records."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealbook.operators.current import DEFAULT_CUTOFF, latest_versions
from dealbook.operators.lookups import distinct_users, stage_lookup


def landing_duplicates(leads: DataFrame) -> DataFrame:
    """Leads landed more than once: rows, distinct versions (updated_at) and
    exact repeats (rows minus distinct rows), per branch and id."""
    per_row = leads.groupBy(*leads.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy("branch", "id")
        .agg(
            F.sum("_copies").alias("landed_rows"),
            F.countDistinct("updated_at").alias("versions"),
            F.count(F.lit(1)).alias("_distinct_rows"),
        )
        .filter(F.col("landed_rows") > 1)
        .select(
            "branch",
            "id",
            F.col("landed_rows").cast("long"),
            F.col("versions").cast("long"),
            (F.col("landed_rows") - F.col("_distinct_rows")).cast("long").alias("exact_repeats"),
        )
    )


def namesake_managers(users: DataFrame) -> DataFrame:
    """Display names (trimmed, case kept) shared by several (branch, id)."""
    u = distinct_users(users).withColumn("trimmed", F.regexp_replace("name", r"^\s+|\s+$", ""))
    return (
        u.groupBy(F.col("trimmed").alias("name"))
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.countDistinct(F.col("name")).alias("spellings"),
            F.countDistinct("branch").alias("branches"),
        )
        .filter(F.col("users") > 1)
        .select("name", F.col("users").cast("long"), F.col("spellings").cast("long"), F.col("branches").cast("long"))
    )


def source_freshness(leads: DataFrame, expected=("east", "west"), run_date=datetime.date(2024, 4, 1), offset_hours: int = 3) -> DataFrame:
    """Per expected branch: landed rows, last landing time and whether it
    landed on the run date in the business time zone."""
    spark = leads.sparkSession
    want = spark.createDataFrame([(b,) for b in expected], "branch string")
    stats = leads.groupBy("branch").agg(F.count(F.lit(1)).alias("landed_rows"), F.max("landed_at").alias("last_landed_at"))
    seconds = F.unix_seconds(F.col("last_landed_at")) + F.lit(offset_hours * 3600)
    local_day = F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
    return want.join(stats, "branch", "left").select(
        "branch",
        F.coalesce(F.col("landed_rows"), F.lit(0)).cast("long").alias("landed_rows"),
        "last_landed_at",
        F.coalesce(local_day == F.lit(run_date), F.lit(False)).alias("fresh"),
    )


def lead_reference_flags(
    leads: DataFrame, users: DataFrame, pipelines: DataFrame, contacts: DataFrame, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Current leads with reference flags: missing owner, pipeline, status,
    late change, and the number of listed contacts without a record."""
    current = latest_versions(leads)
    u = (
        distinct_users(users).select(F.col("branch").alias("_u_branch"), F.col("id").alias("_u_id"))
    )
    p = (
        pipelines.select(F.col("branch").alias("_p_branch"), F.col("id").alias("_p_id")).distinct()
    )
    s = (
        stage_lookup(pipelines)
        .select(
            F.col("branch").alias("_s_branch"),
            F.col("pipeline_id").alias("_s_pipeline"),
            F.col("status_id").alias("_s_status"),
        )
        .distinct()
    )
    flagged = (
        current.join(u, (current["branch"] == u["_u_branch"]) & (current["responsible_user_id"] == u["_u_id"]), "left")
        .join(p, (current["branch"] == p["_p_branch"]) & (current["pipeline_id"] == p["_p_id"]), "left")
        .join(
            s,
            (current["branch"] == s["_s_branch"])
            & (current["pipeline_id"] == s["_s_pipeline"])
            & (current["status_id"] == s["_s_status"]),
            "left",
        )
    )
    # Listed contact ids without a record: explode, anti-join on (branch, id).
    listed = current.select("branch", "id", F.explode(F.col("_embedded.contacts.id")).alias("_contact_id"))
    known = contacts.select(F.col("branch").alias("_k_branch"), F.col("id").alias("_k_id")).distinct()
    missing = (
        listed.join(known, (listed["branch"] == known["_k_branch"]) & (listed["_contact_id"] == known["_k_id"]), "left_anti")
        .groupBy("branch", "id")
        .agg(F.count(F.lit(1)).alias("missing_contacts"))
    )
    out = flagged.select(
        current["*"],
        ((F.col("responsible_user_id") == 0) | F.col("_u_id").isNull()).alias("owner_missing"),
        F.col("_p_id").isNull().alias("pipeline_missing"),
        F.col("_s_status").isNull().alias("status_missing"),
        ((F.col("created_at") > cutoff) | (F.col("updated_at") > cutoff)).alias("after_cutoff"),
    ).join(missing, ["branch", "id"], "left")
    return out.withColumn("missing_contacts", F.coalesce(F.col("missing_contacts"), F.lit(0)).cast("long"))


FLAG_COLUMNS = ["owner_missing", "pipeline_missing", "status_missing", "after_cutoff"]


def is_flagged() -> F.Column:
    cond = F.col("missing_contacts") > 0
    for c in FLAG_COLUMNS:
        cond = cond | F.col(c)
    return cond


def extract_freshness(spark, extracts: dict, run_date=datetime.date(2024, 4, 1), offset_hours: int = 3) -> DataFrame:
    """Per branch {branch: path of its extract files}: files found, last file
    modification time, and whether it falls on the run date in the business
    time zone (the gate before loading). Reads only file metadata columns."""
    want = spark.createDataFrame([(b,) for b in extracts], "branch string")
    parts = []
    for branch, path in extracts.items():
        files = spark.read.parquet(path).select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_modification_time").alias("t"))
        parts.append(files.groupBy().agg(F.countDistinct("f").alias("files"), F.max("t").alias("last_written")).withColumn("branch", F.lit(branch)))
    stats = parts[0]
    for p in parts[1:]:
        stats = stats.unionByName(p)
    seconds = F.unix_seconds(F.col("last_written")) + F.lit(offset_hours * 3600)
    local_day = F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
    return want.join(stats, "branch", "left").select(
        "branch",
        F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files"),
        "last_written",
        F.coalesce(local_day == F.lit(run_date), F.lit(False)).alias("fresh"),
    )
