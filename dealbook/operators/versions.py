"""What a lead's successive versions tell: who owned it when, and the stages it
went through."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealbook.operators.current import LEAD_KEY, VERSION_COLUMNS
from dealbook.operators.lookups import resolve_stages

DAY_SECONDS = 86400
# The business day begins at midnight of UTC+3.
BUSINESS_OFFSET = 3 * 3600


def owners_as_of(payments: DataFrame, versions: DataFrame) -> DataFrame:
    """payments with owner_on_day, the owner of the lead at the end of pay_date, and
    current_owner.

    payments: branch, id, slot, pay_date, amount. versions: branch, id, the version
    columns and responsible_user_id, in any order and repeated at will. A payment
    before all versions gets the first one's owner. Payments and versions are
    sorted together by time, so a lead with very many versions costs one pass.
    """
    next_day = (F.datediff("pay_date", F.lit("1970-01-01").cast("date")) + 1).cast("long") * DAY_SECONDS - BUSINESS_OFFSET
    paid = payments.select("branch", "id", next_day.alias("updated_at"), F.struct("slot", "pay_date", "amount").alias("payment"))
    owned = versions.select(*LEAD_KEY, *VERSION_COLUMNS, F.col("responsible_user_id").alias("owner"))
    # Null comes first: a version of the very next midnight is too late.
    order = Window.partitionBy(*LEAD_KEY).orderBy(*[F.col(c).asc_nulls_first() for c in VERSION_COLUMNS])
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = owned.unionByName(paid, allowMissingColumns=True).select(
        *LEAD_KEY,
        "payment",
        F.coalesce(F.last("owner", True).over(so_far), F.first("owner", True).over(whole)).alias("owner_on_day"),
        F.last("owner", True).over(whole).alias("current_owner"),
    )
    return known.filter("payment is not null").select(*LEAD_KEY, "payment.*", "owner_on_day", "current_owner")


def stage_stays(versions: DataFrame, pipelines: DataFrame) -> DataFrame:
    """Each lead's stays: branch, id, step (from 1), stage, started_at and ended_at
    (epoch seconds, null for the stay that is still open). Successive versions in
    one stage are one stay; coming back later is a new one."""
    order = Window.partitionBy(*LEAD_KEY).orderBy(*VERSION_COLUMNS)
    named = resolve_stages(versions.select(*LEAD_KEY, *VERSION_COLUMNS, "pipeline_id", "status_id"), pipelines)
    name = F.concat_ws(" / ", F.coalesce("pipeline", F.col("pipeline_id").cast("string")), F.coalesce("stage", F.col("status_id").cast("string")))
    entered = (
        named.select(*LEAD_KEY, *VERSION_COLUMNS, name.alias("stage"))
        .withColumn("before", F.lag("stage").over(order))
        .filter("before is null or stage <> before")
    )
    return entered.select(
        *LEAD_KEY,
        F.row_number().over(order).alias("step"),
        "stage",
        F.col("updated_at").alias("started_at"),
        F.lead("updated_at").over(order).alias("ended_at"),
    )


def stage_paths(stays: DataFrame) -> DataFrame:
    """One row per branch, path (a lead's stages in order) and step: how many leads
    took exactly this path, and the mean hours they spent in the step."""
    hours = (F.col("ended_at") - F.col("started_at")) / 3600
    steps = F.array_sort(F.collect_list(F.struct("step", "stage", hours.alias("hours"))))
    leads = stays.groupBy(*LEAD_KEY).agg(steps.alias("steps"))
    taken = leads.select("branch", F.array_join("steps.stage", " > ").alias("path"), F.inline("steps"))
    return taken.groupBy("branch", "path", "step", "stage").agg(
        F.count("*").alias("leads"), F.avg("hours").alias("mean_hours")
    )
