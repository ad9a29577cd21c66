"""Planned payments that have fallen due without being covered by payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealbook.functions.dates import to_day
from dealbook.functions.numbers import MONEY
from dealbook.operators.current import LEAD_KEY


def overdue_plans(ledger: DataFrame, day) -> DataFrame:
    """One row per lead that owes money on the day: what was due and paid by then,
    the difference, and since when it has been owed.

    ledger: branch, id, responsible_user_id, kind, pay_date and amount, where a null
    amount counts as 0; entries without a date are left out. Payments cover the
    plans in order of their dates, whichever slots they are in. A lead that got back
    more than it paid has paid 0.
    """
    day = F.lit(to_day(day))
    of_kind = lambda kind: F.when(F.col("kind") == kind, F.coalesce("amount", F.lit(0))).otherwise(0)
    lead = Window.partitionBy(*LEAD_KEY)
    entries = (
        ledger.filter(F.col("pay_date") <= day)
        .withColumn("paid", F.greatest(F.sum(of_kind("paid")).over(lead), F.lit(0)))
        .withColumn("due_so_far", F.sum(of_kind("planned")).over(lead.orderBy("pay_date")))
        .withColumn("due", F.sum(of_kind("planned")).over(lead))
    )
    uncovered = (F.col("kind") == "planned") & (F.col("due_so_far") > F.col("paid"))
    owing = entries.filter("due > paid").groupBy(*LEAD_KEY, "responsible_user_id", "due", "paid").agg(
        F.min(F.when(uncovered, F.col("pay_date"))).alias("overdue_since")
    )
    return owing.select(
        *LEAD_KEY,
        "responsible_user_id",
        F.col("due").cast(MONEY).alias("due"),
        F.col("paid").cast(MONEY).alias("paid"),
        (F.col("due") - F.col("paid")).cast(MONEY).alias("overdue"),
        "overdue_since",
        F.datediff(day, "overdue_since").alias("days_overdue"),
    )
