"""Daily manager KPIs straight from the raw lead records.

The same parity figures as the export-based totals, but every input comes
from the landed leads: owner by user id and branch, segment from the custom
field 'Первичка/Вторичка', creation day in the business time zone, and
payments from each lead's custom values. Only the values of the segment and
payment fields are kept, and read once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealbook.functions.dates import business_date, month_of, to_day
from dealbook.functions.numbers import MONEY
from dealbook.operators import custom_fields as cf
from dealbook.operators import exports as X
from dealbook.operators.kpi import conversion, roster_users
from dealbook.operators.lookups import user_names
from dealbook.operators.report import scorecards
from dealbook.session import stored

SEGMENT_FIELD = "Первичка/Вторичка"


def _lead_slots(scoped: DataFrame, users: DataFrame, catalogue: DataFrame, roster: DataFrame) -> tuple[DataFrame, list]:
    """Roster managers' leads, one row for each payment slot and one for the
    segment field, and the columns that name the lead."""
    leads = user_names(
        scoped.select("branch", "id", "responsible_user_id", "created_at", "custom_fields_values"),
        users,
        {"responsible_user_id": "responsible_user"},
    ).join(roster_users(roster), "responsible_user", "left_semi")
    segment = cf.last_field_per_name(catalogue, "leads").filter(F.col("field_name") == SEGMENT_FIELD).drop("column")
    fields = cf.payment_fields(catalogue).unionByName(segment, allowMissingColumns=True)
    lead = cf.record_keys(leads)
    slots = (
        cf.classified_values(leads, fields)
        .groupBy(*lead, "payment", "slot")
        .agg(
            *cf.slot_values(),
            *cf.cell_values(),
            F.max("field_type").alias("field_type"),
            F.max("field_name").alias("field_name"),
        )
    )
    return slots, lead


def _segment() -> F.Column:
    return F.max(F.when(F.col("payment").isNull() & (F.size("_values") > 0), cf.export_cell())).alias("segment")


def lead_day_rows(scoped: DataFrame, users: DataFrame, catalogue: DataFrame, roster: DataFrame, day) -> DataFrame:
    """Per manager lead of the two segments: created on the day?, and its
    paid amount, planned amount and non-zero payment count dated the day."""
    day = to_day(day)
    slots, lead = _lead_slots(scoped, users, catalogue, roster)
    today = F.col("pay_date") == F.lit(day)
    paid, planned = today & (F.col("payment") == "paid"), today & (F.col("payment") == "planned")

    def total(dated):
        return F.coalesce(F.sum(F.when(dated, F.col("amount"))), F.lit(0)).cast(MONEY)

    per_lead = slots.groupBy(*lead).agg(
        _segment(),
        F.coalesce(F.bool_or(paid), F.lit(False)).alias("paid_today"),
        total(paid).alias("paid_amount"),
        total(planned).alias("planned_amount"),
        F.count_if(paid & (F.col("amount") != 0)).alias("payment_count"),
    )
    created = (business_date(F.col("created_at")) == F.lit(day)).alias("created")
    return per_lead.filter(F.col("segment").isin(*X.SEGMENTS)).select("*", created)


def daily_totals_from_leads(scoped: DataFrame, users: DataFrame, catalogue: DataFrame, roster: DataFrame, day) -> DataFrame:
    rows = lead_day_rows(scoped, users, catalogue, roster, day)
    sizes = rows.filter("created").groupBy("responsible_user", "segment").agg(F.count(F.lit(1)).alias("leads_count"))
    payers = rows.filter("paid_today").groupBy("responsible_user", "segment").agg(
        F.sum("paid_amount").alias("sum_paid"),
        F.sum("planned_amount").alias("sum_planned"),
        F.max("payment_count").alias("max_count"),
    )
    joined = sizes.join(payers, ["responsible_user", "segment"], "left")
    n = F.col("leads_count").cast("long")
    sales = F.coalesce(F.col("max_count"), F.lit(0)).cast("long")
    return joined.select(
        "responsible_user",
        "segment",
        n.alias("leads"),
        sales.alias("sales"),
        conversion(sales, n).alias("conversion"),
        (F.coalesce(F.col("sum_paid"), F.lit(0)) * n).cast(MONEY).alias("revenue"),
        (F.coalesce(F.col("sum_planned"), F.lit(0)) * n).cast(MONEY).alias("planned"),
    )


def range_totals_from_leads(scoped: DataFrame, users: DataFrame, catalogue: DataFrame, roster: DataFrame, first, last) -> DataFrame:
    """`daily_totals_from_leads` for every day (`date`) from first to last, from one
    reading of the leads, with max_planned: the largest planned amount of one payer."""
    slots, lead = _lead_slots(scoped, users, catalogue, roster)
    within = lambda day: day.between(F.lit(to_day(first)), F.lit(to_day(last)))
    dated = F.col("payment").isNotNull() & within(F.col("pay_date"))
    leads = slots.groupBy(*lead).agg(
        _segment(), F.collect_list(F.when(dated, F.struct("payment", "pay_date", "amount"))).alias("payments")
    ).filter(F.col("segment").isin(*X.SEGMENTS))
    group = ["date", "responsible_user", "segment"]
    paid = F.col("payment") == "paid"
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("amount"))), F.lit(0)).cast(MONEY)
    payers = (
        leads.select(*lead, "segment", F.inline("payments"))
        .withColumnRenamed("pay_date", "date")
        .groupBy(*lead, "segment", "date")
        .agg(F.count_if(paid).alias("n"), total(paid).alias("paid"), total(~paid).alias("planned"), F.count_if(paid & (F.col("amount") != 0)).alias("payments"))
        .filter("n > 0")
    )
    created = leads.select("responsible_user", "segment", business_date(F.col("created_at")).alias("date"), F.lit(1).alias("created"))
    rows = created.filter(within(F.col("date"))).unionByName(payers.select(*group, "paid", "planned", "payments"), allowMissingColumns=True)
    n, sales = F.col("leads"), F.col("sales")
    found = rows.groupBy(*group).agg(
        F.count("created").alias("leads"),
        F.coalesce(F.max("payments"), F.lit(0)).alias("sales"),
        F.coalesce(F.sum("paid"), F.lit(0)).alias("paid"),
        F.coalesce(F.sum("planned"), F.lit(0)).alias("planned"),
        F.coalesce(F.max("planned"), F.lit(0)).cast(MONEY).alias("max_planned"),
    ).filter("leads > 0")
    return found.select(
        *group, "leads", "sales", conversion(sales, n).alias("conversion"),
        (F.col("paid") * n).cast(MONEY).alias("revenue"), (F.col("planned") * n).cast(MONEY).alias("planned"), "max_planned",
    )


def scorecards_from_leads(scoped: DataFrame, users: DataFrame, catalogue: DataFrame, roster: DataFrame, day) -> DataFrame:
    """Each clinic manager's scorecard for the day, without any history: the month's
    revenue is the sum over its days plus the largest planned amount of one payer."""
    day = to_day(day)
    # Read twice below: once for the day and once for the month.
    month = stored(scoped.sparkSession, range_totals_from_leads(scoped, users, catalogue, roster, *month_of(day)), "month-totals")
    revenue = month.groupBy("responsible_user").agg((F.sum("revenue") + F.max("max_planned")).cast("double").alias("month_revenue"))
    return scorecards(month.filter(F.col("date") == F.lit(day)), revenue, roster)
