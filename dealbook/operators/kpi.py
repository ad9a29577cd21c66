"""Daily manager KPIs computed from the wide lead exports.

For day D, manager M (a roster user, matched by exact display name) and
segment S (first visit or repeat visit):

- cohort: export rows M created on D in segment S; n = their number.
- payers: export rows of segment S with a payment dated D (any owner, any
  creation day), each with its paid amount, planned amount and payment count
  for D.
- snapshot (parity): each cohort row of (M, S) paired with every payer of
  (M, S), or alone when there is none - the rows the history table stores.
  The report sums those rows, so each payment counts n times.
- totals: the report's figures per (M, S), either in closed form without
  materialising the pairs, or with every payment counted once (corrected).

Export dates are text; a cell is the date D when it begins with D written
yyyy-MM-dd. Repeated export rows count separately everywhere.
"""

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealbook.functions.dates import cell_is_day, day_prefix_filter, iso_date_prefix, to_day
from dealbook.functions.numbers import DECIMAL_TEXT, MONEY, number_or_zero
from dealbook.operators import exports as X
from dealbook.session import stored

# Default report day of the daily jobs.
DEFAULT_DAY = datetime.date(2024, 3, 29)

_ATTRIBUTE_SOURCES = [
    ("etap_sdelki", "etap_sdelki"),
    ("contacts_0_responsible_user", "contacts_0_responsible_user"),
    ("klinika", "klinika"),
    ("lead_Klinika", "lead_klinika"),
    ("lead_Konsdoktor_perv_doktor", "lead_Konsdoktor_perv_doktor"),
]
ATTRIBUTES = [out for _, out in _ATTRIBUTE_SOURCES] + ["lead_Data_1oj_konsultatsii"]

_BASE_COLUMNS = ["id", "responsible_user", "created_at", X.SEGMENT_COLUMN, "price"]

SNAPSHOT_COLUMNS = [
    "date",
    "id",
    "responsible_user",
    X.SEGMENT_COLUMN,
    "oplata_summa",
    "oplata_credit_summa",
    "leads_with_summa",
    "leads_count",
    "conversion",
    "price",
    "etap_sdelki",
    "contacts_0_responsible_user",
    "klinika",
    "lead_klinika",
    "lead_Konsdoktor_perv_doktor",
    "lead_Data_1oj_konsultatsii",
]
TOTAL_COLUMNS = ["responsible_user", "segment", "leads", "sales", "conversion", "revenue", "planned"]


def roster_users(roster: DataFrame) -> DataFrame:
    """Distinct manager display names of the roster, compared exactly."""
    return roster.select(F.col("user").alias("responsible_user")).distinct()


def conversion(sales: Column, leads: Column) -> Column:
    """Payments per created lead in percent, rounded down to one decimal;
    0 when there are no leads; may exceed 100."""
    ratio = sales.cast("double") / leads.cast("double")
    return F.when(leads == 0, F.lit(0.0)).otherwise(F.floor(ratio * 1000.0) / 10.0)


def stacked_rows(frames: dict) -> DataFrame:
    """Export rows of both branches with the columns the KPI jobs read."""
    wanted = _BASE_COLUMNS + [src for src, _ in _ATTRIBUTE_SOURCES]
    wanted += ["lead_Data_1oj_konsultatsii"] + X.slot_columns(frames)
    return X.stack(frames, wanted)


def _col(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def _attributes(df: DataFrame) -> list:
    out = [_col(df, src).alias(dst) for src, dst in _ATTRIBUTE_SOURCES]
    out.append(iso_date_prefix(_col(df, "lead_Data_1oj_konsultatsii")).alias("lead_Data_1oj_konsultatsii"))
    return out


def _key_columns() -> list:
    return [
        F.col("id").cast("long").alias("id"),
        F.col("responsible_user"),
        F.col(X.SEGMENT_COLUMN).alias("segment"),
    ]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _amount_sql(df: DataFrame, name: str) -> str:
    """SQL text of an amount cell read as decimal(18,2); blank or non-numeric is 0."""
    if name not in df.columns:
        return f"CAST(0 AS {MONEY})"
    c = f"trim({_q(name)})"
    return f"coalesce(CASE WHEN {c} RLIKE r'{DECIMAL_TEXT}' THEN try_cast({c} AS {MONEY}) END, CAST(0 AS {MONEY}))"


def _slot_cells(df: DataFrame, planned: bool) -> Column:
    """Slots of one kind as array<struct<date string, amount decimal>>."""
    date_t, amount_t = (X.PLAN_DATE, X.PLAN_AMOUNT) if planned else (X.PAID_DATE, X.PAID_AMOUNT)
    items = [
        f"named_struct('date', {_q(date_t.format(n))}, 'amount', {_amount_sql(df, amount_t.format(n))})"
        for n in X.slots(df.columns, planned)
        if date_t.format(n) in df.columns
    ]
    if not items:
        return F.expr(f"CAST(array() AS array<struct<date:string,amount:{MONEY}>>)")
    return F.expr("array(" + ", ".join(items) + ")")


def _measures(df: DataFrame, day: datetime.date):
    """(paid, planned, non-zero payment count, any payment dated day) for one
    day, as flat SQL expressions over the slot columns; whole-stage codegen
    compiles them into one loop-free function per row."""
    d = day.isoformat()
    paid_terms, plan_terms, count_terms, dated_terms = [], [], [], []
    for n in X.slots(df.columns, planned=False):
        if X.PAID_DATE.format(n) not in df.columns:
            continue
        on_day = f"coalesce(startswith({_q(X.PAID_DATE.format(n))}, '{d}'), false)"
        amount = _amount_sql(df, X.PAID_AMOUNT.format(n))
        dated_terms.append(on_day)
        paid_terms.append(f"IF({on_day}, {amount}, 0)")
        count_terms.append(f"IF({on_day} AND {amount} <> 0, 1, 0)")
    for n in X.slots(df.columns, planned=True):
        if X.PLAN_DATE.format(n) not in df.columns:
            continue
        on_day = f"coalesce(startswith({_q(X.PLAN_DATE.format(n))}, '{d}'), false)"
        plan_terms.append(f"IF({on_day}, {_amount_sql(df, X.PLAN_AMOUNT.format(n))}, 0)")

    def total(terms, zero, dtype):
        return F.expr(f"CAST(({' + '.join(terms) if terms else zero}) AS {dtype})")

    paid = total(paid_terms, "0", MONEY)
    planned = total(plan_terms, "0", MONEY)
    count = total(count_terms, "0", "bigint")
    any_dated = F.expr(" OR ".join(dated_terms) if dated_terms else "false")
    return paid, planned, count, any_dated


def _paid_on_day_filter(df: DataFrame, day: datetime.date) -> Column:
    """Any payment date cell begins with the day: an OR of prefix tests that
    Parquet receives as pushed filters."""
    cols = [X.PAID_DATE.format(n) for n in X.slots(df.columns, planned=False) if X.PAID_DATE.format(n) in df.columns]
    return reduce(lambda a, b: a | b, [day_prefix_filter(F.col(c), day) for c in cols], F.lit(False))


def cohort_rows(rows: DataFrame, mgr: DataFrame, day) -> DataFrame:
    """Rows a roster manager created on `day` in one of the two segments.
    `mgr` is the output of `roster_users`."""
    day = to_day(day)
    created = rows.filter(
        day_prefix_filter(F.col("created_at"), day) & F.col(X.SEGMENT_COLUMN).isin(*X.SEGMENTS)
    ).join(mgr, "responsible_user", "left_semi")
    return created.select(*_key_columns(), number_or_zero(F.col("price")).alias("price"), *_attributes(created))


def cohort_sizes(cohort: DataFrame) -> DataFrame:
    """n per (manager, segment); partial aggregation keeps a hot manager cheap."""
    return cohort.groupBy("responsible_user", "segment").agg(F.count(F.lit(1)).alias("leads_count"))


def payment_rows(rows: DataFrame, day) -> DataFrame:
    """Rows of either segment with a payment dated `day`, whatever the amount,
    with their paid, planned and payment count for that day."""
    day = to_day(day)
    paid, planned, count, _ = _measures(rows, day)
    payers = rows.filter(_paid_on_day_filter(rows, day) & F.col(X.SEGMENT_COLUMN).isin(*X.SEGMENTS))
    return payers.select(
        *_key_columns(),
        paid.alias("paid_amount"),
        planned.alias("planned_amount"),
        count.alias("payment_count"),
        number_or_zero(F.col("price")).alias("price"),
        *_attributes(payers),
    )


def daily_cohort(rows: DataFrame, roster: DataFrame, day) -> DataFrame:
    cohort = cohort_rows(rows, roster_users(roster), day)
    return cohort.join(cohort_sizes(cohort), ["responsible_user", "segment"]).select(
        "id", "responsible_user", "segment", F.col("leads_count").cast("long")
    )


def daily_payments(rows: DataFrame, day) -> DataFrame:
    return payment_rows(rows, day).select(
        "id", "responsible_user", "segment", "paid_amount", "planned_amount", "payment_count", "price"
    )


# Rows of either side of a group that one task pairs, on average.
PAIR_BLOCK = 2000


def pair_with_payers(day_rows: DataFrame, keys: list, block: int = PAIR_BLOCK) -> DataFrame:
    """Pair every `created` row with every `paid` row of its group (keys), or
    keep it alone (payer columns, named p_*, null) when the group has no payer.
    `row` numbers the rows; `leads_count` is the group's created rows.

    The pairs of one group can be many. Both sides are cut into blocks of about
    `block` rows and each block of one side meets each of the other in a group
    of its own, so no task makes more than about block x block pairs.
    """
    groups = day_rows.groupBy(*keys).agg(
        F.count_if("created").alias("leads_count"), F.count_if("paid").alias("_payers")
    )
    sized = day_rows.join(groups, keys)

    def blocks(count: str) -> Column:
        return F.greatest(F.ceil(F.col(count) / F.lit(block)), F.lit(1)).cast("int")

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("row"), blocks(count)).cast("int")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), blocks(count) - 1))

    created = sized.filter("created").withColumn("_lead_block", own("leads_count")).withColumn("_payer_block", each("_payers"))
    payers = sized.filter("paid").withColumn("_payer_block", own("_payers")).withColumn("_lead_block", each("leads_count"))
    meet = keys + ["_lead_block", "_payer_block"]
    values = [c for c in day_rows.columns if c not in keys]
    pairs = created.join(payers.select(*meet, *[F.col(c).alias(f"p_{c}") for c in values]), meet, "left")
    # A block may hold no payer although its group has some.
    return pairs.filter(F.col("p_row").isNotNull() | (F.col("_payers") == 0)).drop("_lead_block", "_payer_block", "_payers")


def _snapshot_columns(pairs: DataFrame) -> DataFrame:
    count = F.coalesce(F.col("p_payment_count"), F.lit(0)).cast("long")
    n = F.col("leads_count").cast("long")
    return pairs.select(
        "date",
        F.coalesce(F.col("p_id"), F.col("id")).alias("id"),
        "responsible_user",
        F.col("segment").alias(X.SEGMENT_COLUMN),
        F.coalesce(F.col("p_paid_amount"), F.lit(0)).cast("double").alias("oplata_summa"),
        F.coalesce(F.col("p_planned_amount"), F.lit(0)).cast("double").alias("oplata_credit_summa"),
        count.alias("leads_with_summa"),
        n.alias("leads_count"),
        conversion(count, n).alias("conversion"),
        F.coalesce(F.col("p_price"), F.col("price")).alias("price"),
        *[F.coalesce(F.col(f"p_{a}"), F.col(a)).alias(a) for a in ATTRIBUTES],
    )


def daily_snapshot(rows: DataFrame, roster: DataFrame, day) -> DataFrame:
    """Parity snapshot rows of `day`: n x max(p, 1) rows per (manager, segment)."""
    return range_snapshot(rows, roster, day, day)


def daily_totals_direct(rows: DataFrame, roster: DataFrame, day) -> DataFrame:
    """Parity totals without materialising the pairs: for each (M, S) with
    n > 0, sales = largest payment count, revenue = n x sum paid,
    planned = n x sum planned.

    One scan of the day's manager rows (created or paid on the day) and one
    aggregation: no join, and partial aggregation absorbs a hot manager.
    """
    day = to_day(day)
    groups = (
        _day_rows(rows, roster, day)
        .groupBy("responsible_user", "segment")
        .agg(
            F.count(F.when(F.col("created"), F.lit(1))).alias("leads_count"),
            F.sum(F.when(F.col("paid_today"), F.col("paid_amount"))).alias("sum_paid"),
            F.sum(F.when(F.col("paid_today"), F.col("planned_amount"))).alias("sum_planned"),
            F.max(F.when(F.col("paid_today"), F.col("payment_count"))).alias("max_count"),
        )
        .filter(F.col("leads_count") > 0)
    )
    n = F.col("leads_count").cast("long")
    sales = F.coalesce(F.col("max_count"), F.lit(0)).cast("long")
    return groups.select(
        "responsible_user",
        "segment",
        n.alias("leads"),
        sales.alias("sales"),
        conversion(sales, n).alias("conversion"),
        (F.coalesce(F.col("sum_paid"), F.lit(0)) * n).cast(MONEY).alias("revenue"),
        (F.coalesce(F.col("sum_planned"), F.lit(0)) * n).cast(MONEY).alias("planned"),
    )


def _day_rows(rows: DataFrame, roster: DataFrame, day: datetime.date) -> DataFrame:
    """Manager rows of the two segments created or paid on `day`, each once,
    with flags and own measures. One scan serves the corrected figures."""
    paid, planned, count, any_dated = _measures(rows, day)
    created = cell_is_day(F.col("created_at"), day)
    pushable = day_prefix_filter(F.col("created_at"), day) | _paid_on_day_filter(rows, day)
    relevant = rows.filter(pushable & F.col(X.SEGMENT_COLUMN).isin(*X.SEGMENTS)).join(
        roster_users(roster), "responsible_user", "left_semi"
    )
    return relevant.select(
        *_key_columns(),
        created.alias("created"),
        any_dated.alias("paid_today"),
        F.when(any_dated, paid).otherwise(F.lit(0).cast(MONEY)).alias("paid_amount"),
        F.when(any_dated, planned).otherwise(F.lit(0).cast(MONEY)).alias("planned_amount"),
        F.when(any_dated, count).otherwise(F.lit(0).cast("long")).alias("payment_count"),
    )


def _corrected_groups(day_rows: DataFrame) -> DataFrame:
    return day_rows.groupBy("responsible_user", "segment").agg(
        F.count(F.when(F.col("created"), F.lit(1))).alias("leads"),
        F.count(F.when(F.col("paid_today") & (F.col("payment_count") > 0), F.lit(1))).alias("sales"),
        F.sum("paid_amount").alias("revenue"),
        F.sum("planned_amount").alias("planned"),
    )


def daily_totals_corrected(rows: DataFrame, roster: DataFrame, day) -> DataFrame:
    """Every payment counted once: per (M, S) with a created lead or a payer,
    sales = payers with a non-zero payment, revenue = sum paid."""
    day = to_day(day)
    groups = _corrected_groups(_day_rows(rows, roster, day))
    leads = F.col("leads").cast("long")
    return groups.select(
        "responsible_user",
        "segment",
        leads.alias("leads"),
        F.col("sales").cast("long").alias("sales"),
        conversion(F.col("sales"), leads).alias("conversion"),
        F.col("revenue").cast(MONEY).alias("revenue"),
        F.col("planned").cast(MONEY).alias("planned"),
    )


def range_totals_corrected(rows: DataFrame, roster: DataFrame, first, last) -> DataFrame:
    """`daily_totals_corrected` for every day (`date`) from first to last, in one scan."""
    groups = range_rows(rows, roster, first, last).groupBy("date", "responsible_user", "segment").agg(
        F.count_if("created").alias("leads"),
        F.count_if(F.col("paid") & (F.col("payment_count") > 0)).alias("sales"),
        F.sum("paid_amount").cast(MONEY).alias("revenue"),
        F.sum("planned_amount").cast(MONEY).alias("planned"),
    )
    return groups.withColumn("conversion", conversion(F.col("sales"), F.col("leads")))


def daily_snapshot_corrected(rows: DataFrame, roster: DataFrame, day) -> DataFrame:
    """One row per manager row created or paid on `day`, with its own measures
    and its group's corrected conversion."""
    day = to_day(day)
    day_rows = _day_rows(rows, roster, day)
    groups = _corrected_groups(day_rows).select("responsible_user", "segment", "leads", "sales")
    joined = day_rows.join(groups, ["responsible_user", "segment"])
    n = F.col("leads").cast("long")
    return joined.select(
        F.lit(day).alias("date"),
        "id",
        "responsible_user",
        F.col("segment").alias(X.SEGMENT_COLUMN),
        F.col("paid_amount").cast("double").alias("oplata_summa"),
        F.col("planned_amount").cast("double").alias("oplata_credit_summa"),
        F.col("payment_count").alias("leads_with_summa"),
        n.alias("leads_count"),
        conversion(F.col("sales"), n).alias("conversion"),
        F.col("created"),
    )


def range_rows(rows: DataFrame, roster: DataFrame, first, last) -> DataFrame:
    """Manager rows of the two segments, once for each day (`date`) from `first`
    to `last` on which they were created or have a payment dated: both flags,
    the row's own measures for that day, its price and attributes."""
    first, last = to_day(first), to_day(last)
    lo, hi = first.isoformat(), (last + datetime.timedelta(days=1)).isoformat()
    paid_dates = [X.PAID_DATE.format(n) for n in X.slots(rows.columns, False) if X.PAID_DATE.format(n) in rows.columns]
    # Text comparisons that Parquet can push down; the dates are read below.
    touched = [(F.col(c) >= lo) & (F.col(c) < hi) for c in ["created_at", *paid_dates]]
    relevant = rows.filter(reduce(lambda a, b: a | b, touched) & F.col(X.SEGMENT_COLUMN).isin(*X.SEGMENTS)).join(
        roster_users(roster), "responsible_user", "left_semi"
    )

    def slots(planned: bool) -> Column:
        return F.transform(
            _slot_cells(rows, planned), lambda s: F.struct(iso_date_prefix(s["date"]).alias("day"), s["amount"].alias("amount"))
        )

    per_row = relevant.select(
        *_key_columns(),
        number_or_zero(F.col("price")).alias("price"),
        *_attributes(rows),
        iso_date_prefix(F.col("created_at")).alias("_created"),
        slots(planned=False).alias("_paid"),
        slots(planned=True).alias("_planned"),
    )
    days = F.array_distinct(F.concat(F.array("_created"), F.col("_paid.day")))
    per_day = per_row.withColumn("date", F.explode(F.filter(days, lambda d: d.between(F.lit(first), F.lit(last)))))

    def today(slots_col: str) -> Column:
        return F.filter(slots_col, lambda s: s["day"] == F.col("date"))

    def total(slots_col: str) -> Column:
        return F.aggregate(today(slots_col), F.lit(0).cast(MONEY), lambda acc, s: (acc + s["amount"]).cast(MONEY))

    return per_day.select(
        "*",
        F.coalesce(F.col("_created") == F.col("date"), F.lit(False)).alias("created"),
        (F.size(today("_paid")) > 0).alias("paid"),
        total("_paid").alias("paid_amount"),
        total("_planned").alias("planned_amount"),
        F.size(F.filter(today("_paid"), lambda s: s["amount"] != 0)).cast("long").alias("payment_count"),
    ).drop("_created", "_paid", "_planned")


def month_to_date_totals(rows: DataFrame, roster: DataFrame, day) -> DataFrame:
    """Parity totals of every day of the month up to `day`."""
    day = to_day(day)
    return range_totals(rows, roster, day.replace(day=1), day)


def range_totals(rows: DataFrame, roster: DataFrame, first, last) -> DataFrame:
    """Parity totals of every day from `first` to `last`, in one scan and one
    aggregation (see `daily_totals_direct`)."""
    groups = (
        range_rows(rows, roster, first, last)
        .groupBy("date", "responsible_user", "segment")
        .agg(
            F.count_if("created").alias("leads"),
            F.coalesce(F.max(F.when(F.col("paid"), F.col("payment_count"))), F.lit(0)).alias("sales"),
            F.sum(F.when(F.col("paid"), F.col("paid_amount"))).alias("paid"),
            F.sum(F.when(F.col("paid"), F.col("planned_amount"))).alias("planned"),
        )
        .filter(F.col("leads") > 0)
    )
    return groups.select(
        "date",
        "responsible_user",
        "segment",
        "leads",
        "sales",
        conversion(F.col("sales"), F.col("leads")).alias("conversion"),
        (F.coalesce("paid", F.lit(0)) * F.col("leads")).cast(MONEY).alias("revenue"),
        (F.coalesce("planned", F.lit(0)) * F.col("leads")).cast(MONEY).alias("planned"),
    )


def range_snapshot(rows: DataFrame, roster: DataFrame, first, last) -> DataFrame:
    """Parity snapshot rows of every day from `first` to `last`.

    The exports are scanned once: both sides of the pairs come from the stored
    rows of those days."""
    day_rows = range_rows(rows, roster, first, last).withColumn("row", F.monotonically_increasing_id())
    kept = stored(rows.sparkSession, day_rows, "snapshot-rows")
    return _snapshot_columns(pair_with_payers(kept, ["date", "responsible_user", "segment"]))
