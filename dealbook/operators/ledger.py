"""Payment ledgers from the wide exports' numbered slot columns."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealbook.functions.numbers import DECIMAL_TEXT, MONEY
from dealbook.operators import exports as X


def _q(name: str) -> str:
    return "`" + name + "`"


def _slot_structs(df: DataFrame) -> str:
    cols = set(df.columns)

    def cell(name):
        return _q(name) if name in cols else "CAST(NULL AS string)"

    items = []
    for n in X.slots(cols, planned=False):
        items.append(
            f"named_struct('kind', 'paid', 'slot', {n}, 'd', {cell(X.PAID_DATE.format(n))}, "
            f"'a', {cell(X.PAID_AMOUNT.format(n))}, 't', {cell(X.PAID_TYPE.format(n))})"
        )
    for n in X.slots(cols, planned=True):
        items.append(
            f"named_struct('kind', 'planned', 'slot', {n}, 'd', {cell(X.PLAN_DATE.format(n))}, "
            f"'a', {cell(X.PLAN_AMOUNT.format(n))}, 't', CAST(NULL AS string))"
        )
    return "array(" + ", ".join(items) + ")"


def slots_to_ledger(frames: dict) -> DataFrame:
    """One row per export row and slot with a non-blank date or amount:
    (branch, id, kind, slot, pay_date, amount, pay_type). Slots are found by
    column name, any N a table has; repeated rows give repeated entries."""
    parts = []
    for branch, df in frames.items():
        if not X.slots(df.columns, False) and not X.slots(df.columns, True):
            continue
        slots = df.select(
            F.lit(branch).alias("branch"),
            F.col("id").cast("long").alias("id"),
            F.explode(F.expr(_slot_structs(df))).alias("s"),
        ).filter(F.col("s.d").isNotNull() | F.col("s.a").isNotNull())
        parts.append(
            slots.selectExpr(
                "branch",
                "id",
                "s.kind AS kind",
                "CAST(s.slot AS int) AS slot",
                "CASE WHEN s.d RLIKE r'^\\d{4}-\\d{2}-\\d{2}' THEN try_to_date(substring(s.d, 1, 10), 'yyyy-MM-dd') END AS pay_date",
                f"CASE WHEN trim(s.a) RLIKE r'{DECIMAL_TEXT}' THEN try_cast(trim(s.a) AS {MONEY}) END AS amount",
                "s.t AS pay_type",
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)
