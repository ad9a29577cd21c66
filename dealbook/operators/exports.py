"""The wide per-branch lead exports: stacking and payment slot discovery.

Exports hold one text cell per column. Branches have different column sets:
payment slots (lead_Data_oplaty_N, lead_Summa_oplaty_N, lead_Tip_oplaty_N),
planned slots (lead_Data_plan_oplaty_N, lead_Summa_plan_oplaty_N) and some
branch-only fields.
"""

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAID_DATE = "lead_Data_oplaty_{}"
PAID_AMOUNT = "lead_Summa_oplaty_{}"
PAID_TYPE = "lead_Tip_oplaty_{}"
PLAN_DATE = "lead_Data_plan_oplaty_{}"
PLAN_AMOUNT = "lead_Summa_plan_oplaty_{}"

_SLOT = re.compile(r"^lead_(Data|Summa|Tip)_(plan_)?oplaty_(\d+)$")

# Segment labels of the "first visit / repeat visit" field, as stored.
PRIMARY = "Первичка"
SECONDARY = "Вторичка"
SEGMENTS = (PRIMARY, SECONDARY)
SEGMENT_COLUMN = "lead_PervichkaVtorichka"


def slots(columns, planned: bool) -> list[int]:
    """Slot numbers present among `columns`, for paid or planned slots."""
    found = set()
    for c in columns:
        m = _SLOT.match(c)
        if m and bool(m.group(2)) == planned:
            found.add(int(m.group(3)))
    return sorted(found)


def with_branch(df: DataFrame, branch: str) -> DataFrame:
    return df.withColumn("branch", F.lit(branch))


def stack(frames: dict, columns=None) -> DataFrame:
    """Stack branch exports by column name; a column a branch lacks is null.

    `columns` restricts each side to the named columns it has (plus branch),
    so the scans read only what the query needs.
    """
    parts = []
    for branch, df in frames.items():
        if columns is not None:
            keep = [c for c in df.columns if c in set(columns)]
            df = df.select(*keep)
        parts.append(with_branch(df, branch))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def slot_columns(frames: dict) -> list[str]:
    """All slot column names present in any branch."""
    names = set()
    for df in frames.values():
        names.update(c for c in df.columns if _SLOT.match(c))
    return sorted(names)
