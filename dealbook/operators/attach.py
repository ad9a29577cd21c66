"""Attach child records (contacts, companies) to their parents in list order.

A parent lists child ids in `_embedded.<list>`. The result has one row per
parent and list position: the child's id, name and owner name when a record of
the same branch exists; id 0 and nulls when it does not; and a single
placeholder row (position 0, id 0) for a parent with an empty list.

The exploded (parent, position, child id) rows join the child table on
(branch, id). Adaptive execution splits a child shared by very many parents;
parents without children, often most of them, are spread by their own hash.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealbook.operators.lookups import user_names


def join_children(listed: DataFrame, children: DataFrame, parent_cols: list) -> DataFrame:
    """Left join of listed rows (branch, _child_id) with children (_c_branch,
    _c_id). A missing child id matches nothing, so such rows carry a hash of
    their parent as a third key and do not meet in one task."""
    nobody = F.when(F.col("_child_id").isNull(), F.xxhash64(*parent_cols)).otherwise(F.lit(0))
    somebody = F.when(F.col("_c_id").isNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")
    left = listed.withColumn("_spread", nobody)
    right = children.withColumn("_c_spread", somebody)
    same = (
        (F.col("branch") == F.col("_c_branch"))
        & (F.col("_child_id") == F.col("_c_id"))
        & (F.col("_spread") == F.col("_c_spread"))
    )
    return left.join(right, same, "left").drop("_spread", "_c_spread")


def listed_children(parents: DataFrame, parent_cols: list, list_path: str) -> DataFrame:
    """One row per parent and list position with `pos` and `_child_id`; an
    empty list gives position 0 without an id."""
    ids = F.col(f"{list_path}.id")
    nobody = F.array(F.lit(None).cast("long"))
    return parents.select(
        *parent_cols, F.posexplode(F.when(F.size(ids) > 0, ids).otherwise(nobody)).alias("pos", "_child_id")
    )


def child_records(children: DataFrame, users: DataFrame, prefix: str) -> DataFrame:
    """Distinct child records (exact repeats count once) with owner names."""
    distinct = children.distinct()
    named = user_names(distinct, users, {"responsible_user_id": f"{prefix}_owner_name"})
    return named.select(
        F.col("branch").alias("_c_branch"),
        F.col("id").alias("_c_id"),
        F.col("name").alias(f"{prefix}_name"),
        f"{prefix}_owner_name",
    )


def attach_children(
    parents: DataFrame,
    parent_cols: list,
    list_path: str,
    children: DataFrame,
    users: DataFrame,
    prefix: str,
) -> DataFrame:
    """One row per parent and position of its child list (see module doc)."""
    listed = listed_children(parents, parent_cols, list_path)
    joined = join_children(listed, child_records(children, users, prefix), parent_cols)
    found = F.col("_c_id").isNotNull()
    return joined.select(
        *parent_cols,
        F.col("pos").cast("int").alias("pos"),
        F.when(found, F.col("_c_id")).otherwise(F.lit(0).cast("long")).alias(f"{prefix}_id"),
        F.when(found, F.col(f"{prefix}_name")).alias(f"{prefix}_name"),
        F.when(found, F.col(f"{prefix}_owner_name")).alias(f"{prefix}_owner_name"),
    )
