"""Connected components of rows that share groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealbook.session import checkpointed


def components(members: DataFrame) -> DataFrame:
    """node and component (the smallest node that can be reached) of every node.

    members: columns node (any type with an order) and grp; all nodes of a group are connected,
    and rows with a null in either are left out. An edge is a group of two.
    Nodes that share no group with another are not returned.
    Each turn passes the smallest label through every group and then follows
    that label's own label, so long chains take a number of turns that grows
    with the logarithm of their length. All of it is joins and minima, which
    combine before they are shuffled; a reliable checkpoint ends each turn.
    """
    spark = members.sparkSession
    members = members.select("node", "grp").dropna()
    shared = members.groupBy("grp").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    state = checkpointed(
        spark, members.join(shared.select("grp"), "grp").distinct().withColumn("label", F.col("node"))
    )
    while True:
        least = state.groupBy("grp").agg(F.min("label").alias("least"))
        heard = state.join(least, "grp").groupBy("node").agg(F.min("least").alias("heard"))
        jumped = heard.join(heard.select(F.col("node").alias("heard"), F.col("heard").alias("further")), "heard", "left")
        labels = jumped.select("node", F.least("heard", "further").alias("new_label"))
        state = checkpointed(
            spark,
            state.join(labels, "node").select(
                "node", "grp", F.col("new_label").alias("label"), (F.col("new_label") < F.col("label")).alias("moved")
            ),
        )
        if state.filter("moved").isEmpty():
            return state.groupBy("node").agg(F.min("label").alias("component"))
        state = state.drop("moved")
