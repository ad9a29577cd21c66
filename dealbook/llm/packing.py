"""Documents packed into training sequences of a fixed length.

Best fit with conflicts: a piece goes into the fullest sequence that still has
room for it and holds no other piece of its source or of its group of copies.
"""

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealbook.session import stored

CAPACITY = 8192
SHARD_PIECES = 4096


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """The bin of each piece, taken in the given order.

    Open bins are ordered by what is left in them. From the first that has room,
    the search goes on to the next larger ones until one has neither the piece's
    source nor its cluster in its bitmaps. Bits are numbered as values appear.
    """
    source_bit: dict[int, int] = {}
    cluster_bit: dict[int, int] = {}
    order: list[tuple[int, int]] = []
    held: list[list[int]] = []
    chosen = []
    for length, source, cluster in zip(lengths, sources, clusters):
        s = 1 << source_bit.setdefault(source, len(source_bit))
        c = 1 << cluster_bit.setdefault(cluster, len(cluster_bit))
        at = bisect_left(order, (length, -1))
        while at < len(order) and (held[order[at][1]][0] & s or held[order[at][1]][1] & c):
            at += 1
        if at < len(order):
            left, bin_no = order.pop(at)
            held[bin_no][0] |= s
            held[bin_no][1] |= c
        else:
            left, bin_no = capacity, len(held)
            held.append([s, c])
        if left > length:
            insort(order, (left - length, bin_no))
        chosen.append(bin_no)
    return chosen


def pack(docs: DataFrame, clusters: DataFrame | None = None, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """One row per piece: doc_id, start, length, sequence, position.

    docs: columns doc_id, text and source; others are ignored. clusters, if given, names
    the cluster of near copies (a whole number) of each doc_id. Lengths are in
    characters. A text longer than `capacity` is cut into pieces of that length
    and a rest; an empty or null text has no piece, and each repeated row is a
    piece of its own. Rows of one cluster never share a sequence, nor do rows of
    one source (null counts as one). Rows with the same text are a cluster
    where clusters names none. start is the
    piece's first character in its text (from 0), position its first in the
    sequence. Whole pieces fill a sequence alone.

    Pieces are dealt at random over shards of about `shard_pieces`, each packed
    by itself, so one task's work is bounded whatever the size of the input or
    of a source. Only ids and lengths are shuffled. A longer capacity or larger
    shards leave less room unused.
    """
    size = F.length("text")
    rows = docs.select(
        "doc_id",
        F.xxhash64(F.coalesce(F.col("source").cast("string"), F.lit(""))).alias("source"),
        F.xxhash64("text").alias("cluster"),
        F.explode(
            F.when(size > 0, F.sequence(F.lit(0), size - 1, F.lit(capacity))).otherwise(F.array().cast("array<int>"))
        ).alias("start"),
        size.alias("size"),
    ).withColumn("length", F.least(F.lit(capacity), F.col("size") - F.col("start")))
    if clusters is not None:
        named = clusters.groupBy("doc_id").agg(F.min("cluster").alias("named"))
        rows = rows.join(named, "doc_id", "left").withColumn("cluster", F.coalesce("named", "cluster")).drop("named")
    whole = F.col("length") == capacity
    full = rows.filter(whole).select(
        "doc_id", F.col("start").cast("long"), F.col("length").cast("long"),
        F.concat(F.lit("whole-"), F.monotonically_increasing_id()).alias("sequence"), F.lit(0).cast("long").alias("position"),
    )
    rest = rows.filter(~whole)
    shards = max(1, -(-docs.count() // shard_pieces))
    dealt = rest.withColumn("shard", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)).cast("long"))

    def pack_shard(pieces: pd.DataFrame) -> pd.DataFrame:
        # Long pieces first; ids break ties, so a repeated task packs alike.
        pieces = pieces.sort_values(["length", "doc_id", "start", "source"], ascending=[False, True, True, True], kind="stable")
        bins = best_fit(pieces["length"].tolist(), pieces["source"].tolist(), pieces["cluster"].tolist(), capacity)
        pieces["bin"] = bins
        pieces["position"] = pieces.groupby("bin")["length"].cumsum() - pieces["length"]
        pieces["sequence"] = "mix-" + pieces["shard"].astype(str) + "-" + pieces["bin"].astype(str)
        return pieces[["doc_id", "start", "length", "sequence", "position"]]

    mixed = dealt.groupBy("shard").applyInPandas(
        pack_shard, "doc_id long, start long, length long, sequence string, position long"
    )
    return full.unionByName(mixed)


def packed_texts(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The packed sequences themselves: sequence, doc_ids, starts, lengths and
    text, the pieces' text in order without separator. docs as for pack(); each
    row counts by itself, also where rows share a doc_id or have none."""
    keyed = docs.select(F.monotonically_increasing_id().alias("key"), "doc_id", "text", "source")
    keyed = stored(docs.sparkSession, keyed, "keyed-documents")
    pieces = pack(keyed.select(F.col("key").alias("doc_id"), "text", "source"), capacity=capacity)
    own = pieces.withColumnRenamed("doc_id", "key").join(keyed.drop("source"), "key").withColumn(
        "piece", F.expr("substring(text, cast(start as int) + 1, cast(length as int))")
    )
    ordered = F.array_sort(F.collect_list(F.struct("position", "doc_id", "start", "length", "piece")))
    return own.groupBy("sequence").agg(ordered.alias("p")).select(
        "sequence",
        F.col("p.doc_id").alias("doc_ids"),
        F.col("p.start").alias("starts"),
        F.col("p.length").alias("lengths"),
        F.array_join("p.piece", "").alias("text"),
    )
