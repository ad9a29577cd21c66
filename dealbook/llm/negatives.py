"""Mines hard negatives: for an anchor and one of its positives, the rows of
other labels that score high, but not as high as the positive.

Anchors meet candidates in tiles of bounded size. A tile's inner products come
from Strassen's multiplication; each tile keeps only its best rows, and Spark
merges these into the best of all tiles. The anchors' positives are found first,
as their scores set the windows in which negatives are looked for.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealbook.llm.vectors import BLOCK_COMPONENTS, as_matrix, quantised
from dealbook.session import stored

# Below this size a plain product is faster than splitting further.
LEAF = 32
TILE_ANCHORS = 4096
# Scores held at a time.
STRIP = 1 << 21


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b of int64 matrices by seven half-sized products instead of eight.

    Odd sizes are filled up with a row or column of zeros. Integer sums wrap
    around alike on every path, so the result is exact wherever it fits in 64 bits.
    """
    (rows, inner), cols = a.shape, b.shape[1]
    if min(rows, inner, cols) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, cols % 2)))
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :cols]


def _share(score: np.ndarray, percent: int) -> np.ndarray:
    """floor(percent * score / 100), also where the product would not fit in a long."""
    return score // 100 * percent + score % 100 * percent // 100


def _tiles(candidates: DataFrame, anchors: DataFrame, tile_rows: int) -> DataFrame:
    """Every anchor beside every candidate, grouped by cand_block and anchor_block.
    Anchors have the columns of candidates and more."""
    size, asks = candidates.count(), anchors.count()
    cuts, anchor_cuts = max(1, -(-size // tile_rows)), max(1, -(-asks // TILE_ANCHORS))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n).cast("long"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = candidates.withColumns({"asks": F.lit(False), "cand_block": own(cuts)}).withColumn("anchor_block", every(anchor_cuts))
    right = anchors.withColumns({"asks": F.lit(True), "anchor_block": own(anchor_cuts)}).withColumn("cand_block", every(cuts))
    return right.unionByName(left, allowMissingColumns=True).groupBy("cand_block", "anchor_block")


def _split(tile: pa.Table) -> tuple[dict, dict]:
    """The tile's anchors and its candidates, these in order of vec_id."""
    columns = {"id": tile.column("vec_id").to_numpy(), "label": tile.column("label").to_numpy(), "v": as_matrix(tile.column("v"))}
    asks = tile.column("asks").to_numpy()
    anchors, rest = np.flatnonzero(asks), np.flatnonzero(~asks)
    rest = rest[np.argsort(columns["id"][rest])]
    return {"row": anchors} | {c: x[anchors] for c, x in columns.items()}, {c: x[rest] for c, x in columns.items()}


def _table(found: list, names: tuple) -> pa.Table:
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, columns)))


def _best(found: DataFrame, keys: list[str], score: str, row_id: str, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), row_id))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count)


def find_positives(candidates: DataFrame, anchors: DataFrame, count: int, tile_rows: int) -> DataFrame:
    """anchor_id, positive_id and positive_score of each anchor's best rows of its own label."""
    names = ("anchor_id", "positive_id", "positive_score")

    def search(tile: pa.Table) -> pa.Table:
        anchors, rows = _split(tile)
        found = []
        for label in np.unique(anchors["label"]):
            ask, own = np.flatnonzero(anchors["label"] == label), np.flatnonzero(rows["label"] == label)
            strip = max(1, STRIP // max(1, len(own)))
            for at in range(0, len(ask), strip):
                part = ask[at : at + strip]
                scores = strassen(anchors["v"][part], rows["v"][own].T)
                for anchor, row in zip(anchors["id"][part], scores):
                    others = np.flatnonzero(rows["id"][own] != anchor)
                    best = others[np.argsort(-row[others], kind="stable")[:count]]
                    found.append((np.full(len(best), anchor), rows["id"][own][best], row[best]))
        return _table(found, names)

    found = _tiles(candidates, anchors, tile_rows).applyInArrow(search, ", ".join(f"{n} long" for n in names))
    return _best(found, ["anchor_id"], "positive_score", "positive_id", count).select(*names)


def find_negatives(
    candidates: DataFrame, anchors: DataFrame, positives: DataFrame, count: int, low: int, high: int, tile_rows: int
) -> DataFrame:
    """The best rows of other labels whose score is low to high percent of the positive's."""
    names = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
    pairs = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    asking = anchors.join(pairs, "vec_id")

    def search(tile: pa.Table) -> pa.Table:
        anchors, rows = _split(tile)
        known = tile.column("positives").take(pa.array(anchors["row"])).to_pylist()
        found, strip = [], max(1, STRIP // max(1, len(rows["id"])))
        for at in range(0, len(known), strip):
            scores = strassen(anchors["v"][at : at + strip], rows["v"].T)
            for i, row in enumerate(scores, at):
                others = np.flatnonzero(rows["label"] != anchors["label"][i])
                order = others[np.argsort(-row[others], kind="stable")]
                falling = -row[order]
                for positive in known[i]:
                    score = np.int64(positive["positive_score"])
                    first = np.searchsorted(falling, -_share(score, high), "left")
                    last = np.searchsorted(falling, _share(-score, low), "right")
                    best = order[first : min(last, first + count)]
                    same = [np.full(len(best), x) for x in (anchors["id"][i], positive["positive_id"], score)]
                    found.append((*same[:2], rows["id"][best], same[2], row[best]))
        return _table(found, names)

    found = _tiles(candidates, asking, tile_rows).applyInArrow(search, ", ".join(f"{n} long" for n in names))
    return _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", count)


def mine(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score: for each anchor and each of its `positives` best rows of the
    same label, the `negatives` best rows of other labels whose score is low to
    high percent of the positive's.

    rows: columns vec_id, label and embedding; others are ignored. Anchors are the
    rows where is_anchor holds. The score is the inner product of the vectors'
    floor(scale * x), which must fit in a long; ties go to the smaller vec_id.
    Rows with a null vec_id or label, and vectors that are null or hold a null or
    non-finite component, take no part; shorter vectors count as filled up with 0.
    Of rows that share a vec_id, the one with the smallest label and vector counts.
    An anchor without positives, or a positive with an empty window, gives no row.

    Every anchor meets every row, as exactness asks, in tiles of bounded size.
    """
    usable = (
        rows.select(
            F.col("vec_id").cast("long"),
            F.struct(F.col("label").cast("long").alias("label"), quantised(F.col("embedding"), scale).alias("v")).alias("row"),
            F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        )
        .filter("vec_id is not null and row.label is not null and row.v is not null")
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"), F.max("anchor").alias("anchor"))
        .select("vec_id", "row.*", "anchor")
    )
    usable = stored(rows.sparkSession, usable, "labelled-vectors")
    dims = usable.agg(F.max(F.size("v"))).first()[0] or 1
    # All vectors of a tile have one length, also where a tile holds only shorter ones.
    usable = usable.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("v"))))
    tile_rows = max(1, BLOCK_COMPONENTS // dims)
    candidates, anchors = usable.drop("anchor"), usable.filter("anchor").drop("anchor")
    best = find_positives(candidates, anchors, positives, tile_rows)
    best = stored(rows.sparkSession, best, "positives")
    found = find_negatives(candidates, anchors, best, negatives, low, high, tile_rows)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
