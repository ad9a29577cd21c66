"""Exact search for the vectors of the largest inner product.

Vectors are quantised to whole numbers and indexed by impact: each dimension's
postings are sorted by value and cut into segments. A query adds up segments in
the order of what they can contribute at most, and stops when the vectors that
could still be among the best are few; those are scored exactly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealbook.llm.vectors import BLOCK_COMPONENTS, as_matrix, quantised

SCALE = 256
SEGMENTS = 16
BLOCK_QUERIES = 8192
STOPS = (0.5, 0.75, 1.0)


class ImpactIndex:
    """Postings of one block of vectors, in segments of falling value."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        vectors = vectors.astype(float)
        size, dims = vectors.shape
        self.largest = np.abs(vectors).max(0)
        order = np.argsort(-vectors, axis=0, kind="stable")
        self.ids = np.ascontiguousarray(order.T)
        self.values = np.ascontiguousarray(np.take_along_axis(vectors, order, 0).T)
        self.cuts = np.unique(np.linspace(0, size, min(SEGMENTS, size) + 1).astype(int))
        self.dim = np.repeat(np.arange(dims), len(self.cuts) - 1)
        self.high, self.low = self.values[:, self.cuts[:-1]].ravel(), self.values[:, self.cuts[1:] - 1].ravel()
        self.length = np.tile(np.diff(self.cuts), dims)

    def search(self, query: np.ndarray, k: int, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that hold the k best scores, ties with the last included, and their
        scores. skip: rows that take no part."""
        size, dims = self.vectors.shape
        weight = query[self.dim]
        most = np.where(weight > 0, weight * self.high, weight * self.low)
        # Segments of equal impact are taken from the end that the dimension starts at.
        position = np.arange(len(most))
        order = np.lexsort((np.where(weight > 0, position, -position), -most))
        done = np.cumsum(self.length[order])
        impact = query.astype(float)
        # Bounds are floating-point sums; this is more than they can be off by.
        slack = 4 * dims * np.finfo(float).eps * (np.abs(impact) * self.largest).sum()
        total, left = np.zeros(size), np.full(size, dims, np.int32)
        taken, begin = np.zeros(dims, int), 0
        for stop in STOPS:
            end = int(np.searchsorted(done, stop * done[-1])) + 1
            # The segments due now lie side by side in each dimension, from the end
            # with the larger products on.
            due = np.bincount(self.dim[order[begin:end]], minlength=dims)
            begin = end
            for d in np.flatnonzero(due).tolist():
                first = taken[d] if query[d] > 0 else len(self.cuts) - 1 - taken[d] - due[d]
                part = slice(self.cuts[first], self.cuts[first + due[d]])
                rows = self.ids[d, part]
                total[rows] += self.values[d, part] * impact[d]
                left[rows] -= 1
            taken += due
            # What is left of a vector can add no more than the next segment's largest impact each time.
            bound = total + left * (most[order[end]] if end < len(order) else 0)
            bound[skip] = -np.inf
            lead = np.argpartition(-bound, min(4 * k, size - 1))[: 4 * k]
            exact = self.vectors[np.setdiff1d(lead, skip)] @ query
            if len(exact) < k:
                floor = -np.inf
            else:
                floor = np.partition(exact, len(exact) - k)[len(exact) - k]
            possible = np.flatnonzero((bound >= floor - slack) & (bound > -np.inf))
            if len(possible) <= max(4 * k, size // 32):
                break
        return possible, self.vectors[possible] @ query


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k best rows.

    vectors: columns vec_id and embedding; others are ignored. Queries are the
    rows where is_query holds; candidates are all rows but those of the query's
    vec_id. The score is the inner product of the quantised vectors, exact where it
    fits in a long; ties go to the smaller vec_id, and a query with fewer
    candidates gets all. Vectors that
    are null or hold a null or non-finite component take no part, nor do rows
    without vec_id; shorter vectors count as filled up with 0. Of rows that
    repeat a vec_id with the same vector one counts.

    Blocks of queries meet blocks of vectors, both of bounded size; only each
    block's k best go on. The work is queries times vectors, as exactness asks.
    """
    usable = (
        vectors.select(F.col("vec_id").cast("long"), quantised(F.col("embedding"), SCALE).alias("v"), F.coalesce(is_query, F.lit(False)).alias("q"))
        .filter("vec_id is not null and v is not null")
        .distinct()
    )
    size = usable.agg(F.count("*"), F.count_if("q"), F.max(F.size("v"))).first()
    dims = size[2] or 1
    cuts, query_cuts = max(1, -(-size[0] * dims // BLOCK_COMPONENTS)), max(1, -(-size[1] // BLOCK_QUERIES))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    as_vector = usable.select("vec_id", "v", F.lit(False).alias("q"), place(cuts).alias("block"), every(query_cuts).alias("query_block"))
    as_query = usable.filter("q").select("vec_id", "v", "q", every(cuts).alias("block"), place(query_cuts).alias("query_block"))

    def search(table: pa.Table) -> pa.Table:
        ids, asks = table.column("vec_id").to_numpy(), table.column("q").to_numpy()
        dense = as_matrix(table.column("v"))
        own, found = ids[~asks], []
        if len(own):
            index = ImpactIndex(dense[~asks])
            for query_id, query in zip(ids[asks], dense[asks]):
                at, scores = index.search(query, k, np.flatnonzero(own == query_id))
                best = _best(own[at], scores, k)
                found.append((np.full(len(best), query_id), own[at][best], scores[best]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = as_vector.unionByName(as_query).groupBy("block", "query_block").applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
