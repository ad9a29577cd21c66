"""Whitens embeddings: uncorrelated components of variance one.

All sums are exact: components are whole numbers, each task adds up its own
vectors, and Spark adds up the tasks. Only tables whose size depends on the
number of dimensions reach the driver, where the covariance's leading eigenpairs
are found by slicing its spectrum.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealbook.llm.spectrum import leading_eigenpairs
from dealbook.llm.vectors import BLOCK_COMPONENTS, as_matrix, quantised
from dealbook.session import stored

# Directions with less than this share of the variance are rounding noise.
LEAST_SHARE = 1e-10
LARGEST_LONG = 9.2e18
EXACT = "decimal(38,0)"


def _blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    rows = max(1, BLOCK_COMPONENTS // dims)
    for batch in batches:
        for at in range(0, len(batch), rows):
            part = batch.slice(at, rows)
            yield part, as_matrix(part.column("x"))


def _totals(vectors: DataFrame, dims: int, shape: tuple, block_sums: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of block_sums(block), an array of this shape."""

    def one_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _blocks(batches, dims):
            sums = block_sums(x)
            total = sums if total is None else total + sums
        if total is not None:
            values = total.ravel().tolist()
            as_text = pa.array([str(v) for v in values])
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int64()), as_text], ["place", "value"])

    parts = vectors.select("x").mapInArrow(one_task, "place long, value string")
    rows = parts.groupBy("place").agg(F.sum(F.col("value").cast(kind)).alias("total")).collect()
    out = np.zeros(int(np.prod(shape)), object if kind == EXACT else float)
    for row in rows:
        out[row.place] = int(row.total) if kind == EXACT else row.total
    return out.reshape(shape)


def _exact_sums(x: np.ndarray) -> np.ndarray:
    return x.sum(0, dtype=object) if np.abs(x).max(initial=0) > 2**40 else x.sum(0).astype(object)


def _exact_products(x: np.ndarray) -> np.ndarray:
    """x.T @ x without rounding, as Python integers."""
    if len(x) * float(np.abs(x).max(initial=0)) ** 2 < 2**53:
        floats = x.astype(float)
        return (floats.T @ floats).astype(np.int64).astype(object)
    x = x.astype(object)
    return x.T @ x


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, offset: int = 0) -> DataFrame:
    """One row for each vector and component: vec_id, component (from 1, by
    falling variance), n, deviation, whitened, explained and identity_error.

    vectors: columns vec_id and embedding; others are ignored. A component c
    counts as floor(scale * c) + offset. Vectors that are null or hold a null or
    non-finite component are left out; shorter ones count as filled up with 0.
    The covariance is that of the n distinct vectors, so copies don't weigh
    more; each repeated row still gets its own result, also without vec_id.

    deviation: n^2 times the squared distance from the mean, exact; null where it
    doesn't fit in a long. whitened: the coordinate along the component, over its
    standard deviation. explained: the component's share of all variance.
    identity_error: how far the covariance of `whitened` is from the identity at
    most, measured on the vectors. There are fewer components where the vectors
    vary in fewer directions, and no rows if they are all equal.
    """
    spark = vectors.sparkSession
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    usable = vectors.select(F.col("vec_id").cast("long"), quantised(F.col("embedding"), scale).alias("x")).filter("x is not null")
    dims = usable.agg(F.max(F.size("x"))).first()[0] or 0
    if not dims:
        return spark.createDataFrame([], schema)
    filled = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("x")))
    usable = usable.select("vec_id", F.transform(filled, lambda c: c + offset).alias("x"))
    distinct = stored(spark, usable.select("x").distinct(), "distinct-vectors")
    n = distinct.count()

    sums = _totals(distinct, dims, (dims,), _exact_sums, EXACT)
    centre = np.array([s // n for s in sums], np.int64)
    rest = np.array([int(s) - n * int(c) for s, c in zip(sums, centre)], np.int64)
    products = _totals(distinct, dims, (dims, dims), lambda x: _exact_products(x - centre), EXACT)
    # n^2 times the covariance, still exact; dividing rounds each entry once.
    covariance = ((n * products - np.outer(rest.astype(object), rest.astype(object))) / n**2).astype(float)
    trace = float(np.trace(covariance))
    values, directions = leading_eigenpairs(covariance, components, LEAST_SHARE * trace)
    if not len(values):
        return spark.createDataFrame([], schema)
    basis = directions / np.sqrt(values)

    def whitened(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - rest / n) @ basis

    def products_of_whitened(x: np.ndarray) -> np.ndarray:
        w = whitened(x)
        return w.T @ w

    found = _totals(distinct, dims, (len(values),) * 2, products_of_whitened, "double") / n
    error = float(np.abs(found - np.eye(len(values))).max())

    def result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _blocks(batches, dims):
            # Wrapped sums are still exact where the true value fits in a long.
            apart = n * (x - centre) - rest
            deviation = (apart * apart).sum(1)
            too_large = ((n * (x - centre).astype(float) - rest) ** 2).sum(1) > LARGEST_LONG
            size, k = len(x), len(values)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("vec_id").take(pa.array(np.repeat(np.arange(size), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * k, n)),
                    pa.array(np.repeat(deviation, k), mask=np.repeat(too_large, k)),
                    pa.array(whitened(x).ravel()),
                    pa.array(np.tile(values / trace, size)),
                    pa.array(np.full(size * k, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return usable.mapInArrow(result, schema)
