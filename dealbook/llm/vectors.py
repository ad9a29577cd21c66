"""Vector columns as whole numbers, and blocks of them for numpy."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# What a task holds of vectors at a time, counted in components.
BLOCK_COMPONENTS = 1 << 20


def quantised(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component x; null for a vector that is null or
    holds a null, NaN or infinite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of int64 for each vector; shorter ones are filled up with 0."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), max(1, lengths.max(initial=0))), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows
