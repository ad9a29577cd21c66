"""Texts of an Arrow column as blocks of bytes for numpy, and hashes of them.

Working on a block of many texts at once keeps the cost near a few nanoseconds
a byte, and bounds what a task holds to one block (or one long text).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Block:
    """Rows first to last (exclusive) of a column; text i of the block is
    data[starts[i]:starts[i + 1]]."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray


def text_blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of whole texts of about `size` bytes; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield Block(row, end, data[at[row] : at[end]], at[row : end + 1] - at[row])
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit number over all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=4)
def _byte_codes(lower: bool) -> np.ndarray:
    """A fixed random number for each byte; with lower, A-Z have those of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    up, down = np.full(size, _ODD, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class SliceHasher:
    """64-bit hashes of slices of data, alike wherever the bytes stand. With
    lower, A-Z count as a-z."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        up, self.down = _powers(1 << max(20, len(data).bit_length()))
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_codes(lower)[data] * up[: len(data)], out=self.total[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def all_hashes(self, size: int) -> np.ndarray:
        """The hashes of all slices of this size, by where they start."""
        sums = self.total[size:] - self.total[:-size]
        return mix(sums * self.down[: len(sums)] + np.uint64(size))


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    return SliceHasher(data, lower).hashes(starts, ends)


SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def words(block: Block, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends, and the number of the first word of each
    text (with the total last). Words are runs of bytes for which `between` is
    false; by default those other than ASCII spaces."""
    inside = ~between[block.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    # Texts stand side by side, so a word also ends where its text does.
    edges = block.starts[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, block.starts)
