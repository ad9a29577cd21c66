"""Passages that repeat across documents, found byte for byte and removed.

Equal strings of LENGTH bytes have to meet in one task, wherever they stand. The
smallest hash among the short strings within each window (its anchor) is the same
for equal windows, so windows are dealt by it. Only anchors that occur in more
than one place go on. Neighbouring windows with one anchor travel together as one
segment; each task sorts the suffixes of its segments by induction, and windows next
to each other with a common prefix of LENGTH bytes are equal.

Texts travel in compressed packs of about a megabyte, and equal segments of a
pack as one, so that a passage in very many documents stays small.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from dealbook.llm.blocks import SliceHasher, slice_hashes, text_blocks
from dealbook.llm.suffixes import equal_windows
from dealbook.session import checkpointed

LENGTH = 50
ANCHOR = 16
# Bytes of text for each shard. Anchors alone take little room, so they are compared
# in fewer shards.
SHARD_BYTES = 8_000_000
ANCHOR_SHARD_BYTES = 16 * SHARD_BYTES
NO_ID = np.iinfo(np.int64).max


def _squeeze(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values).view(np.uint8), "zstd", asbytes=True) if len(values) else b""


def _open(data: bytes, size: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size, "zstd", asbytes=True), kind) if size else np.empty(0, kind)


def _spans(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1 and so on, for each span of its size."""
    return np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())


class PackWindows:
    """The segments of a pack's texts: runs of windows first to last with the same
    anchor, of texts `text`. Segment i equals the pack's distinct segment which[i]."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        self.data = data
        size = len(data) - LENGTH + 1
        if size <= 0:
            self.first = self.last = self.text = self.which = self.example = np.empty(0, np.int64)
            self.anchor = np.empty(0, np.uint64)
            return
        at = np.arange(len(data) - ANCHOR + 1)
        hashes = SliceHasher(data).all_hashes(ANCHOR)
        # The upper half of the hash decides, then the leftmost place.
        least = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        width, span = LENGTH - ANCHOR + 1, 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[:size], least[width - span : width - span + size])
        place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        whole = np.repeat(starts[1:], np.diff(starts))[:size] >= np.arange(size) + LENGTH
        new = np.concatenate([[True], (place[1:] != place[:-1]) | ~whole[:-1]])
        begin = np.flatnonzero(new & whole)
        stop = np.concatenate([new[1:], [True]]) | ~np.concatenate([whole[1:], [False]])
        self.first, self.last = begin, np.flatnonzero(stop & whole)
        self.text = np.searchsorted(starts, begin, "right") - 1
        own = slice_hashes(data, self.first, self.last + LENGTH)
        _, self.example, self.which = np.unique(own, return_index=True, return_inverse=True)
        self.anchor = hashes[place[begin[self.example]]]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            number += 1
            size = block.last - block.first
            ids, rows = (
                pa.ListArray.from_arrays(pa.array([0, size], pa.int32()), batch.column(c).slice(block.first, size))
                for c in ("doc_id", "row")
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), ids, rows, pa.array([block.starts], pa.list_(pa.int64())), pa.array([_squeeze(block.data)], pa.binary())],
                ["pack", "ids", "rows", "starts", "data"],
            )


def _unpack(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """ids (NO_ID for null), starts and bytes of a pack."""
    starts = np.array(batch.column("starts")[row].values)
    ids = batch.column("ids")[row].values.fill_null(NO_ID).to_numpy(zero_copy_only=False)
    return ids, starts, _open(batch.column("data")[row].as_py(), int(starts[-1]), np.uint8)


def _by_shard(anchors: np.ndarray, shards: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The shards that have some of the anchors, and which, in a fixed order."""
    shard = ((anchors >> np.uint64(24)) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    filled, begin = np.unique(shard[order], return_index=True)
    return filled, np.split(order, begin[1:]) if len(filled) else []


def _narrowed(anchors: np.ndarray) -> bytes:
    """The upper five bytes of each anchor: where two others agree in them, a
    segment travels that need not."""
    return np.ascontiguousarray(anchors.view(np.uint8).reshape(-1, 8)[:, 3:]).tobytes()


def _widened(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, 3:] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view(np.uint64).ravel()


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Which of each pack's anchors also occur in another pack, as bits."""
    own = [_widened(x) for x in table.column("anchors").to_pylist()]
    every = np.concatenate(own)
    order = np.argsort(every)
    same = every[order][1:] == every[order][:-1]
    shared = np.zeros(len(every), bool)
    shared[order[1:]] |= same
    shared[order[:-1]] |= same
    bits = [np.packbits(x).tobytes() for x in np.split(shared, np.cumsum([len(x) for x in own])[:-1])]
    return pa.table({"pack": table.column("pack"), "shard": table.column("shard"), "bits": pa.array(bits, pa.binary())})


def _earliest(table: pa.Table) -> pa.Table:
    """For each pack, where its segments' windows also start in a document with a
    smaller id: runs of segment, first and last window, and the smallest such id."""
    sizes = [np.frombuffer(x, np.uint8).astype(np.int64) for x in table.column("sizes").to_pylist()]
    data = np.concatenate([_open(d, int(n.sum()), np.uint8) for d, n in zip(table.column("data").to_pylist(), sizes)])
    low, high, number = (
        np.concatenate([_open(x, 8 * len(n), np.int64) for x, n in zip(table.column(c).to_pylist(), sizes)])
        for c in ("low", "high", "number")
    )
    pack = np.repeat(np.arange(len(sizes)), [len(x) for x in sizes])
    size = np.concatenate(sizes)
    start = np.cumsum(size) - size
    # Pack by pack, as hashing takes many times the room of the bytes.
    edge = np.cumsum([0, *map(len, sizes)])
    hashes = [slice_hashes(data[start[a] : start[b - 1] + size[b - 1]], start[a:b] - start[a], start[a:b] - start[a] + size[a:b]) for a, b in zip(edge, edge[1:])]
    _, example, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    earliest = np.full(len(example), NO_ID)
    np.minimum.at(earliest, which, low)
    data, size = data[_spans(start[example], size[example])], size[example]
    group = equal_windows(data, size, LENGTH)
    windows = size - LENGTH + 1
    owner = np.repeat(np.arange(len(example)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    group = group[_spans(np.cumsum(size) - size, windows)]
    least = np.full(int(group.max()) + 1, NO_ID)
    np.minimum.at(least, group, earliest[owner])
    least = least[group]
    # Runs of windows of one segment with one smallest id.
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (least[1:] != least[:-1])]))
    last = np.concatenate([new[1:], [len(owner)]]) - 1
    runs = np.searchsorted(owner[new], np.arange(len(example) + 1))
    count = np.diff(runs)[which]
    segment = np.repeat(np.arange(len(which)), count)
    run = np.arange(len(segment)) - np.repeat(np.cumsum(count) - count, count) + runs[which[segment]]
    useful = least[new[run]] < high[segment]
    segment, run = segment[useful], run[useful]
    found = np.stack([number[segment], offset[new[run]], offset[last[run]], least[new[run]]], 1).astype(np.int64)
    cut = np.searchsorted(pack[segment], np.arange(len(sizes) + 1))
    rows = [found[a:b] for a, b in zip(cut, cut[1:])]
    return pa.table(
        {
            "pack": table.column("pack"),
            "size": pa.array([x.nbytes for x in rows], pa.int64()),
            "runs": pa.array([_squeeze(x) for x in rows], pa.binary()),
        }
    )


def find_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept of every row, and
    `row`, which holds its other columns as they are.

    docs: columns doc_id and text, and any others. Texts are UTF-8 bytes, a
    null counts as empty. A byte goes if it lies in a string of LENGTH bytes that
    also starts in a row with a smaller doc_id; all is judged on the texts as
    given. A null doc_id counts as the largest. n_spans counts the removed runs,
    and kept is what remains; a character of which a part is removed goes whole
    from kept, while n_removed and kept_sha256 are of the plain bytes.
    """
    spark = docs.sparkSession
    others = [c for c in docs.columns if c.lower() != "text"]
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"))
    row_type = rows.schema["row"].dataType
    packed = (
        StructType().add("pack", "long").add("ids", ArrayType(LongType())).add("rows", ArrayType(row_type)).add("starts", ArrayType(LongType())).add("data", "binary")
    )
    packs = checkpointed(spark, rows.mapInArrow(_pack, packed))
    total = packs.agg(F.sum(F.element_at("starts", -1))).first()[0] or 0
    shards, anchor_shards = max(1, -(-total // SHARD_BYTES)), max(1, -(-total // ANCHOR_SHARD_BYTES))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                _, starts, data = _unpack(batch, row)
                distinct = np.unique(PackWindows(data, starts).anchor)
                filled, parts = _by_shard(distinct, anchor_shards)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(filled), batch.column("pack")[row].as_py())), pa.array(filled), pa.array([_narrowed(distinct[x]) for x in parts], pa.binary())],
                    ["pack", "shard", "anchors"],
                )

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, starts, data = _unpack(batch, row)
                own = PackWindows(data, starts)
                distinct, anchor = np.unique(own.anchor, return_inverse=True)
                low, high = np.full(len(own.example), NO_ID), np.full(len(own.example), -NO_ID)
                np.minimum.at(low, own.which, ids[own.text])
                np.maximum.at(high, own.which, ids[own.text])
                # An anchor that two documents of the pack have is repeated as well.
                first, last = np.full(len(distinct), NO_ID), np.full(len(distinct), -NO_ID)
                np.minimum.at(first, anchor, low)
                np.maximum.at(last, anchor, high)
                repeated = first < last
                shard_of = dict(zip(*_by_shard(distinct, anchor_shards)))
                for found in batch.column("shared")[row].as_py() or []:
                    of = shard_of[found["shard"]]
                    repeated[of] |= np.unpackbits(np.frombuffer(found["bits"], np.uint8), count=len(of)).astype(bool)
                columns: list[list] = [[], [], [], [], []]
                chosen = np.flatnonzero(repeated[anchor])
                # In the order of the text, so that neighbours are alike and shrink well.
                chosen = chosen[np.argsort(own.example[chosen])]
                filled, parts = _by_shard(own.anchor[chosen], shards)
                for part in parts:
                    number = chosen[part]
                    begin = own.first[own.example[number]]
                    size = own.last[own.example[number]] + LENGTH - begin
                    at = _spans(begin, size)
                    columns[0].append(_squeeze(data[at]))
                    columns[1].append(size.astype(np.uint8).tobytes())
                    for column, values in zip(columns[2:], (low, high, np.arange(len(low)))):
                        column.append(_squeeze(values[number]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(filled), batch.column("pack")[row].as_py())), pa.array(filled), *(pa.array(x, pa.binary()) for x in columns)],
                    ["pack", "shard", "data", "sizes", "low", "high", "number"],
                )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, starts, data = _unpack(batch, row)
                own = PackWindows(data, starts)
                runs = [_open(x["runs"], x["size"], np.int64) for x in batch.column("found")[row].as_py() or []]
                runs = np.concatenate([np.empty(0, np.int64), *runs]).reshape(-1, 4)
                runs = runs[np.argsort(runs[:, 0], kind="stable")]
                begin, end = np.searchsorted(runs[:, 0], own.which, "left"), np.searchsorted(runs[:, 0], own.which, "right")
                count = end - begin
                segment = np.repeat(np.arange(len(count)), count)
                run = runs[np.arange(len(segment)) - np.repeat(np.cumsum(count) - count - begin, count)]
                late = run[:, 3] < ids[own.text[segment]]
                segment, run = segment[late], run[late]
                edge = np.bincount(own.first[segment] + run[:, 1], minlength=len(data) + 1)
                edge -= np.bincount(own.first[segment] + run[:, 2] + LENGTH, minlength=len(data) + 1)
                kept = _kept(batch.column("ids")[row].values, data, starts, np.cumsum(edge[:-1]) > 0)
                yield kept.append_column("row", batch.column("rows")[row].values)

    first = packs.mapInArrow(anchors, "pack long, shard long, anchors binary").groupBy("shard")
    shared = first.applyInArrow(_shared_anchors, "pack long, shard long, bits binary")
    shared = shared.groupBy("pack").agg(F.collect_list(F.struct("shard", "bits")).alias("shared"))
    # Both joins are left joins, so that Spark deals the packs out once.
    repeated = packs.join(shared, "pack", "left").mapInArrow(
        segments, "pack long, shard long, data binary, sizes binary, low binary, high binary, number binary"
    )
    found = repeated.groupBy("shard").applyInArrow(_earliest, "pack long, size long, runs binary")
    found = found.filter("size > 0").groupBy("pack").agg(F.collect_list(F.struct("size", "runs")).alias("found"))
    result = StructType().add("doc_id", "long").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    result = result.add("kept_sha256", "string").add("kept", "string").add("row", row_type)
    return packs.join(found, "pack", "left").mapInArrow(remove, result)


def _kept(ids: pa.Array, data: np.ndarray, starts: np.ndarray, removed: np.ndarray) -> pa.RecordBatch:
    size = np.diff(starts)
    total = np.concatenate([[0], np.cumsum(removed)])
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    inner = starts[:-1][size > 0]
    begins[inner] = removed[inner]
    spans = np.concatenate([[0], np.cumsum(begins)])
    left = data[~removed]
    bounds = starts - total[starts]
    parts = [left[a:b].tobytes() for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
    return pa.RecordBatch.from_arrays(
        [
            ids,
            pa.array(size),
            pa.array(total[starts[1:]] - total[starts[:-1]]),
            pa.array(spans[starts[1:]] - spans[starts[:-1]]),
            pa.array([hashlib.sha256(x).hexdigest() for x in parts], pa.string()),
            pa.array([x.decode("utf-8", "ignore") for x in parts], pa.string()),
        ],
        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """docs with what find_repeats keeps of each text; n_chars follows. Documents
    of which nothing remains go. Each row is judged by itself, also where rows
    share a doc_id or have none."""
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    columns = [(new[c] if c in new else F.col("row").getField(c)).alias(c) for c in docs.columns]
    return find_repeats(docs).filter("kept <> ''").select(*columns)
