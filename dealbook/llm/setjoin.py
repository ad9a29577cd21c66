"""Documents whose word shingles overlap, joined with signature trees.

A tree's leaves are documents; each node holds the OR of its documents' token
bitmaps and the range of their set sizes. Two nodes are compared before what is
below them: the tokens their bitmaps have in common bound the overlap of any
two documents below, so most pairs are never looked at. Documents that already
are connected are not compared again, so a group of n near copies takes far
fewer than n * n comparisons.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealbook.llm.blocks import Block, mix, slice_hashes, text_blocks, words
from dealbook.operators.components import components
from dealbook.session import checkpointed, stored

WIDTH = 3
SIMILARITY = 0.9
# Minima in a band, and how likely two sets that are just similar enough may
# share no band; more similar sets miss each other less still.
ROWS = 4
MISSED = 1e-9
LEAF = 16
BLOCK_SHINGLES = 600_000

_PLACES = (np.arange(8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)) * np.uint64(0xA0761D6478BD642F)


def bands_for(similarity: float) -> int:
    """How many bands sets of this similarity need: 20 at 0.9, 40 at 0.8."""
    differ = 1 - similarity**ROWS
    return math.ceil(math.log(MISSED) / math.log(differ)) if differ > MISSED else 1


def shingle_hashes(block: Block, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of `width` words of each text, letter case of A-Z
    aside, and where each text's hashes start. A text of fewer words has one
    shingle of all its words, a text without words none."""
    begins, ends, first = words(block)
    each = slice_hashes(block.data, begins, ends, lower=True)
    count = np.diff(first)
    joined = np.zeros(len(each), np.uint64)
    for k in range(width):
        joined[: max(0, len(each) - k)] += mix(each[k:] + _PLACES[k])
    valid = np.ones(len(each), bool)
    for k in range(1, width):
        valid[first[1:][count >= k] - k] = False
    for text in np.flatnonzero((count > 0) & (count < width)):
        at = first[text]
        own = each[at : first[text + 1]]
        joined[at] = (mix(own + _PLACES[: len(own)])).sum() + np.uint64(len(own))
        valid[at] = True
    kept = np.concatenate([[0], np.cumsum(valid)])
    return mix(joined[valid]), kept[first]


def _summaries(batches: Iterator[pa.RecordBatch], width: int, n_bands: int) -> Iterator[pa.RecordBatch]:
    """doc_id, size of the shingle set, two hashes of the whole set, and bands."""
    factors = mix(np.arange(1, n_bands * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            hashes, starts = shingle_hashes(block, width)
            rows = block.last - block.first
            size, one, two = np.zeros(rows, np.int64), np.zeros(rows, np.uint64), np.zeros(rows, np.uint64)
            for i in range(rows):
                own = np.unique(hashes[starts[i] : starts[i + 1]])
                size[i], one[i], two[i] = len(own), own.sum(), np.bitwise_xor.reduce(own * (own >> np.uint64(7)), initial=np.uint64(0))
            full = np.flatnonzero(size)
            bands = np.zeros((len(full), n_bands), np.uint64)
            for k, factor in enumerate(factors if len(full) else ()):
                least = np.minimum.reduceat(hashes * factor, starts[:-1][full])
                bands[:, k // ROWS] = mix(bands[:, k // ROWS] + least + np.uint64(k))
            ends = np.zeros(rows + 1, np.int32)
            ends[1:] = np.cumsum((size > 0) * n_bands)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(block.first, rows),
                    pa.array(size),
                    pa.array(one.view(np.int64)),
                    pa.array(two.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64))),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )


class SignatureTree:
    """Levels of nodes, documents first; each node above has up to LEAF children.

    Documents are sorted by set size. `tokens` has a bit for each; a token that
    occurs in one document only needs none, as it is in no overlap.
    """

    def __init__(self, sets: list[np.ndarray], tokens: np.ndarray):
        sizes = np.array([len(s) for s in sets])
        self.order = np.lexsort(([int(s[0]) for s in sets], sizes))
        bits = np.zeros((len(sets), (len(tokens) // 64 + 1) * 8), np.uint8)
        for row, i in enumerate(self.order):
            at = np.searchsorted(tokens, sets[i])
            at = at[at < len(tokens)]
            at = at[np.isin(tokens[at], sets[i], assume_unique=True)]
            np.bitwise_or.at(bits[row], at >> 3, (1 << (at & 7)).astype(np.uint8))
        self.levels = [(bits.view(np.uint64), sizes[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > 1:
            below, least, most = self.levels[-1]
            at = np.arange(0, len(below), LEAF)
            self.levels.append(
                (np.bitwise_or.reduceat(below, at), np.minimum.reduceat(least, at), np.maximum.reduceat(most, at))
            )

    def nodes(self, level: int, rows: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return tuple(x[rows] for x in self.levels[level])


def _may_link(a: tuple, b: tuple, percent: int) -> np.ndarray:
    """For nodes a x nodes b, whether documents below can be similar enough. For
    two documents this is the exact test."""
    (bits, least, most), (other_bits, other_least, other_most) = a, b
    common = np.bitwise_count(bits[:, None] & other_bits[None]).sum(2, dtype=np.int64)
    overlap = np.minimum(common, np.minimum(most[:, None], other_most[None]))
    # The union is smallest where both sets are as small as their ranges and the overlap allow.
    union = np.maximum(least[:, None], overlap) + np.maximum(other_least[None], overlap) - overlap
    return 100 * overlap >= percent * union


def links(tree: SignatureTree, other: SignatureTree, percent: int) -> list[tuple[int, int]]:
    """Pairs (document of tree, document of other) that connect all documents
    whose similarity is at least `percent`; a pair that adds no connection is
    left out. tree and other may be the same."""
    same = tree is other
    size = len(tree.levels[0][0])
    shift = 0 if same else size
    parent = np.arange(shift + len(other.levels[0][0]))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def connected(level: int, i: int, other_level: int, j: int) -> bool:
        """Whether all documents below both nodes are known to be connected."""
        below = parent[i * LEAF**level : min((i + 1) * LEAF**level, size)]
        other_below = parent[shift + j * LEAF**other_level : shift + (j + 1) * LEAF**other_level]
        for x in (below, other_below):
            x[:] = parent[parent[x]]
        return bool((below == below[0]).all() and (other_below == below[0]).all())

    found = []
    top, other_top = len(tree.levels) - 1, len(other.levels) - 1
    whole = slice(0, 1)
    stack = [(top, 0, other_top, 0)] if _may_link(tree.nodes(top, whole), other.nodes(other_top, whole), percent)[0, 0] else []
    while stack:
        level, i, other_level, j = stack.pop()
        if level == other_level == 0:
            a, b = root(i), root(shift + j)
            if a != b:
                found.append((int(tree.order[i]), int(other.order[j])))
                parent[max(a, b)] = min(a, b)
            continue
        if connected(level, i, other_level, j):
            continue
        # Down on the higher side, on both when level.
        down, other_down = int(level >= other_level), int(other_level >= level)
        rows = slice(i * LEAF, (i + 1) * LEAF) if down else slice(i, i + 1)
        cols = slice(j * LEAF, (j + 1) * LEAF) if other_down else slice(j, j + 1)
        near = _may_link(tree.nodes(level - down, rows), other.nodes(other_level - other_down, cols), percent)
        if same and i == j:
            near = np.triu(near, int(level == 1))
        for a, b in np.argwhere(near)[::-1].tolist():
            stack.append((level - down, rows.start + a, other_level - other_down, cols.start + b))
    return found


def _link_shard(percent: int, width: int, table: pa.Table) -> pa.Table:
    """Pairs of doc_ids that connect the similar documents of each task of the
    shard: one part of a candidate group with itself, or with another part."""
    sets: list[np.ndarray] = []
    for block in text_blocks(table.column("text")):
        hashes, starts = shingle_hashes(block, width)
        sets += [np.unique(hashes[starts[i] : starts[i + 1]]) for i in range(block.last - block.first)]
    ids, group, low, high, part = (table.column(c).to_numpy() for c in ("doc_id", "candidate", "low", "high", "part"))
    found: list[tuple[int, int]] = []
    order = np.lexsort((ids, part, high, low, group))
    moved = np.diff(group[order]) | np.diff(low[order]) | np.diff(high[order])
    for rows in np.split(order, np.flatnonzero(moved) + 1):
        rows = [i for i in rows if len(sets[i])]
        if len(rows) < 2:
            continue
        every, seen = np.unique(np.concatenate([sets[i] for i in rows]), return_counts=True)
        sides = [[i for i in rows if part[i] == p] for p in {low[rows[0]], high[rows[0]]}]
        trees = [SignatureTree([sets[i] for i in side], every[seen > 1]) for side in sides if side]
        for x, y in links(trees[0], trees[-1], percent) if len(trees) == len(sides) else []:
            found.append((ids[sides[0][x]], ids[sides[-1][y]]))
    both = np.array(found, np.int64).reshape(-1, 2)
    return pa.table({"a": both[:, 0], "b": both[:, 1]})


def join_similar(docs: DataFrame, similarity: float = SIMILARITY, width: int = WIDTH) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of docs.

    docs: columns doc_id and text; others are ignored. n_shingles is the size of
    the row's set of shingles of `width` words, 8 at most (a text of fewer words
    has one shingle, one without words or null none). Rows are linked when their sets'
    similarity (intersection by union) is at least `similarity`; component_id is
    the smallest doc_id that links lead to, the row's own included. Rows with an
    empty set, or without doc_id, are linked with nothing. Rows that share a
    doc_id count as one document with either text.

    Equal sets are merged first. Bands of minima then split what is left into
    candidate groups, each of which is joined by signature trees; a group of more
    than BLOCK_SHINGLES is cut into parts, and each two parts meet in a task.
    """
    spark = docs.sparkSession
    percent, n_bands = round(100 * similarity), bands_for(similarity)

    def link_shard(table: pa.Table) -> pa.Table:
        return _link_shard(percent, width, table)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _summaries(batches, width, n_bands)

    summary = checkpointed(
        spark,
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            summaries, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
        ),
    )
    sets = (
        summary.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("size"), F.first("bands").alias("bands"))
    )
    sets = checkpointed(spark, sets)
    candidates = components(sets.select("node", F.explode("bands").alias("grp")))
    sized = candidates.join(sets.groupBy("node").agg(F.sum("size").alias("size")), "node")
    parts = sized.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    met = (
        sized.join(parts, "component")
        .withColumn("part", part)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            F.col("node").alias("doc_id"), F.col("component").alias("candidate"), "part", "size",
            F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"),
        )
    )
    met = checkpointed(spark, met)
    total = met.agg(F.sum("size")).first()[0] or 0
    shards = max(1, -(-total // BLOCK_SHINGLES))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    pairs = (
        met.join(texts, "doc_id")
        .withColumn("shard", F.pmod(F.xxhash64("candidate", "low", "high"), F.lit(shards)))
        .select("shard", "doc_id", "candidate", "part", "low", "high", "text")
        .groupBy("shard")
        .applyInArrow(link_shard, "a long, b long")
    )
    pairs = checkpointed(spark, pairs)
    linked = components(pairs.select(F.explode(F.array("a", "b")).alias("node"), F.xxhash64("a", "b").alias("grp")))
    named = sets.select("set_a", "set_b", "node").join(linked, "node", "left")
    return summary.join(named, ["set_a", "set_b"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id"))
        .when(F.col("doc_id").isNotNull(), F.coalesce("component", "node"))
        .alias("component_id"),
    )


def keep_one_each(docs: DataFrame, similarity: float = SIMILARITY, width: int = WIDTH) -> DataFrame:
    """docs with one row of each linked group: that of the smallest doc_id, or any
    if none has one. Each row is judged by itself, also where rows share a doc_id
    or have none; rows without words all stay."""
    keyed = stored(docs.sparkSession, docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-documents")
    groups = join_similar(keyed.select(F.col("key").alias("doc_id"), "row.text"), similarity, width)
    named = keyed.select("key", "row.doc_id").join(groups.select(F.col("doc_id").alias("key"), "component_id"), "key")
    # The smallest of each group, row by row: null ids come last.
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    return keyed.join(first.select("first.key"), "key", "left_semi").select("row.*")
