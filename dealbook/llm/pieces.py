"""Sampled segmentations of text into the pieces of a SentencePiece vocabulary.

Each word has a lattice of all ways to cut it into pieces. A forward pass sums
the ways to reach each position; a backward pass then draws one segmentation
with its exact probability. The draws depend on the row's key alone, so a row is
cut alike on every run, and decoding returns the text byte for byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealbook.llm.blocks import Block, SliceHasher, mix, slice_hashes, text_blocks

SPACE = "▁"
# The log probability of a single byte where no piece fits; so low that bytes are
# drawn only where nothing else leads on.
BYTE_SCORE = -25.0
# Longer runs without a space are cut between characters every so many bytes, and
# no piece is drawn across a cut: a lattice is filtered byte by byte.
LONGEST_WORD = 512
# Larger blocks repeat more words, whose lattices are then shared.
BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class Vocabulary:
    """What each id stands for, as bytes, the ids that text may be cut into with
    their log probabilities, and the ids of the 256 single bytes."""

    decoded: tuple[bytes, ...]
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray


def read_vocabulary(model: bytes, sharpness: float = 1.0) -> Vocabulary:
    """Reads a serialised SentencePiece model that has pieces for all bytes.

    A unigram model's scores are log probabilities. A BPE model's are ranks, for
    which log probabilities that fall with the logarithm of the rank are taken.
    A higher sharpness draws likely segmentations more often.
    """
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = own.get_piece_size()
    normal = [i for i in range(size) if not (own.is_byte(i) or own.is_control(i) or own.is_unknown(i) or own.is_unused(i))]
    scores = np.array([own.get_score(i) for i in normal])
    if (scores == np.floor(scores)).all():
        scores = -np.log(2 - scores)
    decoded, byte_ids = [b""] * size, np.zeros(256, np.int64)
    for i in normal:
        decoded[i] = own.id_to_piece(i).replace(SPACE, " ").encode()
    single = [i for i in range(size) if own.is_byte(i)]
    if len(single) != 256:
        raise ValueError("the vocabulary has no pieces for single bytes, so not every text could be decoded")
    for i in single:
        byte = int(own.id_to_piece(i)[3:-1], 16)
        byte_ids[byte], decoded[i] = i, bytes([byte])
    return Vocabulary(tuple(decoded), np.array(normal), sharpness * scores, byte_ids)


class PieceTable:
    """Finds pieces by the hash of their bytes, many at once."""

    def __init__(self, vocabulary: Vocabulary):
        own = [vocabulary.decoded[i] for i in vocabulary.ids]
        ends = np.cumsum([len(x) for x in own])
        data = np.frombuffer(b"".join(own), np.uint8)
        self.hashes = slice_hashes(data, ends - [len(x) for x in own], ends)
        self.lengths = np.unique([len(x) for x in own])
        self.mask = (1 << (8 * len(own)).bit_length()) - 1
        self.slots = np.full(self.mask + 1, -1, np.int32)
        for n, slot in enumerate((self.hashes & np.uint64(self.mask)).tolist()):
            while self.slots[slot] >= 0:
                slot = (slot + 1) & self.mask
            self.slots[slot] = n

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each piece among the vocabulary's ids, or -1."""
        slot = (hashes & np.uint64(self.mask)).astype(np.int64)
        found = self.slots[slot]
        open_ = np.flatnonzero((found >= 0) & (self.hashes[found] != hashes))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self.mask
            now = self.slots[slot[open_]]
            found[open_] = now
            open_ = open_[(now >= 0) & (self.hashes[now] != hashes[open_])]
        return found


class Lattices:
    """The lattices of some words, all filtered forward at once.

    Words are taken longest first, and their positions are numbered offset by
    offset: position `offset` of word w is base[offset] + w. The edges that end
    at position n have, in `reach`, n plus the cumulative probability of having
    come by them, so that one binary search draws an edge.
    """

    def __init__(self, vocabulary: Vocabulary, table: PieceTable, data: np.ndarray, finder: SliceHasher, begins: np.ndarray, ends: np.ndarray):
        lengths = ends - begins
        order = np.argsort(-lengths, kind="stable")
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        begins, lengths = begins[order], lengths[order]
        # How many words are at least this long, and the first position of each offset.
        wide = np.searchsorted(-lengths, -np.arange(lengths[0] + 2), "right")
        self.base = np.concatenate([[0], np.cumsum(wide)])
        word = np.arange(wide[1:].sum()) - np.repeat(self.base[1:-2] - wide[0], wide[1:-1])
        offset = np.repeat(np.arange(len(wide) - 2), wide[1:-1])
        at = begins[word] + offset
        room = lengths[word] - offset
        bare = np.ones(len(at), bool)
        found = []
        for length in table.lengths:
            fits = np.flatnonzero(room >= length)
            piece = table.find(finder.hashes(at[fits], at[fits] + length))
            hit = piece >= 0
            fits, piece = fits[hit], piece[hit]
            if length == 1:
                bare[fits] = False
            found.append((fits, np.full(len(fits), length), vocabulary.ids[piece], vocabulary.scores[piece]))
        bare = np.flatnonzero(bare)
        found.append((bare, np.ones(len(bare), np.int64), vocabulary.byte_ids[data[at[bare]]], np.full(len(bare), BYTE_SCORE)))
        start, length, piece, score = (np.concatenate(x) for x in zip(*found))
        begin = self.base[offset[start]] + word[start]
        end = self.base[offset[start] + length] + word[start]
        order = np.argsort(end, kind="stable")
        self.begin, self.piece, end, score = begin[order], piece[order], end[order], score[order]
        first = np.searchsorted(end, np.arange(wide[0], self.base[-1] + 1))
        self.reach = np.empty(len(end))
        forward = np.zeros(self.base[-1])
        for a, b in zip(self.base[1:-1].tolist(), self.base[2:].tolist()):
            if a == b:
                break
            edges = slice(first[a - wide[0]], first[b - wide[0]])
            groups = first[a - wide[0] : b - wide[0]] - edges.start
            ways = forward[self.begin[edges]] + score[edges]
            top = np.maximum.reduceat(ways, groups)
            position = end[edges] - a
            ways = np.exp(ways - top[position])
            total = np.add.reduceat(ways, groups)
            forward[a:b] = top + np.log(total)
            self.reach[edges] = a + np.cumsum(ways / total[position])


def _words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the words that are cut each by itself: a space begins one, and a
    line end is one; none is much longer than LONGEST_WORD. Together they are the
    whole block."""
    begins = block.data == 0x20
    line_end = block.data == 0x0A
    begins |= line_end
    begins[1:] |= line_end[:-1]
    begins[block.starts[:-1][np.diff(block.starts) > 0]] = True
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(begins))
    long = last - first > LONGEST_WORD
    if long.any():
        cuts = np.concatenate([np.arange(a + LONGEST_WORD, b, LONGEST_WORD) for a, b in zip(first[long], last[long])])
        characters = np.append(np.flatnonzero((block.data & 0xC0) != 0x80), len(begins))
        begins = np.append(begins, False)
        begins[characters[np.searchsorted(characters, cuts)]] = True
        first = np.flatnonzero(begins[:-1])
        last = np.append(first[1:], len(block.data))
    return first, last


def sample_block(
    vocabulary: Vocabulary, table: PieceTable, block: Block, keys: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the drawn pieces of all texts, and where each text's begin."""
    begins, ends = _words(block)
    if not len(begins):
        return np.empty(0, np.int64), np.zeros(len(block.starts), np.int64)
    finder = SliceHasher(block.data)
    _, some, which = np.unique(finder.hashes(begins, ends), return_index=True, return_inverse=True)
    lattices = Lattices(vocabulary, table, block.data, finder, begins[some], ends[some])
    text = np.searchsorted(block.starts, begins, "right") - 1
    # A stream of random numbers for each word: the row's key, the seed and where the word stands.
    stream = mix(keys[text] + mix((begins - block.starts[text]).astype(np.uint64) + mix(np.array([seed], np.uint64))))
    # Words in the order of their lattices, so that neighbours search near each other.
    active = np.argsort(lattices.rank[which], kind="stable")
    at = lattices.base[(ends - begins)[active]] + lattices.rank[which[active]]
    stream, words = stream[active], lattices.base[1]
    steps, taken = np.zeros(len(begins), np.int64), []
    while len(active):
        stream = mix(stream + np.uint64(1))
        # Kept a millionth away from 0 and 1, where sums of probabilities are rounded.
        draw = 1e-6 + (1 - 2e-6) * 2.0**-53 * (stream >> np.uint64(11))
        edge = np.searchsorted(lattices.reach, at + draw, "right")
        taken.append((active, lattices.piece[edge]))
        steps[active] += 1
        at = lattices.begin[edge]
        on = at >= words
        active, at, stream = active[on], at[on], stream[on]
    # Pieces were drawn from the end of each word backwards.
    last = np.cumsum(steps)
    ids = np.empty(last[-1], np.int64)
    for step, (word, piece) in enumerate(taken):
        ids[last[word] - 1 - step] = piece
    return ids, np.concatenate([[0], last])[np.searchsorted(begins, block.starts)]


class Decoder:
    """Turns ids back into the bytes they stand for."""

    def __init__(self, vocabulary: Vocabulary):
        self.sizes = np.array([len(x) for x in vocabulary.decoded])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(vocabulary.decoded), np.uint8)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        before = np.cumsum(sizes) - sizes
        return self.data[np.arange(sizes.sum()) + np.repeat(self.begins[ids] - before, sizes)]


def encode(docs: DataFrame, model_path: str, seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """doc_id, ids, n_pieces and lossless of every row of docs.

    docs: columns doc_id and text; others are ignored. ids is one segmentation of
    the whole text, drawn with its probability under the vocabulary at
    model_path; rows with the same doc_id, text and seed get the same one. A null
    text counts as empty and has no pieces; a null doc_id counts as 0. lossless
    says whether the ids, decoded, gave the text again.
    """
    with open(model_path, "rb") as file:
        vocabulary = read_vocabulary(file.read(), sharpness)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, decoder = PieceTable(vocabulary), Decoder(vocabulary)
        for batch in batches:
            keys = mix(batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64))
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                ids, starts = sample_block(vocabulary, table, block, keys[block.first : block.last], seed)
                read = decoder.decode(ids)
                bounds = np.concatenate([[0], np.cumsum(decoder.sizes[ids])])[starts]
                same = bounds == block.starts
                same = same[:-1] & same[1:]
                if not (len(read) == len(block.data) and (read == block.data).all()):
                    same &= [
                        np.array_equal(read[a:b], block.data[c:d])
                        for a, b, c, d in zip(bounds, bounds[1:], block.starts, block.starts[1:])
                    ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, block.last - block.first),
                        pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.astype(np.int32))),
                        pa.array(np.diff(starts)),
                        pa.array(same),
                    ],
                    ["doc_id", "ids", "n_pieces", "lossless"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, n_pieces long, lossless boolean"
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """encoded with `text`, what its column ids stands for under the vocabulary at
    model_path (an existing text is replaced); rows, repeats and other columns stay.

    Ids that encode gave return its text, character by character. Null ids give
    null; bytes that are no valid UTF-8, as in ids cut midway, give U+FFFD.
    """
    with open(model_path, "rb") as file:
        decoder = Decoder(read_vocabulary(file.read()))

    @F.arrow_udf("string")
    def texts(ids: pa.Array) -> pa.Array:
        known = [None if row is None else decoder.decode(row).tobytes().decode("utf-8", "replace") for row in _rows(ids)]
        return pa.array(known, pa.string())

    return encoded.withColumn("text", texts("ids"))


def _rows(lists: pa.ListArray) -> Iterator[np.ndarray | None]:
    values, bounds = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    for begin, end, valid in zip(bounds, bounds[1:], lists.is_valid().to_pylist()):
        yield values[begin:end].astype(np.int64) if valid else None
