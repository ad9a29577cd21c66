"""Toxicity learned from labelled documents, sentence by sentence.

Only whole documents are labelled. Each sentence gets a probability of its own,
and a document is toxic when at least one of its sentences is (noisy-or). Fitting
that to the documents' labels teaches the model which sentences are to blame.
Sentences without known words say nothing either way, so length alone makes no
document toxic.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealbook.llm.blocks import Block, slice_hashes, text_blocks, words

# The sample that a model is fitted on by default: so many labelled documents at
# most, none longer than so many characters.
SAMPLE_DOCS = 5000
SAMPLE_CHARS = 50_000
VOCABULARY = 1000
MIN_DOCS = 4
# A word's stem is what its first characters make.
STEM_CHARS = 4
# The logit of a sentence without evidence, and what weak evidence costs in fitting.
BIAS = -6.0
THRIFT = 2e-4

# A word is a run of letters, digits and non-ASCII bytes; `.`, `!`, `?`, line ends and
# the full-width marks of Chinese and Japanese close a sentence.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_CLOSES = np.isin(np.arange(256), list(b".!?\n"))
_WIDE_CLOSES = [np.frombuffer(mark.encode(), np.uint8) for mark in "。！？"]


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the known words and stems, and how much each speaks for toxicity."""

    terms: np.ndarray
    weights: np.ndarray


def _hazard(evidence: np.ndarray) -> np.ndarray:
    """-log(1 - p) of sentences, p being the probability that their words add to
    what every sentence has. Added up over a text, it gives the text's noisy-or."""
    return np.logaddexp(0, BIAS + evidence) - np.logaddexp(0, BIAS)


@dataclass(frozen=True)
class Sentences:
    """Terms of a block with the sentence of each; where sentences end, and the
    number of each text's first. A text that isn't empty has one at least."""

    terms: np.ndarray
    of: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of(self, sentence: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, sentence, "right") - 1


def _sentences(block: Block) -> Sentences:
    data = block.data.copy()
    for mark in _WIDE_CLOSES:
        found = np.flatnonzero((block.data[:-2] == mark[0]) & (block.data[1:-1] == mark[1]) & (block.data[2:] == mark[2]))
        data[found[:, None] + np.arange(3)] = ord(".")
    block = replace(block, data=data)
    begins, ends, _ = words(block, ~_IN_WORD)
    closed = _CLOSES[data]
    filled = np.unique(block.starts[1:])
    closed[filled[filled > 0] - 1] = True
    bounds = np.flatnonzero(closed) + 1
    of = np.searchsorted(bounds, begins, "right")
    # Beside each word goes its stem, so that other forms and compounds of it count too.
    letters = np.append(np.flatnonzero((block.data & 0xC0) != 0x80), np.full(STEM_CHARS, len(block.data)))
    stem_ends = letters[np.searchsorted(letters, begins) + STEM_CHARS]
    long = ends > stem_ends
    stems = slice_hashes(block.data, begins[long], stem_ends[long], lower=True) ^ np.uint64(1)
    terms = np.concatenate([slice_hashes(block.data, begins, ends, lower=True), stems])
    return Sentences(terms, np.concatenate([of, of[long]]), bounds, np.searchsorted(bounds, block.starts, "right"))


def fit(texts: list[str], toxic: list[int], steps: int = 400) -> ToxicityModel:
    """Fits the model to whole documents' labels by gradient descent (Adam)."""
    label = np.array(toxic, float)
    share = label.mean() if len(label) else 0.0
    column = pa.array(texts, pa.string())
    # The terms that documents of one label have most in excess, each counted once a document.
    held, owners = [], []
    for block in text_blocks(column):
        said = _sentences(block)
        doc = said.text_of(said.of)
        order = np.lexsort((said.terms, doc))
        terms, doc = said.terms[order], doc[order]
        new = np.concatenate([[True], (terms[1:] != terms[:-1]) | (doc[1:] != doc[:-1])])[: len(terms)]
        held.append(terms[new])
        owners.append(doc[new] + block.first)
    seen, place = np.unique(np.concatenate(held or [np.empty(0, np.uint64)]), return_inverse=True)
    among = np.bincount(place, minlength=len(seen))
    bad = np.bincount(place, label[np.concatenate(owners)], len(seen)) if owners else np.empty(0)
    excess = np.abs(bad - among * share) / np.sqrt(np.maximum(among, 1) * max(share * (1 - share), 1e-6))
    chosen = np.argsort(-np.where(among >= MIN_DOCS, excess, -1), kind="stable")[:VOCABULARY]
    chosen = np.sort(chosen[among[chosen] >= MIN_DOCS])
    if not len(chosen):
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1))
    known = seen[chosen]

    # Where those terms stand: sentence, term and document, each sentence's terms once.
    entries, before = [], 0
    for block in text_blocks(column):
        said = _sentences(block)
        at = np.minimum(np.searchsorted(known, said.terms), len(known) - 1)
        use = known[at] == said.terms
        entries.append(np.stack([said.of[use] + before, at[use], said.text_of(said.of[use]) + block.first]))
        before += len(said.ends)
    entry = np.unique(np.concatenate(entries, axis=1), axis=1)
    row_of, row = np.unique(entry[0], return_inverse=True)
    feature = entry[1]
    owner = np.zeros(len(row_of), int)
    owner[row] = entry[2]

    # Weights stay at or above 0, so that no word can excuse another; words that say
    # little end at exactly 0, so that they don't add up over a long text.
    weights = np.full(len(chosen), 0.5)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        evidence = np.bincount(row, weights[feature], len(row_of))
        total = np.bincount(owner, _hazard(evidence), len(label))
        # Log loss by each document's sum: 1 if it is clean, -clean / (1 - clean) if toxic.
        pull = np.where(label > 0, -1 / np.maximum(np.expm1(total), 1e-9), 1.0) / len(label)
        by_row = pull[owner] / (1 + np.exp(-(BIAS + evidence)))
        slope = np.bincount(feature, by_row[row], len(chosen)) + THRIFT
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
        weights = np.maximum(weights, 0)
    return ToxicityModel(known, weights)


def fit_on_sample(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> ToxicityModel:
    """Fits on at most sample_docs labelled documents of up to sample_chars
    characters, chosen by a hash of their id.

    labels: columns doc_id and toxic (0 or 1); rows with a null are left out, and
    a document labelled twice is toxic if either says so. Of rows that share a
    doc_id, the first by text counts. Without a label of each kind the model
    knows no words and finds nothing toxic.
    """
    known = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    fitting = docs.filter(F.length("text") <= sample_chars).select("doc_id", "text")
    chosen = known.join(fitting.select("doc_id").distinct(), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    rows = fitting.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    rows = rows.toArrow().sort_by("doc_id")
    return fit(rows.column("text").to_pylist(), rows.column("toxic").to_pylist())


def judge(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """docs with score and offending added (columns of these names are replaced).

    docs: column text; rows, repeats and other columns stay. score is the
    probability from 0 to 1 that some sentence is toxic (0 for an empty or null
    text), as in fitting; offending lists the sentences that are more likely toxic
    than not.
    """

    @F.arrow_udf("struct<score: double, offending: array<string>>")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores, offending = np.zeros(len(texts)), [[] for _ in range(len(texts))]
        for block in text_blocks(texts):
            said = _sentences(block)
            at = np.minimum(np.searchsorted(model.terms, said.terms), len(model.terms) - 1)
            known = model.terms[at] == said.terms
            # A term counts once in a sentence, as in fitting.
            sentence, term = np.divmod(np.unique(said.of[known] * len(model.terms) + at[known]), len(model.terms))
            hit, which = np.unique(sentence, return_inverse=True)
            hazard = _hazard(np.bincount(which, model.weights[term], len(hit)))
            chance = -np.expm1(-hazard)
            text, rows = said.text_of(hit), block.last - block.first
            scores[block.first : block.last] = -np.expm1(-np.bincount(text, hazard, rows))
            for s, t in zip(hit[chance > 0.5], text[chance > 0.5]):
                begin = max(said.ends[s - 1] if s else 0, block.starts[t])
                offending[block.first + t].append(block.data[begin : said.ends[s]].tobytes().decode("utf-8", "replace").strip())
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(offending, pa.list_(pa.string()))], ["score", "offending"])

    judged = docs.withColumn("_toxicity", toxicity("text"))
    return judged.withColumns({"score": F.col("_toxicity.score"), "offending": F.col("_toxicity.offending")}).drop("_toxicity")


def keep_harmless(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs without those whose score is 0.5 or more, by a model fitted on the
    labels of docs."""
    judged = judge(docs.select(F.struct("*").alias("doc"), "text"), fit_on_sample(docs, labels))
    return judged.filter("score < 0.5").select("doc.*")
