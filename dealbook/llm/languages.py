"""Tells the language of texts: first the family, then the language within it.

Texts are described by how often each n-gram of bytes occurs, in a fixed number
of buckets. Linear support vector machines separate each family from the rest
and, within a family, each language from each other one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealbook.llm.blocks import BLOCK_BYTES, text_blocks
from dealbook.session import stored

# Families of closely related languages, by ISO 639-1 code. Any other language
# is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "lb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "indic": ("as", "bn", "gu", "hi", "mr", "ne", "or", "pa", "si", "ur"),
    "semitic": ("am", "ar", "he", "mt"),
    "malayic": ("id", "ms"),
}
FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}

BUCKETS = 1 << 11
SHIFT = np.uint32(32 - 11)
LONGEST_GRAM = 4
ROWS_AT_ONCE = 256
# Texts of each language that a model is fitted on.
SAMPLE = 400
SAMPLE_PARTS = 16
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """Bytes of lower-cased text as they count: ASCII other than a-z as spaces."""
    codes = np.full(256, 32, np.uint8)
    codes[97:123] = np.arange(97, 123)
    codes[128:] = np.arange(128, 256)
    return codes


LETTERS = _letters()


def _count(data: np.ndarray, owner: np.ndarray, counts: np.ndarray) -> None:
    """Adds the n-grams that start in the first BLOCK_BYTES bytes to their owners' buckets."""
    gram = np.zeros(len(data), np.uint32)
    for length in range(1, min(LONGEST_GRAM, len(data)) + 1):
        last = len(data) - length + 1
        gram = (gram[:last] << np.uint32(8)) | data[length - 1 :]
        mixed = (gram * np.uint32(2654435761) + np.uint32(length)) * np.uint32(2246822519)
        inside = owner[:last] == owner[length - 1 :]
        inside[BLOCK_BYTES:] = False
        counts += np.bincount((owner[:last] + (mixed >> SHIFT))[inside], minlength=len(counts))


def gram_shares(texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Arrays of one row per text, in order: the share of each bucket among the
    text's n-grams. Runs of spaces count as one, null and empty texts as zeros."""
    for at in range(0, len(texts), ROWS_AT_ONCE):
        for block in text_blocks(texts.slice(at, ROWS_AT_ONCE)):
            size = block.last - block.first
            data = LETTERS[block.data]
            owner = np.repeat(np.arange(size, dtype=np.int32), np.diff(block.starts))
            keep = data != 32
            keep[1:] |= keep[:-1] & (owner[1:] == owner[:-1])
            data, owner = data[keep], owner[keep]
            counts = np.zeros(size * BUCKETS)
            for begin in range(0, len(data), BLOCK_BYTES):
                part = slice(begin, begin + BLOCK_BYTES + LONGEST_GRAM - 1)
                _count(data[part].astype(np.uint32), owner[part].astype(np.int64) * BUCKETS, counts)
            counts = counts.reshape(size, BUCKETS)
            yield counts / np.maximum(counts.sum(1, keepdims=True), 1)


@dataclass(frozen=True)
class Separator:
    """Positive for texts of the one side, negative for those of the other."""

    weights: np.ndarray
    bias: float

    def __call__(self, shares: np.ndarray) -> np.ndarray:
        return shares @ self.weights + self.bias


def separate(one: np.ndarray, other: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> Separator:
    """A linear support vector machine with squared hinge loss, both sides of equal
    weight, fitted by accelerated descent."""
    rows = np.concatenate([one, other])
    side = np.repeat([1.0, -1.0], [len(one), len(other)])
    weight = np.repeat([0.5 / len(one), 0.5 / len(other)], [len(one), len(other)])
    # Rare n-grams vary by the root of their share; so all count alike.
    mean = (one.mean(0) + other.mean(0)) / 2
    scale = 1 / np.sqrt(mean + 1 / BUCKETS)
    rows = np.column_stack([(rows - mean) * scale, np.ones(len(rows))])
    rate = 1 / (penalty + 2 * np.linalg.norm(rows * np.sqrt(weight)[:, None], 2) ** 2)
    now = ahead = np.zeros(rows.shape[1])
    for step in range(steps):
        short = np.maximum(0, 1 - side * (rows @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * (weight * side * short) @ rows)
        now, ahead = new, new + step / (step + 3) * (new - now)
    weights = now[:-1] * scale
    return Separator(weights, float(now[-1] - mean @ weights))


@dataclass(frozen=True)
class LanguageModel:
    families: dict[str, list[str]]
    family_tests: dict[str, Separator]
    language_tests: dict[tuple[str, str], Separator]

    def predict(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's language and how sure that is, from 0 to 1."""
        sure = lambda margin: 1 / (1 + np.exp(-np.clip(2 * margin, -50, 50)))
        names = list(self.families)
        if len(names) > 1:
            margins = np.column_stack([self.family_tests[n](shares) for n in names])
            family, score = margins.argmax(1), sure(margins.max(1))
        else:
            family, score = np.zeros(len(shares), int), np.ones(len(shares))
        language = np.empty(len(shares), object)
        for number, name in enumerate(names):
            rows = np.flatnonzero(family == number)
            members = self.families[name]
            # Duels won come first, then the sum of the margins.
            won, total = np.zeros((2, len(rows), len(members)))
            for a, b in combinations(range(len(members)), 2):
                margin = self.language_tests[members[a], members[b]](shares[rows])
                won[:, a] += margin >= 0
                won[:, b] += margin < 0
                total[:, a] += margin
                total[:, b] -= margin
            best = np.lexsort((total, won), axis=1)[:, -1] if len(members) > 1 else np.zeros(len(rows), int)
            language[rows] = np.array(members, object)[best]
            if len(members) > 1:
                score[rows] *= sure(total[np.arange(len(rows)), best] / (len(members) - 1))
        return language, score


def fit(texts: DataFrame, sample: int = SAMPLE, labels: DataFrame | None = None) -> LanguageModel | None:
    """A model of the languages in texts (columns text and lang); None if there are none.
    With labels (columns doc_id and lang), a text has the languages of its doc_id there.

    It is fitted on up to `sample` different texts of each language, whole and of
    any length, chosen by the hash of the text: copies count once, and the same
    rows give the same model. Each reaches the driver as a vector of fixed size.
    """
    known = texts.withColumn("digest", F.xxhash64("text")).filter(F.col("text").rlike(r"\p{L}"))
    if labels is None:
        known = chosen = known.filter("lang is not null")
    else:
        # Only digests meet the labels, as moving the texts would take their size on disk.
        chosen = known.select("doc_id", "digest").join(labels.filter("lang is not null").select("doc_id", "lang"), "doc_id")
    chosen = chosen.select("lang", "digest").distinct()
    # First within parts of each language, so that the last task's rows don't grow with the input.
    for keys in (["lang", F.pmod("digest", F.lit(SAMPLE_PARTS))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("digest"))
        chosen = chosen.withColumn("place", place).filter(F.col("place") <= sample)
    # Once stored, its size is known, and the join need not move the texts.
    chosen = stored(texts.sparkSession, chosen.drop("place"), "sampled-texts")
    rows = known.select("text", "digest").join(chosen, "digest").groupBy("lang", "digest").agg(F.lower(F.any_value("text")).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = [row.astype(np.float32).tobytes() for part in gram_shares(batch.column("text")) for row in part]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("digest"), pa.array(shares, pa.binary())], ["lang", "digest", "shares"]
            )

    found = rows.mapInArrow(describe, "lang string, digest long, shares binary").toPandas().sort_values(["lang", "digest"])
    if found.empty:
        return None
    examples = {lang: np.stack([np.frombuffer(x, np.float32) for x in rows]) for lang, rows in found.groupby("lang")["shares"]}
    families: dict[str, list[str]] = {}
    for lang in sorted(examples):
        families.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
    whole = {name: np.concatenate([examples[lang] for lang in members]) for name, members in families.items()}
    return LanguageModel(
        families,
        {n: separate(whole[n], np.concatenate([x for m, x in whole.items() if m != n])) for n in families if len(families) > 1},
        {(a, b): separate(examples[a], examples[b]) for members in families.values() for a, b in combinations(members, 2)},
    )


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """docs with lang_pred and score added (existing columns of these names are
    replaced); rows, repeats and other columns stay.

    lang_pred is a language of the model, or `und` with score 0 where the text is
    null or has no letter, or where there is no model. Texts are read whole.
    """
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    if model is None:
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        parts = [model.predict(shares) for shares in gram_shares(texts)]
        languages = np.concatenate([p[0] for p in parts]) if parts else []
        scores = np.concatenate([p[1] for p in parts]) if parts else []
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    judged = docs.select(*[F.col(f"`{c}`") for c in kept], known.alias("_known"), predicted(F.lower("text")).alias("_found"))
    return judged.select(
        *[F.col(f"`{c}`") for c in kept],
        F.when(F.col("_known"), F.col("_found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("_known"), F.col("_found.score")).otherwise(0.0).alias("score"),
    )
