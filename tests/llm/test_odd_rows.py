"""Texts and rows that a cleaning step must not lose or change."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dealbook.llm import packing, quality, repeats, setjoin, topk, toxicity

CLEAN_LINES = [
    "Sales rose 5%.", "# Introduction", "Profit was $5m.", "R&D costs fell.", "Our privacy policy changed in May.",
    "***Note*** that **both** hold.", "| name | city | age | team |", "Contact", "if (a > b && c < d) {", "私はPHPが好き!!",
]
FAILING_LINES = [
    "Home | About us | Contact", "All rights reserved.", "Click here for the news.", "READ!! THIS!! NOW!!",
    "so### it&&& goes*** on%%%", "lamps | chairs | tables | beds | sofas",
]


def prose(topic, sentences=15):
    # Made up: distinct words, so that nothing repeats.
    return " ".join(f"The {topic}{n} said that {topic}{n}a met {topic}{n}b." for n in range(sentences))


def test_clean_lines_stay_and_menus_go(spark):
    lines = [*CLEAN_LINES, *FAILING_LINES, "Home", "About us", "Contact", "", "Home"]
    df = spark.createDataFrame([(lines,)], "lines array<string>")
    assert df.select(quality.clean_lines(F.col("lines"))).first()[0] == [*CLEAN_LINES, "", "Home"]


def test_columns_named_like_the_counts_are_left_alone(spark):
    row = (1, prose("x"), "mine", 7, "own")
    df = spark.createDataFrame([row], "doc_id long, text string, kept string, n_words long, doc string")
    assert [tuple(r) for r in quality.keep_clean(df).collect()] == [row]


def test_windows_with_equal_hashes_are_told_apart(spark, monkeypatch):
    # Every hash alike: only the words themselves can tell windows apart.
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0).cast("long"))
    df = spark.createDataFrame([("a b c d e f".split(),), ("a b c a b c".split(),)], "w array<string>")
    counted = df.select(quality.repeated_words(F.col("w")).alias("n"))
    assert [r.n for r in counted.collect()][0] == 0


def test_rows_without_id_and_with_one_id_are_judged_by_themselves(spark):
    own = [prose(t) for t in "abcd"]
    rows = [(1, own[0], "x"), (None, own[1], "y"), (None, own[2], None), (1, own[3], "z"), (2, own[0], "w"), (None, own[2], "copy"), (3, None, "w")]
    df = spark.createDataFrame(rows, "doc_id long, text string, pack string")
    kept = {tuple(r) for r in setjoin.keep_one_each(df).collect()}
    assert kept == set(rows[:4]) | {rows[6]}
    cut = repeats.remove_repeats(df).collect()
    # Neither of two equal rows without id comes before the other.
    assert sorted(map(str, map(tuple, cut))) == sorted(map(str, [*rows[:4], rows[5]]))


def test_repeats_do_not_depend_on_the_number_of_shards(spark, monkeypatch):
    shared = prose("shared", 3)
    df = spark.createDataFrame([(n, f"{prose(f'u{n}x', 4)} {shared} {n}") for n in range(40)], "doc_id long, text string")
    once = sorted(map(tuple, repeats.find_repeats(df).drop("row").collect()))
    assert sum(r[2] > 0 for r in once) == 39
    monkeypatch.setattr(repeats, "SHARD_BYTES", 500)
    monkeypatch.setattr(repeats, "ANCHOR_SHARD_BYTES", 700)
    assert sorted(map(tuple, repeats.find_repeats(df).drop("row").collect())) == once


def test_large_scores_are_exact(spark):
    random = np.random.default_rng(4)
    vectors = random.integers(2**19, 2**20, (80, 12)).astype(float)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    whole = [[int(x) * 256 for x in v] for v in vectors]
    scores = {i: sum(a * b for a, b in zip(whole[0], v)) for i, v in enumerate(whole) if i}
    best = sorted(scores, key=lambda i: (-scores[i], i))[:5]
    got = topk.top_k(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert min(scores.values()) > 2**53
    assert [(r.vec_id, r.score) for r in got] == [(i, scores[i]) for i in best]


def test_a_text_is_scored_as_the_model_was_fitted(spark):
    # Made-up insults among made-up words.
    texts = [("alpha beta. " * 3 + ("a vilebrute and grimwit. " if n % 3 == 0 else "gamma delta. ")) for n in range(60)]
    model = toxicity.fit(texts, [int(n % 3 == 0) for n in range(60)])
    asked = "Alpha vilebrute. Grimwit beta! Delta gamma? 静か。vilebrute grimwit！"
    chance = lambda z: 1 / (1 + math.exp(-z))
    clean = 1.0
    for sentence in ("Alpha vilebrute.", "Grimwit beta!", "Delta gamma?", "vilebrute grimwit！"):
        block = next(toxicity.text_blocks(toxicity.pa.array([sentence])))
        terms = set(toxicity._sentences(block).terms.tolist()) & set(model.terms.tolist())
        z = sum(model.weights[model.terms.tolist().index(t)] for t in terms)
        clean *= (1 - chance(toxicity.BIAS + z)) / (1 - chance(toxicity.BIAS))
    got = toxicity.judge(spark.createDataFrame([(asked,)], "text string"), model).first()
    assert got.score == pytest.approx(1 - clean, abs=1e-9) and got.score > 0.5


def test_near_copies_of_one_cluster_are_packed_apart(spark):
    df = spark.createDataFrame([(n, f"text {n}", f"s{n}") for n in range(6)], "doc_id long, text string, source string")
    clusters = spark.createDataFrame([(n, n // 3) for n in range(6)], "doc_id long, cluster long")
    used = packing.pack(df, clusters, capacity=100).join(clusters, "doc_id").groupBy("sequence", "cluster").count()
    assert used.filter("count > 1").count() == 0 and used.count() == 6


def test_the_whole_pipeline_keeps_clean_rows_of_any_kind(spark, odd):
    texts = {t: prose(t, 20) for t in ("one", "two", "three")}
    rows = [(5, texts["one"], "en", "a", None), (None, texts["two"], None, None, 3), (5, texts["three"], "en", "b", 3)]
    rows += [(6, texts["one"], "en", "c", 1), (7, None, "en", "a", 1), (8, "", "en", "a", 1), (9, "Home | About us | News " * 30, "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, odd)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
            assert sorted(r.text for r in docs.collect() if r.text) == sorted(texts.values()) or number < 2
    packed = "".join(r.text for r in docs.collect())
    assert len(packed) == sum(map(len, texts.values())) and all(t in packed for t in texts.values())
    assert docs.select(F.explode("doc_ids").alias("i")).filter("i is null").count() == 1
