import random

import pytest
from pyspark.sql import functions as F

from dealbook.llm import languages

# Made up: a few common words of each language, strung together at random.
WORDS = {
    "de": "der die und das nicht mit sich auf für über straße können",
    "en": "the of and that with not which there would about their",
    "es": "el los que para está una como más pero sobre niño",
    "fr": "le les des que pour est une dans très être français",
    "ru": "это как для что они только может быть когда ещё",
}


def sentence(lang, size, seed):
    return " ".join(random.Random(seed).choices(WORDS[lang].split(), k=size))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(sentence(lang, 40, i), lang) for lang in WORDS for i in range(30)]
    rows += [(None, "en"), ("", "en"), ("12 34", "fr"), (sentence("en", 9, 1), None)] + rows[:3] * 5
    return languages.fit(spark.createDataFrame(rows, "text string, lang string"))


def test_unseen_texts_get_their_language(spark, model):
    assert model.families == {"germanic": ["de", "en"], "romance": ["es", "fr"], "slavic": ["ru"]}
    rows = [(lang, sentence(lang, 12, seed).upper() + " 123 !!") for lang in WORDS for seed in range(100, 120)]
    got = languages.identify(spark.createDataFrame(rows, "lang string, text string"), model)
    assert got.filter("lang = lang_pred and score between 0.3 and 1").count() == len(rows)


def test_odd_texts_and_clashing_columns(spark, model):
    long_text = sentence("fr", 300_000, 1)
    rows = [(1, None, "x"), (1, "", "x"), (2, "12 +-", "y"), (None, long_text, "z"), (3, "Ж", None)]
    got = languages.identify(spark.createDataFrame(rows, "doc_id long, text string, score string"), model)
    assert got.columns == ["doc_id", "text", "lang_pred", "score"]
    assert [(r.doc_id, r.lang_pred) for r in got.collect()] == [(1, "und"), (1, "und"), (2, "und"), (None, "fr"), (3, "ru")]
    assert got.limit(0).count() == 0


def test_without_examples_nothing_is_known(spark):
    empty = spark.createDataFrame([("text", None)], "text string, lang string")
    assert languages.fit(empty) is None
    assert languages.identify(empty, None).first().lang_pred == "und"


def test_one_language_needs_no_contest(spark):
    only = languages.fit(spark.createDataFrame([("some words", "en"), ("more words", "en")], "text string, lang string"))
    assert languages.identify(spark.createDataFrame([("words",)], "text string"), only).first()[1:] == ("en", 1.0)


def test_a_text_scores_alike_whatever_stands_beside_it(model):
    import pyarrow as pa

    alone = [next(languages.gram_shares(pa.array([t]))) for t in (" ab", "cd", " é x")]
    together = next(languages.gram_shares(pa.array([" ab", "cd", " é x"])))
    assert all((a[0] == b).all() for a, b in zip(alone, together))


def test_held_out_documents_of_the_tables(spark, sf001):
    from dealbook.llm.queries import document_languages
    from dealbook.sources.tables import read_table

    docs = read_table(spark, sf001, "documents").filter("text is not null").select("doc_id", "lang")
    unseen = document_languages(spark, sf001).join(docs, "doc_id").filter("held_out and lang is not null")
    right = unseen.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_languages_from_another_table_give_the_same_model(spark):
    texts = [(i, sentence(lang, 40, i), lang) for i, lang in enumerate(["de", "en", "fr"] * 5)] + [(90, None, "de"), (91, "12", "fr"), (92, "only here", None)]
    both = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    joined, apart = languages.fit(both), languages.fit(both.drop("lang"), labels=both.select("doc_id", "lang"))
    asked = spark.createDataFrame([(sentence(lang, 12, 500),) for lang in WORDS], "text string")
    results = [languages.identify(asked, m).collect() for m in (joined, apart)]
    assert apart.families == joined.families and results[0] == results[1]
