"""The operators applied to whole tables: one function per job, taking the
folder that holds the tables as Parquet."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.llm import languages, licenses, packing, pieces, quality, repeats, setjoin, topk, toxicity, urls, whitening
from dealbook.session import stored
from dealbook.sources.tables import read_table

URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels are never learned from."""
    return _fold(doc_id, 5) == 0


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice found in the documents."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's verdict by the URL rules and its host's record. A page counts as
    bad where its text is like that of documents labelled as poor."""
    labels = read_table(spark, data_dir, "labels").filter("quality is not null").select("doc_id", F.col("quality").cast("string").alias("lang"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # What tells languages apart by their n-grams also tells poor text from good.
    model = languages.fit(docs, labels=labels)
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", urls.visible_text(F.col("html")).alias("text"))
    judged = languages.identify(pages, model)
    bad = F.when(F.col("lang_pred") != languages.UNKNOWN, F.col("lang_pred") == "0")
    # Stored, as the hosts' record and the verdicts both read it.
    return urls.filter_urls(stored(spark, judged.select("page_id", "url", bad.alias("bad")), "page-outcomes"), URL_RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences, near
    copies in different ones."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack(docs, setjoin.join_similar(docs).select("doc_id", F.col("component_id").alias("cluster")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return topk.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def sampled_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """A reproducible sampled segmentation of every document. The vocabulary is
    that of model_path, or of piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode(read_table(spark, data_dir, "documents"), path)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, by a model that saw no label of the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    known = read_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    return toxicity.judge(docs, toxicity.fit_on_sample(docs, known)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "offending",
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for each document."""
    return quality.judge_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of documents with nearly the same shingles."""
    return setjoin.join_similar(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document also stands in an earlier one, and a digest of
    the rest."""
    return repeats.find_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("kept", "row")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every vector, taken in steps of 1/64."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), components=16, scale=64, offset=1_000_000)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, by a model that saw two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    unseen = _fold(F.col("doc_id"), 3) == 1
    model = languages.fit(docs.filter(~unseen))
    return languages.identify(docs, model).select("doc_id", unseen.alias("held_out"), "lang_pred", "score")
