"""Turns raw documents into packed training sequences.

Each stage takes the documents its predecessor kept and is written before the
next one starts, so a lost executor costs at most the stage that is running.

Every stage but the last returns the columns it was given, other than the cleaned
text and its n_chars, whatever their names. Rows are judged by themselves, also
where doc_id is null or repeated. A null or empty text fails the first stage, and
later ones never drop a text for a null in another column.
"""

from pyspark.sql import DataFrame, SparkSession

from dealbook.llm import packing, quality, repeats, setjoin, toxicity
from dealbook.session import new_run_dir
from dealbook.sources.tables import read_table


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops failing lines, and documents that fail as a whole."""
    return quality.keep_clean(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a model fitted on the labelled ones finds toxic."""
    return toxicity.keep_harmless(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: those that share four
    fifths of their five-word shingles. That of the smallest doc_id stays, one with a
    doc_id before one without."""
    return setjoin.keep_one_each(docs, similarity=0.8, width=5)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that a document with a smaller doc_id has too; rows without
    doc_id come last, and don't cut each other."""
    return repeats.remove_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return packing.packed_texts(docs)


STAGES = [
    ("quality rules", clean_lines),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the documents table to packed sequences."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
