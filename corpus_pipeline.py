"""Turns crawled documents into a training corpus, one operator after the other.

Each stage takes (spark, documents, table folder) and returns the documents that
go on. Stages are written as Parquet and read again, so that lost executors cost
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from plume.llm import decontamination, language, mixing, near_duplicates, repetition
from plume.session import new_scratch_dir
from plume.sources.readers import read_table

#: Below this mean probability a text is in none of the learned languages.
LEAST_LANGUAGE_SCORE = 0.35


def _as_row(docs: DataFrame) -> DataFrame:
    """Each document as one ``row`` beside its text, so that no operator's result replaces one of its columns."""
    return docs.select(F.struct("*").alias("row"), "text")


def in_known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones among them teach."""
    found = language.identify(_as_row(docs), language.train(docs))
    known = (found["lang_pred"] != language.UNKNOWN) & (found["score"] >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select("row.*")


def of_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that say enough and do not repeat themselves."""
    return repetition.quality_signals(_as_row(docs)).where("quality.kept").select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, base, "benchmark"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents of the mix with the number of copies of each."""
    return mixing.mixed(docs)


STAGES = [
    ("language", in_known_language),
    ("quality", of_good_quality),
    ("near duplicates", without_copies),
    ("decontamination", without_benchmark),
    ("mix", mixed_to_weights),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages in order over the documents table of ``base``."""
    docs = read_table(spark, base, "documents")
    folder = new_scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
