"""Complete jobs over the tables of a folder: each takes a session and the folder and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from plume.llm import (decontamination, exact_copies, language, merkle, mixing, near_duplicates, ngram_model, repetition,
                       token_alignment, url_filter, warc, wrappers)
from plume.session import new_scratch_dir
from plume.sources.readers import read_table


def _fold(count: int) -> Column:
    """A document's fold, by the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(count))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside fold 0 of 5."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(_fold(5) != 0))
    held_out = F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out")
    return language.identify(docs.select("doc_id", held_out, "text"), model).drop("text")


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the words they share."""
    return decontamination.benchmark_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's group of near copies: 3-word sets that overlap by 90 percent."""
    return near_duplicates.near_duplicates(read_table(spark, base, "documents"), n=3, percent=90)


def repetition_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every document's repetition counts and whether it passes the quality rules."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return repetition.quality_signals(docs).select("doc_id", "quality.*")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix of all sources at weights 1, 2, 3 in turn takes."""
    return mixing.fair_mix(read_table(spark, base, "documents"))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's log10 probability under a model of the documents outside fold 2 of 7."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = ngram_model.train(docs.where(_fold(7) != 2))
    held_out = docs.select("doc_id", F.coalesce(_fold(7) == 2, F.lit(False)).alias("held_out"), "text")
    return ngram_model.score(held_out.withColumn("doc_id", F.struct("doc_id", "held_out")), model).select(
        "doc_id.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")


#: Rules that decide URLs outright: verdict, then host and start of the path.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by how it is written."""
    return url_filter.judge(read_table(spark, base, "pages").select("page_id", "url"), URL_RULES)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Writes all pages to archives without repeated payloads and returns the records read back."""
    folder = f"{new_scratch_dir(spark, 'archives')}/warc"
    warc.write_archives(read_table(spark, base, "pages"), folder, date="2025-01-01T00:00:00Z")
    records = warc.resolve_revisits(warc.read_archives(spark, folder).drop("payload"))
    return records.select(F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type",
                          F.col("original_page_id").cast("long").alias("refers_to"))


def page_articles(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every page."""
    return wrappers.main_text(read_table(spark, base, "pages"))


def token_links(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, with their corpus-wide counts.

    ``tokenizers`` is the folder of their files, by default that of TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return token_alignment.align(read_table(spark, base, "documents"), f"{folder}/byte_bpe_50k.json",
                                 f"{folder}/piece_bpe_32k.model", digest).withColumnRenamed("groups", "groups_sha256")


def exact_document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the one that stays."""
    return exact_copies.exact_copies(read_table(spark, base, "documents"))


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Every document's proof in the manifest of all documents, checked for those that were tampered with and those not.

    To see that checks find changes, a seventh of the documents claims one character more than it has.
    """
    docs = read_table(spark, base, "documents")
    n_chars = F.when(_fold(7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaf, claim = (merkle.leaf_hash(F.col("doc_id"), F.col("source"), F.col("lang"), n, F.col("text"))
                   for n in (F.col("n_chars"), n_chars))
    found = merkle.manifest(docs.select("doc_id", "lang", leaf.alias("leaf"), claim.alias("claim")), "doc_id", "lang", "leaf", "claim")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
