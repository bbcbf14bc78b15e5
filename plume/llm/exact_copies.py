"""Exact copies of documents, by content hash and byte comparison.

Documents are grouped by a 128-bit hash of their text. Hashes can collide, by
accident or by design, so wherever a hash repeats the texts themselves are
compared. Only those texts cross the network, each once for every task that reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from plume.session import new_scratch_dir

SPACES = r"[\x20\x09-\x0D]+"
#: Marks that tell which texts to compare. Texts that share one by chance are compared in vain.
MARKS = 1 << 20
#: A group with over this part of all rows is joined by broadcast; there are at most so many.
HOT = 1000


def folded_text(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def _judged(rows: DataFrame, key: str, folder: str) -> DataFrame:
    """``rows`` (id, row, text_sha256 and ``key``) with the group of rows that share the key."""
    order = F.struct(F.col("id").isNull().alias("last"), "id", "row")
    rows.groupBy(key).agg(F.min(order).alias("first"), F.count("*").alias("group_size")).write.parquet(folder)
    groups = rows.sparkSession.read.parquet(folder)
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    large = F.col("group_size") * HOT > total
    hot = F.broadcast(groups.where(large))  # fewer than HOT rows
    found = rows.join(hot, key).unionByName(
        rows.join(hot.select(key), key, "left_anti").join(groups.where(~large), key))
    return found.select("id", F.col("first.id").alias("keep_id"), "group_size",
                        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they differ in white space only. Of equal texts the row
    with the smallest id is kept (null ids last, one of repeated rows), and
    ``keep_id`` is its id. A null text is an empty one, and all empty texts are
    equal. Other columns are ignored. Read ``docs`` from files, so that a lost
    task numbers its rows as before.
    """
    spark = docs.sparkSession
    run = new_scratch_dir(spark, "exact-copies")
    texts = docs.select(F.col(id_col).alias("id"), folded_text(F.col(text_col)).alias("text")).select(
        "id", "text", content_hash(F.col("text")).alias("content"))
    texts.select("id", "content", F.sha2("text", 256).alias("text_sha256"),
                 F.monotonically_increasing_id().alias("row")).write.parquet(f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")

    mark = F.pmod(F.xxhash64("content"), F.lit(MARKS)).alias("mark")
    repeated = rows.groupBy("content").agg(F.count("*").alias("n")).where("n > 1").select(mark).distinct()
    texts.join(F.broadcast(repeated), mark == F.col("mark"), "left_semi").groupBy("content", "text").agg(
        F.count("*")).groupBy("content").agg(F.count("*").alias("texts")).where("texts > 1").select(
        "content").write.parquet(f"{run}/collisions")
    collisions = spark.read.parquet(f"{run}/collisions")

    if not collisions.head(1):
        found = _judged(rows, "content", f"{run}/groups")
    else:  # different texts with one hash are told apart by the texts
        texts.join(collisions, "content").select(
            "id", "text", F.sha2("text", 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row")).write.parquet(f"{run}/collided")
        found = _judged(rows.join(collisions, "content", "left_anti"), "content", f"{run}/groups").union(
            _judged(spark.read.parquet(f"{run}/collided"), "text", f"{run}/text-groups"))
    return found.withColumnRenamed("id", id_col)
