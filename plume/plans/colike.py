"""Co-like jobs: like lines to validated records, pairs, weights and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from plume.operators import graph as go
from plume.operators import likes as lo
from plume.operators.ranking import top_k_per_group, top_k_ranked
from plume.sources.readers import read_like_lines, read_table
from plume.sources.writers import write_json_lines, write_lines


def like_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "like_lines")


def records(spark: SparkSession, base: str) -> DataFrame:
    """Valid like records: ``line_id``, ``fetched_at``, ``blogs``."""
    return lo.valid_records(like_lines(spark, base))


def valid_like_records(spark: SparkSession, base: str) -> DataFrame:
    """Each valid record's blog list in order, with its length."""
    r = records(spark, base)
    return r.select("line_id", "fetched_at", "blogs", F.size("blogs").alias("n_likes"))


def valid_like_records_job(spark: SparkSession, base: str, output_path: str, quarantine_path: str) -> None:
    """Writes valid records as Parquet and every invalid line with its reason."""
    checked = lo.validate_like_lines(like_lines(spark, base))
    good = checked.where(F.col("reason").isNull())
    good.select("line_id", "fetched_at", "blogs", F.size("blogs").alias("n_likes")).write.mode(
        "errorifexists").parquet(output_path)
    write_json_lines(checked.where(F.col("reason").isNotNull()).select(
        "line_id", F.col("doc").alias("text"), "reason"), quarantine_path)


def like_reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected like lines per reason."""
    rej = lo.rejected_lines(like_lines(spark, base))
    return rej.groupBy("reason").agg(F.count(F.lit(1)).alias("n_lines"))


def distinct_record_likes(spark: SparkSession, base: str) -> DataFrame:
    """One row per valid record and distinct blog it likes."""
    r = records(spark, base)
    return r.select("line_id", F.explode(F.array_distinct("blogs")).alias("blog"))


def multi_like_records(spark: SparkSession, base: str) -> DataFrame:
    """Valid records naming at least two distinct blogs."""
    r = records(spark, base).select("line_id", F.size(F.array_distinct("blogs")).alias("n_distinct"))
    return r.where(F.col("n_distinct") >= 2)


def record_blog_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every pair of distinct blogs within each record; ``v1`` is the larger name."""
    return lo.record_pairs(records(spark, base), larger_first=True, keep=("line_id",))


def blog_like_counts(spark: SparkSession, base: str) -> DataFrame:
    """Likes per blog, repeats within a list included."""
    return lo.blog_like_counts(records(spark, base))


def colike_edges_of(recs: DataFrame, min_weight: int = 10) -> DataFrame:
    """Thresholded co-like edges, ``v1`` the larger name.

    Names seen in fewer than ``min_weight`` records are dropped first; that is
    exact, and it keeps long records from exploding into pairs that cannot
    survive the threshold.
    """
    if min_weight > 1:
        recs = lo.pruned_records(recs, min_weight)
    return lo.pair_weights(recs, larger_first=True, min_weight=min_weight)


def colike_edges(spark: SparkSession, base: str, min_weight: int = 10) -> DataFrame:
    """Pairs of blogs liked together in at least ``min_weight`` records."""
    return colike_edges_of(records(spark, base), min_weight)


def colike_edges_pruned(spark: SparkSession, base: str, min_weight: int = 10) -> DataFrame:
    """The co-like edges whose two blogs both have a saved community, with both communities."""
    members = go.first_membership(read_table(spark, base, "blog_groups"))
    c1, c2 = (members.select(F.col("vertex").alias(v), F.col("community").alias(c)) for v, c in (("v1", "c1"), ("v2", "c2")))
    return colike_edges(spark, base, min_weight).join(c1, "v1").join(c2, "v2").select("v1", "v2", "weight", "c1", "c2")


def colike_edges_job(spark: SparkSession, input_path: str, output_path: str, min_weight: int = 10) -> None:
    """Reads like lines (Parquet table or JSON-lines text), skips invalid ones and writes
    ``v1, v2,<TAB>weight`` lines into a new output folder."""
    lines = read_like_lines(spark, input_path)
    write_lines(lo.edge_lines(colike_edges_of(lo.valid_records(lines), min_weight)), output_path)


def colike_edge_lines(spark: SparkSession, base: str) -> DataFrame:
    """The thresholded edges as ``v1, v2,<TAB>weight`` text lines."""
    return lo.edge_lines(colike_edges(spark, base))


def colike_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    """Unthresholded pair weights, ``v1`` the smaller name."""
    return lo.pair_weights(records(spark, base), larger_first=False)


def colike_pair_counts_as_written(spark: SparkSession, base: str) -> DataFrame:
    """The historical keying of pairs by list position, self-pairs included."""
    return lo.pairs_as_written(records(spark, base))


def pair_documents(pairs: DataFrame) -> DataFrame:
    """Pairs as documents ``{_id: {v1, v2}, value}`` with a double value."""
    return pairs.select(F.struct("v1", "v2").alias("_id"), F.col("weight").cast("double").alias("value"))


def pair_collection_export(spark: SparkSession, base: str) -> DataFrame:
    """Co-like pair counts as documents keyed by the pair."""
    return pair_documents(colike_pair_counts(spark, base))


def pair_collection_export_job(spark: SparkSession, base: str, output_path: str) -> None:
    """Replaces the JSON-lines export of pair documents."""
    write_json_lines(pair_collection_export(spark, base), output_path, mode="overwrite")


def top_colike_neighbors(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """For each blog, its ``k`` most frequent co-liked partners."""
    w = lo.pair_weights(records(spark, base), larger_first=False)
    both = w.select(F.col("v1").alias("blog"), F.col("v2").alias("neighbor"), "weight").unionByName(
        w.select(F.col("v2").alias("blog"), F.col("v1").alias("neighbor"), "weight"))
    return top_k_per_group(both, ["blog"], [F.col("weight").desc(), F.col("neighbor").asc()], k,
                           spread=F.col("neighbor"))


def approx_top_blogs(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` most liked blogs with their like counts, ranked.

    The counts come from a partial-then-final aggregate: each task combines its
    own likes before the shuffle, so even a blog holding a third of all likes
    adds only one row per task to the exchange. Exact counts are within any
    error bound an estimate would be allowed.
    """
    counts = lo.blog_like_counts(records(spark, base))
    return top_k_ranked(counts, [F.col("like_count").desc(), F.col("blog").asc()], k)


def community_top_blogs(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The ``k`` most liked member blogs of every saved community."""
    counts = lo.blog_like_counts(records(spark, base))
    members = go.first_membership(read_table(spark, base, "blog_groups"))
    joined = members.join(counts, members.vertex == counts.blog).select("community", "blog", "like_count")
    return top_k_per_group(joined, ["community"], [F.col("like_count").desc(), F.col("blog").asc()], k,
                           spread=F.col("blog")).select("community", "blog", "like_count", "rank")
