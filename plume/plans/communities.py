"""Community detection jobs: edges to communities to a graph of communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from plume.operators import graph as go
from plume.operators import likes as lo
from plume.operators.communities import CommunityResult, greedy_communities as find_communities
from plume.plans.colike import colike_edges_of
from plume.plans.graphs import edges_table, saved_community_graph_of
from plume.session import new_scratch_dir, table_path
from plume.sources.readers import read_like_lines, read_table
from plume.sources.writers import write_lines, write_membership_csv


def communities_job(edges: DataFrame, output_dir: str, state_dir: str,
                    max_rounds: int | None = None) -> tuple[CommunityResult, DataFrame]:
    """Finds communities, saves them as ``output_dir/membership`` (CSV with vertex, group)
    and the community graph as ``output_dir/graph`` (Parquet); returns both, read back."""
    spark = edges.sparkSession
    result = find_communities(edges, state_dir, max_rounds)
    membership = result.membership
    membership.write.mode("overwrite").parquet(f"{output_dir}/membership.parquet")
    membership = spark.read.parquet(f"{output_dir}/membership.parquet")
    write_membership_csv(membership, f"{output_dir}/membership")
    graph = saved_community_graph_of(edges, membership)
    graph.write.mode("overwrite").parquet(f"{output_dir}/graph")
    return CommunityResult(membership, result.rounds, result.converged, state_dir), spark.read.parquet(
        f"{output_dir}/graph")


def greedy_communities(spark: SparkSession, base: str) -> DataFrame:
    """Every blog of the edge list with its greedy-modularity community number."""
    run = new_scratch_dir(spark, "communities")
    result, _ = communities_job(edges_table(spark, base), f"{run}/out", f"{run}/state")
    return result.membership


def community_graph(spark: SparkSession, base: str) -> DataFrame:
    """Communities found in the edge list, collapsed into a graph with mean edge weights."""
    run = new_scratch_dir(spark, "community-graph")
    _, graph = communities_job(edges_table(spark, base), f"{run}/out", f"{run}/state")
    return graph


def community_graph_undirected(spark: SparkSession, base: str) -> DataFrame:
    """The graph of found communities with one edge for each pair: the mean weight in either direction."""
    edges = edges_table(spark, base)
    run = new_scratch_dir(spark, "community-graph")
    result, _ = communities_job(edges, f"{run}/out", f"{run}/state")
    return go.contract_graph(edges, result.membership, directed=False).where("v1 <> v2")


def likes_to_community_graph_job(spark: SparkSession, like_lines: DataFrame, output_dir: str,
                                 state_dir: str, min_weight: int = 10,
                                 max_rounds: int | None = None) -> DataFrame:
    """Like lines to edge lines, communities, saved membership and community graph."""
    edges = colike_edges_of(lo.valid_records(like_lines), min_weight)
    edges.write.mode("overwrite").parquet(f"{output_dir}/edges.parquet")
    edges = spark.read.parquet(f"{output_dir}/edges.parquet")
    write_lines(lo.edge_lines(edges), f"{output_dir}/edge_lines", mode="overwrite")
    edges = edges.select("v1", "v2", F.col("weight").cast("double").alias("weight"))
    _, graph = communities_job(edges, output_dir, state_dir, max_rounds)
    return graph


def likes_to_community_graph(spark: SparkSession, base: str) -> DataFrame:
    """The whole chain from like records to a graph of communities."""
    run = new_scratch_dir(spark, "likes-communities")
    return likes_to_community_graph_job(spark, read_table(spark, base, "like_lines"), f"{run}/out", f"{run}/state")


def matched_groupings(membership: DataFrame, groups: DataFrame) -> DataFrame:
    """Each blog's new community beside its saved one and the saved one that is most frequent in the new (ties: smallest)."""
    saved = go.first_membership(groups).withColumnRenamed("community", "saved")
    both = membership.join(saved, "vertex", "left")
    overlaps = both.where(F.col("saved").isNotNull()).groupBy("community", "saved").agg(F.count("*").alias("n"))
    best = overlaps.groupBy("community").agg(F.min(F.struct((-F.col("n")).alias("order"), "saved")).alias("best"))
    return both.join(best, "community", "left").select(
        F.col("vertex").alias("blog"), "community", "saved", F.col("best.saved").alias("matched"))


def compare_groupings_job(spark: SparkSession, likes_path: str, groups: DataFrame, output_dir: str, min_weight: int = 10) -> DataFrame:
    """Regroups blogs from like lines (a folder of text files, or a Parquet table), saves the new membership
    as CSV under ``output_dir`` and returns it beside the saved groups.

    A rerun with the same ``output_dir`` goes on from the last finished round.
    """
    likes_to_community_graph_job(spark, read_like_lines(spark, likes_path), output_dir, f"{output_dir}/_state", min_weight)
    return matched_groupings(spark.read.parquet(f"{output_dir}/membership.parquet"), groups)


def compare_groupings(spark: SparkSession, base: str) -> DataFrame:
    """Blogs regrouped from the raw like lines, with their saved communities, to see which blogs moved."""
    run = new_scratch_dir(spark, "groupings")
    return compare_groupings_job(spark, table_path(base, "like_lines"), read_table(spark, base, "blog_groups"), f"{run}/out")
