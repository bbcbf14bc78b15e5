"""Graph operators over edge and vertex DataFrames.

Edges are ``(v1, v2, weight)`` rows; vertices are implied by their endpoints.
Nothing is collected: degrees, contractions and prunings are joins and
aggregates, so they scale with the edge table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def clean_edges(edges: DataFrame) -> DataFrame:
    """Rows with a weight, ids trimmed of blanks; loops and repeats stay separate edges."""
    return edges.where(F.col("weight").isNotNull()).select(
        F.trim("v1").alias("v1"), F.trim("v2").alias("v2"), F.col("weight").cast("double").alias("weight"))


def null_weight_edges(edges: DataFrame) -> DataFrame:
    """Rows without a weight, for quarantine."""
    return edges.where(F.col("weight").isNull())


def endpoints(edges: DataFrame) -> DataFrame:
    """One row per edge end: a self-loop gives its vertex twice."""
    return edges.select(F.explode(F.array("v1", "v2")).alias("vertex"))


def graph_vertices(edges: DataFrame) -> DataFrame:
    """The distinct endpoints."""
    return endpoints(edges).distinct()


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Unweighted degree: edges starting plus edges ending at each vertex."""
    return endpoints(edges).groupBy("vertex").agg(F.count(F.lit(1)).alias("degree"))


def simplify_directed(edges: DataFrame) -> DataFrame:
    """Drops self-loops and sums the weights of parallel edges, orientation kept."""
    return edges.where(F.col("v1") != F.col("v2")).groupBy("v1", "v2").agg(F.sum("weight").alias("weight"))


def simplify_undirected(edges: DataFrame) -> DataFrame:
    """Drops self-loops and sums weights per unordered pair; ``a < b`` by string order."""
    canon = edges.where(F.col("v1") != F.col("v2")).select(
        F.least("v1", "v2").alias("a"), F.greatest("v1", "v2").alias("b"), "weight")
    return canon.groupBy("a", "b").agg(F.sum("weight").alias("w"))


def strong_edges(edges: DataFrame, min_weight: float = 10) -> DataFrame:
    """Unordered pairs whose summed weight reaches ``min_weight``; ``v1`` is the larger id."""
    s = simplify_undirected(edges)
    return s.where(F.col("w") >= min_weight).select(F.col("b").alias("v1"), F.col("a").alias("v2"),
                                                    F.col("w").alias("weight"))


def weighted_adjacency(edges: DataFrame) -> DataFrame:
    """Sparse symmetric adjacency: both orientations of every edge, loops once."""
    both = edges.select(F.explode(F.when(
        F.col("v1") == F.col("v2"), F.array(F.struct(F.col("v1").alias("r"), F.col("v2").alias("c"))))
        .otherwise(F.array(F.struct(F.col("v1").alias("r"), F.col("v2").alias("c")),
                           F.struct(F.col("v2").alias("r"), F.col("v1").alias("c"))))).alias("e"), "weight")
    return both.groupBy(F.col("e.r").alias("row_id"), F.col("e.c").alias("col_id")).agg(
        F.sum("weight").alias("weight"))


def first_membership(groups: DataFrame) -> DataFrame:
    """One community per vertex: that of its row with the smallest ``row_no``.

    ``min_by`` is combined map-side, so a vertex listed many times never
    gathers its rows in one place.
    """
    return groups.groupBy("vertex").agg(F.min_by("community", "row_no").alias("community"))


def label_edges(edges: DataFrame, membership: DataFrame, how: str = "left") -> DataFrame:
    """Each edge with the community of both ends, ``c1``/``c2`` (NULL if unknown with ``left``)."""
    m1 = membership.select(F.col("vertex").alias("v1"), F.col("community").alias("c1"))
    m2 = membership.select(F.col("vertex").alias("v2"), F.col("community").alias("c2"))
    return edges.join(m1, "v1", how).join(m2, "v2", how).select("c1", "c2", "weight")


def contract_graph(edges: DataFrame, membership: DataFrame, directed: bool = True) -> DataFrame:
    """Graph of communities: mean weight per ordered (or, undirected, unordered) pair; loops kept."""
    lab = label_edges(edges, membership, "inner")
    if not directed:
        lab = lab.select(F.least("c1", "c2").alias("c1"), F.greatest("c1", "c2").alias("c2"), "weight")
    return lab.groupBy(F.col("c1").alias("v1"), F.col("c2").alias("v2")).agg(F.avg("weight").alias("weight"))


def drop_loops(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("v1") != F.col("v2"))


def community_degrees(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Degree of each community over distinct directed community pairs after loop removal.

    Communities whose only pairs were loops stay, with degree 0.
    """
    pairs = label_edges(edges, membership, "inner").select(
        F.col("c1").alias("v1"), F.col("c2").alias("v2")).distinct()
    verts = pairs.select(F.explode(F.array("v1", "v2")).alias("community")).distinct()
    deg = endpoints(drop_loops(pairs)).groupBy(F.col("vertex").alias("community")).agg(
        F.count(F.lit(1)).alias("degree"))
    return verts.join(deg, "community", "left").select("community", F.coalesce("degree", F.lit(0)).alias("degree"))


def drop_isolated(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Communities that still touch an edge once community loops are removed."""
    return community_degrees(edges, membership).where(F.col("degree") > 0).select("community")


def prune_low_degree(graph: DataFrame, max_degree: int = 2) -> DataFrame:
    """One pass: removes edges whose two ends both have degree <= ``max_degree``."""
    deg = endpoints(graph).groupBy("vertex").agg(F.count(F.lit(1)).alias("d"))
    low = deg.where(F.col("d") <= max_degree).select("vertex")
    doomed = (graph.join(low.withColumnRenamed("vertex", "v1"), "v1", "left_semi")
              .join(low.withColumnRenamed("vertex", "v2"), "v2", "left_semi").select("v1", "v2"))
    return graph.join(doomed, ["v1", "v2"], "left_anti")


def modularity(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Modularity of a membership on the undirected, loop-free, summed graph.

    Q = sum over communities of in_c / W - (K_c / 2W)^2, with one output row:
    modularity, n_communities, total_weight.
    """
    lab = label_edges(drop_loops(edges), membership, "inner")
    per_c = lab.select(F.explode(F.array(
        F.struct(F.col("c1").alias("c"), F.col("weight").alias("k"),
                 F.when(F.col("c1") == F.col("c2"), F.col("weight")).otherwise(F.lit(0.0)).alias("inside")),
        F.struct(F.col("c2").alias("c"), F.col("weight").alias("k"), F.lit(0.0).alias("inside")),
    )).alias("x")).groupBy("x.c").agg(F.sum("x.k").alias("K"), F.sum("x.inside").alias("inside"))
    totals = per_c.agg(
        F.sum("inside").alias("_in"), (F.sum("K") / 2).alias("W"), F.sum(F.col("K") * F.col("K")).alias("_kk"),
        F.count(F.lit(1)).alias("n_communities"))
    return totals.select(
        (F.col("_in") / F.col("W") - F.col("_kk") / (4 * F.col("W") * F.col("W"))).alias("modularity"),
        "n_communities", F.col("W").alias("total_weight"))


def community_sizes(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Members per community, how many are graph vertices, and the weight inside it."""
    verts = graph_vertices(edges).withColumn("_in", F.lit(1))
    members = membership.join(verts, "vertex", "left").groupBy("community").agg(
        F.count(F.lit(1)).alias("members"), F.count("_in").alias("in_graph"))
    inside = (label_edges(drop_loops(edges), membership, "inner").where(F.col("c1") == F.col("c2"))
              .groupBy(F.col("c1").alias("community")).agg(F.sum("weight").alias("internal_weight")))
    return members.join(inside, "community", "left").select(
        "community", "members", "in_graph", F.coalesce("internal_weight", F.lit(0.0)).alias("internal_weight"))
