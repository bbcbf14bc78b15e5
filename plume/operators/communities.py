"""Greedy weighted modularity communities, merged in parallel rounds.

The objective is that of Clauset, Newman and Moore (2004): start with one
community per vertex and merge adjacent communities while that raises
modularity. Merging one pair at a time would take one Spark round per vertex,
so each round merges many disjoint pairs instead (as in Riedy et al., 2011):

1. For every pair of adjacent communities ``a < b`` the gain
   ``2·W·w_ab − K_a·K_b`` is 2W² times the modularity change of merging them
   (``W`` total weight, ``K`` summed weighted degree, ``w_ab`` the weight
   between them). Only positive gains are kept.
2. Every community picks its best pair by (gain desc, a, b). Pairs picked by
   both ends merge, keeping the smaller label. The globally best pair always
   qualifies, so every round makes progress, and merged communities stay
   connected because merges follow edges. A merging pair also takes in the
   communities that picked it and that nobody picked, when a lower bound on
   the gain of the whole group is positive; without that, a hub would absorb
   only one neighbour per round.
3. Community edges (parallel weights summed, loops dropped) and ``K`` (carried
   forward, summed) are saved as one Parquet state table, and the round's
   merges beside it, which also
   cuts the plan lineage between rounds. Vertex labels are composed from the
   saved merges at the end.

The search stops when no gain is positive, so no merge of two adjacent
communities can raise modularity. A community label is always the smallest
member id, and communities are finally numbered 1, 2, ... in label order.

State lives under ``state_dir``; a round is complete once its state table is
committed, and a run that is stopped or loses executors resumes from the
last completed round.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.errors import AnalysisException

from plume.operators.graph import graph_vertices, simplify_undirected
from plume.operators.ranking import global_rank

log = logging.getLogger(__name__)


@dataclass
class CommunityResult:
    """Outcome of a community search."""

    membership: DataFrame
    rounds: int
    converged: bool
    state_dir: str


def _round_dir(state_dir: str, r: int) -> str:
    return f"{state_dir}/round={r:05d}"


def _complete(spark: SparkSession, path: str) -> bool:
    """True once a Parquet folder's write job has committed (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def _last_complete_round(spark: SparkSession, state_dir: str) -> int | None:
    """The highest round whose state is fully written, or None for a fresh start."""
    if not _complete(spark, f"{_round_dir(state_dir, 0)}/state"):
        return None
    r = 0
    while _complete(spark, f"{_round_dir(state_dir, r + 1)}/state"):
        r += 1
    return r


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _state_rows(cedges: DataFrame, comm: DataFrame) -> DataFrame:
    """One table per round: community edges ``(a, b, w)`` and, with ``b`` NULL,
    each community's summed degree ``(a = c, w = K)``. One write per round."""
    return cedges.select("a", "b", "w").unionByName(
        comm.select(F.col("c").alias("a"), F.lit(None).cast("string").alias("b"), F.col("K").alias("w")))


def _read_state(spark: SparkSession, round_dir: str) -> tuple[DataFrame, DataFrame]:
    state = spark.read.parquet(f"{round_dir}/state")
    cedges = state.where(F.col("b").isNotNull())
    comm = state.where(F.col("b").isNull()).select(F.col("a").alias("c"), F.col("w").alias("K"))
    return cedges, comm


def _initial_state(spark: SparkSession, edges: DataFrame, state_dir: str, start: DataFrame | None) -> None:
    d = _round_dir(state_dir, 0)
    cedges = _write(simplify_undirected(edges), f"{d}/simple")
    ends = cedges.select(F.explode(F.array(
        F.struct(F.col("a").alias("c"), F.col("w").alias("k")),
        F.struct(F.col("b").alias("c"), F.col("w").alias("k")))).alias("x"))
    degrees = ends.groupBy("x.c").agg(F.sum("x.k").alias("K"))
    labels = graph_vertices(edges).select("vertex", F.col("vertex").alias("label"))
    if start is not None:
        first = start.groupBy("community").agg(F.min("vertex").alias("first"))
        labels = labels.join(start.join(first, "community").select("vertex", "first"), "vertex", "left").select(
            "vertex", F.coalesce("first", "label").alias("label"))
    labels = _write(labels, f"{d}/labels")
    _write(cedges.agg(F.coalesce(F.sum("w"), F.lit(0.0)).alias("total_weight")), f"{d}/total")
    if start is not None:
        grouped = labels.where(F.col("vertex") != F.col("label")).select(F.col("label").alias("a"), F.col("vertex").alias("b"))
        cedges, degrees = _merged(cedges, degrees, grouped)
    _write(_state_rows(cedges, degrees), f"{d}/state")


def _best_picks(cedges: DataFrame, comm: DataFrame, total_weight: float) -> DataFrame:
    """Each community's best positive-gain pair by (gain desc, a, b): ``c``, the pair
    ``pa < pb``, the ``partner``, the pair weight ``w`` and the community's ``K``."""
    ka = comm.select(F.col("c").alias("a"), F.col("K").alias("Ka"))
    kb = comm.select(F.col("c").alias("b"), F.col("K").alias("Kb"))
    scored = (cedges.join(ka, "a").join(kb, "b")
              .select("a", "b", "w", "Ka", "Kb",
                      (2 * F.lit(total_weight) * F.col("w") - F.col("Ka") * F.col("Kb")).alias("gain"))
              .where(F.col("gain") > 0))
    pick = F.struct((-F.col("gain")).alias("g"), F.col("a"), F.col("b"))
    offers = scored.select(F.explode(F.array(
        F.struct(F.col("a").alias("c"), F.struct(pick.alias("p"), F.col("b").alias("partner"), "w",
                                                 F.col("Ka").alias("K")).alias("o")),
        F.struct(F.col("b").alias("c"), F.struct(pick.alias("p"), F.col("a").alias("partner"), "w",
                                                 F.col("Kb").alias("K")).alias("o")))).alias("x"))
    best = offers.groupBy(F.col("x.c").alias("c")).agg(F.min("x.o").alias("o"))
    return best.select("c", F.col("o.p.a").alias("pa"), F.col("o.p.b").alias("pb"),
                       F.col("o.partner").alias("partner"), F.col("o.w").alias("w"), F.col("o.K").alias("K"))


def round_merges(best: DataFrame, total_weight: float) -> DataFrame:
    """The round's merges as ``(a, b)``: community ``b`` takes label ``a``.

    Pairs picked by both ends always merge. Each such pair is extended by its
    pure leaves (communities that picked one of its ends and that nobody
    picked); the extended group merges as a whole when a lower bound on its
    gain, ``2W·(known weights) − Σ K_x·K_y`` over the member pairs not counted,
    is positive, so a hub can absorb many neighbours in one round.
    """
    mutual = (best.groupBy("pa", "pb").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 2)
              .select("pa", "pb"))
    ends = best.join(mutual, ["pa", "pb"]).select(
        F.col("pa").alias("g"), F.col("c").alias("member"), "K", (F.col("w") * 0.5).alias("w"),
        F.lit(True).alias("in_pair"))
    picked = best.select(F.col("partner").alias("c")).distinct()
    leaves = (best.join(picked, "c", "left_anti")
              .join(ends.select(F.col("member").alias("partner"), "g"), "partner")
              .select("g", F.col("c").alias("member"), "K", "w", F.lit(False).alias("in_pair")))
    members = ends.unionByName(leaves)
    stats = members.groupBy("g").agg(
        F.sum("w").alias("sw"), F.sum("K").alias("sk"), F.sum(F.col("K") * F.col("K")).alias("sk2"),
        F.min("member").alias("label"))
    bound = 2 * F.lit(total_weight) * F.col("sw") - (F.col("sk") * F.col("sk") - F.col("sk2")) / 2
    stats = stats.select("g", "label", (bound > 0).alias("whole"))
    joined = members.join(stats, "g").where(F.col("whole") | F.col("in_pair"))
    target = F.when(F.col("whole"), F.col("label")).otherwise(F.col("g"))
    return joined.select(target.alias("a"), F.col("member").alias("b")).where(F.col("a") != F.col("b"))


def _relabel(col: str, merges: DataFrame, alias: str) -> tuple[DataFrame, F.Column]:
    m = merges.select(F.col("b").alias(f"_old_{alias}"), F.col("a").alias(f"_new_{alias}"))
    return m, F.coalesce(F.col(f"_new_{alias}"), F.col(col))


def _merged(cedges: DataFrame, comm: DataFrame, merges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Community edges and summed degrees once every ``b`` of ``merges`` carries the label ``a``."""
    ma, new_a = _relabel("a", merges, "a")
    mb, new_b = _relabel("b", merges, "b")
    moved = (cedges.join(ma, cedges.a == ma._old_a, "left").join(mb, cedges.b == mb._old_b, "left")
             .select(new_a.alias("x"), new_b.alias("y"), "w").where(F.col("x") != F.col("y")))
    new_edges = moved.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(
        F.sum("w").alias("w"))
    mc, new_c = _relabel("c", merges, "c")
    return new_edges, comm.join(mc, comm.c == mc._old_c, "left").groupBy(new_c.alias("c")).agg(F.sum("K").alias("K"))


def _next_state(spark: SparkSession, state_dir: str, r: int, merges: DataFrame) -> None:
    cur, nxt = _round_dir(state_dir, r), _round_dir(state_dir, r + 1)
    _write(_state_rows(*_merged(*_read_state(spark, cur), merges)), f"{nxt}/state")


def final_labels(spark: SparkSession, state_dir: str, rounds: int) -> DataFrame:
    """Vertex labels after ``rounds`` rounds, composed from the saved merge tables.

    Each round's merges are small (at most half the communities), so they join
    the vertex table by broadcast and the composition costs no shuffle.
    """
    labels = spark.read.parquet(f"{_round_dir(state_dir, 0)}/labels")
    for r in range(1, rounds + 1):
        m, new_label = _relabel("label", spark.read.parquet(f"{_round_dir(state_dir, r)}/merges"), "l")
        labels = labels.join(m, labels.label == m._old_l, "left").select("vertex", new_label.alias("label"))
        if r % 8 == 0 and r < rounds:
            labels = _write(labels, f"{_round_dir(state_dir, r)}/labels")
    return labels


def greedy_communities(edges: DataFrame, state_dir: str, max_rounds: int | None = None,
                       start: DataFrame | None = None) -> CommunityResult:
    """Communities of the undirected graph of ``edges`` (``v1, v2, weight``).

    Every vertex starts alone, or in its community of ``start`` (``vertex, community``).

    ``state_dir`` must be on storage every executor and the driver can reach
    (the session's checkpoint folder is the usual parent). A rerun with the same
    ``state_dir`` continues from the last completed round. If ``max_rounds``
    stops the search first, ``converged`` is False and a warning is logged.
    """
    spark = edges.sparkSession
    last = _last_complete_round(spark, state_dir)
    if last is None:
        _initial_state(spark, edges, state_dir, start)
        last = 0
    r, converged = last, False
    total = float(spark.read.parquet(f"{_round_dir(state_dir, 0)}/total").first()["total_weight"])
    while not converged and (max_rounds is None or r < max_rounds):
        cur, nxt = _round_dir(state_dir, r), _round_dir(state_dir, r + 1)
        best = _best_picks(*_read_state(spark, cur), total)
        merges = _write(round_merges(best, total), f"{nxt}/merges")
        n = merges.count()
        log.info("community round %d: %d merges", r + 1, n)
        if n == 0:
            converged = True
            break
        _next_state(spark, state_dir, r, merges)
        r += 1
    if not converged:
        log.warning("community search stopped by the round limit after %d rounds; "
                    "merges with positive gain remain", r)
    labels = final_labels(spark, state_dir, r)
    numbers = global_rank(labels.select("label").distinct(), [F.col("label").asc()], "community")
    membership = labels.join(numbers, "label").select("vertex", F.col("community").cast("bigint"))
    return CommunityResult(membership, r, converged, state_dir)


def changed_pairs(before: DataFrame, now: DataFrame) -> DataFrame:
    """Vertex pairs ``v1, v2`` whose summed weight differs between two edge lists, absent ones included."""
    old, new = simplify_undirected(before).withColumnRenamed("w", "old"), simplify_undirected(now)
    return old.join(new, ["a", "b"], "full").where(~F.col("old").eqNullSafe(F.col("w"))).select(
        F.col("a").alias("v1"), F.col("b").alias("v2"))


def untouched_communities(saved: DataFrame, changed: DataFrame) -> DataFrame:
    """The rows of ``saved`` (``vertex, community``) whose community has no end of a ``changed`` pair."""
    touched = saved.join(graph_vertices(changed), "vertex", "left_semi").select("community").distinct()
    return saved.join(touched, "community", "left_anti").select("vertex", "community")


def regroup_communities(edges: DataFrame, changed: DataFrame, saved: DataFrame, state_dir: str,
                        max_rounds: int | None = None) -> CommunityResult:
    """Communities of ``edges`` found from the ``saved`` ones of an earlier state of the graph.

    ``changed`` names every pair whose edge is new, gone or of another weight
    since then (see :func:`changed_pairs`). Communities at their ends are taken
    apart and searched again; all others start whole and can only grow, so the
    rounds handle the surroundings of the changes and not the whole graph.
    """
    return greedy_communities(edges, state_dir, max_rounds, untouched_communities(saved, changed))
