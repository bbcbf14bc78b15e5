"""The standing of each vertex in an undirected weighted graph (PageRank).

A score is a fixed share for every vertex plus what its neighbours pass on, each
in proportion to its edges' weights. In an undirected graph the plain iteration
has real eigenvalues within ``damping`` of zero, so Chebyshev's weights speed it
up: some 15 rounds give what plain rounds reach after 50. A round is one join of
the edges with the scores and one aggregate; its result is saved, which cuts the
plan and lets a round survive lost executors. The edges stay where they are, and
each round deals the scores out to them: none pass through the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from plume.operators.graph import simplify_undirected

log = logging.getLogger(__name__)


@dataclass
class Influence:
    """``scores`` (``vertex, score``), the rounds taken, and whether the scores settled."""

    scores: DataFrame
    rounds: int
    settled: bool


def next_scores(shares: DataFrame, scores: DataFrame, fixed: float, damping: float, step: float) -> DataFrame:
    """One round: ``plain`` scores, how far each ``moved``, and the ``score`` and ``earlier`` one to go on with."""
    scores = scores.hint("shuffle_hash")  # a broadcast would collect all scores twice a round
    passed = shares.join(scores, "vertex").groupBy(F.col("to").alias("vertex")).agg(
        F.sum(F.col("share") * F.col("score")).alias("passed"))
    found = passed.join(scores, "vertex").withColumn("plain", fixed + damping * F.col("passed"))
    return found.select("vertex", "plain", F.abs(F.col("plain") - F.col("score")).alias("moved"), F.col("score").alias("earlier"),
                        (F.col("earlier") + step * (F.col("plain") - F.col("earlier"))).alias("score"))


def influence(edges: DataFrame, state_dir: str, damping: float = 0.85, tolerance: float = 2e-4,
              max_rounds: int = 100) -> Influence:
    """Scores of all vertices with a neighbour; each is within ``tolerance`` of its own exact value.

    ``edges`` are ``v1, v2, weight``; loops and weights that are not finite
    numbers above 0 are left out, parallel edges are summed. The rounds stop when
    one moves no score by more than ``tolerance`` of the fixed share: what later
    rounds could still add is then within ``tolerance`` of each score. If
    ``max_rounds`` ends the search first, ``settled`` is False and a warning is
    logged. ``state_dir`` is a new folder on storage that all machines share.
    """
    spark = edges.sparkSession
    usable = edges.where((F.col("weight") > 0) & (F.col("weight") < float("inf")))
    simplify_undirected(usable).write.parquet(f"{state_dir}/edges")
    pairs = spark.read.parquet(f"{state_dir}/edges")
    both = pairs.select("a", "b", "w").union(pairs.select("b", "a", "w")).toDF("vertex", "to", "w")
    both.groupBy("vertex").agg(F.sum("w").alias("degree")).write.parquet(f"{state_dir}/degrees")
    degrees = spark.read.parquet(f"{state_dir}/degrees")
    size, total = degrees.agg(F.count("*"), F.sum("degree")).first()
    if not size:
        return Influence(degrees.select("vertex", F.col("degree").alias("score")), 0, True)
    both.join(degrees.hint("shuffle_hash"), "vertex").select("vertex", "to", (F.col("w") / F.col("degree")).alias("share")).write.parquet(
        f"{state_dir}/shares")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = spark.read.parquet(f"{state_dir}/shares").repartition(tasks, "vertex").persist()

    fixed, step = (1 - damping) / size, 1.0
    scores = degrees.select("vertex", (F.col("degree") / total).alias("score"), F.lit(0.0).alias("earlier"))
    for number in range(1, max_rounds + 1):
        next_scores(shares, scores, fixed, damping, step).write.parquet(f"{state_dir}/round={number:04d}")
        scores = spark.read.parquet(f"{state_dir}/round={number:04d}")
        settled = scores.agg(F.max("moved")).first()[0] <= tolerance * fixed
        if settled:
            break
        step = 1 / (1 - damping**2 * step / (2 if number == 1 else 4))
    shares.unpersist()
    if not settled:
        log.warning("the scores had not settled when the limit of %d rounds stopped them", max_rounds)
    return Influence(scores.select("vertex", F.col("plain").alias("score")), number, settled)
