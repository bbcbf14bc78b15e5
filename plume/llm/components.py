"""Connected components of a graph given as links, in rounds of joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from plume.session import new_scratch_dir


def components(links: DataFrame, run: str | None = None) -> DataFrame:
    """Every node of ``links`` (a, b) with the smallest node it can reach, as (node, root).

    Rounds alternate large-star and small-star steps: each node hands its larger,
    then its smaller neighbours to the smallest one it knows, until every
    component is a star around its smallest node. Rounds are few (about the
    logarithm of the longest chain) and each is written to the shared scratch
    folder, or to ``run``, so lost executors cost one round. A link with a null end is ignored.
    """
    spark = links.sparkSession
    run = run or new_scratch_dir(spark, "components")
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before, step = None, 0
    while True:
        edges.write.parquet(f"{run}/{step}")
        edges = spark.read.parquet(f"{run}/{step}")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        before, step = state, step + 1
        around = edges.union(edges.select("v", "u"))
        least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = around.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least).distinct())
