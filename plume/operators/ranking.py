"""Ordering, top-k and ranking operators.

Top-k runs as Spark's ``TakeOrderedAndProject``: each task keeps its own k best
rows and only k rows per task reach the final merge, so no full sort happens.
Full rankings and per-group top-k are written so that no single task has to
hold a whole table or a whole (possibly huge) group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from plume.session import checkpoint_root


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` without a global sort."""
    return df.orderBy(*order).limit(k)


def top_k_ranked(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Top ``k`` rows with a 1-based position; the window sees at most ``k`` rows."""
    top = top_k(df, order, k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def argmax(df: DataFrame, value: str, key: str) -> DataFrame:
    """The row with the largest ``value``, ties broken by the smaller ``key``."""
    return top_k(df, [F.col(value).desc(), F.col(key).asc()], 1)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Every row with its 1-based position in ``order`` (which must be a total order).

    The rows are range-partitioned and sorted within each partition, numbered
    inside their partition, and shifted by the sizes of all earlier partitions.
    Only one row per partition (its size) is combined in a single place, so the
    ranking scales with the cluster instead of running in one task. The sorted
    rows are checkpointed so both passes see the same partitioning.
    """
    checkpoint_root(df.sparkSession)
    n = num_partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    sorted_df = df.repartitionByRange(int(n), *order).sortWithinPartitions(*order)
    # monotonically_increasing_id is (partition << 33) + position, so the position
    # inside the sorted partition is recovered without leaving the JVM.
    part = F.spark_partition_id()
    numbered = (sorted_df
                .withColumn("_part", part)
                .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33))
                .checkpoint(eager=True))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    ranked = numbered.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, (F.col("_off") + F.col("_pos") + 1).cast("bigint")).drop("_part", "_pos", "_off")


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", spread: Column | None = None, buckets: int = 32) -> DataFrame:
    """The first ``k`` rows of every group in ``order`` (a total order within a group).

    A hot group is first split into ``buckets`` sub-groups by ``spread`` (a
    column that varies within the group), each keeps its own top ``k``, and the
    final ranking then sees at most ``k * buckets`` rows per group.
    """
    if spread is not None:
        salted = df.withColumn("_bucket", F.pmod(F.hash(spread), F.lit(buckets)))
        w1 = Window.partitionBy(*group, "_bucket").orderBy(*order)
        df = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_bucket")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
