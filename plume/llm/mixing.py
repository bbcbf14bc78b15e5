"""Mixes sources to target weights by weighted fair queueing.

Documents of a source queue in shuffled order. A document finishes when its
source has sent everything up to it, at the source's rate: cumulative words
divided by the source's target. Sorting all documents by finish time interleaves
the sources at their rates, and cutting the queue at the total budget gives each
source about its target. A source below its target queues again, up to a limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from plume.operators.ranking import global_rank
from plume.session import new_scratch_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Parts of each source's queue that are summed on their own, so that no task holds a whole source.
PARTS = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _place(seed: int) -> list[Column]:
    """Where a document (id, size) queues in its source: the part, and the key that orders each part."""
    key = F.xxhash64(F.lit(seed), "id", "size")
    return [F.pmod(key, F.lit(PARTS)).alias("part"), key.alias("key")]


def _targets(sources: DataFrame, repeats: int) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``: shares of all words by weight.

    No target exceeds ``repeats`` times its source. What a source cannot take
    goes to the others by weight, until nothing is left over.
    """
    limit = repeats * F.col("source_size")
    rate = 0.0
    while True:
        full = limit < F.col("weight") * rate
        total, fixed, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))
        ).first()
        after = (total - fixed) / weight if weight else rate
        if after == rate:
            return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(rate)))
        rate = after


def _cutoff(queue: DataFrame, budget: int, folder: str) -> float:
    """The latest finish time up to which the queue (finish, size) stays within ``budget`` words."""
    spark = queue.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (queue.repartitionByRange(parts, "finish").sortWithinPartitions("finish")
     .withColumn("part", F.spark_partition_id()).write.parquet(folder))
    queue = spark.read.parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = queue.groupBy("part").agg(F.sum("size").alias("size"))  # one row for each partition
    last = (sums.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
            .where(F.col("before") <= budget).orderBy(F.desc("part")).first())
    if last is None:
        return 0.0
    inside = queue.where(F.col("part") == last["part"]).groupBy("finish").agg(F.sum("size").alias("size"))
    total = F.sum("size").over(Window.orderBy("finish").rowsBetween(Window.unboundedPreceding, 0)) + last["before"]
    found = inside.select("finish", total.alias("total")).where(F.col("total") <= budget).agg(F.max("finish")).first()[0]
    if found is None:
        found = queue.where(F.col("part") < last["part"]).agg(F.max("finish")).first()[0]
    return found or 0.0


def fair_mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), repeats: int = 3, id_col: str = "doc_id",
             source_col: str = "source", text_col: str = "text", seed: int = 42) -> DataFrame:
    """One row per document: id, source, ``size`` in words, ``source_size``, ``target`` and ``taken`` words.

    Sources ordered by name, null last, take the weights in turn. ``taken`` is a
    multiple of ``size``, ``repeats`` times at most; 0 leaves the document out.
    The order within a source follows a hash of id and size, so reruns agree.
    Rows equal in id, source and size are taken alike. A null text has no words.
    """
    spark = docs.sparkSession
    run = new_scratch_dir(spark, "mix")
    rows = (docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"))
            .groupBy("id", "source", "size").agg(F.count("*").alias("rows")))
    rows.write.parquet(f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows").select("*", *_place(seed), (F.col("size") * F.col("rows")).alias("words"))

    sources = global_rank(rows.groupBy("source").agg(F.sum("words").alias("source_size")),
                          [F.col("source").asc_nulls_last()])
    turns = F.array(*(F.lit(w) for w in weights))[(F.pmod(F.col("rank") - 1, F.lit(len(weights)))).cast("int")]
    sources.select("source", "source_size", turns.alias("weight")).write.parquet(f"{run}/sources")
    sources = _targets(spark.read.parquet(f"{run}/sources"), repeats)
    budget = sources.agg(F.sum("source_size")).first()[0] or 0

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "part").agg(F.sum("words").alias("words")).select(
        F.col("source").alias("from"), F.col("part").alias("at"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    starts = starts.join(sources, F.col("from").eqNullSafe(F.col("source"))).drop("source", "weight")
    within = Window.partitionBy("source", "part").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = (rows.withColumn("sent", F.sum("words").over(within))
              .join(starts, F.col("source").eqNullSafe(F.col("from")) & (F.col("part") == F.col("at")))
              .withColumn("sent", F.col("sent") + F.col("start")))
    queued.select("id", "source", "size", "rows", "sent", "source_size", "target").write.parquet(f"{run}/queued")
    queued = spark.read.parquet(f"{run}/queued")

    # The document's finish times, once for each time that its source may queue.
    turns = F.array(*(F.lit(k) for k in range(repeats)))
    finishes = F.transform(turns, lambda k: (k * F.col("source_size") + F.col("sent")) / F.col("target"))
    queue = queued.where("size > 0 and target > 0").select(
        F.explode(finishes).alias("finish"), (F.col("size") * F.col("rows")).alias("size"))
    cutoff = _cutoff(queue, budget, f"{run}/queue")
    times = F.size(F.filter(finishes, lambda finish: finish <= cutoff))
    taken = F.when((F.col("size") > 0) & (F.col("target") > 0), times * F.col("size")).otherwise(0).cast("long")
    copies = F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int")))
    return queued.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
                         taken.alias("taken"), copies.alias("_copy")).drop("_copy")


def mixed(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
          repeats: int = 3, seed: int = 42, **options) -> DataFrame:
    """The documents that the mix takes, with all their columns and ``copies``, the times each is taken.

    Columns of any name are kept as they are, but for ``copies``, which is replaced.
    Each round through a source's queue takes the documents up to some place, so
    the last place of each round tells the copies, and no text is shuffled for them.
    """
    spark = docs.sparkSession
    place = F.struct(*_place(seed), "id", "size")
    plan = fair_mix(docs, id_col=id_col, source_col=source_col, text_col=text_col, repeats=repeats, seed=seed, **options)
    times = F.col("taken") / F.col("size")
    folder = f"{new_scratch_dir(spark, 'mix-ends')}/ends"
    (plan.where("taken > 0").select(F.col(id_col).alias("id"), F.col(source_col).alias("of_source"), "size", times.alias("times"))
     .groupBy("of_source").agg(*(F.max(F.when(F.col("times") > k, place)).alias(f"end_{k}") for k in range(repeats)))
     .write.parquet(folder))
    ends = spark.read.parquet(folder)  # one row for each source, of a size that Spark knows when it plans the join

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "copies")).alias("row"), F.col(id_col).alias("id"),
                       F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")).withColumn("place", place)
    copies = sum((F.coalesce(F.col("place") <= F.col(f"end_{k}"), F.lit(False)).cast("int") for k in range(repeats)), F.lit(0))
    return (rows.where("size > 0").join(ends, F.col("source").eqNullSafe(F.col("of_source")))
            .select("row.*", copies.alias("copies")).where(F.col("copies") > 0))
