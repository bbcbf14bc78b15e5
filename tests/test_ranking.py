import random

from pyspark.sql import functions as F

from plume.operators.ranking import global_rank, top_k_per_group


def test_global_rank_is_a_dense_total_order(spark):
    rnd = random.Random(7)
    rows = [(f"k{i:04d}", rnd.randint(0, 30)) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, n int").repartition(5)
    got = [(r.key, r["rank"]) for r in global_rank(df, [F.col("n").desc(), F.col("key").asc()], num_partitions=4).collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted(got, key=lambda x: x[1]) == [(k, i + 1) for i, (k, _) in enumerate(want)]


def test_top_k_per_group_with_a_hot_group(spark):
    # One group holds most rows, as a hot key would.
    rows = [("hot", f"p{i:04d}", i % 97) for i in range(3000)] + [("cold", f"q{i}", i) for i in range(4)]
    df = spark.createDataFrame(rows, "g string, item string, w int")
    got = top_k_per_group(df, ["g"], [F.col("w").desc(), F.col("item").asc()], 3, spread=F.col("item"), buckets=8)
    got = {(r.g, r["rank"]): r.item for r in got.collect()}
    for g in ("hot", "cold"):
        want = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        assert [got[(g, i + 1)] for i in range(len(want))] == [r[1] for r in want]
