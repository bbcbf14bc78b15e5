"""Communities kept current while the graph changes. All blogs and likes are made up."""

import datetime
import json
import os
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from plume.operators.communities import changed_pairs, greedy_communities, regroup_communities, untouched_communities
from plume.plans import graphs
from plume.schemas import LIKE_LINES_SCHEMA
from plume.streaming import jobs
from tests import brute_graph as bg


def check(rows, membership):
    """A valid grouping, numbered by smallest members and nearly as good as merging one pair at a time."""
    graph = bg.simple_graph(rows)
    member = dict(map(tuple, membership.collect()))
    assert set(member) == {v for a, b, _ in rows for v in (a, b)}
    assert bg.communities_connected(graph, member)
    assert bg.modularity(graph, member) >= bg.modularity(graph, bg.greedy_merge(graph)) - 0.02
    first = {c: min(v for v in member if member[v] == c) for c in set(member.values())}
    assert sorted(first, key=first.get) == list(range(1, len(first) + 1))


def test_few_new_edges_touch_few_communities(spark, sf001, scratch):
    before = graphs.edges_table(spark, sf001)
    saved = greedy_communities(before, f"{scratch}/before").membership
    saved.write.parquet(f"{scratch}/saved")
    saved = spark.read.parquet(f"{scratch}/saved")
    members = dict(map(tuple, saved.collect()))
    size = Counter(members.values())
    small = [v for v in sorted(members) if members[v] == min(size, key=lambda c: (size[c], c))]
    gone = before.where(~(F.col("v1").isin(small[:1]) | F.col("v2").isin(small[:1])))  # one blog leaves
    now = gone.union(spark.createDataFrame([(small[1], "new-blog", 12.0), ("new-blog", "newer-blog", 30.0)], before.schema))
    changed = changed_pairs(before, now)
    kept = untouched_communities(saved, changed).select("community").distinct().count()
    assert len(size) / 2 < kept < len(size)
    found = regroup_communities(now, changed, saved, f"{scratch}/after")
    assert found.converged
    check([tuple(r) for r in now.collect()], found.membership)


def test_stream_of_likes_keeps_communities_current(spark, scratch):
    rng = random.Random(5)
    groups = [[f"{g}{k}" for k in range(6)] for g in "abcdef"]
    lines, at = [], datetime.datetime(2016, 1, 1)
    for batch in range(5):
        active = groups if batch == 0 else [groups[batch]]  # later batches name the blogs of one group, now and then of two
        rows = []
        for _ in range(250 if batch == 0 else 60):
            blogs = rng.sample(rng.choice(active), 3) + (rng.sample(groups[batch - 1], 1) if rng.random() < 0.2 else [])
            rows.append((len(lines) * 1000 + len(rows), at, json.dumps({"likes": [{"blog": b} for b in blogs]})))
        rows.append((len(lines) * 1000 + 999, at, "{"))
        lines.append(rows)
    source, paths = os.path.join(scratch, "likes"), jobs.StreamPaths(os.path.join(scratch, "job"))

    def deliver(k):
        spark.createDataFrame(lines[k], LIKE_LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(source, f"b={k}"))

    for k in range(5):
        deliver(k)
        jobs.communities_stream(spark, source + "/*", paths, max_files_per_trigger=1).awaitTermination()
    weights = Counter(pair for rows in lines for *_, doc in rows if doc != "{"
                      for pair in combinations(sorted({x["blog"] for x in json.loads(doc)["likes"]}), 2))
    check([(a, b, float(n)) for (a, b), n in weights.items() if n >= 10], jobs.current_communities(spark, paths))
    report = spark.read.parquet(paths.table("regrouped")).orderBy("batch_id").collect()
    assert [r.batch_id for r in report] == list(range(5)) and report[0].searched_again == 0
    assert all(0 < r.searched_again < r.communities for r in report[1:])


def test_sums_of_batches_survive_replays_and_merging(spark, scratch):
    sums = jobs.BatchSums(f"{scratch}/sums", ["k"], "n", every=3)
    for batch in (0, 1, 2, 3, 3, 4, 5, 6, 6, 7):
        sums.add(spark.createDataFrame([("a", 1), (f"b{batch}", batch)], "k string, n bigint"), batch)
    assert dict(map(tuple, sums.totals(spark, 7).collect())) == {"a": 8, **{f"b{b}": b for b in range(8)}}
