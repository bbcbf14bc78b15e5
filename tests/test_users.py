"""User jobs against plain Python. All users and likes are made up."""

import json
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from plume.operators import likes as lo
from plume.operators import recommendations
from plume.plans import users
from tests import brute_likes as bl


def valid_lines(spark, base):
    """fetched_at, user and blogs of each line that plain Python finds valid."""
    for row in spark.read.parquet(f"{base}/like_lines.parquet").collect():
        why, blogs = bl.reason(row.doc)
        if why is None and isinstance(user := json.loads(row.doc).get("user"), str):
            yield row.fetched_at, user, blogs


def test_history_matches_plain_python_and_its_export(spark, sf0001, scratch):
    want = defaultdict(lambda: [0, 0, None, None])
    for at, user, blogs in valid_lines(spark, sf0001):
        for blog, n in Counter(blogs).items():
            w = want[user, blog]
            w[:] = w[0] + 1, w[1] + n, min(w[2] or at, at), max(w[3] or at, at)
    got = {(r.user, r.blog): list(r)[2:] for r in users.user_like_history(spark, sf0001).collect()}
    assert got == dict(want) and any(w[0] < w[1] for w in want.values())
    spark.read.parquet(f"{sf0001}/like_lines.parquet").write.json(f"{scratch}/export")
    users.user_like_history_job(spark, f"{scratch}/export", f"{scratch}/history")
    assert {(r.user, r.blog): list(r)[2:] for r in spark.read.parquet(f"{scratch}/history").collect()} == got


def brute_recommendations(likes, min_users):
    fans, own = defaultdict(set), defaultdict(set)
    for user, blog in likes:
        fans[blog].add(user)
        own[user].add(blog)
    alike = {(a, b): len(fans[a] & fans[b]) / math.sqrt(len(fans[a]) * len(fans[b])) for a in fans for b in fans
             if a != b and len(fans[a] & fans[b]) >= min_users}
    for user, blogs in own.items():
        scores = [(-round(sum(alike.get((a, b), 0) for a in blogs), 9), b) for b in fans if b not in blogs]
        for rank, (score, blog) in enumerate(sorted(s for s in scores if s[0] < 0)[:10], 1):
            yield user, rank, blog, -score


def test_recommendations_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "USERS_PER_TASK", 7)  # popular blogs are split
    rng = random.Random(5)
    likes = {(f"u{u}", f"b{int(rng.random() ** 2 * 30)}") for u in range(80) for _ in range(rng.randint(1, 12))}
    likes |= {(f"twin{u}", b) for u in range(12) for b in ("x", "y", "z")} | {("new", "x"), ("none", "alone")}
    df = spark.createDataFrame(sorted(likes), "user string, blog string")
    got = recommendations.recommend(df, recommendations.blog_likeness(df)).collect()
    want = sorted(brute_recommendations(likes, 10))
    assert [r[:3] for r in sorted(map(tuple, got))] == [w[:3] for w in want]
    assert all(abs(g[3] - w[3]) < 2e-9 for g, w in zip(sorted(map(tuple, got)), want))
    assert [(r.rank, r.blog) for r in sorted(got) if r.user == "new"][:2] == [(1, "y"), (2, "z")]


def test_users_with_long_lists_count_without_making_pairs(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "LONG_LIST", 15)
    rng = random.Random(6)
    likes = {(f"u{u}", f"b{rng.randrange(40)}") for u in range(120) for _ in range(12)}
    likes |= {(f"reader{u}", f"b{b}") for u in range(4) for b in range(u, 40)}
    df = spark.createDataFrame(sorted(likes), "user string, blog string")
    fans = defaultdict(set)
    for user, blog in likes:
        fans[blog].add(user)
    want = {(a, b): len(fans[a] & fans[b]) / math.sqrt(len(fans[a]) * len(fans[b])) for a in fans for b in fans
            if a != b and len(fans[a] & fans[b]) >= 10}
    assert {(r.blog, r.other): r.likeness for r in recommendations.blog_likeness(df).collect()} == pytest.approx(want)


def shuffled_rows(plan):
    """Rows that the exchanges of a plan that has run wrote."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if kind == "ShuffleQueryStageExec":
        return shuffled_rows(plan.plan())
    metric, children = plan.metrics().get("shuffleRecordsWritten"), plan.children()
    return (metric.get().value() if metric.isDefined() else 0) + sum(shuffled_rows(children.apply(k)) for k in range(children.size()))


def test_a_blog_that_all_like_and_that_is_alike_to_all_stays_small(spark):
    others = [f"o{k:04}" for k in range(2000)]
    alike = [("hub", o, 600, 0.1 + k % 7 / 100) for k, o in enumerate(others)] + [("o0003", "o0001", 20, 0.5)]
    likes = [(f"u{u}", "hub") for u in range(600)] + [("u5", "o0003"), ("u5", "o0006"), ("u5", "unknown")]
    found = recommendations.recommend(spark.createDataFrame(likes, "user string, blog string"),
                                      spark.createDataFrame(alike, "blog string, other string, n_users long, likeness double"))
    got = defaultdict(list)
    for r in sorted(found.collect()):
        got[r.user].append((r.blog, r.score))
    best = [(f"o{k:04}", 0.16) for k in range(6, 2000, 7)]
    assert len(got) == 600 and got["u7"] == best[:10] and got["u5"] == [("o0001", 0.61), *best[1:10]]
    assert shuffled_rows(found._jdf.queryExecution().executedPlan()) < 20_000  # not 600 * 2000


def test_recommendations_of_the_tables(spark, sf0001):
    likes = {(user, blog) for _, user, blogs in valid_lines(spark, sf0001) for blog in blogs}
    got = sorted(tuple(r)[:3] for r in users.blog_recommendations(spark, sf0001).collect())
    assert got == sorted(w[:3] for w in brute_recommendations(likes, 10))


def test_user_communities_match_plain_python(spark, sf001):
    community, seen = {}, {}
    for r in spark.read.parquet(f"{sf001}/blog_groups.parquet").orderBy("row_no").collect():
        community.setdefault(r.vertex, r.community)
    for _, user, blogs in valid_lines(spark, sf001):
        seen.setdefault(user, set()).update(blogs)
    want = {}
    for user, blogs in seen.items():
        held = Counter(community[b] for b in blogs if b in community)
        if held:
            best = min(held, key=lambda c: (-held[c], c))
            want[user] = (best, held[best], sum(held.values()))
    assert {r.user: tuple(r)[1:] for r in users.user_communities(spark, sf001).collect()} == want


def test_pairs_of_a_very_long_list_use_all_tasks(spark):
    names = [f"n{k:05}" for k in range(3000)]
    record = spark.createDataFrame([(1, names + names[:5])], "line_id long, blogs array<string>")
    pairs = lo.record_pairs(record)
    assert pairs.where(F.col("v1") > F.col("v2")).distinct().count() == pairs.count() == 3000 * 2999 // 2
    tasks = pairs.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 8 and max(r["count"] for r in tasks) < 0.25 * 3000 * 2999 / 2
