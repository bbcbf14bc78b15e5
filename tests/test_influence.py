"""Influence scores against the equations that define them."""

from collections import defaultdict

import numpy as np
import pytest

from plume.operators.influence import influence, next_scores
from plume.plans import graphs
from tests import brute_graph as bg


def exact(edges):
    """Scores by solving the linear equations."""
    graph = bg.simple_graph(edges)
    names = sorted({v for pair in graph for v in pair})
    at = {v: k for k, v in enumerate(names)}
    weights = np.zeros((len(names), len(names)))
    for (a, b), w in graph.items():
        weights[at[a], at[b]] = weights[at[b], at[a]] = w
    passed = weights / weights.sum(axis=0)
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))))


def test_scores_solve_the_equations(spark, sf0001):
    rows = [tuple(r) for r in graphs.edges_table(spark, sf0001).collect() if r.weight > 0]
    got = {r.blog: r.score for r in graphs.influential_blogs(spark, sf0001).collect()}
    want = exact(rows)
    assert got.keys() == want.keys() and all(got[b] == pytest.approx(want[b], rel=1e-3) for b in want)
    assert sum(got.values()) == pytest.approx(1)


def test_odd_edges_and_the_round_limit(spark, scratch):
    odd = [("a", "a", 5.0), ("a", "d", float("nan")), ("d", "b", float("inf")), ("d", "c", -1.0), ("d", "a", 0.0)]
    edges = [("a", "b", 1.0), ("b", "a", 2.0), ("b", "c", 1.0), ("x", "y", 4.0)]
    table = spark.createDataFrame(edges + odd, "v1 string, v2 string, weight double")
    found = influence(table, f"{scratch}/whole")
    assert found.settled and {r.vertex: r.score for r in found.scores.collect()} == pytest.approx(exact(edges), rel=1e-3)
    assert not influence(table, f"{scratch}/short", max_rounds=2).settled
    assert influence(table.limit(0), f"{scratch}/none").scores.count() == 0


def test_a_round_sends_no_scores_through_the_driver(spark):
    shares = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 0.5), ("b", "c", 0.5), ("c", "b", 1.0)], "vertex string, to string, share double")
    scores = spark.createDataFrame([(v, 1 / 3, 0.0) for v in "abc"], "vertex string, score double, earlier double")
    found = next_scores(shares, scores, 0.05, 0.85, 1.0)
    assert {r.vertex: r.plain for r in found.collect()} == pytest.approx({"a": 0.05 + 0.85 / 6, "b": 0.05 + 0.85 * 2 / 3, "c": 0.05 + 0.85 / 6})
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
