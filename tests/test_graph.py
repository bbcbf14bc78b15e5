import os

import pytest
from pyspark.sql import functions as F

from plume.operators import graph as go
from plume.operators.communities import greedy_communities
from plume.plans import graphs
from plume.sources.readers import read_edges_csv, read_membership_csv
from plume.sources.writers import write_membership_csv
from tests import brute_graph as bg
from tests.compare import assert_same
from tests.fixtures import SAMPLE_GRAPH_CSV

GRAPH_QUERIES_WITH_SQL = [
    "load_edge_list", "graph_vertices", "vertex_degrees", "simplify_graph", "weighted_adjacency", "strong_edges",
    "load_membership", "label_edges", "contract_graph", "contract_graph_undirected", "saved_community_graph",
    "community_degrees", "drop_isolated", "prune_low_degree_edges", "edge_display_table",
    "filter_source_communities", "membership_modularity", "community_sizes",
]


@pytest.fixture(scope="module")
def sample(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("graph") / "exampleGraph.csv"
    path.write_text(SAMPLE_GRAPH_CSV)
    return go.clean_edges(read_edges_csv(spark, str(path)))


@pytest.fixture(scope="module")
def planted(spark):
    return spark.createDataFrame([("1", 1), ("2", 1), ("3", 1), ("4", 2), ("5", 2)], "vertex string, community bigint")


def test_reader_handles_blanks_and_empty_line(sample):
    assert sorted(tuple(r) for r in sample.collect()) == [
        ("1", "2", 1.0), ("1", "3", 1.0), ("2", "3", 1.0), ("3", "4", 1.0), ("4", "5", 2.0)]


def test_degrees_adjacency_and_pruning(sample):
    assert {r.vertex: r.degree for r in go.vertex_degrees(sample).collect()} == {
        "1": 2, "2": 2, "3": 3, "4": 2, "5": 1}
    assert go.weighted_adjacency(sample).count() == 10
    kept = {(r.v1, r.v2) for r in go.prune_low_degree(sample).collect()}
    assert kept == {("1", "3"), ("2", "3"), ("3", "4")}


def test_contract_and_display(sample, planted):
    got = sorted(tuple(r) for r in go.contract_graph(sample, planted).collect())
    assert got == [(1, 1, 1.0), (1, 2, 1.0), (2, 2, 2.0)]
    drawn = graphs.saved_community_graph_of(sample, planted).withColumn("width", F.col("weight") / 2)
    assert [tuple(r) for r in drawn.collect()] == [(1, 2, 1.0, 0.5)]
    assert sorted(r.community for r in go.drop_isolated(sample, planted).collect()) == [1, 2]
    q = go.modularity(sample, planted).first()
    assert q.modularity == pytest.approx(23 / 72) and q.n_communities == 2 and q.total_weight == 6.0


def test_loop_only_community_has_degree_zero(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("c", "c", 3.0), ("c", "d", 1.0)], "v1 string, v2 string, weight double")
    member = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("d", 3)], "vertex string, community bigint")
    assert {r.community: r.degree for r in go.community_degrees(edges, member).collect()} == {1: 1, 2: 1, 3: 0}
    assert sorted(r.community for r in go.drop_isolated(edges, member).collect()) == [1, 2]


def test_sample_graph_communities(sample, scratch):
    res = greedy_communities(sample, os.path.join(scratch, "state"))
    assert res.converged
    assert {r.vertex: r.community for r in res.membership.collect()} == {"1": 1, "2": 1, "3": 1, "4": 2, "5": 2}


def test_membership_csv_round_trip(spark, planted, scratch):
    path = os.path.join(scratch, "groups")
    write_membership_csv(planted, path)
    header = open([os.path.join(path, p) for p in os.listdir(path) if p.endswith(".csv")][0]).readline()
    assert header.strip() == "vertex,group"
    assert sorted(tuple(r) for r in read_membership_csv(spark, path).collect()) == sorted(
        tuple(r) for r in planted.collect())


def test_round_limit_then_resume(spark, sf001, scratch):
    edges = graphs.edges_table(spark, sf001)
    state = os.path.join(scratch, "state")
    first = greedy_communities(edges, state, max_rounds=1)
    assert not first.converged and first.rounds == 1
    resumed = greedy_communities(edges, state)
    fresh = greedy_communities(edges, os.path.join(scratch, "fresh"))
    assert resumed.converged and resumed.rounds == fresh.rounds
    a = sorted(tuple(r) for r in resumed.membership.collect())
    assert a == sorted(tuple(r) for r in fresh.membership.collect())


def test_communities_are_valid_on_table(spark, sf001, scratch):
    edges = graphs.edges_table(spark, sf001)
    rows = [tuple(r) for r in edges.collect()]
    g = bg.simple_graph(rows)
    member = {r.vertex: r.community for r in greedy_communities(edges, os.path.join(scratch, "s")).membership.collect()}
    assert set(member) == {v for a, b, _ in rows for v in (a, b)}
    assert bg.communities_connected(g, member)
    assert not bg.positive_merge_left(g, member)
    assert bg.modularity(g, member) >= bg.modularity(g, bg.greedy_merge(g)) - 0.02
    smallest = {}
    for v, c in member.items():
        smallest[c] = min(smallest.get(c, v), v)
    assert [c for c, _ in sorted(smallest.items(), key=lambda x: x[1])] == list(range(1, len(smallest) + 1))


@pytest.mark.parametrize("name", GRAPH_QUERIES_WITH_SQL)
def test_graph_queries_match_reference_sql(spark, sf001, name):
    fn = getattr(graphs, name)
    sql = getattr(graphs, name.upper() + "_SQL")
    assert_same(fn(spark, sf001), sf001, sql, ["blog_edges", "blog_groups"])
