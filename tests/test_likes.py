import duckdb
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from plume.operators import likes as lo
from plume.plans import colike
from tests import brute_likes as bl
from tests.fixtures import LIKE_DOCS


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(i + 1, d) for i, d in enumerate(LIKE_DOCS)], "line_id bigint, doc string")


def test_whole_record_dropped_on_one_bad_element(lines):
    got = {r.line_id: r.reason for r in lo.validate_like_lines(lines).collect()}
    assert [k for k, v in got.items() if v is None] == [1, 2, 3, 4, 5]
    assert got[6] == "bad_element" and got[7] == "bad_element"
    assert got[8] == "no_likes" and got[9] == "syntax"


def test_reject_reasons_in_order(spark):
    # Made-up lines, one per failure kind.
    docs = ["", "{'likes':[]}", '{"likes":[],"likes":[]}', '[{"likes":[]}]', '{"likes":{"blog":"a"}}',
            '{"likes":["a"]}', '{"likes":[]} // trailing comment', '{"likes":[{"blog":"a","blog":"b"}]}']
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "line_id bigint, doc string")
    got = [r.reason for r in lo.validate_like_lines(df).orderBy("line_id").collect()]
    assert got == ["syntax", "syntax", "duplicate_key", "not_object", "no_likes", "bad_element", "syntax",
                   "duplicate_key"]


def test_edges_with_low_threshold(lines):
    recs = lo.valid_records(lines)
    got = sorted(tuple(r) for r in colike.colike_edges_of(recs, min_weight=1).collect())
    assert got == sorted([("b", "a", 2), ("c", "a", 1), ("c", "b", 1), ("9", "10", 1)])


@pytest.mark.parametrize("copies,expected", [(9, []), (10, [("9", "10", 10)])])
def test_default_threshold_counts_final_totals(spark, copies, expected):
    doc = '{"likes":[{"blog":"9"},{"blog":"10"}]}'
    df = spark.createDataFrame([(i, doc) for i in range(copies)], "line_id bigint, doc string").repartition(4)
    assert [tuple(r) for r in colike.colike_edges_of(lo.valid_records(df)).collect()] == expected


def test_pair_counts_and_historical_keying(lines):
    recs = lo.valid_records(lines)
    got = sorted(tuple(r) for r in lo.pair_weights(recs, larger_first=False).collect())
    assert got == sorted([("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("10", "9", 1)])
    got = sorted(tuple(r) for r in lo.pairs_as_written(recs).collect())
    assert got == sorted([("a", "a", 2), ("a", "b", 1), ("b", "b", 1), ("10", "9", 1)])


def test_like_counts(lines):
    got = {r.blog: r.like_count for r in lo.blog_like_counts(lo.valid_records(lines)).collect()}
    assert got == {"a": 4, "b": 3, "c": 1, "9": 1, "10": 1}


def test_edge_lines_format(spark):
    df = spark.createDataFrame([("b", "a", 12)], "v1 string, v2 string, weight bigint")
    assert lo.edge_lines(df).first().line == "b, a,\t12"


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "c", "d", "9", "10", "A"]), max_size=6), max_size=12))
def test_pair_weights_sum_law(spark, lists):
    recs = spark.createDataFrame([(i, l) for i, l in enumerate(lists)], "line_id bigint, blogs array<string>")
    total = lo.pair_weights(recs).agg(F.sum("weight")).first()[0] or 0
    assert total == sum(len(set(l)) * (len(set(l)) - 1) // 2 for l in lists)


@pytest.fixture(scope="module")
def model(sf001):
    rows = duckdb.sql(f"select line_id, doc from '{sf001}/like_lines.parquet'").fetchall()
    return rows, bl.valid(rows)


def test_validation_matches_model(spark, sf001, model):
    rows, recs = model
    got = sorted((r.line_id, list(r.blogs)) for r in colike.valid_like_records(spark, sf001).collect())
    assert got == sorted((i, b) for i, b in recs)
    reasons = {}
    for _, d in rows:
        r = bl.reason(d)[0]
        if r:
            reasons[r] = reasons.get(r, 0) + 1
    assert {r.reason: r.n_lines for r in colike.like_reject_summary(spark, sf001).collect()} == reasons


def test_pair_queries_match_model(spark, sf001, model):
    _, recs = model
    want = bl.pair_counts(recs)
    got = {(r.v1, r.v2): r.weight for r in colike.colike_pair_counts(spark, sf001).collect()}
    assert got == dict(want)
    want = {k: v for k, v in bl.pair_counts(recs, larger_first=True).items() if v >= 10}
    assert {(r.v1, r.v2): r.weight for r in colike.colike_edges(spark, sf001).collect()} == want
    got = {(r.v1, r.v2): r.weight for r in colike.colike_pair_counts_as_written(spark, sf001).collect()}
    assert got == dict(bl.pairs_as_written(recs))


def test_neighbors_and_top_blogs_match_model(spark, sf001, model):
    _, recs = model
    w = bl.pair_counts(recs)
    partners = {}
    for (a, b), n in w.items():
        partners.setdefault(a, []).append((-n, b))
        partners.setdefault(b, []).append((-n, a))
    want = {(blog, i + 1): (nb, -n) for blog, ps in partners.items() for i, (n, nb) in enumerate(sorted(ps)[:5])}
    got = {(r.blog, r["rank"]): (r.neighbor, r.weight) for r in colike.top_colike_neighbors(spark, sf001).collect()}
    assert got == want
    counts = {}
    for _, b in recs:
        for x in b:
            counts[x] = counts.get(x, 0) + 1
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.blog, r.like_count, r["rank"]) for r in colike.approx_top_blogs(spark, sf001).orderBy("rank").collect()]
    assert got == [(b, n, i + 1) for i, (b, n) in enumerate(top)]


def test_pruned_edges_keep_full_weights(spark, sf001):
    from plume.plans import colike

    groups = {}
    for r in spark.read.parquet(f"{sf001}/blog_groups.parquet").orderBy("row_no").collect():
        groups.setdefault(r.vertex, r.community)
    want = {(e.v1, e.v2, e.weight, groups[e.v1], groups[e.v2]) for e in colike.colike_edges(spark, sf001).collect()
            if e.v1 in groups and e.v2 in groups}
    assert set(map(tuple, colike.colike_edges_pruned(spark, sf001).collect())) == want
