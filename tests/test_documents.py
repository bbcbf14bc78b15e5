import json
import os
import re
import xml.etree.ElementTree as ET

import duckdb
import pytest
from pyspark.sql import functions as F

from plume.operators import documents as do
from plume.plans import documents
from tests import brute_docs as bd


def docs_df(spark, bodies):
    return spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "doc_id bigint, body string")


def test_ingest_reasons(spark):
    got = [r.reason for r in do.check_documents(docs_df(spark, [
        '{"a":1}', '{"a":1,"a":2}', "[1]", '{"a":', "", "{a:1}", '{"n":123456789012345678901234567890}'])).orderBy(
        "doc_id").collect()]
    assert got == [None, "duplicate_key", "not_object", "syntax", "empty", "syntax", None]


def test_count_field_defaults(spark):
    acc = do.accepted_documents(docs_df(spark, ['{"a":"12"}', '{"a":1.9}', '{"a":"x"}', "{}", '{"a":true}',
                                                '{"a":-2.5}', '{"a":99999999999999999999}']))
    got = [r.n for r in acc.select("doc_id", do.count_field(F.col("v"), "$.a").alias("n")).orderBy("doc_id").collect()]
    assert got == [12, 1, 0, 0, 0, -2, 0]


def test_duplicate_groups_ignore_key_order(spark):
    acc = do.accepted_documents(docs_df(spark, ['{"a":1,"b":[1,2]}', '{"b":[1,2],"a":1}', '{"a":1,"b":[2,1]}',
                                                '{"a":1.0,"b":[1,2]}', '{"a":1e0,"b":[1,2]}']))
    assert sorted(tuple(r) for r in do.duplicate_groups(acc).collect()) == [(0, 4), (2, 1)]


def test_csv_quotes_and_blanks(spark):
    lines = spark.createDataFrame([(1, 'x ,"y,z"'), (2, '  '), (3, 'a,"say ""hi""",,"",e,f,g')], "line_no bigint, value string")
    got = [tuple(r) for r in do.parse_csv_lines(lines, ["a", "b", "c", "d", "e", "f"]).orderBy("line_no").collect()]
    assert got == [(1, "x", "y,z", None, None, None, None), (3, "a", 'say "hi"', None, "", "e", "f")]


def test_xml_entry_parsing(spark):
    rows = spark.createDataFrame([
        (1, '<entry id="3"><title>a &amp; b</title><tag>a</tag><tag><![CDATA[<b>]]></tag>'
            '<body><![CDATA[<p>hi</p>]]></body><author ref="x">Ann</author><notes>7</notes></entry>'),
        (2, '<entry id="4"><title>cut'), (3, '<other id="5"/>')], "entry_id bigint, xml string")
    got = {r.entry_id: r for r in do.parse_feed_entries(rows).collect()}
    one = got[1]
    assert (one.reason, one.id, one.title, list(one.tags), one.body, tuple(one.author), one.notes) == (
        None, 3, "a & b", ["a", "<b>"], "<p>hi</p>", ("x", "Ann"), 7)
    assert got[2].reason == "malformed" and got[3].reason == "not_entry"
    back = do.entries_to_xml(do.parse_feed_entries(rows).where("reason IS NULL")).first().xml
    e = ET.fromstring(back)
    assert e.findtext("body") == "<p>hi</p>" and [t.text for t in e.findall("tag")] == ["a", "<b>"]


def test_patch_sets_removes_and_keeps(spark):
    posts = do.first_post_per_id(do.accepted_documents(docs_df(spark, ['{"post_id":"p","a":1,"b":2}'])))
    changes = spark.createDataFrame([
        (1, "p", "a", None, "2020-01-02"), (2, "p", "c", '"x"', "2020-01-01"), (3, "p", "c", '"y"', "2019-01-01"),
        (4, "p", "B", "1", "2020-01-01"), (5, "q", "a", "1", "2020-01-01"), (6, "p", "b", "{bad", "2020-01-01")],
        "change_id bigint, post_key string, field string, value string, changed_at string").withColumn(
        "changed_at", F.col("changed_at").cast("timestamp"))
    row = do.patch_posts(posts, changes).first()
    assert json.loads(row.doc) == {"post_id": "p", "b": 2, "c": "x"} and row.n_fields_changed == 2
    reasons = {r.change_id: r.reason for r in do.applicable_changes(changes, posts).collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: "bad_field", 5: "unknown_post", 6: "bad_value"}


@pytest.fixture(scope="module")
def accepted_model(sf001):
    docs = duckdb.sql(f"select doc_id, body from '{sf001}/post_docs.parquet'").fetchall()
    return [(i, b, v) for i, b in docs for r, v in [bd.check(b)] if r is None]


def test_ingest_and_shred_match_model(spark, sf001, accepted_model):
    got = sorted(tuple(r) for r in documents.ingest_documents(spark, sf001).collect())
    assert got == sorted((i, b) for i, b, _ in accepted_model)
    got = sorted(tuple(r) for r in documents.shred_documents(spark, sf001).collect())
    assert got == sorted(x for x in (bd.shred(i, v) for i, _, v in accepted_model) if x)


def test_profile_and_dedupe_match_model(spark, sf001, accepted_model):
    prof = {}
    groups = {}
    for i, _, v in accepted_model:
        for k, x in v.items():
            prof[(k, bd.json_type(x))] = prof.get((k, bd.json_type(x)), 0) + 1
        groups.setdefault(bd.canon(v), []).append(i)
    got = {(r.key, r.value_type): r.n_docs for r in documents.profile_document_keys(spark, sf001).collect()}
    assert got == prof
    got = sorted(tuple(r) for r in documents.dedupe_documents(spark, sf001).collect())
    assert got == sorted((min(ids), len(ids)) for ids in groups.values())


def test_changes_match_model(spark, sf001):
    ch = duckdb.sql(f"select distinct change_id, post_key, field, value, changed_at from "
                    f"'{sf001}/post_changes.parquet'").fetchall()
    latest = {}
    for cid, pk, f, val, at in ch:
        if (pk, f) not in latest or (at, cid) > latest[(pk, f)][1:]:
            latest[(pk, f)] = (val, at, cid)
    got = {(r.post_key, r.field): (r.value, r.changed_at, r.change_id)
           for r in documents.latest_post_fields(spark, sf001).collect()}
    assert got == latest


def test_csv_to_documents_matches_model(spark, sf001):
    lines = duckdb.sql(f"select line_no, value from '{sf001}/blog_csv.parquet' order by line_no").fetchall()
    want = [(n,) + tuple(bd.csv_fields(t)) for n, t in lines[1:] if t.strip(" ") != ""]
    assert sorted(tuple(r) for r in documents.csv_to_documents(spark, sf001).collect()) == sorted(want)


def test_exports(spark, sf001, scratch):
    rows = documents.export_documents(spark, sf001).collect()
    keys = {"doc_id", "post_id", "blog", "title", "published", "notes", "lang", "reblog", "author_name",
            "author_id", "n_tags"}
    assert rows and all(set(json.loads(r.line)) == keys for r in rows)
    for r in documents.documents_to_csv(spark, sf001).collect():
        assert r.line.split(",")[0] == r.post_id or r.line.startswith('"')
    out = os.path.join(scratch, "csv")
    documents.documents_to_csv_job(spark, sf001, out)
    first = sorted(p for p in os.listdir(out) if p.endswith(".csv"))[0]
    assert open(os.path.join(out, first)).readline().strip() == "post_id,blog,title,notes,lang"


def test_xml_round_trip_on_table(spark, sf001):
    table = {r.entry_id: r for r in documents.xml_to_table(spark, sf001).collect()}
    for r in documents.table_to_xml(spark, sf001).collect():
        e = ET.fromstring(r.xml)
        t = table[r.entry_id]
        assert e.tag == "entry" and e.findtext("title") == t.title and e.findtext("body") == t.body
        assert [x.text or "" for x in e.findall("tag")] == list(t.tags)
        assert (int(e.findtext("notes")) if e.findtext("notes") else None) == t.notes
        assert not any(re.match(r"^_", k) for k in e.attrib)


def test_patch_keeps_only_chosen_keys(spark):
    posts = do.first_post_per_id(do.accepted_documents(docs_df(spark, ['{"post_id":"p","a":1,"b":2}'])))
    changes = spark.createDataFrame([(1, "p", "c", '"x"', "2020-01-02")],
                                    "change_id bigint, post_key string, field string, value string, changed_at string")
    changes = changes.withColumn("changed_at", F.col("changed_at").cast("timestamp"))
    row = do.patch_posts(posts, changes, keep=["post_id", "c"]).first()
    assert json.loads(row.doc) == {"post_id": "p", "c": "x"}


def test_equal_documents_are_equal_in_value(spark):
    big = "1" * 40
    same = [('{"a":1e7}', '{"a":10000000}'), ('{"a":1e-4}', '{"a":0.0001}'), ('{"a":-0.0}', '{"a":0}'),
            ('{"a":"\\u0041","b":{"c":1.50}}', '{ "b": {"c":1.5},\n"a":"A"}'), ('{"a":[true,null,12]}', '{"a":[true,null,120e-1]}')]
    apart = [('{"a":"v,1.0,x"}', '{"a":"v,1,x"}'), (f'{{"a":{big}1}}', f'{{"a":{big}2}}'), ('{"a":1}', '{"a":"1"}'),
             ('{"a":1}', '{"a":"n1e0"}'), ('{"a":1}', '{"a":-1}'), ('{"a":"q\\"1.0"}', '{"a":"q\\"1"}')]
    bodies = [text for pair in same + apart for text in pair]
    got = {r.doc_id: r.copies for r in do.duplicate_groups(do.accepted_documents(docs_df(spark, bodies))).collect()}
    # The plain {"a":1} stands three times among the pairs that differ.
    first = bodies.index('{"a":1}')
    assert got.pop(first) == bodies.count('{"a":1}') == 3
    assert [got.pop(2 * k) for k in range(len(same))] == [2] * len(same)
    assert set(got.values()) == {1} and len(got) == len(set(bodies[2 * len(same):])) - 1


def test_counts_are_exact_up_to_64_bits(spark):
    values = ["9223372036854775807", "9223372036854775808", "9007199254740993.5", "-9223372036854775808.9", "9.3e18", "1.5e3"]
    acc = do.accepted_documents(docs_df(spark, [f'{{"a":{v}}}' for v in values]))
    got = [r.n for r in acc.select("doc_id", do.count_field(F.col("v"), "$.a").alias("n")).orderBy("doc_id").collect()]
    assert got == [2**63 - 1, 0, 9007199254740993, -(2**63), 0, 1500]


def test_xml_text_is_kept_and_nothing_may_follow(spark):
    good = ['<entry id="1"><title> a </title><body> <![CDATA[ <p> x </p> <b>]]> </body><tag> </tag></entry>',
            '<?xml version="1.0"?>\n<entry id="2"/> <!-- end -->\n', '<entry id="3" lang="a/b"></entry >']
    bad = ['<entry id="4"/><entry id="5"/>', '<entry id="6"></entry> junk', '<entry id="7"></entry><other/>',
           '<entry id="8"></entry></entry>', 'junk <entry id="9"/>', None, ""]
    rows = spark.createDataFrame(list(enumerate(good + bad)), "entry_id bigint, xml string")
    found = do.parse_feed_entries(rows).orderBy("entry_id").collect()
    assert [r.entry_id for r in found if r.reason is None] == [0, 1, 2]
    assert (found[0].title, found[0].body, found[0].tags) == (" a ", "  <p> x </p> <b> ", [" "])
    back = ET.fromstring(do.entries_to_xml(do.parse_feed_entries(rows).where("entry_id = 0")).first().xml)
    assert (back.findtext("title"), back.findtext("body"), back.findtext("tag")) == (" a ", "  <p> x </p> <b> ", " ")


def test_patched_table_survives_a_stopped_run(spark, scratch):
    def tables(name, body, value):
        docs_df(spark, [body]).write.parquet(f"{scratch}/{name}/post_docs.parquet")
        spark.createDataFrame([(1, "p", "c", value, "2020-01-02")], "change_id bigint, post_key string, field string,"
                              " value string, changed_at string").withColumn("changed_at", F.col("changed_at").cast("timestamp")
                              ).write.parquet(f"{scratch}/{name}/post_changes.parquet")
        return f"{scratch}/{name}"

    first, second = tables("one", '{"post_id":"p"}', "1"), tables("two", '{"post_id":"q"}', "2")
    documents.patch_documents_job(spark, first, f"{scratch}/table", f"{scratch}/rejected")
    # A stopped write leaves files without the rest of the table; the next run replaces them.
    spark.range(1).write.parquet(f"{scratch}/table/version=000001")
    for _ in range(2):
        table = documents.patch_documents_job(spark, second, f"{scratch}/table", f"{scratch}/rejected", version=1)
        assert {r.post_id: json.loads(r.doc) for r in table.collect()} == {"p": {"post_id": "p", "c": 1}, "q": {"post_id": "q"}}
    assert [json.loads(r.value)["reason"] for r in spark.read.text(f"{scratch}/rejected").collect()] == ["unknown_post"]
