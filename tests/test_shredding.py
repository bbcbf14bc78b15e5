"""Typed tables by column list, and records read from XML and CSV files. All documents are made up."""

import json
from decimal import Decimal

from plume.operators import documents as do
from plume.operators import shredding
from plume.plans import documents
from plume.sources.readers import read_csv_records


def shredded(spark, bodies, columns):
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id bigint, body string")
    rows = shredding.shred(do.accepted_documents(docs), columns).drop("body").orderBy("doc_id").collect()
    return [tuple(r)[1:] for r in rows]


def values(spark, column, *texts):
    return [r[0] for r in shredded(spark, [f'{{"a": {t}}}' for t in texts], [{"name": "a", **column}])]


def test_values_that_fit_each_type(spark):
    assert values(spark, {"type": "int", "default": -1}, "7", "-7.9", '"+12"', '" 1"', "3000000000", "true", "null", "1e3") == [
        7, -7, 12, -1, -1, -1, -1, 1000]
    assert values(spark, {"type": "long"}, "3000000000", '"-3000000000"', "1e30", '"x"') == [3000000000, -3000000000, None, None]
    assert values(spark, {"type": "double"}, "1", "2.5", '"1e2"', '"x"', "true", '"1e999"') == [1.0, 2.5, 100.0, None, None, None]
    assert values(spark, {"type": "decimal", "precision": 6, "scale": 2}, "1.25", '"3.5"', "99999") == [
        Decimal("1.25"), Decimal("3.50"), None]
    assert values(spark, {"type": "boolean", "default": False}, "true", '"TRUE"', '"False"', "1", "null") == [
        True, True, False, False, False]
    assert values(spark, {"type": "enum", "values": ["en", "hu"]}, '"en"', '"EN"', "1") == ["en", None, None]
    assert values(spark, {"type": "string", "default": ""}, '"x"', "7", '{"b": [1]}', "null") == ["x", "7", '{"b":[1]}', ""]


def test_nested_columns_and_missing_values(spark):
    person = {"type": "object", "fields": [{"name": "id", "type": "long", "required": True},
                                           {"name": "nick", "path": "names[0]", "type": "string", "default": "-"}]}
    columns = [{"name": "owner", "required": True, **person}, {"name": "first", "path": "tags[0]", "type": "string"},
               {"name": "all", "path": "tags", "type": "array", "items": {"type": "int", "required": True}, "default": []},
               {"name": "people", "type": "array", "items": person}]
    got = shredded(spark, [
        json.dumps({"owner": {"id": "5", "names": ["x"]}, "tags": [1, "2", "x"], "people": [{"id": 1}, {"no": 1}]}),
        '{"owner": {"names": []}}', '{"owner": {"id": 1}, "tags": {"0": 1}}'], columns)
    assert got[0] == ((5, "x"), "1", [1, 2], [(1, "-"), None], None)
    assert got[1][0] is None and got[1][-1] == "owner"
    assert got[2] == ((1, "-"), None, [], None, None)


def plain_row(doc):
    """A post's row of AUTHOR_COLUMNS in plain Python, for the values that the tables hold."""
    def whole(x, bits):
        if isinstance(x, str) and x.lstrip("+-").isdigit() and x.isascii() and len(x) - len(x.lstrip("+-")) < 2:
            x = int(x)
        ok = isinstance(x, (int, float)) and not isinstance(x, bool) and -2**(bits - 1) <= int(x) < 2**(bits - 1)
        return int(x) if ok else None

    author = doc.get("author") if isinstance(doc.get("author"), dict) else {}
    if whole(author.get("id"), 64) is None or not isinstance(author.get("name"), str):
        return None
    notes, score, tags = whole(doc.get("notes"), 32), doc.get("score"), doc.get("tags")
    return (whole(author["id"], 64), author["name"], -1 if notes is None else notes,
            float(score) if isinstance(score, (int, float)) else None, doc.get("reblog") is True,
            doc["lang"] if doc.get("lang") in ("en", "hu", "de", "es") else None,
            tags[0] if isinstance(tags, list) and tags else "")


def test_author_columns_match_plain_python(spark, sf0001):
    accepted = documents.ingest_documents(spark, sf0001).collect()
    want = {r.doc_id: row for r in accepted if (row := plain_row(json.loads(r.body)))}
    got = {r[0]: tuple(r)[1:] for r in documents.shred_by_column_list(spark, sf0001).collect()}
    assert got == want and len(want) < len(accepted)


def test_column_list_job_names_what_is_missing(spark, sf0001, scratch):
    documents.shred_by_column_list_job(spark, sf0001, json.dumps(documents.AUTHOR_COLUMNS), f"{scratch}/out", f"{scratch}/rejected")
    good, bad = spark.read.parquet(f"{scratch}/out"), spark.read.json(f"{scratch}/rejected")
    assert good.count() + bad.count() == documents.ingest_documents(spark, sf0001).count()
    assert {r.reason for r in bad.collect()} <= {"missing author_id", "missing author_name"}


def test_written_xml_files_read_back(spark, sf0001, scratch):
    documents.table_to_xml_job(spark, sf0001, f"{scratch}/xml")
    documents.xml_files_to_table_job(spark, f"{scratch}/xml", f"{scratch}/table", f"{scratch}/broken")
    want = documents.xml_to_table(spark, sf0001).drop("entry_id")
    assert sorted(map(repr, spark.read.parquet(f"{scratch}/table").collect())) == sorted(map(repr, want.collect()))


def test_entries_over_several_lines_and_broken_ones(spark, scratch):
    text = ('<feed>\n<entry id="1">\n <title>one\n two</title></entry>\n<entry id="2"><title>x</titel></entry>\n'
            '<entry id="3"><title>last</title></entry></feed>')
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{scratch}/files")
    documents.xml_files_to_table_job(spark, f"{scratch}/files", f"{scratch}/table", f"{scratch}/broken")
    assert {r.id: r.title for r in spark.read.parquet(f"{scratch}/table").collect()} == {1: "one\n two", 3: "last"}
    assert [r.text for r in spark.read.json(f"{scratch}/broken").collect()] == ['<entry id="2"><title>x</titel></entry>']


def test_csv_records_over_several_lines(spark, scratch):
    text = 'name,note\n"a","line one\nline ""two"", more"\nb,\nc,""'
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{scratch}/csv")
    rows = [("a", 'line one\nline "two", more'), ("b", None), ("c", "")]
    named = read_csv_records(spark, f"{scratch}/csv")
    assert named.columns == ["name", "note"] and [tuple(r) for r in named.collect()] == rows
    given = read_csv_records(spark, f"{scratch}/csv", ["x", "y"])
    assert given.columns == ["x", "y"] and [tuple(r) for r in given.collect()] == [("name", "note"), *rows]
    documents.csv_files_to_documents_job(spark, f"{scratch}/csv", f"{scratch}/json")
    assert spark.read.json(f"{scratch}/json").count() == 3
