"""XML of any layout to JSON documents."""

import json
import xml.etree.ElementTree as ET

import pytest

from plume.functions.xml import element_to_json
from plume.plans import documents


@pytest.mark.parametrize("xml, want", [
    ('<a/>', {"a": ""}), ('<a> x &amp; y </a>', {"a": "x & y"}), ('<a><![CDATA[ <b>7 ]]></a>', {"a": " <b>7 "}),
    ('<a><![CDATA[7]]></a>', {"a": "7"}), ('<a><![CDATA[]]></a>', {"a": ""}),
    ('<a id="7" b="x">y</a>', {"a": {"id": 7, "b": "x", "content": "y"}}),
    ('<a t="1"><t>2</t>x<t/>y</a>', {"a": {"t": [1, 2, ""], "content": ["x", "y"]}}),
    ('<a>TRUE</a>', {"a": True}), ('<a>Null</a>', {"a": None}), ('<a>x<!-- no -->y</a>', {"a": "xy"}),
    ('<a>9223372036854775807</a>', {"a": 2**63 - 1}), ('<a>9223372036854775808</a>', {"a": str(2**63)}),
    ('<a>-1.25</a>', {"a": -1.25}), *((f"<a>{t}</a>", {"a": t}) for t in ("+1", "01", "1.50", "1e3", "-0", ".5", "1.", "٣")),
    ('<?xml version="1.0"?>\n<a>"\\é</a>', {"a": '"\\é'}),
])
def test_elements(xml, want):
    found = json.loads(element_to_json(xml))
    assert found == want and repr(found) == repr(want)


@pytest.mark.parametrize("xml", [None, "", "text", "<a>", "<a></b>", "<a/><b/>", "<a/>x", '<a b="1" b="2"/>', "<a>&none;</a>"])
def test_malformed_elements(xml):
    assert element_to_json(xml) is None


def test_entries_of_the_table(spark, sf0001):
    def well_formed(xml):
        try:
            return ET.fromstring(xml)
        except ET.ParseError:
            return None

    rows = spark.read.parquet(f"{sf0001}/feed_xml.parquet").collect()
    want = {r.entry_id: e for r in rows if (e := well_formed(r.xml)) is not None}
    found = {r.entry_id: json.loads(r.doc)["entry"] for r in documents.feed_xml_to_documents(spark, sf0001).collect()}
    assert 0 < len(found) < len(rows) and found.keys() == want.keys()
    for k, e in want.items():
        assert str(found[k]["id"]) == e.get("id") and found[k]["author"]["ref"] == e.find("author").get("ref")
        tags = found[k].get("tag", [])
        assert (tags if isinstance(tags, list) else [tags]) == [t.text for t in e.findall("tag")]


def test_files_of_entries(spark, scratch):
    text = ('<?xml version="1.0"?>\n<entryList>\n<entry id="1">\n <title>one\n two</title></entry>\n<entry id="2"><x>1</y></entry>'
            '<entry id="a/b>"/>\n<entry>4</entry >\n<entry id="5">cut off\n')
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{scratch}/files")
    documents.xml_files_to_documents_job(spark, f"{scratch}/files", f"{scratch}/docs", f"{scratch}/broken")
    found = [json.loads(r.value)["entry"] for r in spark.read.text(f"{scratch}/docs").collect()]
    assert found == [{"id": 1, "title": "one\n two"}, {"id": "a/b>"}, 4]
    broken = [r.text.strip() for r in spark.read.json(f"{scratch}/broken").collect()]
    assert broken == ['<entry id="2"><x>1</y></entry>', '<entry id="5">cut off']
