"""Physical-plan checks: work stays in the JVM, no cross products, one scan where one suffices."""

import re

import pytest

from plume.operators.flights import departures_by_origin
from plume.plans import colike, documents, feed, flights, graphs
from plume.schemas import FLIGHT_COLUMNS

BATCH_QUERIES = [
    flights.slowest_taxi_airport, flights.top_late_origins, flights.late_rate_by_origin, flights.typed_flights,
    flights.flight_field_quality, flights.taxi_in_out_by_airport, flights.busiest_routes,
    colike.colike_edges, colike.colike_pair_counts, colike.top_colike_neighbors, colike.community_top_blogs,
    graphs.contract_graph, graphs.community_degrees, graphs.prune_low_degree_edges, graphs.membership_modularity,
    documents.shred_documents, documents.dedupe_documents, documents.patch_documents, documents.xml_to_table,
    feed.feed_file_summary, feed.combined_top_late_origins,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_python_or_cartesian(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_taxi_query_scans_once_with_pruned_columns(spark, sf0001):
    text = plan_text(flights.slowest_taxi_airport(spark, sf0001))
    assert text.count("FileScan parquet") == 1
    assert "ReadSchema: struct<Origin:string,Dest:string,TaxiIn:string,TaxiOut:string>" in text
    assert "partial_sum" in text


PRUNED = {
    flights.busiest_origin: {"Origin", "Year"}, flights.busiest_routes: {"Origin", "Dest"},
    flights.approx_distinct_destinations: {"Origin", "Dest"}, flights.top_late_origins: {"Origin", "DepDelay"},
    flights.top_late_carriers: {"UniqueCarrier", "DepDelay"}, flights.late_rate_by_origin: {"Origin", "DepDelay"},
    flights.monthly_late_departures: {"Month", "DepDelay"},
}


@pytest.mark.parametrize("query", PRUNED, ids=lambda q: q.__name__)
def test_flight_queries_read_only_their_columns(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    scans = re.findall(r"PushedFilters: \[(.*?)\], ReadSchema: struct<(.*?)>", text)
    assert scans
    for filters, columns in scans:
        # Only rows whose Origin is the text "Origin" may be headers and are read in full.
        if "EqualTo(Origin,Origin)" not in filters or "Not(" in filters:
            assert {c.split(":")[0] for c in columns.split(",")} == PRUNED[query]


def test_row_from_an_origin_named_like_the_header_counts(spark):
    names = {c: "1" for c in FLIGHT_COLUMNS} | {"Origin": "Origin"}
    rows = [tuple(names[c] for c in FLIGHT_COLUMNS), tuple(FLIGHT_COLUMNS)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FLIGHT_COLUMNS))
    assert [tuple(r) for r in departures_by_origin(table).collect()] == [("Origin", 1)]
