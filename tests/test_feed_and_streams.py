import datetime
import os

import pytest
from pyspark.sql import functions as F

from plume.plans import feed, streams
from plume.schemas import FEED_SCHEMA, FLIGHT_COLUMNS, FLIGHT_HEADER_LINE, POST_CHANGES_SCHEMA
from plume.streaming import jobs
from plume.streaming.sinks import KeyedBatchTable
from tests.compare import assert_same

T0 = datetime.datetime(2009, 1, 2, 0, 0)


def line(origin, delay, day=1):
    values = {"Year": "2009", "Month": "1", "DayofMonth": str(day), "Origin": origin, "DepDelay": delay}
    return ",".join(values.get(c, "0") for c in FLIGHT_COLUMNS)


def feed_file(name, lines, at):
    return [(name, i + 1, at + datetime.timedelta(seconds=i), text) for i, text in enumerate(lines)]


@pytest.fixture()
def deliveries():
    """Three delivered files; the third re-delivers the first, unchanged."""
    a = feed_file("f/a.csv", [FLIGHT_HEADER_LINE, line("ATL", "5"), line("JFK", "0"), "", "2009,1\r"], T0)
    b = feed_file("f/b.csv", [FLIGHT_HEADER_LINE, line("ATL", "7", 2) + "\r", line("NA", "3", 31)],
                  T0 + datetime.timedelta(days=20))
    return [a, b, a]


def write_files(spark, root, files):
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(root, f"delivery={i}"))


@pytest.mark.parametrize("name", ["feed_file_summary", "flight_feed_ingest", "combined_top_late_origins",
                                  "feed_delivery_lag"])
def test_feed_queries_match_reference_sql(spark, sf001, name):
    assert_same(getattr(feed, name)(spark, sf001), sf001, getattr(feed, name.upper() + "_SQL"),
                ["flights", "flight_feed"])


def test_stream_ingest_survives_restart_and_redelivery(spark, scratch, deliveries):
    src = os.path.join(scratch, "landing")
    paths = jobs.StreamPaths(os.path.join(scratch, "job"))
    write_files(spark, src, deliveries[:1])
    jobs.flight_feed_ingest_stream(spark, src + "/*", paths, max_files_per_trigger=1).awaitTermination()
    for i, rows in enumerate(deliveries[1:], start=1):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"delivery={i}"))
    jobs.flight_feed_ingest_stream(spark, src + "/*", paths, max_files_per_trigger=1).awaitTermination()
    store = spark.read.parquet(paths.table("flights_store"))
    assert sorted((r.file_name, r.line_no, r.Origin) for r in store.collect()) == [
        ("f/a.csv", 2, "ATL"), ("f/a.csv", 3, "JFK"), ("f/b.csv", 2, "ATL"), ("f/b.csv", 3, "NA")]
    rejects = spark.read.parquet(paths.table("quarantine"))
    assert [(r.file_name, r.line_no) for r in rejects.collect()] == [("f/a.csv", 5)]
    all_rows = spark.createDataFrame([r for f in deliveries for r in f], FEED_SCHEMA)
    batch = feed.feed_flights(all_rows)
    assert sorted(tuple(r) for r in store.select(*batch.columns).collect()) == sorted(tuple(r) for r in batch.collect())


def test_stream_counts_files_that_arrive_weeks_late(spark, scratch, deliveries):
    src = os.path.join(scratch, "landing")
    paths = jobs.StreamPaths(os.path.join(scratch, "late"))
    write_files(spark, src, [deliveries[1]])
    jobs.late_lines_stream(spark, src + "/*", paths).awaitTermination()
    # The next run delivers a file 20 days older than the first, twice.
    for i in (1, 2):
        spark.createDataFrame(deliveries[0], FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"delivery={i}"))
    jobs.late_lines_stream(spark, src + "/*", paths).awaitTermination()
    assert dict(map(tuple, jobs.late_counts(spark, paths, "origin").collect())) == {"ATL": 2, "NA": 1}
    days = {(str(r.flight_date), r.origin): r.late_count
            for r in jobs.late_counts(spark, paths, "flight_date", "origin").collect()}
    assert days == {("2009-01-01", "ATL"): 1, ("2009-01-02", "ATL"): 1, ("2009-01-31", "NA"): 1}


def test_empty_feed_gives_empty_tables(spark, scratch):
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(os.path.join(scratch, "flight_feed.parquet"))
    assert streams.stream_flight_feed_ingest(spark, scratch).count() == 0
    assert streams.stream_late_origins(spark, scratch).count() == 0


def test_stream_upsert_ignores_late_older_change_and_replays(spark, scratch):
    src = os.path.join(scratch, "changes")
    t = datetime.datetime(2016, 1, 1)
    batches = [[(1, "p", "title", '"a"', t), (2, "p", "body", '"x"', t)],
               [(3, "p", "title", '"b"', t + datetime.timedelta(days=2))],
               [(4, "p", "title", '"old"', t + datetime.timedelta(days=1)), (1, "p", "title", '"a"', t)],
               [(5, "p", "body", None, t + datetime.timedelta(days=3))]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, POST_CHANGES_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"b={i}"))
    paths = jobs.StreamPaths(os.path.join(scratch, "job"))
    stream = jobs.post_changes_upsert_stream
    reader = jobs.read_stream
    jobs.read_stream = lambda s, p, sch, m=None: reader(s, p, sch, 1)
    try:
        stream(spark, src + "/*", paths).awaitTermination()
        stream(spark, src + "/*", paths).awaitTermination()
    finally:
        jobs.read_stream = reader
    state = KeyedBatchTable(paths.table("post_fields"), ["post_key", "field"]).current(spark)
    got = {(r.post_key, r.field): (r.value, r.change_id) for r in state.collect()}
    assert got == {("p", "title"): ('"b"', 3), ("p", "body"): (None, 5)}


def test_batch_ingest_is_idempotent(spark, scratch, deliveries):
    rows = spark.createDataFrame([r for f in deliveries for r in f], FEED_SCHEMA)
    store, quarantine = os.path.join(scratch, "store"), os.path.join(scratch, "quarantine")
    assert feed.ingest_into_store(spark, rows, store, quarantine) == 4
    assert feed.ingest_into_store(spark, rows, store, quarantine) == 0
    assert spark.read.parquet(store).count() == 4
    assert spark.read.json(quarantine).count() == 1
