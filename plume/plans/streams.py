"""Streaming jobs run to completion over the available input, returning their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from plume.schemas import FLIGHT_COLUMNS
from plume.session import new_scratch_dir, table_path
from plume.streaming import jobs
from plume.streaming.sinks import KeyedBatchTable


def _run(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_flight_feed_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The flight store after ingesting every delivered feed line as a stream."""
    paths = jobs.StreamPaths(new_scratch_dir(spark, "feed-ingest"))
    _run(jobs.flight_feed_ingest_stream(spark, table_path(base, "flight_feed"), paths))
    schema = ["file_name string", "line_no bigint", "received_at timestamp_ntz", *(f"{c} string" for c in FLIGHT_COLUMNS)]
    return jobs.flight_store(paths).read(spark, ", ".join(schema))


def stream_late_origins(spark: SparkSession, base: str) -> DataFrame:
    """Late-departure counts per origin over the streamed feed."""
    paths = jobs.StreamPaths(new_scratch_dir(spark, "late-origins"))
    _run(jobs.late_lines_stream(spark, table_path(base, "flight_feed"), paths))
    return jobs.late_counts(spark, paths, "origin")


def stream_daily_late_departures(spark: SparkSession, base: str) -> DataFrame:
    """Late departures per flight date and origin over the streamed feed."""
    paths = jobs.StreamPaths(new_scratch_dir(spark, "daily-late"))
    _run(jobs.late_lines_stream(spark, table_path(base, "flight_feed"), paths))
    return jobs.late_counts(spark, paths, "flight_date", "origin")


def stream_colike_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    """Co-like pair counts over the streamed like lines."""
    paths = jobs.StreamPaths(new_scratch_dir(spark, "colike-stream"))
    _run(jobs.colike_pairs_stream(spark, table_path(base, "like_lines"), paths))
    return KeyedBatchTable(paths.table("pair_counts"), ["v1", "v2"]).current(
        spark, "v1 string, v2 string, weight bigint")


def stream_communities(spark: SparkSession, base: str) -> DataFrame:
    """The blog communities after regrouping them along the streamed like lines."""
    paths = jobs.StreamPaths(new_scratch_dir(spark, "communities-stream"))
    _run(jobs.communities_stream(spark, table_path(base, "like_lines"), paths))
    return jobs.current_communities(spark, paths)


def stream_post_changes_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The keyed post-field state after applying the streamed changes."""
    paths = jobs.StreamPaths(new_scratch_dir(spark, "changes-upsert"))
    _run(jobs.post_changes_upsert_stream(spark, table_path(base, "post_changes"), paths))
    return KeyedBatchTable(paths.table("post_fields"), ["post_key", "field"]).current(
        spark, "post_key string, field string, value string, changed_at timestamp_ntz, change_id bigint")
