"""Streaming versions of the feed, like and change jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from plume.functions.text import strict_int
from plume.operators import flights as fo
from plume.operators import likes as lo
from plume.operators.communities import regroup_communities, untouched_communities
from plume.operators.flights import flight_date
from plume.schemas import FEED_SCHEMA, FLIGHT_COLUMNS, LIKE_LINES_SCHEMA, POST_CHANGES_SCHEMA
from plume.session import new_scratch_dir, remove_scratch_dir
from plume.sources.readers import read_version, versions
from plume.streaming.sinks import AppendOnceTable, BatchSums, KeyedBatchTable

log = logging.getLogger(__name__)


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def as_glob(path: str) -> str:
    """``path`` as a glob that matches only itself.

    The streaming file source takes a plain path as a folder to watch; a glob
    lets it read a single table file as well as a folder of arriving files.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming file source over the Parquet file or folder at ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(as_glob(path))


def _start(df: DataFrame, sink, checkpoint: str, output_mode: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


# ---------------------------------------------------------------- flight feed

def flight_store(paths: StreamPaths) -> AppendOnceTable:
    """Every flight line of the feed once."""
    return AppendOnceTable(paths.table("flights_store"), ["file_name", "line_no"], partition_by=["received_date"])


def flight_feed_ingest_stream(spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True,
                              processing_time: str | None = None,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Appends each new distinct flight line to ``flights_store`` and every
    reject (not blank, not header, not 29 fields) to ``quarantine``.

    Both tables are partitioned by arrival date; copies of a line arrive with
    the same ``received_at``, so a re-delivery is checked against its own
    partitions only."""
    store = flight_store(paths)
    quarantine = AppendOnceTable(paths.table("quarantine"), ["file_name", "line_no"], partition_by=["received_date"])
    feed = read_stream(spark, source, FEED_SCHEMA, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        lines = batch.groupBy("file_name", "line_no").agg(
            F.min_by("value", "received_at").alias("value"), F.min("received_at").alias("received_at"))
        kinds = fo.parse_flight_lines(lines).withColumn("received_date", F.to_date("received_at"))
        store.append(kinds.where(F.col("kind") == "flight").select(
            "received_date", "file_name", "line_no", "received_at", *FLIGHT_COLUMNS))
        quarantine.append(kinds.where(F.col("kind") == "reject").select(
            "received_date", "file_name", "line_no", F.col("value").alias("text"),
            F.lit("not_29_fields").alias("reason")))

    return _start(feed, sink, paths.checkpoint, "append", available_now, processing_time)


def late_line_store(paths: StreamPaths) -> AppendOnceTable:
    """Late departures of the feed, each delivered line once."""
    return AppendOnceTable(paths.table("late_lines"), ["file_name", "line_no"], partition_by=["received_date"])


def late_lines_stream(spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Appends the feed's late departures to ``late_lines``, whenever their file arrives.

    A line that the store holds is skipped, so repeated deliveries and replayed
    batches change nothing, and no file is ever too late to count.
    """
    store = late_line_store(paths)

    def sink(batch: DataFrame, batch_id: int) -> None:
        lines = batch.groupBy("file_name", "line_no").agg(
            F.min_by("value", "received_at").alias("value"), F.min("received_at").alias("received_at"))
        flights = fo.parse_flight_lines(lines).where(F.col("kind") == "flight")
        late = flights.where((strict_int(F.col("DepDelay")) > 0) & F.col("Origin").isNotNull())
        store.append(late.select(F.to_date("received_at").alias("received_date"), "file_name", "line_no",
                                 flight_date(late).alias("flight_date"), F.col("Origin").alias("origin")))

    return _start(read_stream(spark, source, FEED_SCHEMA), sink, paths.checkpoint, "append", available_now,
                  processing_time)


def late_counts(spark: SparkSession, paths: StreamPaths, *keys: str) -> DataFrame:
    """Late departures so far for each combination of ``keys``, all of them present."""
    lines = late_line_store(paths).read(spark, "flight_date date, origin string")
    return lines.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("late_count"))


# ---------------------------------------------------------------- likes

def colike_pairs_stream(spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True,
                        processing_time: str | None = None) -> list[StreamingQuery]:
    """Pair counts kept current in ``pair_counts``; invalid lines go to ``quarantine``.

    line_id is unique in the input, and the checkpoint replays a batch at most
    once into the state, so every line counts once.
    """
    table = KeyedBatchTable(paths.table("pair_counts"), ["v1", "v2"])
    lines = read_stream(spark, source, LIKE_LINES_SCHEMA)
    checked = lo.validate_like_lines(lines)
    pairs = lo.record_pairs(checked.where(F.col("reason").isNull()), larger_first=False)
    counts = pairs.groupBy("v1", "v2").agg(F.count(F.lit(1)).alias("weight"))
    q1 = _start(counts, table.write_batch, f"{paths.checkpoint}/pairs", "update", available_now, processing_time)
    bad = checked.where(F.col("reason").isNotNull()).select("line_id", F.col("doc").alias("text"), "reason")
    w = (bad.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", f"{paths.checkpoint}/quarantine").option("path", paths.table("quarantine")))
    q2 = (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")).start()
    return [q1, q2]


def communities_stream(spark: SparkSession, source: str, paths: StreamPaths, min_weight: int = 10,
                       available_now: bool = True, processing_time: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keeps the blog communities current in ``communities``, one version per batch of like lines.

    Pair counts are saved as what each batch adds. Only pairs of the batch can
    have a new weight, so only the communities at their ends are searched again;
    ``regrouped`` tells for each batch how many those were. All that a batch
    writes is named by its number: a stopped run does its last batch anew and
    counts no line twice.
    """
    weights = BatchSums(paths.table("pair_weights"), ["v1", "v2"], "weight")
    groups = paths.table("communities")

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        added = weights.add(lo.pair_weights(lo.valid_records(batch)), batch_id)
        scratch = new_scratch_dir(session, "regrouping")
        weights.totals(session, batch_id).where(F.col("weight") >= min_weight).write.parquet(f"{scratch}/edges")
        edges = session.read.parquet(f"{scratch}/edges")
        edges.join(added.select("v1", "v2"), ["v1", "v2"], "left_semi").write.parquet(f"{scratch}/changed")
        changed = session.read.parquet(f"{scratch}/changed")
        saved = read_version(session, groups, batch_id - 1) if batch_id else None
        if saved is None:
            saved = session.createDataFrame([], "vertex string, community bigint")
        result = regroup_communities(edges.withColumn("weight", F.col("weight").cast("double")), changed, saved, f"{scratch}/state")
        result.membership.write.mode("overwrite").parquet(f"{groups}/version={batch_id:06d}")
        before, kept = (found.select("community").distinct().count() for found in (saved, untouched_communities(saved, changed)))
        log.info("batch %d: %d of %d communities searched again", batch_id, before - kept, before)
        session.createDataFrame([(batch_id, changed.count(), before, before - kept)],
                                "batch_id bigint, changed_edges bigint, communities bigint, searched_again bigint").write.mode(
            "overwrite").parquet(f"{paths.table('regrouped')}/batch={batch_id:012d}")
        remove_scratch_dir(session, scratch)

    return _start(read_stream(spark, source, LIKE_LINES_SCHEMA, max_files_per_trigger), sink, paths.checkpoint, "append",
                  available_now, processing_time)


def current_communities(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Each blog with an edge and its community, after the last finished batch."""
    last, _ = versions(spark, paths.table("communities"))
    if last is None:
        return spark.createDataFrame([], "blog string, community bigint")
    return read_version(spark, paths.table("communities"), last).select(F.col("vertex").alias("blog"), "community")


# ---------------------------------------------------------------- post changes

def post_changes_upsert_stream(spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True,
                               processing_time: str | None = None) -> StreamingQuery:
    """Latest change per (post_key, field) kept in ``post_fields``.

    The winner is the maximum of (changed_at, change_id): applying a change
    twice, or an older change after a newer one, leaves it unchanged, so
    redelivered and late changes need no extra bookkeeping.
    """
    table = KeyedBatchTable(paths.table("post_fields"), ["post_key", "field"])
    changes = read_stream(spark, source, POST_CHANGES_SCHEMA)
    win = F.max_by(F.struct("value", "changed_at", "change_id"), F.struct("changed_at", "change_id"))
    latest = changes.groupBy("post_key", "field").agg(win.alias("_w")).select(
        "post_key", "field", "_w.value", "_w.changed_at", "_w.change_id")
    return _start(latest, table.write_batch, paths.checkpoint, "update", available_now, processing_time)
