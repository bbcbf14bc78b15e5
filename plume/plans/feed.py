"""Delivered on-time files: batch ingest into a flight store, feed monitoring,
and late-departure rankings that combine the yearly file with the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from plume.operators import flights as fo
from plume.operators.ranking import top_k
from plume.plans.sqltext import SQL_NOT_HEADER, sql_int
from plume.schemas import FLIGHT_COLUMNS
from plume.sources.readers import read_table
from plume.sources.writers import write_json_lines


def feed_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "flight_feed")


def distinct_feed_lines(feed: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): its text, earliest delivery and number of deliveries."""
    return feed.groupBy("file_name", "line_no").agg(
        F.min_by("value", "received_at").alias("value"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("deliveries"))


def classified_lines(feed: DataFrame) -> DataFrame:
    """Distinct feed lines split into fields, with their ``kind``."""
    return fo.parse_flight_lines(distinct_feed_lines(feed))


def feed_flights(feed: DataFrame) -> DataFrame:
    """Flight rows of the feed: file_name, line_no, received_at and the 29 text fields."""
    c = classified_lines(feed).where(F.col("kind") == "flight")
    return c.select("file_name", "line_no", "received_at", *FLIGHT_COLUMNS)


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Lines that are neither flights, headers nor blank, with a reason."""
    c = classified_lines(feed).where(F.col("kind") == "reject")
    return c.select("file_name", "line_no", F.col("value").alias("text"),
                    F.concat(F.lit("fields="), F.size(F.split(F.regexp_replace("value", "\r$", ""), ",", -1))
                             .cast("string")).alias("reason"))


def flight_feed_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct flight line of the delivered files as a flight row."""
    return feed_flights(feed_table(spark, base))


def ingest_into_store(spark: SparkSession, feed: DataFrame, store_path: str, quarantine_path: str) -> int:
    """Appends feed flights not yet in the store at ``store_path``; quarantines rejects.

    The store is keyed by (file_name, line_no) and partitioned by arrival date:
    lines already present are skipped, so a re-delivered file or a rerun after
    a stop adds nothing, and a stop before the append commits simply repeats
    the batch. Returns the number of rows appended.
    """
    from plume.streaming.sinks import AppendOnceTable

    day = F.to_date("received_at")
    store = AppendOnceTable(store_path, ["file_name", "line_no"], partition_by=["received_date"])
    rows = store.new_rows(feed_flights(feed).withColumn("received_date", day))
    n = rows.count()
    if n:
        store.write(rows)
    rej = feed_rejects(feed).join(distinct_feed_lines(feed).select("file_name", "line_no", "received_at"),
                                  ["file_name", "line_no"]).withColumn("received_date", day).drop("received_at")
    AppendOnceTable(quarantine_path, ["file_name", "line_no"], fmt="json").append(rej)
    return n


def feed_file_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered file: line kinds, deliveries and first arrival."""
    c = classified_lines(feed_table(spark, base))
    k = F.col("kind")
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(k == "header", 1)).alias("n_header"),
        F.count(F.when(k == "blank", 1)).alias("n_blank"),
        F.count(F.when(k == "flight", 1)).alias("n_flight"),
        F.count(F.when(k == "reject", 1)).alias("n_reject"),
        F.max("deliveries").alias("deliveries"),
        F.min("received_at").alias("first_received_at"))


# Feed lines split into kinds, as SQL.
SQL_FEED_LINES = """(SELECT file_name, line_no, min(received_at) AS received_at, count(*) AS deliveries,
    arg_min(value, received_at) AS value FROM flight_feed GROUP BY file_name, line_no)"""
SQL_FEED_KINDS = f"""(SELECT *, CASE
    WHEN trim(regexp_replace(value, '\\r$', '')) = '' THEN 'blank'
    WHEN regexp_replace(value, '\\r$', '') = '{','.join(FLIGHT_COLUMNS)}' THEN 'header'
    WHEN len(string_split(regexp_replace(value, '\\r$', ''), ',')) = 29 THEN 'flight'
    ELSE 'reject' END AS kind FROM {SQL_FEED_LINES} l)"""

FEED_FILE_SUMMARY_SQL = f"""SELECT file_name, count(*) AS n_lines,
  count(*) FILTER (WHERE kind = 'header') AS n_header, count(*) FILTER (WHERE kind = 'blank') AS n_blank,
  count(*) FILTER (WHERE kind = 'flight') AS n_flight, count(*) FILTER (WHERE kind = 'reject') AS n_reject,
  max(deliveries) AS deliveries, min(received_at) AS first_received_at FROM {SQL_FEED_KINDS} k GROUP BY file_name"""

FLIGHT_FEED_INGEST_SQL = "SELECT file_name, line_no, received_at, " + ", ".join(
    f"nullif(string_split(regexp_replace(value, '\\r$', ''), ',')[{i + 1}], '') AS {c}"
    for i, c in enumerate(FLIGHT_COLUMNS)) + f" FROM {SQL_FEED_KINDS} k WHERE kind = 'flight'"


def combined_flights(spark: SparkSession, base: str) -> DataFrame:
    """Yearly flight rows, header copies included, together with the feed's distinct flight lines."""
    yearly = read_table(spark, base, "flights").select(*FLIGHT_COLUMNS)
    return yearly.unionByName(feed_flights(feed_table(spark, base)).select(*FLIGHT_COLUMNS))


def combined_top_late_origins(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top late-departure origins over the yearly file and all delivered files."""
    counts = fo.late_counts(combined_flights(spark, base), {"origin": F.col("Origin")})
    return top_k(counts, [F.col("late_count").desc(), F.col("origin").asc()], k)


COMBINED_TOP_LATE_ORIGINS_SQL = f"""
WITH feed AS ({FLIGHT_FEED_INGEST_SQL}),
rows AS (SELECT Origin, DepDelay FROM flights WHERE {SQL_NOT_HEADER} UNION ALL SELECT Origin, DepDelay FROM feed)
SELECT Origin AS origin, count(*) AS late_count FROM rows
WHERE Origin IS NOT NULL AND {sql_int('DepDelay')} > 0
GROUP BY Origin ORDER BY late_count DESC, origin LIMIT 10"""


def feed_delivery_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered file: the latest flight date it holds, its first arrival, and
    the whole days between them, to spot files that arrive weeks after their flights.

    Flight dates come from Year, Month, DayofMonth (trimmed integers forming a
    valid date); files without a dated flight line give no row.
    """
    from plume.functions.text import strict_int

    lines = feed_flights(feed_table(spark, base))
    day = F.try_make_timestamp(strict_int(F.col("Year")), strict_int(F.col("Month")),
                               strict_int(F.col("DayofMonth")), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    dated = lines.withColumn("flight_date", day).where(F.col("flight_date").isNotNull())
    per_file = dated.groupBy("file_name").agg(
        F.max("flight_date").alias("last_flight_date"), F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("n_flights"))
    return per_file.withColumn("lag_days", F.datediff(F.to_date("first_received_at"), "last_flight_date"))


FEED_DELIVERY_LAG_SQL = f"""
WITH f AS ({FLIGHT_FEED_INGEST_SQL}),
d AS (SELECT file_name, received_at, TRY_CAST(make_date(
        {sql_int('Year')}, {sql_int('Month')}, {sql_int('DayofMonth')}) AS DATE) AS flight_date FROM f)
SELECT file_name, max(flight_date) AS last_flight_date, min(received_at) AS first_received_at,
       count(*) AS n_flights, datediff('day', max(flight_date), CAST(min(received_at) AS DATE)) AS lag_days
FROM d WHERE flight_date IS NOT NULL GROUP BY file_name"""
