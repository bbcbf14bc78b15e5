"""Flight analytics: taxi times, departures and late departures per airport,
carrier, route and month, plus the typed table and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from plume.functions.text import strict_int, trimmed_code
from plume.operators import flights as fo
from plume.operators.ranking import argmax, global_rank, top_k, top_k_ranked
from plume.plans.sqltext import (
    SQL_FLIGHT_ROWS, SQL_LATE_ROWS, SQL_TAXI_OBSERVATIONS, sql_code, sql_int,
)
from plume.schemas import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from plume.sources.readers import read_flights_csv, read_table
from plume.sources.writers import write_tsv


def load_flights(spark: SparkSession, path: str) -> DataFrame:
    """A flight file: Parquet with the declared schema, or comma-separated text."""
    if path.rstrip("/").endswith(".parquet"):
        df = spark.read.parquet(path)
        return df.select(*[F.col(c).cast("string") for c in FLIGHT_SCHEMA.fieldNames()])
    return read_flights_csv(spark, path)


def flights_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "flights")


# ---------------------------------------------------------------- taxi times

def taxi_observations(spark: SparkSession, base: str) -> DataFrame:
    """Valid taxi observations: taxi-in at the destination, taxi-out at the origin."""
    return fo.taxi_observations(flights_table(spark, base))


TAXI_OBSERVATIONS_SQL = f"SELECT airport, minutes, role FROM {SQL_TAXI_OBSERVATIONS} t"


def avg_taxi_by_airport(spark: SparkSession, base: str) -> DataFrame:
    """Pooled mean taxi time and observation count per airport."""
    return fo.pooled_taxi_means(fo.taxi_observations(flights_table(spark, base)))


AVG_TAXI_BY_AIRPORT_SQL = f"""
SELECT airport, CAST(sum(minutes) AS DOUBLE) / count(*) AS avg_taxi, count(*) AS n_obs
FROM {SQL_TAXI_OBSERVATIONS} t GROUP BY airport"""


def slowest_taxi_airport_of(flights: DataFrame) -> DataFrame:
    """The airport with the highest positive pooled mean; no row if none is positive."""
    means = fo.pooled_taxi_means(fo.taxi_observations(flights)).where(F.col("avg_taxi") > 0)
    return argmax(means, "avg_taxi", "airport").select("airport", "avg_taxi")


def slowest_taxi_airport(spark: SparkSession, base: str) -> DataFrame:
    """The airport with the highest mean taxi time (taxi-in and taxi-out pooled)."""
    return slowest_taxi_airport_of(flights_table(spark, base))


SLOWEST_TAXI_AIRPORT_SQL = f"""
SELECT airport, avg_taxi FROM ({AVG_TAXI_BY_AIRPORT_SQL}) m
WHERE avg_taxi > 0 ORDER BY avg_taxi DESC, airport LIMIT 1"""


def slowest_taxi_airport_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Reads a flight file and writes ``airport<TAB>mean`` into a new output folder."""
    write_tsv(slowest_taxi_airport_of(load_flights(spark, input_path)).coalesce(1), output_path)


def top_slowest_taxi_airports(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` airports with the highest pooled mean taxi time, ranked."""
    means = fo.pooled_taxi_means(fo.taxi_observations(flights_table(spark, base)))
    ranked = top_k_ranked(means, [F.col("avg_taxi").desc(), F.col("airport").asc()], k)
    return ranked.select("airport", "avg_taxi", "n_obs", "rank")


TOP_SLOWEST_TAXI_AIRPORTS_SQL = f"""
SELECT airport, avg_taxi, n_obs, CAST(row_number() OVER (ORDER BY avg_taxi DESC, airport) AS INTEGER) AS rank
FROM ({AVG_TAXI_BY_AIRPORT_SQL}) m ORDER BY avg_taxi DESC, airport LIMIT 10"""


def taxi_in_out_by_airport(spark: SparkSession, base: str) -> DataFrame:
    """Mean taxi-in and taxi-out per airport, kept apart."""
    return fo.taxi_means_by_role(fo.taxi_observations(flights_table(spark, base)))


TAXI_IN_OUT_BY_AIRPORT_SQL = f"""
SELECT airport,
  count(*) FILTER (WHERE role = 'in') AS n_in,
  CAST(sum(minutes) FILTER (WHERE role = 'in') AS DOUBLE) / nullif(count(*) FILTER (WHERE role = 'in'), 0) AS avg_taxi_in,
  count(*) FILTER (WHERE role = 'out') AS n_out,
  CAST(sum(minutes) FILTER (WHERE role = 'out') AS DOUBLE) / nullif(count(*) FILTER (WHERE role = 'out'), 0) AS avg_taxi_out
FROM {SQL_TAXI_OBSERVATIONS} t GROUP BY airport"""


def approx_median_taxi_out(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median taxi-out per departure airport, with the exact count.

    ``percentile_approx`` keeps a mergeable quantile summary per airport, so the
    aggregate is partial on the map side and never gathers an airport's values.
    """
    obs = fo.taxi_observations(flights_table(spark, base)).where(F.col("role") == "out")
    return obs.groupBy("airport").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.percentile_approx("minutes", 0.5, 10000).cast("int").alias("median_taxi_out"),
    )


# ---------------------------------------------------------------- departures

def departures_by_origin(spark: SparkSession, base: str) -> DataFrame:
    """Departures per origin: rows with a non-null Year, cancelled flights included."""
    return fo.departures_by_origin(flights_table(spark, base))


DEPARTURES_BY_ORIGIN_SQL = f"""
SELECT Origin AS origin, count(Year) AS departures FROM {SQL_FLIGHT_ROWS} f
WHERE Origin IS NOT NULL AND Origin <> 'NA' GROUP BY Origin"""


def busiest_origin_of(flights: DataFrame) -> DataFrame:
    deps = fo.departures_by_origin(flights)
    return argmax(deps, "departures", "origin").select("origin")


def busiest_origin(spark: SparkSession, base: str) -> DataFrame:
    """The origin with the most departures, ties to the smaller code."""
    return busiest_origin_of(flights_table(spark, base))


BUSIEST_ORIGIN_SQL = f"SELECT origin FROM ({DEPARTURES_BY_ORIGIN_SQL}) d ORDER BY departures DESC, origin LIMIT 1"


def busiest_origin_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Reads a flight file and stores only the busiest origin's code."""
    write_tsv(busiest_origin_of(load_flights(spark, input_path)).coalesce(1), output_path)


def origin_departure_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Every origin in a total order by departures (desc) then code, with its rank."""
    deps = fo.departures_by_origin(flights_table(spark, base))
    ranked = global_rank(deps, [F.col("departures").desc(), F.col("origin").asc()])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


ORIGIN_DEPARTURE_RANKING_SQL = f"""
SELECT origin, departures, CAST(row_number() OVER (ORDER BY departures DESC, origin) AS INTEGER) AS rank
FROM ({DEPARTURES_BY_ORIGIN_SQL}) d"""


def busiest_routes(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most flown directed (origin, dest) routes."""
    rows = fo.data_rows(flights_table(spark, base), "Origin", "Dest")
    ok = fo.valid_origin(rows) & F.col("Dest").isNotNull() & (F.col("Dest") != "NA")
    routes = rows.where(ok).groupBy(F.col("Origin").alias("origin"), F.col("Dest").alias("dest")).agg(
        F.count(F.lit(1)).alias("flights"))
    return top_k(routes, [F.col("flights").desc(), F.col("origin").asc(), F.col("dest").asc()], k)


BUSIEST_ROUTES_SQL = f"""
SELECT Origin AS origin, Dest AS dest, count(*) AS flights FROM {SQL_FLIGHT_ROWS} f
WHERE Origin IS NOT NULL AND Origin <> 'NA' AND Dest IS NOT NULL AND Dest <> 'NA'
GROUP BY Origin, Dest ORDER BY flights DESC, origin, dest LIMIT 10"""


def approx_distinct_destinations(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct destinations per origin (HyperLogLog++, 1% relative error)."""
    rows = fo.data_rows(flights_table(spark, base), "Origin", "Dest")
    ok = fo.valid_origin(rows) & F.col("Dest").isNotNull() & (F.col("Dest") != "NA")
    return rows.where(ok).groupBy(F.col("Origin").alias("origin")).agg(
        F.approx_count_distinct("Dest", 0.01).cast("bigint").alias("n_dest"))


# ---------------------------------------------------------------- late departures

def late_departures(spark: SparkSession, base: str) -> DataFrame:
    """Every flight row that departed late, unchanged."""
    return fo.late_departures(flights_table(spark, base))


LATE_DEPARTURES_SQL = f"SELECT {', '.join(FLIGHT_COLUMNS)} FROM {SQL_LATE_ROWS} l"


def top_late_origins_of(flights: DataFrame, k: int = 10, strict: bool = False) -> DataFrame:
    """Top late-departure origins; with ``strict`` a malformed delay fails the job."""
    counts = fo.late_counts(flights, {"origin": F.col("Origin")}, strict)
    return top_k(counts, [F.col("late_count").desc(), F.col("origin").asc()], k)


def top_late_origins(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` origins with the most late departures; ``NA`` counts as an origin."""
    return top_late_origins_of(flights_table(spark, base), k)


TOP_LATE_ORIGINS_SQL = f"""
SELECT Origin AS origin, count(*) AS late_count FROM {SQL_LATE_ROWS} l WHERE Origin IS NOT NULL
GROUP BY Origin ORDER BY late_count DESC, origin LIMIT 10"""


def top_late_origins_job(spark: SparkSession, input_path: str, output_path: str, k: int = 10) -> None:
    """Reads a flight file and writes the top late-departure origins as TSV."""
    write_tsv(top_late_origins_of(load_flights(spark, input_path), k).coalesce(1), output_path)


def top_late_carriers(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` carriers with the most late departures, carriers as written."""
    counts = fo.late_counts(flights_table(spark, base), {"carrier": F.col("UniqueCarrier")})
    return top_k(counts, [F.col("late_count").desc(), F.col("carrier").asc()], k)


TOP_LATE_CARRIERS_SQL = f"""
SELECT UniqueCarrier AS carrier, count(*) AS late_count FROM {SQL_LATE_ROWS} l WHERE UniqueCarrier IS NOT NULL
GROUP BY UniqueCarrier ORDER BY late_count DESC, carrier LIMIT 10"""


def late_departures_by_carrier_origin(spark: SparkSession, base: str) -> DataFrame:
    """Late departures per (carrier, origin)."""
    return fo.late_counts(flights_table(spark, base), {"carrier": F.col("UniqueCarrier"), "origin": F.col("Origin")})


LATE_DEPARTURES_BY_CARRIER_ORIGIN_SQL = f"""
SELECT UniqueCarrier AS carrier, Origin AS origin, count(*) AS late_count FROM {SQL_LATE_ROWS} l
WHERE UniqueCarrier IS NOT NULL AND Origin IS NOT NULL GROUP BY UniqueCarrier, Origin"""


def late_departures_by_route(spark: SparkSession, base: str) -> DataFrame:
    """Late departures per directed route; ``NA`` ends are skipped."""
    f = flights_table(spark, base)
    f = f.where((F.col("Origin") != "NA") & (F.col("Dest") != "NA"))
    return fo.late_counts(f, {"origin": F.col("Origin"), "dest": F.col("Dest")})


LATE_DEPARTURES_BY_ROUTE_SQL = f"""
SELECT Origin AS origin, Dest AS dest, count(*) AS late_count FROM {SQL_LATE_ROWS} l
WHERE Origin IS NOT NULL AND Origin <> 'NA' AND Dest IS NOT NULL AND Dest <> 'NA' GROUP BY Origin, Dest"""


def late_rate_by_origin(spark: SparkSession, base: str) -> DataFrame:
    """Share of parseable departures that left late, per origin."""
    rows = flights_table(spark, base)  # a header's delay does not parse
    delay = strict_int(F.col("DepDelay"))
    part = rows.where(fo.valid_origin(rows) & delay.isNotNull())
    return part.groupBy(F.col("Origin").alias("origin")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.count(F.when(delay > 0, 1)).alias("late_count"),
    ).withColumn("late_rate", F.col("late_count").cast("double") / F.col("departures"))


LATE_RATE_BY_ORIGIN_SQL = f"""
SELECT origin, departures, late_count, CAST(late_count AS DOUBLE) / departures AS late_rate FROM (
  SELECT Origin AS origin, count(*) AS departures, count(*) FILTER (WHERE d > 0) AS late_count
  FROM (SELECT Origin, {sql_int('DepDelay')} AS d FROM {SQL_FLIGHT_ROWS} f) x
  WHERE Origin IS NOT NULL AND Origin <> 'NA' AND d IS NOT NULL GROUP BY Origin) r"""


def monthly_late_departures(spark: SparkSession, base: str) -> DataFrame:
    """Late departures and their mean delay per calendar month (1-12)."""
    late = fo.late_departures(flights_table(spark, base))
    month = strict_int(F.col("Month"))
    late = late.where(month.between(1, 12))
    return late.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("late_count"),
        (F.sum(strict_int(F.col("DepDelay"))).cast("double") / F.count(F.lit(1))).alias("avg_delay"),
    )


MONTHLY_LATE_DEPARTURES_SQL = f"""
SELECT {sql_int('Month')} AS month, count(*) AS late_count,
       CAST(sum({sql_int('DepDelay')}) AS DOUBLE) / count(*) AS avg_delay
FROM {SQL_LATE_ROWS} l WHERE {sql_int('Month')} BETWEEN 1 AND 12 GROUP BY 1"""


# ---------------------------------------------------------------- table-level reports

def typed_flights(spark: SparkSession, base: str) -> DataFrame:
    """The flight table with codes trimmed and all other fields as int."""
    return fo.typed_flights(flights_table(spark, base))


TYPED_FLIGHTS_SQL = "SELECT " + ", ".join(
    (sql_code(c) if c in ("UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode") else sql_int(c)) + f" AS {c}"
    for c in FLIGHT_COLUMNS) + f" FROM {SQL_FLIGHT_ROWS} f"


def typed_flights_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Writes the typed table as Parquet and returns the per-column unparseable counts."""
    flights = load_flights(spark, input_path)
    fo.typed_flights(flights).write.mode("errorifexists").parquet(output_path)
    return fo.unparseable_counts(flights).select("column_name", "n_bad")


def flight_field_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per column: rows, NULLs, ``NA`` markers and unparseable values."""
    return fo.unparseable_counts(flights_table(spark, base))


FLIGHT_FIELD_QUALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} = 'NA') AS n_na, "
    + ("CAST(0 AS BIGINT) AS n_bad" if c in ("UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode")
       else f"count(*) FILTER (WHERE {c} <> 'NA' AND {sql_int(c)} IS NULL) AS n_bad")
    + f" FROM {SQL_FLIGHT_ROWS} f" for c in FLIGHT_COLUMNS)


def repeated_flight_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows occurring more than once, with their number of copies."""
    return fo.repeated_rows(flights_table(spark, base))


REPEATED_FLIGHT_ROWS_SQL = f"""
SELECT {', '.join(FLIGHT_COLUMNS)}, count(*) AS copies FROM {SQL_FLIGHT_ROWS} f
GROUP BY ALL HAVING count(*) >= 2"""


# ---------------------------------------------------------------- connections

def missed_connections(spark: SparkSession, base: str) -> DataFrame:
    """Scheduled connections of each airport and how many break because the first flight arrives too late."""
    return fo.missed_connections(flights_table(spark, base))


def _sql_clock(expr: str) -> str:
    value = sql_int(expr)
    return f"(CASE WHEN {value} BETWEEN 0 AND 2359 AND {value} % 100 < 60 THEN {value} // 100 * 60 + {value} % 100 END)"


MISSED_CONNECTIONS_SQL = f"""
WITH f AS (SELECT {sql_code('Origin')} AS origin, {sql_code('Dest')} AS dest,
    datediff('day', DATE '1970-01-01', TRY_CAST(concat_ws('-', {sql_int('Year')}, {sql_int('Month')}, {sql_int('DayofMonth')}) AS DATE)) * 1440 AS day,
    {_sql_clock('CRSDepTime')} AS dep, {_sql_clock('CRSArrTime')} AS arr, {sql_int('DepDelay')} AS dep_delay, {sql_int('ArrDelay')} AS arr_delay
  FROM flights),
t AS (SELECT origin, dest, day + dep AS leaves, day + arr + CASE WHEN arr < dep THEN 1440 ELSE 0 END AS arrives, dep_delay, arr_delay
  FROM f WHERE day + dep + arr + dep_delay + arr_delay IS NOT NULL)
SELECT a.dest AS airport, count(*) AS connections, count(*) FILTER (WHERE b.leaves + b.dep_delay < a.arrives + a.arr_delay) AS missed
FROM t a JOIN t b ON a.dest = b.origin AND b.leaves BETWEEN a.arrives + 30 AND a.arrives + 180 GROUP BY a.dest"""
