"""Jobs about why flights run late and how late they will arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from plume.functions.text import strict_int
from plume.operators import delays
from plume.plans.feed import SQL_FEED_KINDS, combined_flights, feed_flights, feed_table
from plume.plans.sqltext import sql_int
from plume.schemas import FLIGHT_COLUMNS
from plume.session import new_scratch_dir
from plume.sources.readers import read_flights_csv, read_table

#: Delay minutes by cause, as named in the results.
CAUSES = {"carrier_min": "CarrierDelay", "weather_min": "WeatherDelay", "nas_min": "NASDelay",
          "security_min": "SecurityDelay", "late_aircraft_min": "LateAircraftDelay"}


def delay_causes_by_carrier(spark: SparkSession, base: str) -> DataFrame:
    """Flights, cancellations, diversions and delay minutes per cause, for each carrier and month."""
    rows = combined_flights(spark, base).select(
        F.col("UniqueCarrier").alias("carrier"), strict_int(F.col("Year")).alias("year"), strict_int(F.col("Month")).alias("month"),
        *(strict_int(F.col(c)).alias(c) for c in ("Cancelled", "Diverted", *CAUSES.values())))
    valid = rows.where(F.col("year").isNotNull() & F.col("month").between(1, 12) & (F.col("carrier") != ""))
    return valid.groupBy("carrier", "year", "month").agg(
        F.count("*").alias("flights"), F.count(F.when(F.col("Cancelled") == 1, 1)).alias("cancelled"),
        F.count(F.when(F.col("Diverted") == 1, 1)).alias("diverted"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in CAUSES.items()))


_FEED_FIELDS = "string_split(regexp_replace(value, '\\r$', ''), ',')"
DELAY_CAUSES_BY_CARRIER_SQL = f"""
WITH f AS (SELECT {', '.join(FLIGHT_COLUMNS)} FROM flights UNION ALL
  SELECT {', '.join(f"{_FEED_FIELDS}[{FLIGHT_COLUMNS.index(c) + 1}]" for c in FLIGHT_COLUMNS)} FROM {SQL_FEED_KINDS} k WHERE kind = 'flight')
SELECT UniqueCarrier AS carrier, {sql_int('Year')} AS year, {sql_int('Month')} AS month, count(*) AS flights,
  count(*) FILTER (WHERE {sql_int('Cancelled')} = 1) AS cancelled, count(*) FILTER (WHERE {sql_int('Diverted')} = 1) AS diverted,
  {', '.join(f"CAST(coalesce(sum({sql_int(c)}), 0) AS BIGINT) AS {name}" for name, c in CAUSES.items())}
FROM f WHERE {sql_int('Year')} IS NOT NULL AND {sql_int('Month')} BETWEEN 1 AND 12 AND UniqueCarrier <> '' GROUP BY ALL"""


def learn_arrival_delays_job(spark: SparkSession, flights_path: str, model_path: str) -> None:
    """Learns how late flights arrive from a flight file (Parquet or CSV) and saves the model in a new folder."""
    parquet = flights_path.rstrip("/").endswith(".parquet")
    flights = spark.read.parquet(flights_path) if parquet else read_flights_csv(spark, flights_path)
    delays.learn_arrival_delays(flights).write().save(model_path)


def predict_arrival_delays_job(spark: SparkSession, model_path: str, feed: DataFrame) -> DataFrame:
    """The predicted arrival delay of each delivered flight that has taken off, by a saved model."""
    return delays.predict_arrival_delays(feed_flights(feed), PipelineModel.load(model_path), "file_name", "line_no")


def predict_arrival_delay(spark: SparkSession, base: str) -> DataFrame:
    """Arrival delays of all delivered flights, by a model that the yearly file teaches."""
    model_path = f"{new_scratch_dir(spark, 'arrival-delays')}/model"
    delays.learn_arrival_delays(read_table(spark, base, "flights")).write().save(model_path)
    return predict_arrival_delays_job(spark, model_path, feed_table(spark, base))
