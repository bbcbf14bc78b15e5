"""Delay causes and predicted arrival delays."""

import pytest
from pyspark.sql import functions as F

from plume.operators import delays as do
from plume.plans import delays, feed
from tests.compare import assert_same

#: What is not known when a flight takes off.
LATER = ["ArrTime", "ActualElapsedTime", "AirTime", "ArrDelay", "TaxiIn", "Diverted", *delays.CAUSES.values()]


def test_delay_causes(spark, sf001):
    assert_same(delays.delay_causes_by_carrier(spark, sf001), sf001, delays.DELAY_CAUSES_BY_CARRIER_SQL, ["flights", "flight_feed"])


@pytest.fixture(scope="module")
def saved_model(spark, sf001, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('delays')}/model"
    delays.learn_arrival_delays_job(spark, f"{sf001}/flights.parquet", path)
    return path


def test_saved_model_beats_the_departure_delay(spark, sf001, saved_model):
    found = delays.predict_arrival_delays_job(spark, saved_model, spark.read.parquet(f"{sf001}/flight_feed.parquet"))
    error, simple = found.where("arr_delay IS NOT NULL").agg(
        F.avg(F.abs(F.col("predicted") - F.col("arr_delay"))), F.avg(F.abs(F.col("dep_delay") - F.col("arr_delay")))).first()
    assert error <= 0.8 * simple


def test_predictions_ignore_what_happens_after_take_off(spark, sf001, saved_model):
    model = delays.PipelineModel.load(saved_model)
    flights = feed.feed_flights(spark.read.parquet(f"{sf001}/flight_feed.parquet"))
    changed = flights.withColumns({c: F.lit("77") for c in LATER})
    keys = ["file_name", "line_no"]
    before, after = ({tuple(r)[:2]: r.predicted for r in do.predict_arrival_delays(f, model, *keys).collect()} for f in (flights, changed))
    assert before == after and len(before) > 1000


def test_unseen_codes_and_missing_fields_get_a_prediction(spark, sf001, saved_model):
    flights = feed.feed_flights(spark.read.parquet(f"{sf001}/flight_feed.parquet")).limit(3)
    odd = flights.withColumns({c: F.lit(None).cast("string") for c in flights.columns if c not in ("file_name", "line_no", "DepDelay")})
    for rows in (odd.withColumn("DepDelay", F.lit("2147483647")), flights.withColumns({"DepDelay": F.lit("-5"), "Origin": F.lit("new"), "Month": F.lit("x")})):
        found = do.predict_arrival_delays(rows, delays.PipelineModel.load(saved_model), "line_no").collect()
        assert len(found) == 3 and all(abs(r.predicted - r.dep_delay) < 1000 for r in found)


def test_flights_are_parsed_once_for_all_passes(spark, sf001, monkeypatch):
    seen = []
    monkeypatch.setattr(do.Pipeline, "fit", lambda self, rows: seen.append((rows, rows.storageLevel.useMemory)))
    do.learn_arrival_delays(spark.read.parquet(f"{sf001}/flights.parquet"))
    (rows, kept), = seen
    assert kept and not rows.storageLevel.useMemory
