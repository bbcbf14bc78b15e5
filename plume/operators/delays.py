"""Arrival delays of flights that have taken off, predicted by a regression learned from earlier flights.

Only what is known at take-off is read: the schedule, the route, the carrier, when
the flight left and how long it taxied. Codes that the model has not seen, and
missing fields, share a place of their own, so every flight gets a prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, functions as F

from plume.functions.text import strict_int
from plume.operators.flights import data_rows

#: Codes with a weight for each value.
CODES = ["UniqueCarrier", "Origin", "Dest", "Month", "DayOfWeek"]
#: Numbers, with the bounds that a value is held in.
NUMBERS = {"DepDelay": (-60, 1440), "TaxiOut": (0, 180), "Distance": (0, 6000), "CRSElapsedTime": (0, 900)}
#: Minutes gained or lost beyond this teach no more than this.
MOST_GAINED = 240
#: From this prediction error on, in standard deviations, errors count in proportion and not squared.
ROBUST = 1.35


def take_off_features(flights: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and what the model reads of each flight: codes as text, numbers within bounds and flags for missing ones."""
    codes = [F.concat(F.lit("="), F.coalesce(F.trim(F.col(c)), F.lit(""))).alias(f"{c}_code") for c in CODES]
    hour = F.concat(F.lit("="), F.coalesce(F.floor(strict_int(F.col("CRSDepTime")) / 100).cast("string"), F.lit(""))).alias("Hour_code")
    numbers = []
    for name, (low, high) in NUMBERS.items():
        value = strict_int(F.col(name)).cast("double")
        numbers += [F.coalesce(F.least(F.greatest(value, F.lit(low)), F.lit(high)), F.lit(0)).cast("double").alias(f"{name}_value"),
                    value.isNull().cast("double").alias(f"{name}_missing")]
    return flights.select(*keep, *codes, hour, *numbers)


def learn_arrival_delays(flights: DataFrame) -> PipelineModel:
    """A model of the minutes by which flights arrive later than they left, from all that left and arrived.

    Fitting goes over the flights many times, so their text is parsed once and
    the features are kept until the model is complete.
    """
    gained = strict_int(F.col("ArrDelay")).cast("double") - strict_int(F.col("DepDelay"))
    read = data_rows(flights, *CODES, "CRSDepTime", *NUMBERS, "ArrDelay")
    known = read.withColumn("gained", F.least(F.greatest(gained, F.lit(-MOST_GAINED)), F.lit(MOST_GAINED)))
    rows = take_off_features(known.where(F.col("gained").isNotNull()), "gained").persist()
    codes = [f"{c}_code" for c in (*CODES, "Hour")]
    indexed, encoded = [f"{c}_index" for c in codes], [f"{c}_vector" for c in codes]
    numbers = [f"{n}_{kind}" for n in NUMBERS for kind in ("value", "missing")]
    try:
        return Pipeline(stages=[
            StringIndexer(inputCols=codes, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=[*numbers, *encoded], outputCol="features"),
            LinearRegression(labelCol="gained", loss="huber", epsilon=ROBUST, maxIter=100),
        ]).fit(rows)
    finally:
        rows.unpersist()


def predict_arrival_delays(flights: DataFrame, model: PipelineModel, *keep: str) -> DataFrame:
    """``keep`` columns of each flight with an integer ``DepDelay``, its delays, and the ``predicted`` arrival delay."""
    left = flights.withColumn("dep_delay", strict_int(F.col("DepDelay"))).withColumn(
        "arr_delay", strict_int(F.col("ArrDelay"))).where(F.col("dep_delay").isNotNull())
    found = model.transform(take_off_features(left, *keep, "dep_delay", "arr_delay"))
    return found.select(*keep, "dep_delay", "arr_delay", (F.col("prediction") + F.col("dep_delay")).alias("predicted"))
