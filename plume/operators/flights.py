"""Operators over the all-text flight table.

Every field arrives as text and nothing is cleaned: header copies appear as
data rows, ``NA`` marks missing values and a few values do not parse. Each
operator applies only the checks its question needs, as column expressions, so
the whole chain stays inside one whole-stage-codegen span after the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from plume.functions.text import strict_int, trimmed_code
from plume.schemas import FLIGHT_CODE_COLUMNS, FLIGHT_COLUMNS


def is_header_row(columns=FLIGHT_COLUMNS) -> Column:
    """True for a row whose every field equals its column name."""
    return F.coalesce(reduce(lambda a, b: a & b, [F.col(c) == F.lit(c) for c in columns]), F.lit(False))


def drop_header_rows(flights: DataFrame) -> DataFrame:
    """Removes every copy of the header line, wherever it appears."""
    return flights.where(~is_header_row())


def data_rows(flights: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of all rows but header copies, reading only them (and Origin) from most rows.

    Only a row whose Origin is the text ``Origin`` can be a header, so only such
    rows are compared in full.
    """
    maybe = F.col("Origin") == "Origin"
    plain = flights.where(~F.coalesce(maybe, F.lit(False))).select(*columns)
    return plain.union(drop_header_rows(flights.where(maybe)).select(*columns))


def taxi_observations(flights: DataFrame) -> DataFrame:
    """Unpivots each flight into 0-2 taxi observations ``(airport, minutes, role)``.

    (Dest, TaxiIn) gives role ``in`` and (Origin, TaxiOut) role ``out``; each is
    kept only if its trimmed airport code is present and not ``NA`` and its
    minutes parse as a 32-bit integer. One scan feeds both roles.
    """
    obs = flights.select(F.explode(F.array(
        F.struct(trimmed_code(F.col("Dest")).alias("airport"), strict_int(F.col("TaxiIn")).alias("minutes"),
                 F.lit("in").alias("role")),
        F.struct(trimmed_code(F.col("Origin")).alias("airport"), strict_int(F.col("TaxiOut")).alias("minutes"),
                 F.lit("out").alias("role")),
    )).alias("o")).select("o.*")
    return obs.where(F.col("airport").isNotNull() & F.col("minutes").isNotNull())


def pooled_taxi_means(observations: DataFrame) -> DataFrame:
    """Mean taxi minutes per airport over both roles: exact long sum / count."""
    return observations.groupBy("airport").agg(
        (F.sum("minutes").cast("double") / F.count(F.lit(1))).alias("avg_taxi"),
        F.count(F.lit(1)).alias("n_obs"),
    )


def taxi_means_by_role(observations: DataFrame) -> DataFrame:
    """Separate taxi-in and taxi-out means and counts per airport."""
    is_in = F.col("role") == "in"
    is_out = F.col("role") == "out"
    return observations.groupBy("airport").agg(
        F.count(F.when(is_in, 1)).alias("n_in"),
        (F.sum(F.when(is_in, F.col("minutes"))).cast("double") / F.count(F.when(is_in, 1))).alias("avg_taxi_in"),
        F.count(F.when(is_out, 1)).alias("n_out"),
        (F.sum(F.when(is_out, F.col("minutes"))).cast("double") / F.count(F.when(is_out, 1))).alias("avg_taxi_out"),
    )


def parse_int(c: Column, strict: bool = False) -> Column:
    """Text to int. Lenient (default): unparseable values become NULL and the row
    is skipped. Strict: ``NA`` and NULL stay NULL, any other bad value fails the job."""
    if not strict:
        return strict_int(c)
    return F.when(c.isNull() | (c == "NA"), F.lit(None).cast("int")).otherwise(F.trim(c).cast("int"))


def dep_delay(flights: DataFrame, strict: bool = False) -> Column:
    """DepDelay as an integer, NULL when it does not parse (or an error when ``strict``)."""
    return parse_int(F.col("DepDelay"), strict)


def late_departures(flights: DataFrame, strict: bool = False) -> DataFrame:
    """Rows whose DepDelay parses and is above zero (zero is on time), unchanged."""
    return flights.where(dep_delay(flights, strict) > 0)


def valid_origin(flights: DataFrame) -> Column:
    """Origin present and not the literal ``NA``, compared as written."""
    return F.col("Origin").isNotNull() & (F.col("Origin") != "NA")


def departures_by_origin(flights: DataFrame) -> DataFrame:
    """Departures per origin as written: rows with a non-null Year, so 0 is possible."""
    rows = data_rows(flights, "Origin", "Year").where(F.col("Origin").isNotNull() & (F.col("Origin") != "NA"))
    return rows.groupBy(F.col("Origin").alias("origin")).agg(F.count("Year").alias("departures"))


def late_counts(flights: DataFrame, keys: dict[str, Column], strict: bool = False) -> DataFrame:
    """Late departures per key; rows with a NULL key part are skipped."""
    # A header's delay does not parse, so only the strict reading has to drop headers first.
    late = late_departures(drop_header_rows(flights) if strict else flights, strict)
    cond = reduce(lambda a, b: a & b, [c.isNotNull() for c in keys.values()])
    return late.where(cond).groupBy(*[c.alias(n) for n, c in keys.items()]).agg(
        F.count(F.lit(1)).alias("late_count"))


def typed_flights(flights: DataFrame) -> DataFrame:
    """The flight table with code columns trimmed (empty/``NA`` to NULL) and all others as int."""
    rows = drop_header_rows(flights)
    return rows.select(*[
        (trimmed_code(F.col(c)) if c in FLIGHT_CODE_COLUMNS else strict_int(F.col(c))).alias(c)
        for c in FLIGHT_COLUMNS
    ])


def unparseable_counts(flights: DataFrame) -> DataFrame:
    """Per column: NULLs, ``NA`` markers and present values that do not parse as int.

    One aggregate pass over the table yields a single wide row, which is then
    unpivoted into one row per column.
    """
    rows = drop_header_rows(flights)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in FLIGHT_COLUMNS:
        col = F.col(c)
        aggs.append(F.count(F.when(col.isNull(), 1)).alias(f"{c}__null"))
        aggs.append(F.count(F.when(col == "NA", 1)).alias(f"{c}__na"))
        if c in FLIGHT_CODE_COLUMNS:
            aggs.append(F.lit(0).cast("bigint").alias(f"{c}__bad"))
        else:
            aggs.append(F.count(F.when((col != "NA") & strict_int(col).isNull(), 1)).alias(f"{c}__bad"))
    wide = rows.agg(*aggs)
    long = wide.select("n_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("n_null"),
                 F.col(f"{c}__na").alias("n_na"), F.col(f"{c}__bad").alias("n_bad"))
        for c in FLIGHT_COLUMNS
    ])).alias("q"))
    return long.select("q.column_name", "n_rows", "q.n_null", "q.n_na", "q.n_bad")


def repeated_rows(flights: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice (NULLs equal to NULLs), with their copies."""
    rows = drop_header_rows(flights)
    return (rows.groupBy(*FLIGHT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def parse_flight_lines(lines: DataFrame, text: str = "value") -> DataFrame:
    """Comma-split raw flight lines into the 29 named text fields.

    A trailing carriage return is removed; quotes mean nothing; a line is a
    flight only with exactly 29 fields and not equal to the header. Empty
    fields become NULL. Adds ``kind``: ``flight``, ``header``, ``blank`` or
    ``reject``.
    """
    from plume.schemas import FLIGHT_HEADER_LINE

    clean = F.regexp_replace(F.col(text), "\r$", "")
    parts = F.split(clean, ",", -1)
    kind = (F.when(F.trim(clean) == "", "blank")
            .when(clean == FLIGHT_HEADER_LINE, "header")
            .when(F.size(parts) == 29, "flight")
            .otherwise("reject"))
    df = lines.withColumn("_parts", parts).withColumn("kind", kind)
    fields = [F.when(F.col("kind") == "flight", F.nullif(F.col("_parts")[i], F.lit(""))).alias(c)
              for i, c in enumerate(FLIGHT_COLUMNS)]
    keep = [c for c in lines.columns]
    return df.select(*keep, "kind", *fields)


def flight_date(df: DataFrame) -> F.Column:
    """Date from Year, Month, DayofMonth (trimmed integers); NULL if not a valid date."""
    return F.try_make_timestamp(strict_int(F.col("Year")), strict_int(F.col("Month")),
                                strict_int(F.col("DayofMonth")), F.lit(0), F.lit(0), F.lit(0)).cast("date")


def _clock_minutes(c: F.Column) -> F.Column:
    """Minutes since midnight of a clock value such as ``1745``; NULL if it is none."""
    value = strict_int(c)
    return F.when(value.between(0, 2359) & (value % 100 < 60), F.floor(value / 100) * 60 + value % 100)


def missed_connections(flights: DataFrame, shortest: int = 30, longest: int = 180) -> DataFrame:
    """Per airport, the pairs of a flight in and a flight out that are scheduled ``shortest`` to
    ``longest`` minutes apart, and how many of them break because the first arrives after the second left.

    Flights of one airport, scheduled minute and delay are counted first, and
    each count meets only those of the hours that it can connect to. So repeated
    rows cost nothing and a busy airport is spread over its hours.
    """
    midnight = F.unix_date(flight_date(flights)).cast("long") * 1440
    leaves, arrives = _clock_minutes(F.col("CRSDepTime")), _clock_minutes(F.col("CRSArrTime"))
    timed = flights.select(
        trimmed_code(F.col("Origin")).alias("origin"), trimmed_code(F.col("Dest")).alias("dest"),
        (midnight + leaves).alias("leaves"), (midnight + arrives + F.when(arrives < leaves, 1440).otherwise(0)).alias("arrives"),
        strict_int(F.col("DepDelay")).cast("long").alias("dep_delay"), strict_int(F.col("ArrDelay")).cast("long").alias("arr_delay"),
    ).dropna(subset=["leaves", "arrives", "dep_delay", "arr_delay"])

    def counted(airport: str, planned: str, delay: str, name: str) -> DataFrame:
        return timed.where(F.col(airport).isNotNull()).groupBy(
            F.col(airport).alias("airport"), F.col(planned).alias(f"{name}_planned"),
            (F.col(planned) + F.col(delay)).alias(f"{name}_actual")).agg(F.count("*").alias(f"{name}_flights"))

    first, second = counted("dest", "arrives", "arr_delay", "in"), counted("origin", "leaves", "dep_delay", "out")
    wait = F.col("out_planned") - F.col("in_planned")
    hours = F.sequence(F.floor((F.col("in_planned") + shortest) / 60), F.floor((F.col("in_planned") + longest) / 60))
    pairs = first.withColumn("hour", F.explode(hours)).join(
        second.withColumn("hour", F.floor(F.col("out_planned") / 60)), ["airport", "hour"]).where(wait.between(shortest, longest))
    flown = F.col("in_flights") * F.col("out_flights")
    return pairs.groupBy("airport").agg(
        F.sum(flown).alias("connections"),
        F.sum(F.when(F.col("out_actual") < F.col("in_actual"), flown).otherwise(0)).alias("missed"))
