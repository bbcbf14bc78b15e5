import os

import pytest
from pyspark.sql import functions as F

from plume.operators import flights as fo
from plume.plans import flights
from plume.schemas import FLIGHT_SCHEMA
from tests.compare import assert_same
from tests.fixtures import flight_csv_lines, flight_rows

FLIGHT_QUERIES_WITH_SQL = [
    "slowest_taxi_airport", "busiest_origin", "top_late_origins", "top_late_carriers", "avg_taxi_by_airport",
    "taxi_observations", "departures_by_origin", "origin_departure_ranking", "late_departures", "typed_flights",
    "flight_field_quality", "late_rate_by_origin", "late_departures_by_route",
    "late_departures_by_carrier_origin", "monthly_late_departures", "busiest_routes", "taxi_in_out_by_airport",
    "top_slowest_taxi_airports", "repeated_flight_rows", "missed_connections",
]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(flight_rows(extra_header=True), FLIGHT_SCHEMA)


def test_pooled_taxi_means(small):
    got = {r.airport: (r.avg_taxi, r.n_obs) for r in fo.pooled_taxi_means(fo.taxi_observations(small)).collect()}
    assert got == {"ATL": (11.0, 5), "JFK": (25.0, 2), "ORD": (9.0, 3)}


def test_slowest_taxi_airport(small):
    assert [tuple(r) for r in flights.slowest_taxi_airport_of(small).collect()] == [("JFK", 25.0)]


def test_no_positive_mean_gives_no_row(spark, small):
    zero = small.withColumn("TaxiIn", F.lit("0")).withColumn("TaxiOut", F.lit("0"))
    assert flights.slowest_taxi_airport_of(zero).count() == 0


def test_departures_and_busiest_origin(small):
    deps = {r.origin: r.departures for r in fo.departures_by_origin(small).collect()}
    assert deps == {"ATL": 4, "JFK": 2, "ORD": 0}
    assert [r.origin for r in flights.busiest_origin_of(small).collect()] == ["ATL"]


def test_top_late_origins_keeps_na_and_orders_ties(small):
    got = [tuple(r) for r in flights.top_late_origins_of(small).collect()]
    assert got == [("JFK", 2), ("ATL", 1), ("NA", 1), ("ORD", 1)]


def test_top_late_carriers(small):
    counts = fo.late_counts(small, {"carrier": F.col("UniqueCarrier")})
    got = [tuple(r) for r in counts.orderBy(F.col("late_count").desc(), "carrier").collect()]
    assert got == [("DL", 2), ("UA", 2), ("AA", 1)]


def test_csv_reader_with_dirty_lines_gives_same_answers(spark, scratch):
    path = os.path.join(scratch, "flights.csv")
    with open(path, "w") as f:
        f.write("\n".join(flight_csv_lines()) + "\n")
    df = flights.load_flights(spark, path)
    assert [tuple(r) for r in flights.slowest_taxi_airport_of(df).collect()] == [("JFK", 25.0)]
    assert [r.origin for r in flights.busiest_origin_of(df).collect()] == ["ATL"]
    got = [tuple(r) for r in flights.top_late_origins_of(df).collect()]
    assert got == [("JFK", 2), ("ATL", 1), ("NA", 1), ("ORD", 1)]


def test_taxi_job_writes_one_tab_separated_line(spark, scratch):
    src = os.path.join(scratch, "in.csv")
    with open(src, "w") as f:
        f.write("\n".join(flight_csv_lines()) + "\n")
    out = os.path.join(scratch, "out")
    flights.slowest_taxi_airport_job(spark, src, out)
    text = "".join(open(os.path.join(out, p)).read() for p in os.listdir(out) if p.startswith("part-"))
    assert text == "JFK\t25.0\n"
    with pytest.raises(Exception):
        flights.slowest_taxi_airport_job(spark, src, out)


def test_typed_flights_and_quality(small):
    typed = fo.typed_flights(small)
    assert typed.count() == 8
    row = typed.where(F.col("Year").isNull()).first()
    assert row.Dest is None and row.TaxiIn == 50
    q = {r.column_name: (r.n_rows, r.n_null, r.n_na, r.n_bad) for r in fo.unparseable_counts(small).collect()}
    assert q["TaxiOut"] == (8, 0, 1, 1)
    assert q["Origin"] == (8, 0, 1, 0)
    assert q["Year"] == (8, 1, 0, 0)


def test_repeated_rows_counts_copies(spark, small):
    doubled = small.unionByName(small.limit(2))
    got = fo.repeated_rows(doubled).collect()
    assert len(got) == 2 and all(r.copies == 2 for r in got)


@pytest.mark.parametrize("name", FLIGHT_QUERIES_WITH_SQL)
def test_flight_queries_match_reference_sql(spark, sf001, name):
    fn = getattr(flights, name)
    sql = getattr(flights, name.upper() + "_SQL")
    assert_same(fn(spark, sf001), sf001, sql, ["flights"])


def test_approx_queries_within_bounds(spark, sf001):
    import duckdb

    f = os.path.join(sf001, "flights.parquet")
    exact = dict(duckdb.sql(
        f"SELECT Origin, count(DISTINCT Dest) FROM '{f}' WHERE Origin IS NOT NULL AND Origin <> 'NA' "
        f"AND Dest IS NOT NULL AND Dest <> 'NA' AND Year IS DISTINCT FROM 'Year' GROUP BY Origin").fetchall())
    got = {r.origin: r.n_dest for r in flights.approx_distinct_destinations(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= max(1, 0.05 * v) for k, v in exact.items())
    obs = {}
    for r in fo.taxi_observations(flights.flights_table(spark, sf001)).where("role = 'out'").collect():
        obs.setdefault(r.airport, []).append(r.minutes)
    med = {r.airport: (r.n_obs, r.median_taxi_out) for r in flights.approx_median_taxi_out(spark, sf001).collect()}
    assert set(med) == set(obs)
    for a, vals in obs.items():
        vals.sort()
        n, m = med[a]
        assert n == len(vals)
        target = -(-n // 2)
        ranks = [i + 1 for i, v in enumerate(vals) if v == m]
        assert any(abs(r - target) <= max(1, 0.01 * n) for r in ranks)


def test_strict_parse_fails_on_bad_delay(spark, small):
    bad = small.withColumn("DepDelay", F.when(F.col("Origin") == "JFK", F.lit("x")).otherwise(F.col("DepDelay")))
    assert flights.top_late_origins_of(bad).count() > 0
    with pytest.raises(Exception):
        flights.top_late_origins_of(bad, strict=True).collect()


def test_connections_break_when_the_first_flight_is_late(spark):
    def flight(origin, dest, leaves, arrives, dep_delay="0", arr_delay="0", day="31"):
        named = dict(Year="2008", Month="12", DayofMonth=day, Origin=origin, Dest=dest, CRSDepTime=leaves, CRSArrTime=arrives,
                     DepDelay=dep_delay, ArrDelay=arr_delay)
        return tuple(named.get(c) for c in FLIGHT_SCHEMA.fieldNames())

    late = flight("ATL", "ORD", "2230", "0010", arr_delay="40")  # arrives after midnight
    out = [flight("ORD", "JFK", t, "0500", d, day="1") for t, d in (("0040", "0"), ("0040", "10"), ("0310", "0"), ("0311", "0"), ("0039", "0"))]
    odd = [flight("ORD", "JFK", "0060", "0500"), flight("ORD", None, "0100", "0500", "NA"), flight(" NA ", "ORD", "2400", "0010")]
    rows = [late, late, *out, *odd]
    moved = [tuple("2009" if c == "Year" and r[2] == "1" else "1" if c == "Month" and r[2] == "1" else v
                   for c, v in zip(FLIGHT_SCHEMA.fieldNames(), r)) for r in rows]
    got = fo.missed_connections(spark.createDataFrame(moved, FLIGHT_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("ORD", 6, 2)]
