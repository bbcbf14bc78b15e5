"""Schemas shared by readers and operators."""

from pyspark.sql import types as T

# Field names of the yearly on-time flight file, in file order.
FLIGHT_COLUMNS = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime", "CRSArrTime",
    "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime", "CRSElapsedTime", "AirTime",
    "ArrDelay", "DepDelay", "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
    "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
    "LateAircraftDelay",
]

# Flight fields that hold codes rather than numbers.
FLIGHT_CODE_COLUMNS = ["UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode"]

FLIGHT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FLIGHT_COLUMNS])

# The header line of a flight file.
FLIGHT_HEADER_LINE = ",".join(FLIGHT_COLUMNS)

# Arrival and change times are wall-clock values without a time zone.
FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("received_at", T.TimestampNTZType(), False),
    T.StructField("value", T.StringType(), False),
])

LIKE_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("fetched_at", T.TimestampNTZType(), False),
    T.StructField("doc", T.StringType(), False),
])

EDGE_SCHEMA = T.StructType([
    T.StructField("v1", T.StringType(), True),
    T.StructField("v2", T.StringType(), True),
    T.StructField("weight", T.DoubleType(), True),
])

POST_CHANGES_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType(), False),
    T.StructField("post_key", T.StringType(), False),
    T.StructField("field", T.StringType(), False),
    T.StructField("value", T.StringType(), True),
    T.StructField("changed_at", T.TimestampNTZType(), False),
])

# Columns of the blog directory CSV, in header order.
BLOG_CSV_COLUMNS = ["blog", "title", "owner", "followers", "topics", "created"]
