"""plume: flight analytics, co-like graph mining and document-table jobs on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst can push filters into the scan, prune columns and
plan partial aggregation. The ``plans`` package wires operators into complete
jobs that read a folder of Parquet tables; ``streaming`` holds the Structured
Streaming versions of the feed and change jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
