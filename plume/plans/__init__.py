"""End-to-end jobs. Each query function takes ``(spark, base)`` where ``base`` is a
folder holding the input tables as ``<name>.parquet``, and returns a lazy
DataFrame. Functions ending in ``_job`` take explicit input and output paths and
write their results. Constants ending in ``_SQL`` state the same results in
portable SQL over tables of the same names; the test suite runs them on DuckDB.
"""
