"""Idempotent micro-batch sinks and the readers for their current state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.errors import AnalysisException

from plume.sources.readers import no_files_yet


class KeyedBatchTable:
    """A table of keyed rows written one micro-batch per folder.

    Streaming aggregations in ``update`` mode emit, per batch, the new value of
    every key that changed; the current state is the latest emitted row per key.
    """

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id:012d}")

    def current(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Latest row per key over all batches (``max_by`` combines map-side)."""
        try:
            rows = spark.read.parquet(self.path)
        except AnalysisException as error:
            if schema is None or not no_files_yet(error):
                raise
            return spark.createDataFrame([], schema)
        values = [c for c in rows.columns if c not in self.keys and c != "batch"]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])


class AppendOnceTable:
    """Append-only rows unique on ``keys``: rows already present are skipped.

    Used for stores that downstream jobs read; the anti-join on the key makes
    a replayed or re-delivered batch add nothing. With ``partition_by`` (columns
    that copies of a row share, such as an arrival date), the store is written
    in those partitions and the anti-join reads only the partitions between the
    batch's lowest and highest.
    """

    def __init__(self, path: str, keys: Sequence[str], fmt: str = "parquet",
                 partition_by: Sequence[str] = ()):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.fmt = fmt
        self.partition_by = list(partition_by)

    def existing_keys(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.format(self.fmt).load(self.path).select(*self.partition_by, *self.keys)
        except AnalysisException as error:
            if not no_files_yet(error):
                raise
            return None

    def new_rows(self, rows: DataFrame) -> DataFrame:
        """The rows whose key is not in the table yet."""
        have = self.existing_keys(rows.sparkSession)
        if have is None:
            return rows
        if len(self.partition_by) == 1:
            col = self.partition_by[0]
            low, high = rows.agg(F.min(col), F.max(col)).first()
            if low is not None:
                have = have.where(F.col(col).between(F.lit(low), F.lit(high)) | F.col(col).isNull())
        same = [rows[c].eqNullSafe(have[c]) for c in self.partition_by + self.keys]
        return rows.join(have, same, "left_anti")

    def append(self, rows: DataFrame) -> None:
        self.write(self.new_rows(rows))

    def write(self, rows: DataFrame) -> None:
        writer = rows.write.mode("append").format(self.fmt)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.save(self.path)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """The columns of ``schema``; no rows before the first write."""
        try:
            rows = spark.read.format(self.fmt).load(self.path)
        except AnalysisException as error:
            if not no_files_yet(error):
                raise
            return spark.createDataFrame([], schema)
        return rows.select(*spark.createDataFrame([], schema).columns)


class BatchSums:
    """Counts per key, kept as what each micro-batch adds to them.

    A batch writes only its own counts; before every ``every``-th batch the sums
    so far are written as one table, so that a reader opens at most ``every``
    folders and no batch rewrites the whole state. A replayed batch replaces
    what it had written.
    """

    def __init__(self, path: str, keys: Sequence[str], count: str, every: int = 16):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.count = count
        self.every = every

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}/{batch_id:012d}"

    def add(self, counts: DataFrame, batch_id: int) -> DataFrame:
        """Writes the counts of one batch and returns them, read back."""
        spark = counts.sparkSession
        if batch_id and batch_id % self.every == 0:
            self.totals(spark, batch_id - 1).write.mode("overwrite").parquet(self._folder("sums", batch_id))
        counts.write.mode("overwrite").parquet(self._folder("added", batch_id))
        return spark.read.parquet(self._folder("added", batch_id))

    def totals(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The sums per key after batch ``batch_id``."""
        first = batch_id - batch_id % self.every
        folders = [self._folder("added", b) for b in range(first, batch_id + 1)]
        if first:
            folders.append(self._folder("sums", first))
        return spark.read.parquet(*folders).groupBy(*self.keys).agg(F.sum(self.count).alias(self.count))
