"""Readers. Parquet tables keep Spark's filter pushdown and column pruning;
text readers take explicit schemas so nothing is inferred from the data."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from plume.schemas import EDGE_SCHEMA, FLIGHT_SCHEMA
from plume.session import table_path


def no_files_yet(error: AnalysisException) -> bool:
    """Whether reading failed because nothing has been written so far."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame | None:
    """Version ``version`` of a table kept as one folder per version; None if it was never written."""
    try:
        return spark.read.parquet(f"{path.rstrip('/')}/version={version:06d}")
    except AnalysisException as error:
        if not no_files_yet(error):
            raise
        return None


def versions(spark: SparkSession, path: str) -> tuple[int | None, int]:
    """The latest complete version under ``path`` (None if there is none) and the next free number.

    A version counts from the moment its ``_SUCCESS`` marker is written; what a
    stopped run left is neither read nor written over.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def numbers(pattern: str, depth: int) -> list[int]:
        found = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, pattern)) or []
        return [int(f.getPath().toString().split("/")[-depth].removeprefix("version=")) for f in found]

    return max(numbers("version=*/_SUCCESS", 2), default=None), 1 + max(numbers("version=*", 1), default=-1)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_flights_csv(spark: SparkSession, path: str) -> DataFrame:
    """A comma-separated flight file with the declared 29-text-field schema.

    Quotes have no meaning (``quote`` is disabled), short rows get NULL
    trailing fields, and header lines stay in as data rows so that every copy of
    the header, not only the first line, can be dropped by value.
    """
    return (
        spark.read.schema(FLIGHT_SCHEMA)
        .option("header", "false")
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder, column ``value``."""
    return spark.read.text(path)


def read_like_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like documents from a Parquet table, or from text with one JSON document per line, numbered."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_lines(spark, path).select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("doc"))


def read_edges_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """A three-column edge list ``v1, v2, weight`` with uneven blanks after commas.

    Ids stay strings, so ``007`` and ``7`` differ; blank lines are skipped.
    """
    return (
        spark.read.schema(EDGE_SCHEMA)
        .option("header", str(header).lower())
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .csv(path)
    )


def read_membership_csv(spark: SparkSession, path: str) -> DataFrame:
    """A saved community assignment with columns ``vertex`` and ``group``."""
    df = spark.read.option("header", "true").csv(path)
    return df.selectExpr("CAST(vertex AS STRING) AS vertex", "CAST(`group` AS BIGINT) AS community")


def read_tsv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Headerless tab-separated results written by :func:`plume.sources.write_tsv`."""
    return spark.read.schema(schema).option("sep", "\t").option("header", "false").csv(path)


def read_collection(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A document-collection export: JSON lines (or Parquet) read with an explicit schema."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schema).parquet(path)
    return spark.read.schema(schema).json(path)


def read_xml_records(spark: SparkSession, path: str, row_tag: str, schema: T.StructType | str,
                     options: dict[str, str]) -> DataFrame:
    """One row per ``row_tag`` element of a folder of XML files, over however many lines it stretches.

    Files are split at the elements' tags before they are parsed, so large files
    are read by several tasks and a broken element costs only itself.
    """
    return (spark.read.format("xml").options(rowTag=row_tag, useLegacyXMLParser="true", **options)
            .schema(schema).load(path))


def read_xml_texts(spark: SparkSession, path: str, row_tag: str) -> DataFrame:
    """The text of every ``row_tag`` element of a folder of XML files, column ``xml``, whatever it holds.

    Files are cut where such an element starts, so several tasks share a large
    one. An element that is cut off keeps all text up to the next; so does one
    around another of the same tag.
    """
    rest = F.col("value")
    tag = re.escape(row_tag)
    empty = F.regexp_extract(rest, r"""\A(?:[^<>"'/]++|/(?!>)|"[^"]*+"|'[^']*+')*+/>""", 0)
    whole = F.regexp_extract(rest, rf"(?s)\A.*</{tag}\s*>", 0)
    text = F.when(empty != "", empty).when(whole != "", whole).otherwise(rest)
    # What precedes a file's first element, or follows a longer tag name, is no element.
    starts = rest.rlike(r"\A[\s/>]") & ~rest.rlike(r"\A\s*+(?:<|\z)")
    return (spark.read.option("lineSep", f"<{row_tag}").text(path).where(starts)
            .select(F.concat(F.lit(f"<{row_tag}"), text).alias("xml")))


def read_csv_records(spark: SparkSession, path: str, names: list[str] | None = None) -> DataFrame:
    """Text records of quoted CSV files, named by the files' header line or by the caller.

    Quoted fields may hold commas, doubled quotes and line breaks. An empty
    field is null, a quoted empty one is empty text. A file is read by one task,
    since only its start tells which quotes are open.
    """
    reader = spark.read.options(multiLine="true", quote='"', escape='"', ignoreLeadingWhiteSpace="true",
                                ignoreTrailingWhiteSpace="true", nullValue="\u0001", emptyValue="")
    if names is None:
        return reader.option("header", "true").csv(path)
    return reader.schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).csv(path)
