"""Writers for job outputs. Each takes the output folder as an argument."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Blanks around a value belong to it.
KEEP_BLANKS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headerless tab-separated lines, one per row, values as they are; fails if ``path`` exists."""
    values = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in df.columns]
    write_lines(df.select(F.concat_ws("\t", *values).alias("value")), path, mode)


def write_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """The single string column of ``df`` as headerless text lines."""
    df.write.mode(mode).text(path)


def write_membership_csv(membership: DataFrame, path: str, mode: str = "overwrite") -> None:
    """A community assignment as CSV with columns ``vertex`` and ``group``."""
    (membership.selectExpr("vertex", "community AS `group`")
     .write.mode(mode).option("header", "true").options(**KEEP_BLANKS).csv(path))


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite", keep_nulls: bool = True) -> None:
    """JSON lines, one object per row; NULL fields are written as JSON null by default."""
    df.write.mode(mode).option("ignoreNullFields", str(not keep_nulls).lower()).json(path)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """CSV with a header line, quoting values that hold commas, quotes or line breaks."""
    (df.write.mode(mode).option("header", str(header).lower())
     .option("quote", '"').option("escape", '"').options(**KEEP_BLANKS).csv(path))
