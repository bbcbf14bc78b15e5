"""Text predicates and parsers for raw, uncleaned fields."""

from pyspark.sql import Column, functions as F

# An optional sign followed by ASCII digits, nothing else.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def strict_int(c: Column) -> Column:
    """The 32-bit integer written in ``c`` (blanks trimmed), else NULL.

    ``7.5``, ``x``, ``NA``, empty text and out-of-range values all give NULL, so
    a malformed row is skipped instead of failing the job.
    """
    t = F.trim(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def strict_long(c: Column) -> Column:
    """As :func:`strict_int` but within 64-bit range."""
    t = F.trim(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def trimmed_code(c: Column) -> Column:
    """An airport or carrier code trimmed of blanks; NULL when empty or ``NA``."""
    t = F.trim(c)
    return F.when((t != "") & (t != "NA"), t)


def is_blank(c: Column) -> Column:
    """True for NULL, empty text or text made only of blanks."""
    return F.coalesce(F.trim(c) == "", F.lit(True))
