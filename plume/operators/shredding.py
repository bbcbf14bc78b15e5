"""Typed tables from JSON documents of any layout, described by a list of columns.

A column is a dictionary: ``name``; ``type``; ``path`` to the value, like
``author.id`` or ``tags[0]`` (by default the name); and ``required`` or a
``default`` (by default null). Types and the values that fit them:

- ``int``, ``long``: numbers, cut toward zero, and text of an optional sign and digits, within range
- ``double``, ``decimal`` (with ``precision`` and ``scale``): numbers, also as text
- ``boolean``: true and false, also as text in any case
- ``enum``: exactly one of the texts in ``values``
- ``string``: text; if optional, any other value but null as JSON text
- ``object``: an object with all required values of its own columns, ``fields``
- ``array``: an array; ``items`` describes its elements, and those that lack a required value are left out

The whole list becomes one projection, so Spark reads each document once.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, functions as F

from plume.functions.json import variant_type
from plume.functions.text import INTEGER_PATTERN
from plume.operators.documents import field, whole_number

NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_PLAIN = {"int": "int", "long": "bigint", "double": "double", "boolean": "boolean", "enum": "string", "string": "string"}


def spark_type(column: dict) -> str:
    """The Spark type of a column's values."""
    kind = column["type"]
    if kind == "decimal":
        return f"decimal({column.get('precision', 38)},{column.get('scale', 9)})"
    if kind == "object":
        return "struct<" + ", ".join(f"`{f['name']}`: {spark_type(f)}" for f in column["fields"]) + ">"
    if kind == "array":
        return f"array<{spark_type(column['items'])}>"
    return _PLAIN[kind]


def _fitting(x: Column, column: dict) -> Column:
    """The VARIANT ``x`` as the column's type, or NULL if it does not fit."""
    kind, given, cast = column["type"], variant_type(x), spark_type(column)
    text = F.when(given == "string", F.try_variant_get(x, "$", "string"))
    if kind in ("int", "long"):
        return F.coalesce(whole_number(x), F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))).try_cast(cast)
    if kind in ("double", "decimal"):
        number = F.when(given.isin("integer", "number"), F.try_variant_get(x, "$", cast))
        number = F.coalesce(number, F.when(text.rlike(NUMBER_PATTERN), text.try_cast(cast)))
        return F.when(F.abs(number) < float("inf"), number) if kind == "double" else number
    if kind == "boolean":
        return F.coalesce(F.when(given == "boolean", F.try_variant_get(x, "$", "boolean")),
                          F.when(F.lower(text).isin("true", "false"), F.lower(text) == "true"))
    if kind == "enum":
        return F.when(text.isin(*column["values"]), text)
    if kind == "string":
        return text if column.get("required") else F.coalesce(text, F.when(given != "null", F.to_json(x)))
    if kind == "object":
        fields = column["fields"]
        whole = F.struct(*(column_value(x, f).alias(f["name"]) for f in fields))
        return F.when((given == "object") & missing_column(x, fields).isNull(), whole)
    items = F.when(given == "array", F.try_variant_get(x, "$", "array<variant>"))
    found = F.transform(items, lambda item: _or_default(_fitting(item, column["items"]), column["items"]))
    return F.filter(found, lambda item: item.isNotNull()) if column["items"].get("required") else found


def _or_default(value: Column, column: dict) -> Column:
    default = column.get("default")
    if default is None or column.get("required"):
        return value
    if column["type"] in ("object", "array"):
        return F.coalesce(value, F.from_json(F.lit(json.dumps(default)), spark_type(column)))
    return F.coalesce(value, F.lit(default).cast(spark_type(column)))


def column_value(v: Column, column: dict) -> Column:
    """The column's value in the VARIANT ``v``: what fits, else its default."""
    return _or_default(_fitting(field(v, "$." + column.get("path", column["name"])), column), column)


def missing_column(v: Column, columns: list[dict]) -> Column:
    """The name of the first required column without a fitting value in ``v``, or NULL."""
    required = [c for c in columns if c.get("required")]
    return F.coalesce(*(F.when(column_value(v, c).isNull(), F.lit(c["name"])) for c in required), F.lit(None).cast("string"))


def shred(accepted: DataFrame, columns: list[dict], keep: tuple[str, ...] = ("doc_id", "body")) -> DataFrame:
    """Accepted documents as ``keep`` and the listed columns; ``missing`` names a required column without a value."""
    v = F.col("v")
    return accepted.select(*keep, *(column_value(v, c).alias(c["name"]) for c in columns), missing_column(v, columns).alias("missing"))
