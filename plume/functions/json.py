"""Strict JSON validation on Spark's own parsers.

``try_parse_json`` rejects single quotes, bare words, bad escapes, trailing
commas and repeated keys at any depth, but stops reading after the first value,
so ``{"a":1} // note`` would pass. The text must therefore parse both as the only
element of an array and as a member of an object: what follows a first value can
close one of them early, never both. A second, lenient parse that
keeps repeated keys tells a syntax error apart from a repeated key.
"""

from pyspark.sql import Column, functions as F

# Jackson options for a standard-JSON syntax check that tolerates repeated keys.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}


#: JSON's own white space.
_SPACE = r"[ \t\n\r]*"


def _wrapped(doc: Column) -> Column:
    return F.concat(F.lit("["), doc, F.lit("]"))


def _member(doc: Column) -> Column:
    return F.concat(F.lit('{"v":'), doc, F.lit("}"))


def json_syntax_ok(doc: Column) -> Column:
    """True if ``doc`` is exactly one standard JSON value (repeated keys allowed)."""
    parts = F.from_json(_wrapped(doc), "array<string>", STRICT_JSON_OPTIONS)
    member = F.from_json(_member(doc), "map<string,string>", STRICT_JSON_OPTIONS)
    return F.coalesce((F.size(parts) == 1) & member.isNotNull(), F.lit(False))


def json_value(doc: Column) -> Column:
    """``doc`` as a VARIANT if it is one standard JSON value without repeated keys, else NULL."""
    arr = F.try_variant_get(F.try_parse_json(_wrapped(doc)), "$", "array<variant>")
    return F.when((F.size(arr) == 1) & F.try_parse_json(_member(doc)).isNotNull(), F.element_at(arr, 1))


def is_object_text(doc: Column) -> Column:
    """True when the first non-blank character is ``{`` (for valid JSON: an object)."""
    return doc.rlike(rf"\A{_SPACE}\{{")


def json_reject_reason(doc: Column, empty_reason: str = "syntax") -> Column:
    """Why ``doc`` is not a standard JSON object without repeated keys, or NULL if it is.

    Reasons, first failing wins: ``empty_reason`` for empty or blank text,
    ``syntax``, ``duplicate_key``, ``not_object``.
    """
    blank = F.coalesce(doc.rlike(rf"\A{_SPACE}\z"), F.lit(True))
    v = json_value(doc)
    # The lenient syntax parse runs only for rows the strict parse rejects.
    return (
        F.when(blank, F.lit(empty_reason))
        .when(v.isNull(), F.when(json_syntax_ok(doc), F.lit("duplicate_key")).otherwise(F.lit("syntax")))
        .when(~is_object_text(doc), F.lit("not_object"))
    )


def variant_type(v: Column) -> Column:
    """JSON type name of a VARIANT: object, array, string, boolean, null, integer or number.

    ``integer`` here is a number held in a 64-bit integer type. VARIANT stores
    ``1.0`` and integers beyond 64 bits alike as scale-0 decimals, which are
    reported as ``number``; :func:`number_kind` decides from the value's text.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
        .when(s.isNotNull(), "number")
    )


def number_kind(value_type: Column, raw_text: Column) -> Column:
    """Refines ``integer``/``number`` from the value's own JSON text: ``integer``
    when written without fraction or exponent, whatever its size."""
    numeric = value_type.isin("integer", "number")
    return F.when(numeric & raw_text.rlike(r"^-?[0-9]+$"), "integer").when(numeric, "number").otherwise(value_type)
