"""Document-table jobs on Spark's VARIANT, JSON, CSV and XML expressions.

Documents arrive as text, one per row. Validation uses the strict checks in
:mod:`plume.functions.json`; typed access uses ``try_variant_get`` so that a
value of the wrong JSON type becomes NULL (or a default) instead of being
coerced, and no document is ever parsed outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from plume.functions.json import json_reject_reason, json_value, number_kind, variant_type
from plume.functions.text import INTEGER_PATTERN
from plume.schemas import BLOG_CSV_COLUMNS

# Languages a post may declare.
POST_LANGUAGES = ["en", "hu", "de", "es"]


# ---------------------------------------------------------------- ingest

def check_documents(docs: DataFrame, text: str = "body") -> DataFrame:
    """Adds ``reason`` (NULL when accepted: ``empty``, ``syntax``, ``duplicate_key``
    or ``not_object``) and ``v``, the parsed VARIANT of accepted rows."""
    d = F.col(text)
    checked = docs.withColumn("reason", json_reject_reason(d, empty_reason="empty"))
    return checked.withColumn("v", F.when(F.col("reason").isNull(), json_value(d)))


def accepted_documents(docs: DataFrame, text: str = "body") -> DataFrame:
    return check_documents(docs, text).where(F.col("reason").isNull()).drop("reason")


def rejected_documents(docs: DataFrame, text: str = "body") -> DataFrame:
    return check_documents(docs, text).where(F.col("reason").isNotNull()).drop("v")


# ---------------------------------------------------------------- typed access

def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (NULL if absent)."""
    return F.try_variant_get(v, path, "variant")


def string_field(v: Column, path: str) -> Column:
    """The value at ``path`` if it is a JSON string, else NULL."""
    x = field(v, path)
    return F.when(variant_type(x) == "string", F.try_variant_get(x, "$", "string"))


def integer_field(v: Column, path: str) -> Column:
    """The value at ``path`` if it is a JSON integer within 64 bits, else NULL."""
    x = field(v, path)
    return F.when(variant_type(x) == "integer", F.try_variant_get(x, "$", "bigint"))


def boolean_field(v: Column, path: str) -> Column:
    x = field(v, path)
    return F.when(variant_type(x) == "boolean", F.try_variant_get(x, "$", "boolean"))


def whole_number(x: Column) -> Column:
    """A JSON number truncated toward zero; NULL for any other value and beyond 64 bits."""
    t = variant_type(x)
    # Numbers written without exponent keep all their digits; the others are doubles.
    written, double = F.to_json(x), F.try_variant_get(x, "$", "double")
    plain = written.rlike(r"^-?[0-9]+(\.[0-9]+)?$")
    return (F.when(t == "integer", F.try_variant_get(x, "$", "bigint"))
            .when((t == "number") & plain, F.regexp_extract(written, "^-?[0-9]+", 0).try_cast("bigint"))
            .when((t == "number") & (double >= -2.0**63) & (double < 2.0**63), double.try_cast("bigint")))


def count_field(v: Column, path: str, default: int = 0) -> Column:
    """A lenient count: integers as is, fractions truncated toward zero, digit
    strings parsed; anything else (absent, null, other text, beyond 64 bits) the default."""
    x = field(v, path)
    as_text = F.trim(F.try_variant_get(x, "$", "string"))
    value = F.when((variant_type(x) == "string") & as_text.rlike(INTEGER_PATTERN), as_text.try_cast("bigint"))
    return F.coalesce(whole_number(x), value, F.lit(default).cast("bigint"))


def array_length_field(v: Column, path: str) -> Column:
    return F.size(F.try_variant_get(v, path, "array<variant>"))


def shred_posts(accepted: DataFrame) -> DataFrame:
    """Typed post rows from accepted documents; documents without a string post_id are left out."""
    v = F.col("v")
    author = field(v, "$.author")
    is_obj = variant_type(author) == "object"
    lang = string_field(v, "$.lang")
    typed = accepted.select(
        "doc_id",
        string_field(v, "$.post_id").alias("post_id"),
        string_field(v, "$.blog").alias("blog"),
        string_field(v, "$.title").alias("title"),
        string_field(v, "$.published").alias("published"),
        count_field(v, "$.notes").alias("notes"),
        F.when(lang.isin(*POST_LANGUAGES), lang).alias("lang"),
        boolean_field(v, "$.reblog").alias("reblog"),
        F.when(is_obj, string_field(author, "$.name")).alias("author_name"),
        F.when(is_obj, integer_field(author, "$.id")).alias("author_id"),
        F.when(variant_type(field(v, "$.tags")) == "array", array_length_field(v, "$.tags")).cast("int")
        .alias("n_tags"),
    )
    return typed.where(F.col("post_id").isNotNull())


def posts_without_id(accepted: DataFrame, text: str = "body") -> DataFrame:
    """Accepted documents whose post_id is not a JSON string, for quarantine."""
    return accepted.where(string_field(F.col("v"), "$.post_id").isNull()).select(
        "doc_id", F.col(text).alias("text"), F.lit("no_post_id").alias("reason"))


# ---------------------------------------------------------------- arrays, keys, copies

def flatten_array(accepted: DataFrame, path: str, value_name: str) -> DataFrame:
    """One row per element of the array at ``path``: id, 0-based ``pos``, text value.

    Strings give their value, anything else its compact JSON text.
    """
    arr = F.try_variant_get(F.col("v"), path, "array<variant>")
    rows = accepted.select("doc_id", F.posexplode(arr).alias("pos", "_x"))
    return rows.select("doc_id", F.col("pos").cast("int"), F.when(
        variant_type(F.col("_x")) == "string", F.try_variant_get("_x", "$", "string"))
        .otherwise(F.to_json("_x")).alias(value_name))


def profile_keys(accepted: DataFrame, text: str = "body") -> DataFrame:
    """Documents per (top-level key, JSON value type).

    Integers and other numbers are told apart by the value's JSON text, which
    ``from_json`` into a string map keeps as written.
    """
    m = F.try_variant_get(F.col("v"), "$", "map<string,variant>")
    raw = F.from_json(F.col(text), "map<string,string>")
    kv = accepted.select(F.explode(m).alias("key", "_x"), raw.alias("_raw"))
    kind = number_kind(variant_type(F.col("_x")), F.col("_raw")[F.col("key")])
    return kv.groupBy("key", kind.alias("value_type")).agg(F.count(F.lit(1)).alias("n_docs"))


#: The parts of a JSON text: a string, a number, or what stands between them.
JSON_PARTS = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+\-]*+|[^"0-9\-]++'


def _exact_number(token: Column) -> Column:
    """A JSON number as its digits without outer zeros and a power of ten, equal for equal values."""
    whole, fraction, power = (F.regexp_extract(token, r"^-?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?$", k)
                              for k in (1, 2, 3))
    digits = F.regexp_replace(F.concat(whole, fraction), "^0+", "")
    short = F.regexp_replace(digits, "0+$", "")
    exponent = (F.when(power == "", F.lit("0")).otherwise(power).try_cast("decimal(30,0)")
                - F.length(fraction) + F.length(digits) - F.length(short))
    sign = F.when(token.startswith("-"), "-").otherwise("")
    return F.when(short == "", "0").otherwise(
        F.concat(sign, short, F.lit("e"), F.coalesce(exponent.cast("string"), power)))


def canonical_json(text: Column) -> Column:
    """A text equal for structurally equal JSON texts.

    Numbers become strings of their exact value and all other strings get a
    mark that tells them apart, before VARIANT sorts the keys and resolves escapes.
    """
    def part(p: Column) -> Column:
        return (F.when(p.startswith('"'), F.concat(F.lit('"s'), F.substr(p, F.lit(2))))
                .when(p.rlike("^[-0-9]"), F.concat(F.lit('"n'), _exact_number(p), F.lit('"'))).otherwise(p))

    parts = F.regexp_extract_all(text, F.lit(JSON_PARTS), F.lit(0))
    return F.to_json(F.try_parse_json(F.array_join(F.transform(parts, part), "")))


def duplicate_groups(accepted: DataFrame, text: str = "body") -> DataFrame:
    """Groups of equal documents: smallest doc_id and number of copies.

    Groups are keyed by a SHA-256 of the canonical text, so the shuffle moves
    32 bytes per document, and min/count combine map-side for hot groups.
    """
    key = F.sha2(canonical_json(F.col(text)), 256)
    return accepted.groupBy(key.alias("_k")).agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")).drop("_k")


# ---------------------------------------------------------------- change rows

def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (a redelivered change repeats its whole row)."""
    return changes.dropDuplicates(["change_id"])


def change_histories(changes: DataFrame) -> DataFrame:
    """Per post_key: field -> value texts in (changed_at, change_id) order, change count, last time."""
    ch = distinct_changes(changes)
    per_field = ch.groupBy("post_key", "field").agg(
        F.array_sort(F.collect_list(F.struct("changed_at", "change_id", "value"))).alias("_h"),
        F.count(F.lit(1)).alias("_n"), F.max("changed_at").alias("_t"))
    per_field = per_field.select("post_key", "field", F.transform("_h", lambda x: x["value"]).alias("values"),
                                 "_n", "_t")
    return per_field.groupBy("post_key").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "values"))).alias("history"),
        F.sum("_n").alias("n_changes"), F.max("_t").alias("last_changed_at"))


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The change with the latest (changed_at, change_id) per key, combined map-side."""
    order = F.struct("changed_at", "change_id")
    win = F.max_by(F.struct("value", "changed_at", "change_id"), order)
    return changes.groupBy(*keys).agg(win.alias("_w")).select(*keys, "_w.value", "_w.changed_at", "_w.change_id")


def applicable_changes(changes: DataFrame, posts: DataFrame) -> DataFrame:
    """Changes with a ``reason`` (NULL when applicable): ``unknown_post``, ``bad_field``, ``bad_value``."""
    ch = distinct_changes(changes)
    known = posts.select(F.col("post_id").alias("_pid"), F.lit(True).alias("_known"))
    joined = ch.join(known, ch.post_key == known._pid, "left")
    value_ok = F.col("value").isNull() | json_value(F.col("value")).isNotNull()
    reason = (F.when(F.col("_known").isNull(), "unknown_post")
              .when(~F.col("field").rlike(r"\A[a-z_]+\z"), "bad_field")
              .when(~value_ok, "bad_value"))
    return joined.withColumn("reason", reason).drop("_pid", "_known")


def patch_posts(base_posts: DataFrame, changes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Applies the latest applicable change per (post, field): NULL removes the field,
    anything else sets it. Returns post_id, doc (JSON text), n_fields_changed.
    With ``keep``, the resulting documents hold only those keys."""
    ok = applicable_changes(changes, base_posts).where(F.col("reason").isNull())
    latest = latest_per_key(ok, ["post_key", "field"])
    patches = latest.groupBy(F.col("post_key").alias("post_id")).agg(
        F.map_from_entries(F.collect_list(F.struct("field", F.try_parse_json("value").alias("val"))))
        .alias("_p"))
    joined = base_posts.join(patches, "post_id", "left")
    base_map = F.try_variant_get(F.col("v"), "$", "map<string,variant>")
    changed = F.coalesce(F.map_keys("_p"), F.array().cast("array<string>"))
    kept = F.map_filter(base_map, lambda k, _v: ~F.array_contains(changed, k))
    sets = F.map_filter(F.coalesce(F.col("_p"), F.create_map().cast("map<string,variant>")),
                        lambda _k, val: val.isNotNull())
    merged = F.map_concat(kept, sets)
    if keep is not None:
        wanted = F.array(*[F.lit(k) for k in keep]) if keep else F.array().cast("array<string>")
        merged = F.map_filter(merged, lambda k, _v: F.array_contains(wanted, k))
    return joined.select("post_id", F.to_json(F.to_variant_object(merged)).alias("doc"),
                         F.coalesce(F.size("_p"), F.lit(0)).cast("int").alias("n_fields_changed"))


def typed_current_posts(patched: DataFrame) -> DataFrame:
    """Patched documents (post_id, doc) as typed posts; values of another type are NULL, and such notes 0."""
    v = F.col("v")
    lang = string_field(v, "$.lang")
    tags = F.when(variant_type(field(v, "$.tags")) == "array", F.try_variant_get(v, "$.tags", "array<variant>"))
    texts = F.transform(F.filter(tags, lambda x: variant_type(x) == "string"), lambda x: F.try_variant_get(x, "$", "string"))
    return patched.select("post_id", F.try_parse_json("doc").alias("v")).select(
        "post_id", *(string_field(v, f"$.{c}").alias(c) for c in ("blog", "title", "published")),
        F.when(lang.isin(*POST_LANGUAGES), lang).alias("lang"), count_field(v, "$.notes").alias("notes"),
        *(boolean_field(v, f"$.{c}").alias(c) for c in ("reblog", "pinned")), texts.alias("tags"),
        string_field(v, "$.author.name").alias("author_name"), integer_field(v, "$.author.id").alias("author_id"))


def first_post_per_id(accepted: DataFrame) -> DataFrame:
    """Accepted documents with a string post_id, the smallest doc_id per post_id."""
    with_id = accepted.withColumn("post_id", string_field(F.col("v"), "$.post_id")).where(
        F.col("post_id").isNotNull())
    best = with_id.groupBy("post_id").agg(F.min("doc_id").alias("doc_id"))
    return with_id.join(best, ["post_id", "doc_id"], "left_semi")


# ---------------------------------------------------------------- export

def post_json_lines(posts: DataFrame) -> DataFrame:
    """Typed posts as one JSON object per row, NULL fields written as JSON null."""
    cols = ["doc_id", "post_id", "blog", "title", "published", "notes", "lang", "reblog",
            "author_name", "author_id", "n_tags"]
    return posts.select("doc_id", "post_id", F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
                        .alias("line"))


def csv_field(c: Column) -> Column:
    """A CSV field: empty for NULL, quoted (inner quotes doubled) when it holds a
    comma, double quote, carriage return or line feed."""
    t = F.coalesce(c.cast("string"), F.lit(""))
    needs = t.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.regexp_replace(t, '"', '""'), F.lit('"'))).otherwise(t)


def post_csv_lines(posts: DataFrame, columns: list[str]) -> DataFrame:
    return posts.select("doc_id", "post_id", F.concat_ws(",", *[csv_field(F.col(c)) for c in columns]).alias("line"))


# ---------------------------------------------------------------- CSV and XML text

# Options for quoted CSV text: `"` quotes, `""` inside quotes is one quote,
# blanks outside quotes trimmed. An empty unquoted field is NULL while a quoted
# empty field stays empty text: the parser reports the first as ``nullValue``
# (a control character that never occurs in text) and the second as ``emptyValue``.
CSV_TEXT_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "true",
                    "ignoreTrailingWhiteSpace": "true", "mode": "PERMISSIVE",
                    "nullValue": "\u0001", "emptyValue": ""}


def parse_csv_lines(lines: DataFrame, names: list[str] = BLOG_CSV_COLUMNS, text: str = "value") -> DataFrame:
    """Quoted CSV lines to string columns ``names``; blank lines are skipped."""
    schema = ", ".join(f"`{n}` string" for n in names)
    rows = lines.where(F.trim(F.col(text)) != "")
    parsed = rows.withColumn("_r", F.from_csv(F.col(text), schema, CSV_TEXT_OPTIONS))
    return parsed.select(*[c for c in lines.columns if c != text], *[F.col("_r")[n].alias(n) for n in names])


# Schema used to read one feed entry; every leaf is text so that a value that
# does not parse becomes NULL for that field instead of marking the record bad.
FEED_ENTRY_TEXT_SCHEMA = ("id string, lang string, title string, tag array<string>, body string, "
                          "author struct<ref: string, content: string>, notes string, _corrupt_record string")

FEED_XML_OPTIONS = {"attributePrefix": "", "valueTag": "content", "mode": "PERMISSIVE",
                    "columnNameOfCorruptRecord": "_corrupt_record", "ignoreSurroundingSpaces": "false"}

#: What may follow the element: white space and comments.
_XML_END = r">(?:\s++|<!--[\s\S]*?-->)*+\z"


def parse_feed_entries(rows: DataFrame, text: str = "xml") -> DataFrame:
    """Feed XML rows to a nested table; adds ``reason`` (NULL when usable)."""
    x = F.col(text)
    parsed = rows.withColumn("_e", F.from_xml(x, FEED_ENTRY_TEXT_SCHEMA, FEED_XML_OPTIONS))
    # The parser stops after the first element, so one more parse counts the elements inside a common root.
    bare = F.regexp_replace(x, r"^\s*<\?xml[^>]*\?>", "")
    all_of = F.from_xml(F.concat(F.lit("<all_entries>"), bare, F.lit("</all_entries>")),
                        "entry array<struct<id: string>>, _corrupt_record string", FEED_XML_OPTIONS)
    alone = all_of["_corrupt_record"].isNull() & (F.size(all_of["entry"]) == 1) & x.rlike(
        r"(?:</entry\s*|\A\s*(?:<\?xml[^>]*>\s*)?<entry(?:[^<>\"'/]++|/(?!>)|\"[^\"]*\"|'[^']*')*+/)" + _XML_END)
    is_entry = x.rlike(r"\A\s*(?:<\?xml[^>]*>\s*)?<entry[\s>/]")
    reason = (F.when(~is_entry, "not_entry")
              .when(F.col("_e").isNull() | F.col("_e._corrupt_record").isNotNull() | ~F.coalesce(alone, F.lit(False)),
                    "malformed"))
    return parsed.select(*[c for c in rows.columns if c != text], x.alias(text), reason.alias("reason"),
                         *_typed_entry(F.col("_e")))


def _typed_entry(e: Column) -> list[Column]:
    """The fields of a feed entry that was read with FEED_ENTRY_TEXT_SCHEMA."""
    return [
        F.trim(e["id"]).try_cast("bigint").alias("id"),
        e["lang"].alias("lang"),
        e["title"].alias("title"),
        F.coalesce(e["tag"], F.array().cast("array<string>")).alias("tags"),
        e["body"].alias("body"),
        e["author"].alias("author"),
        F.when(F.trim(e["notes"]).rlike(INTEGER_PATTERN), F.trim(e["notes"]).try_cast("bigint")).alias("notes"),
    ]


def typed_file_entries(records: DataFrame) -> DataFrame:
    """Feed entries read from XML files, typed; ``text`` holds what of a file could not be read as an entry."""
    return records.select(F.col("_corrupt_record").alias("text"), *_typed_entry(F.struct("*")))


def entries_to_xml(entries: DataFrame) -> DataFrame:
    """Entries as element-only XML: id, lang, title, one tag per element, body,
    author (ref, content), notes; NULL values omitted, text escaped."""
    s = F.struct("id", "lang", "title", F.col("tags").alias("tag"), "body", "author", "notes")
    xml = F.to_xml(s, {"rowTag": "entry", "indent": ""})
    return entries.select("entry_id", F.regexp_replace(xml, r"\n\z", "").alias("xml"))
