"""Post-document jobs: ingest, typed shredding, arrays, key profiles, copies,
change histories and patches, plus CSV and XML conversions."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F

from plume.functions.xml import xml_to_json
from plume.operators import documents as do
from plume.operators import shredding
from plume.schemas import BLOG_CSV_COLUMNS
from plume.session import new_scratch_dir, remove_scratch_dir
from plume.sources.readers import read_csv_records, read_table, read_version, read_xml_records, read_xml_texts, versions
from plume.sources.writers import write_csv, write_json_lines, write_lines


def post_docs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "post_docs")


def accepted(spark: SparkSession, base: str) -> DataFrame:
    return do.accepted_documents(post_docs(spark, base))


def typed_posts(spark: SparkSession, base: str) -> DataFrame:
    return do.shred_posts(accepted(spark, base))


def ingest_documents(spark: SparkSession, base: str) -> DataFrame:
    """Accepted documents, body unchanged."""
    return accepted(spark, base).select("doc_id", "body")


def ingest_documents_job(spark: SparkSession, base: str, output_path: str, quarantine_path: str) -> None:
    """Writes accepted documents and quarantines the rest with doc_id, text and reason."""
    checked = do.check_documents(post_docs(spark, base))
    checked.where(F.col("reason").isNull()).select("doc_id", "body").write.mode("errorifexists").parquet(output_path)
    write_json_lines(checked.where(F.col("reason").isNotNull()).select(
        "doc_id", F.col("body").alias("text"), "reason"), quarantine_path)


def shred_documents(spark: SparkSession, base: str) -> DataFrame:
    """Typed post table with required post_id and defaulted fields."""
    return typed_posts(spark, base)


def shred_documents_job(spark: SparkSession, base: str, output_path: str, quarantine_path: str) -> None:
    """Writes the typed posts and quarantines accepted documents without a string post_id."""
    acc = accepted(spark, base)
    do.shred_posts(acc).write.mode("errorifexists").parquet(output_path)
    write_json_lines(do.posts_without_id(acc), quarantine_path)


#: What to know of a post's author and reach, as a list of columns for :mod:`plume.operators.shredding`.
AUTHOR_COLUMNS = [
    {"name": "author_id", "path": "author.id", "type": "long", "required": True},
    {"name": "author_name", "path": "author.name", "type": "string", "required": True},
    {"name": "notes", "type": "int", "default": -1},
    {"name": "score", "type": "double"},
    {"name": "reblog", "type": "boolean", "default": False},
    {"name": "lang", "type": "enum", "values": do.POST_LANGUAGES},
    {"name": "first_tag", "path": "tags[0]", "type": "string", "default": ""},
]


def shred_by_column_list(spark: SparkSession, base: str, columns: list[dict] | None = None) -> DataFrame:
    """Typed rows of the documents that have all required values of a column list."""
    found = shredding.shred(accepted(spark, base), columns or AUTHOR_COLUMNS)
    return found.where(F.col("missing").isNull()).drop("missing", "body")


def shred_by_column_list_job(spark: SparkSession, base: str, columns_json: str, output_path: str, quarantine_path: str) -> None:
    """Writes the typed rows for a column list given as JSON text, and quarantines documents that lack a
    required value with the column's name."""
    found = shredding.shred(accepted(spark, base), json.loads(columns_json))
    found.where(F.col("missing").isNull()).drop("missing", "body").write.mode("errorifexists").parquet(output_path)
    write_json_lines(found.where(F.col("missing").isNotNull()).select(
        "doc_id", F.col("body").alias("text"), F.concat(F.lit("missing "), "missing").alias("reason")), quarantine_path,
        mode="errorifexists")


def flatten_document_arrays(spark: SparkSession, base: str) -> DataFrame:
    """Child table of post tags with their positions."""
    return do.flatten_array(accepted(spark, base), "$.tags", "tag")


def profile_document_keys(spark: SparkSession, base: str) -> DataFrame:
    """Documents per top-level key and value type."""
    return do.profile_keys(accepted(spark, base))


def dedupe_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of structurally equal documents with their copy counts."""
    return do.duplicate_groups(accepted(spark, base))


def export_documents(spark: SparkSession, base: str) -> DataFrame:
    """Typed posts as JSON lines with nulls kept."""
    return do.post_json_lines(typed_posts(spark, base))


def export_documents_job(spark: SparkSession, base: str, output_path: str) -> None:
    """Writes the typed posts as JSON-lines files, keeping NULL fields."""
    write_json_lines(typed_posts(spark, base), output_path, mode="errorifexists", keep_nulls=True)


# Column order of the post CSV export.
POST_CSV_COLUMNS = ["post_id", "blog", "title", "notes", "lang"]


def documents_to_csv(spark: SparkSession, base: str) -> DataFrame:
    """Chosen post fields as CSV lines in a fixed order."""
    return do.post_csv_lines(typed_posts(spark, base), POST_CSV_COLUMNS)


def documents_to_csv_job(spark: SparkSession, base: str, output_path: str) -> None:
    """Writes CSV files with the header line post_id,blog,title,notes,lang."""
    write_csv(typed_posts(spark, base).select(*POST_CSV_COLUMNS), output_path, header=True)


def csv_to_documents(spark: SparkSession, base: str) -> DataFrame:
    """The blog directory CSV as records named by its header line."""
    lines = read_table(spark, base, "blog_csv")
    first = lines.agg(F.min_by("value", "line_no").alias("h"), F.min("line_no").alias("n")).first()
    if first is None or first["h"] is None:
        return do.parse_csv_lines(lines.limit(0), BLOG_CSV_COLUMNS)
    names = [n.strip() for n in first["h"].split(",")][: len(BLOG_CSV_COLUMNS)]
    names = names if len(names) == len(BLOG_CSV_COLUMNS) else BLOG_CSV_COLUMNS
    return do.parse_csv_lines(lines.where(F.col("line_no") != first["n"]), names)


def csv_files_to_documents_job(spark: SparkSession, input_path: str, output_path: str, names: list[str] | None = None) -> None:
    """Turns CSV files, records over several lines included, into JSON lines named by ``names`` or the header line."""
    write_json_lines(read_csv_records(spark, input_path, names), output_path, mode="errorifexists")


def xml_entries(spark: SparkSession, base: str) -> DataFrame:
    return do.parse_feed_entries(read_table(spark, base, "feed_xml"))


def xml_to_table(spark: SparkSession, base: str) -> DataFrame:
    """Usable feed entries as a nested table."""
    e = xml_entries(spark, base).where(F.col("reason").isNull())
    return e.select("entry_id", "id", "lang", "title", "tags", "body", "author", "notes")


def xml_to_table_job(spark: SparkSession, base: str, output_path: str, quarantine_path: str) -> None:
    """Writes usable entries as Parquet and quarantines malformed ones with entry_id and text."""
    e = xml_entries(spark, base)
    e.where(F.col("reason").isNull()).select("entry_id", "id", "lang", "title", "tags", "body", "author",
                                             "notes").write.mode("errorifexists").parquet(output_path)
    write_json_lines(e.where(F.col("reason").isNotNull()).select("entry_id", F.col("xml").alias("text"), "reason"),
                     quarantine_path)


def xml_files_to_table_job(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str,
                           row_tag: str = "entry") -> None:
    """Reads feed entries from a folder of XML files by their tag and quarantines broken ones with their text."""
    parsed = new_scratch_dir(spark, "xml-entries")
    do.typed_file_entries(read_xml_records(spark, input_path, row_tag, do.FEED_ENTRY_TEXT_SCHEMA, do.FEED_XML_OPTIONS)).write.mode(
        "append").parquet(parsed)  # files are parsed once
    entries = spark.read.parquet(parsed)
    entries.where(F.col("text").isNull()).drop("text").write.mode("errorifexists").parquet(output_path)
    write_json_lines(entries.where(F.col("text").isNotNull()).select("text"), quarantine_path, mode="errorifexists")
    remove_scratch_dir(spark, parsed)


def feed_xml_to_documents(spark: SparkSession, base: str) -> DataFrame:
    """Feed entries of any layout as JSON documents; malformed ones are left out."""
    entries = read_table(spark, base, "feed_xml").select("entry_id", xml_to_json("xml").alias("doc"))
    return entries.where(F.col("doc").isNotNull())


def xml_files_to_documents_job(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str,
                               row_tag: str = "entry") -> None:
    """Writes the ``row_tag`` elements of a folder of XML files as JSON lines and sets malformed ones aside with their text."""
    parsed = new_scratch_dir(spark, "xml-documents")
    read_xml_texts(spark, input_path, row_tag).select("xml", xml_to_json("xml").alias("doc")).select(
        "doc", F.when(F.col("doc").isNull(), F.col("xml")).alias("text")).write.mode("append").parquet(parsed)
    entries = spark.read.parquet(parsed)
    write_lines(entries.where(F.col("doc").isNotNull()).select("doc"), output_path)
    write_json_lines(entries.where(F.col("doc").isNull()).select("text"), quarantine_path, mode="errorifexists")
    remove_scratch_dir(spark, parsed)


def table_to_xml(spark: SparkSession, base: str) -> DataFrame:
    """Parsed entries written back as element-only XML records."""
    return do.entries_to_xml(xml_to_table(spark, base))


def table_to_xml_job(spark: SparkSession, base: str, output_path: str) -> None:
    """Writes XML files with one ``entry`` element per record."""
    t = xml_to_table(spark, base).select("id", "lang", "title", F.col("tags").alias("tag"), "body", "author",
                                         "notes")
    t.write.mode("errorifexists").format("xml").option("rowTag", "entry").option("rootTag", "entries").save(
        output_path)


# ---------------------------------------------------------------- changes

def post_changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "post_changes")


def assemble_documents(spark: SparkSession, base: str) -> DataFrame:
    """One history document per post: field -> ordered value texts."""
    return do.change_histories(post_changes(spark, base))


def latest_post_fields(spark: SparkSession, base: str) -> DataFrame:
    """Current value of every (post, field) after all changes."""
    return do.latest_per_key(do.distinct_changes(post_changes(spark, base)), ["post_key", "field"])


def merge_latest_fields(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Folds changes into a (post_key, field) state; order of arrival does not matter."""
    rows = do.distinct_changes(changes).select("post_key", "field", "value", "changed_at", "change_id")
    if state is not None:
        rows = rows.unionByName(state.select("post_key", "field", "value", "changed_at", "change_id"))
    return do.latest_per_key(rows, ["post_key", "field"])


def latest_post_fields_job(spark: SparkSession, changes: DataFrame, state_path: str, version: int) -> DataFrame:
    """Merges ``changes`` into the state table under ``state_path`` as version ``version``.

    Each version is a complete table in its own folder; re-running a version
    rewrites the same result, so a retried merge changes nothing.
    """
    prev = read_version(spark, state_path, version - 1)
    merged = merge_latest_fields(prev, changes)
    out = f"{state_path}/version={version:06d}"
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def patch_documents(spark: SparkSession, base: str) -> DataFrame:
    """Post documents with their latest applicable field changes applied."""
    posts = do.first_post_per_id(accepted(spark, base))
    return do.patch_posts(posts, post_changes(spark, base))


def patch_documents_job(spark: SparkSession, base: str, table_path: str, quarantine_path: str,
                        version: int | None = None) -> DataFrame:
    """Upserts patched documents into the document table under ``table_path`` (keyed by post_id)
    and quarantines inapplicable changes.

    Version ``version`` is written as a complete table in its own folder, from the one before it
    and the patched documents; by default the next free one, from the latest complete one. A run that
    stops midway loses nothing, and running it again gives the same table."""
    latest, free = versions(spark, table_path)
    latest, version = (latest, free) if version is None else (version - 1, version)
    posts = do.first_post_per_id(accepted(spark, base))
    changes = post_changes(spark, base)
    patched = do.patch_posts(posts, changes)
    before = None if latest is None else read_version(spark, table_path, latest)
    if before is not None:
        patched = before.join(patched.select("post_id"), "post_id", "left_anti").unionByName(patched)
    patched.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/version={version:06d}")
    write_json_lines(do.applicable_changes(changes, posts).where(F.col("reason").isNotNull()).select(
        "change_id", "post_key", "field", "value", "reason"), quarantine_path)
    return read_version(spark, table_path, version)


def current_posts_of(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """Typed posts after all usable changes."""
    patched = do.patch_posts(do.first_post_per_id(do.accepted_documents(docs)), changes)
    return do.typed_current_posts(patched)


def current_posts(spark: SparkSession, base: str) -> DataFrame:
    """All posts as they are now: the exported documents with their later field changes, typed."""
    return current_posts_of(post_docs(spark, base), post_changes(spark, base))


def current_posts_job(spark: SparkSession, docs_path: str, changes_path: str, output_path: str) -> DataFrame:
    """Writes the current posts as the next version of a table, with what could not be used beside it.

    Rejected documents and changes go to ``rejected_documents`` and
    ``rejected_changes`` of the version's number before the table itself, whose
    success marker makes the version valid. A run that stops before that leaves
    the last version valid, and the next run starts a new one.
    """
    docs, changes = spark.read.parquet(docs_path), spark.read.parquet(changes_path)
    number = max(versions(spark, f"{output_path}/{part}")[1] for part in ("posts", "rejected_documents", "rejected_changes"))
    checked = do.check_documents(docs)
    rejected = checked.where(F.col("reason").isNotNull()).select("doc_id", F.col("body").alias("text"), "reason")
    write_json_lines(rejected.unionByName(do.posts_without_id(checked.where(F.col("reason").isNull()))),
                     f"{output_path}/rejected_documents/version={number:06d}", mode="errorifexists")
    unusable = do.applicable_changes(changes, do.first_post_per_id(do.accepted_documents(docs))).where(F.col("reason").isNotNull())
    write_json_lines(unusable.select("change_id", "post_key", "field", "value", "reason"),
                     f"{output_path}/rejected_changes/version={number:06d}", mode="errorifexists")
    current_posts_of(docs, changes).write.parquet(f"{output_path}/posts/version={number:06d}")
    return read_version(spark, f"{output_path}/posts", number)
