"""Like records and co-like pairs.

A like line is kept only if it is a standard JSON object without repeated keys
whose ``likes`` is an array of objects that all carry a string ``blog``; one bad
element discards the whole record. Validation runs on Spark's VARIANT type, so a
numeric ``blog`` (``7``) is not silently turned into the text ``"7"``.

Pairs are generated from each record's sorted set of distinct names, so a record
yields exactly n(n-1)/2 rows and they flow straight into a partial aggregate.
Long sets are cut into blocks, and pairs of blocks are dealt to all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from plume.functions.json import json_syntax_ok, json_value, is_object_text


#: Names in a block; a pair of blocks makes at most BLOCK * BLOCK pairs in one task.
BLOCK = 256


def _has_string_blog(x: Column) -> Column:
    return F.coalesce(F.schema_of_variant(F.try_variant_get(x, "$.blog", "variant")) == "STRING", F.lit(False))


def validate_like_lines(lines: DataFrame, doc: str = "doc") -> DataFrame:
    """Adds ``reason`` (NULL for a valid record), ``blogs`` (names in list order) and ``user`` (NULL unless a string).

    Reasons, first failing wins: ``syntax`` (empty or not standard JSON),
    ``duplicate_key``, ``not_object``, ``no_likes`` (absent or not an array),
    ``bad_element``.
    """
    d = F.col(doc)
    staged = lines.withColumn("_v", json_value(d)).withColumn(
        "_likes", F.try_variant_get(F.col("_v"), "$.likes", "array<variant>"))
    blank = F.coalesce(F.trim(d) == "", F.lit(True))
    # A successful VARIANT parse already proves standard syntax, so the second
    # (lenient) parse only runs for the few lines that fail it.
    reason = (
        F.when(F.col("_v").isNull(),
               F.when(blank | ~json_syntax_ok(d), F.lit("syntax")).otherwise(F.lit("duplicate_key")))
        .when(~is_object_text(d), "not_object")
        .when(F.col("_likes").isNull(), "no_likes")
        .when(~F.forall(F.col("_likes"), _has_string_blog), "bad_element")
    )
    blogs = F.transform(F.col("_likes"), lambda x: F.try_variant_get(x, "$.blog", "string"))
    user = F.when(F.schema_of_variant(F.try_variant_get("_v", "$.user", "variant")) == "STRING", F.try_variant_get("_v", "$.user", "string"))
    out = staged.withColumn("reason", reason).withColumn("blogs", F.when(F.col("reason").isNull(), blogs)).withColumn("user", user)
    return out.drop("_v", "_likes")


def valid_records(lines: DataFrame, doc: str = "doc") -> DataFrame:
    """Valid like records only, with their ``blogs`` array."""
    return validate_like_lines(lines, doc).where(F.col("reason").isNull()).drop("reason")


def rejected_lines(lines: DataFrame, doc: str = "doc") -> DataFrame:
    """Invalid like lines with their reason."""
    return validate_like_lines(lines, doc).where(F.col("reason").isNotNull()).drop("blogs", "user")


def distinct_blog_sets(records: DataFrame) -> DataFrame:
    """Each record's distinct blog names, sorted by code point (``names``)."""
    return records.withColumn("names", F.array_sort(F.array_distinct(F.col("blogs"))))


def record_pairs(records: DataFrame, larger_first: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every unordered pair of distinct names within each record.

    ``larger_first`` puts the larger name in ``v1``; otherwise ``v1`` is the
    smaller. Records with fewer than two names give no rows.
    """
    sets = distinct_blog_sets(records).where(F.size("names") > 1)
    last = F.floor((F.size("names") - 1) / BLOCK).cast("int")
    # Each pair of a set's blocks, the block itself included, is a row of its own.
    ends = F.flatten(F.transform(F.sequence(F.lit(0), last), lambda i: F.transform(
        F.sequence(i, last), lambda j: F.struct(i.alias("i"), j.alias("j")))))
    dealt = sets.select(*keep, "names", F.explode(ends).alias("_at")).select(
        *keep, *(F.slice("names", F.col(f"_at.{x}") * BLOCK + 1, F.lit(BLOCK)).alias(f"_{x}") for x in "ij"),
        (F.col("_at.i") == F.col("_at.j")).alias("_same"))
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = dealt.repartition(tasks, F.xxhash64("_i", "_j")).select(*keep, "_j", "_same", F.posexplode("_i").alias("_p", "_lo"))
    later = F.when(F.col("_same"), F.slice("_j", F.col("_p") + 2, F.lit(BLOCK))).otherwise(F.col("_j"))
    pairs = first.select(*keep, "_lo", F.explode(later).alias("_hi"))
    if larger_first:
        return pairs.select(*keep, F.col("_hi").alias("v1"), F.col("_lo").alias("v2"))
    return pairs.select(*keep, F.col("_lo").alias("v1"), F.col("_hi").alias("v2"))


def pair_weights(records: DataFrame, larger_first: bool = True, min_weight: int = 1) -> DataFrame:
    """Number of records whose distinct names include both, per pair; kept if >= ``min_weight``.

    The threshold applies to final totals only (a HAVING after the final
    aggregate), never to partial sums.
    """
    pairs = record_pairs(records, larger_first)
    weights = pairs.groupBy("v1", "v2").agg(F.count(F.lit(1)).alias("weight"))
    return weights.where(F.col("weight") >= min_weight) if min_weight > 1 else weights


def frequent_names(records: DataFrame, min_records: int) -> DataFrame:
    """Names that occur in at least ``min_records`` records; only they can reach that weight."""
    names = records.select(F.explode(F.array_distinct("blogs")).alias("blog"))
    return names.groupBy("blog").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_records).select("blog")


def pruned_records(records: DataFrame, min_records: int, key: str = "line_id") -> DataFrame:
    """Records reduced to names that occur in at least ``min_records`` records.

    A pair's weight never exceeds the record count of either name, so dropping
    rarer names first changes no pair of weight >= ``min_records`` while it cuts
    the quadratic pair volume of long records.
    """
    rows = records.select(key, F.explode(F.array_distinct("blogs")).alias("blog"))
    kept = rows.join(frequent_names(records, min_records), "blog", "left_semi")
    return kept.groupBy(key).agg(F.collect_list("blog").alias("blogs"))


def like_history(records: DataFrame) -> DataFrame:
    """One row per user and liked blog: records naming it, likes in them, and their first and last ``fetched_at``."""
    names = F.array_sort("blogs")
    # A name counts as a record where it first stands in the record's sorted list.
    marked = F.transform(names, lambda blog, k: F.struct(blog.alias("blog"), ((k == 0) | (F.get(names, k - 1) != blog)).cast("long").alias("first")))
    likes = records.where(F.col("user").isNotNull()).select("user", "fetched_at", F.explode(marked).alias("like"))
    return likes.groupBy("user", F.col("like.blog").alias("blog")).agg(
        F.sum("like.first").alias("n_records"), F.count("*").alias("n_likes"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))


def pairs_as_written(records: DataFrame, key: str = "line_id") -> DataFrame:
    """The historical pair key: for i < j with b[i] != b[j] in written order,
    (b[j], b[i]) when b[i] > b[j], else the self-pair (b[i], b[i]); each key once per record."""
    rows = records.where(F.size("blogs") > 1)
    first = rows.select(key, "blogs", F.posexplode("blogs").alias("_i", "_x"))
    later = first.select(key, "_x", F.explode(F.slice("blogs", F.col("_i") + 2, F.size("blogs"))).alias("_y"))
    later = later.where(F.col("_x") != F.col("_y"))
    keyed = later.select(
        key,
        F.when(F.col("_x") > F.col("_y"), F.col("_y")).otherwise(F.col("_x")).alias("v1"),
        F.when(F.col("_x") > F.col("_y"), F.col("_x")).otherwise(F.col("_x")).alias("v2"),
    ).distinct()
    return keyed.groupBy("v1", "v2").agg(F.count(F.lit(1)).alias("weight"))


def blog_like_counts(records: DataFrame) -> DataFrame:
    """Likes per blog over valid records, repeats within a list included."""
    return records.select(F.explode("blogs").alias("blog")).groupBy("blog").agg(
        F.count(F.lit(1)).alias("like_count"))


def edge_lines(edges: DataFrame) -> DataFrame:
    """Edges as text lines ``v1, v2,<TAB>weight`` for graph tools."""
    return edges.select(F.concat(F.col("v1"), F.lit(", "), F.col("v2"), F.lit(",\t"),
                                 F.col("weight").cast("string")).alias("line"))
