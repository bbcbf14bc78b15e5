"""Filters URLs by host rules, and the rest by gradient-boosted trees on how a URL is written.

Everything runs on DataFrame expressions and Spark's own tree learner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Labelled URLs that the trees learn from at most, taken by hash.
TRAINING_ROWS = 20_000
TREES, DEPTH = 15, 4
#: Parts of the labelled URLs; a URL's suffix is judged by the labels of the other parts.
FOLDS = 5
#: Labels of average URLs that count beside those of a suffix.
PRIOR = 5
FEATURES = ["length", "host_length", "path_length", "depth", "host_labels", "digits", "entropy", "parameters",
            "hyphens", "suffix_blocked"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL; both empty where it has no ``://`` or is null."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest (verdict, ``host/path``) rule for this host or a parent domain and the start of its path."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    letters = F.split(text, "")
    size = F.greatest(F.length(text), F.lit(1))
    shares = F.transform(F.array_distinct(letters), lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size)
    return F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with the features that the text of a URL gives, and its ``suffix``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    return urls.withColumns({
        "length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "depth": F.size(F.split("path", "/")), "host_labels": F.size(F.split("host", r"\.")),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / size, "entropy": _entropy(url),
        "parameters": F.length(F.regexp_replace(url, "[^=]", "")), "hyphens": F.length(F.regexp_replace("host", "[^-]", "")),
        "suffix": F.substring_index("host", ".", -2),
    })


def with_suffix_shares(labelled: DataFrame, share: float) -> DataFrame:
    """``labelled`` (url, suffix, label) with ``suffix_blocked``: the share of blocked URLs under the same suffix.

    A URL's own fold does not count, or the trees would read its label there
    instead of learning how it is written. ``share`` is that of all labelled URLs.
    """
    fold = F.pmod(F.xxhash64("url"), F.lit(FOLDS))
    all_of, own = Window.partitionBy("suffix"), Window.partitionBy("suffix", fold)
    blocked = F.sum("label").over(all_of) - F.sum("label").over(own)
    seen = F.count("*").over(all_of) - F.count("*").over(own)
    return labelled.withColumn("suffix_blocked", (blocked + PRIOR * share) / (seen + PRIOR))


def judge(urls: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_score``.

    A rule's verdict (allow or block) stands. URLs under a rule are also the
    labelled ones that train the trees, which judge all others. Where rules block
    nothing or everything they meet there is nothing to learn: the others get
    that verdict, or allow. Existing columns of these names are replaced.
    """
    new = ["host", "path", "rule", "verdict", "blocked_score"]
    kept = [c for c in urls.columns if c not in new]
    host, path = host_and_path(F.col(url_col))
    rows = urls.select(F.struct(*kept).alias("row"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    rows = lexical_features(rows)

    labelled = (rows.where("found is not null").withColumn("label", (F.col("found.verdict") == "block").cast("double"))
                .select("url", "suffix", "label", *FEATURES[:-1]))
    sample = labelled.orderBy(F.xxhash64("url"), "url").limit(TRAINING_ROWS)
    stats = sample.groupBy("suffix").agg(F.sum("label").alias("blocked"), F.count("*").alias("n"))  # bounded as the sample is
    total, blocked = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < blocked < total:
        score = F.lit(1.0 if blocked else 0.0)
    else:
        share = blocked / total
        stats = F.broadcast(stats.select("suffix", ((F.col("blocked") + PRIOR * share) / (F.col("n") + PRIOR)).alias("suffix_blocked")))
        vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, featuresCol="features", labelCol="label")
        model = trees.fit(vector.transform(with_suffix_shares(sample, share)))
        rows = rows.join(stats, "suffix", "left").fillna(share, ["suffix_blocked"])
        rows = model.transform(vector.transform(rows))
        score = vector_to_array("probability")[1]
    rows = rows.withColumn("blocked_score", score)
    verdict = F.coalesce("found.verdict", F.when(F.col("blocked_score") > 0.5, "block").otherwise("allow"))
    return rows.select("row.*", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "blocked_score")
