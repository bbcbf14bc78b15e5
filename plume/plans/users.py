"""Jobs about users: what they liked, what they may like, and the community they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from plume.operators import graph as go
from plume.operators import likes as lo
from plume.operators import recommendations
from plume.plans.colike import records
from plume.schemas import LIKE_LINES_SCHEMA
from plume.session import new_scratch_dir
from plume.sources.readers import read_collection, read_table


def user_like_history(spark: SparkSession, base: str) -> DataFrame:
    """What each user liked: records and likes per blog, with the first and last time."""
    return lo.like_history(records(spark, base))


def user_like_history_job(spark: SparkSession, export_path: str, output_path: str) -> None:
    """Reads the like collection from its export, a folder of JSON lines, and writes the history as a table."""
    lines = read_collection(spark, export_path, LIKE_LINES_SCHEMA)
    lo.like_history(lo.valid_records(lines)).write.mode("errorifexists").parquet(output_path)


def user_blogs(spark: SparkSession, base: str) -> DataFrame:
    """The different (user, blog) rows of all valid records."""
    likes = records(spark, base).where(F.col("user").isNotNull())
    return likes.select("user", F.explode(F.array_distinct("blogs")).alias("blog")).distinct()


def blog_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """The ten blogs most alike to those that each user has."""
    folder = new_scratch_dir(spark, "recommendations")
    user_blogs(spark, base).write.parquet(f"{folder}/likes")  # each line is parsed once
    likes = spark.read.parquet(f"{folder}/likes")
    recommendations.blog_likeness(likes).write.parquet(f"{folder}/likeness")
    return recommendations.recommend(likes, spark.read.parquet(f"{folder}/likeness"))


def user_communities(spark: SparkSession, base: str) -> DataFrame:
    """The saved community that holds most of each user's blogs; ties go to the smallest number."""
    members = go.first_membership(read_table(spark, base, "blog_groups")).withColumnRenamed("vertex", "blog")
    held = user_blogs(spark, base).join(members, "blog").groupBy("user", "community").agg(F.count("*").alias("n_blogs"))
    best = F.min(F.struct((-F.col("n_blogs")).alias("order"), "community"))
    return held.groupBy("user").agg(best.alias("best"), F.sum("n_blogs").alias("n_grouped")).select(
        "user", "best.community", (-F.col("best.order")).alias("n_blogs"), "n_grouped")

