"""Approximate statistics over all valid ratings, in bounded memory per task.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quartiles the Greenwald-Khanna summaries of ``percentile_approx``; both merge
partial sketches across tasks, so no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.time import utc_year
from marquee.plans.analysis import RatingAnalysis

# Relative standard deviation of the distinct-count sketches: 1%, so the
# estimate lies within 5% with overwhelming probability.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
# A movie is heavy in a year when it holds this share of the year's ratings.
HEAVY_SHARE = 0.01


def approx_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rating count and sketched distinct users, movies and genre strings."""
    rows = RatingAnalysis.open(spark, tables_dir).features
    return rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ratings"),
        F.approx_count_distinct("userId", DISTINCT_RSD).cast("bigint").alias("n_users"),
        F.approx_count_distinct("movieId", DISTINCT_RSD).cast("bigint").alias("n_movies"),
        F.approx_count_distinct("genres", DISTINCT_RSD).cast("bigint").alias("n_genres"),
    )


def approx_genre_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre combination: exact count and sketched quartiles of the rating."""
    rows = RatingAnalysis.open(spark, tables_dir).features
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        rows.groupBy("genres")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
        .select("genres", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    )


def approx_heavy_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar year, movies holding at least 1% of that year's ratings.

    Counts per (year, movie) aggregate map-side, so a task holds one counter
    per (year, movie) it has seen, bounded by the catalogue and the time span
    rather than by the number of ratings; the reported count is exact. The
    year totals are joined back on the year (a few hundred rows at most).
    """
    rows = RatingAnalysis.open(spark, tables_dir).features.select(
        utc_year(F.col("timestamp")).alias("year"), "movieId"
    )
    # Timestamps are 32-bit epoch seconds, so there are at most 137 years:
    # the totals table broadcast below has a fixed bound.
    per_movie = rows.groupBy("year", "movieId").agg(F.count(F.lit(1)).alias("est"))
    totals = per_movie.groupBy("year").agg(F.sum("est").alias("__total"))
    return (
        per_movie.join(F.broadcast(totals), "year")
        .where(F.col("est") >= F.lit(HEAVY_SHARE) * F.col("__total"))
        .select(F.col("year").cast("int").alias("year"), "movieId", F.col("est").cast("bigint").alias("est"))
    )
