"""Descriptive statistics of a ratings table: counts, means, intervals and rankings.

All groupings aggregate partially before the shuffle, so a movie or user
holding a large share of the rows costs one partial row per task. Rankings
run on aggregated rows only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import lookup


def distinct_with_null(col: str) -> F.Column:
    """Exact distinct count where a null counts as one more value."""
    return F.count_distinct(F.col(col)) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))


def dataset_summary(rows: DataFrame) -> DataFrame:
    """One row: distinct users, movies and genre strings (null counts once) and ratings."""
    return rows.agg(
        distinct_with_null("userId").cast("bigint").alias("n_users"),
        distinct_with_null("movieId").cast("bigint").alias("n_movies"),
        F.count(F.lit(1)).cast("bigint").alias("n_ratings"),
        distinct_with_null("genres").cast("bigint").alias("n_genres"),
    )


def rating_sparsity(rows: DataFrame) -> DataFrame:
    """Users × movies cells against ratings present; density may exceed the
    share of filled cells because re-ratings count separately."""
    s = rows.agg(
        distinct_with_null("userId").cast("bigint").alias("n_users"),
        distinct_with_null("movieId").cast("bigint").alias("n_movies"),
        F.count(F.lit(1)).cast("bigint").alias("n_ratings"),
    )
    cells = (F.col("n_users") * F.col("n_movies")).cast("bigint")
    return s.select(
        "n_users",
        "n_movies",
        cells.alias("cells"),
        "n_ratings",
        F.try_divide(F.col("n_ratings").cast("double"), cells.cast("double")).alias("density"),
    )


def global_mean(rows: DataFrame, label: str = "rating") -> DataFrame:
    return rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(label).alias("mean_rating")
    )


def count_by(rows: DataFrame, key: str) -> DataFrame:
    """Rows per key value; a null key is a group of its own."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def mean_by(rows: DataFrame, key: str, out: str = "average_rating", label: str = "rating") -> DataFrame:
    """Rows and mean label per key value, each row weighted equally."""
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(label).alias(out)
    )


def scaled_threshold(rows: DataFrame, share: float) -> int:
    """``ceil(share * rows)``: a minimum group size proportional to the data."""
    return int(math.ceil(share * rows.count()))


def mean_interval(rows: DataFrame, key: str, min_n: int, z: float = 2.0, label: str = "rating") -> DataFrame:
    """Mean with a ``z``-standard-error interval per group of at least ``min_n`` rows.

    ``rank`` orders the kept groups by mean, ties by key with null last; the
    window runs over the aggregated groups only.
    """
    g = (
        rows.groupBy(key)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.avg(label).alias("avg"),
            F.stddev_samp(label).alias("__sd"),
        )
        .where(F.col("n") >= min_n)
    )
    se = F.when(F.col("n") > 1, F.col("__sd") / F.sqrt(F.col("n").cast("double")))
    g = g.withColumn("se", se)
    return g.select(
        key,
        "n",
        "avg",
        "se",
        (F.col("avg") - z * F.col("se")).alias("lower"),
        (F.col("avg") + z * F.col("se")).alias("upper"),
        F.row_number()
        .over(Window.orderBy(F.col("avg").asc(), F.col(key).asc_nulls_last()))
        .cast("int")
        .alias("rank"),
    )


def top_most_rated(rows: DataFrame, key: str = "title", k: int = 10) -> DataFrame:
    """The ``k`` key values with the most rows; ties by key (null last)."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    order = [F.col("count").desc(), F.col(key).asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, "count"
    )


def top_highest_rated(
    rows: DataFrame, min_n: int, key: str = "title", k: int = 10, label: str = "rating"
) -> DataFrame:
    """The ``k`` best-rated key values among those with at least ``min_n`` rows.

    One aggregate gives size and mean; the size filter runs after it, so no
    window touches the raw rows.
    """
    g = (
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(label).alias("average_rating"))
        .where(F.col("n") >= min_n)
    )
    order = [F.col("average_rating").desc(), F.col(key).asc_nulls_last()]
    top = g.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        key,
        "n",
        "average_rating",
    )


def rows_of_large_groups(rows: DataFrame, min_n: int, key: str = "title") -> DataFrame:
    """Every row whose ``key`` group has at least ``min_n`` rows, plus ``<key>_n``.

    The group sizes are aggregated first and joined back (null key matching
    null). At most ``rows / min_n`` groups qualify, which bounds the lookup.
    """
    sizes = (
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).cast("bigint").alias(f"{key}_n"))
        .where(F.col(f"{key}_n") >= min_n)
    )
    return lookup(rows, sizes, [key], how="inner")


def title_rating_stats(rows: DataFrame, key: str = "title") -> DataFrame:
    """Per title: movies sharing it, ratings, mean rating and first and last year."""
    return rows.groupBy(key).agg(
        F.count_distinct("movieId").cast("bigint").alias("n_movies"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("rating").alias("average_rating"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
    )
