"""Jobs over the rating tables: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding ``rating_log.parquet``,
``movie_catalog.parquet`` and the raw delivery tables. Intermediate steps
(clean ratings, features, splits, fitted effects) are staged once per input
by :class:`~marquee.plans.analysis.RatingAnalysis`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import describe
from marquee.operators.cleaning import rating_log_quality as _quality
from marquee.operators.features import FEATURE_COLUMNS, title_parse_outcomes
from marquee.operators.histogram import histogram
from marquee.operators.joins import lookup
from marquee.operators.smooth import loess
from marquee.operators.split import COVER_KEYS
from marquee.plans.analysis import RatingAnalysis, scaled_min_n

# Least group sizes: a title needs 1,000 dev ratings and a genre combination
# 100,000; on small tables 0.2% and 1.1% of all dev ratings are enough.
TITLE_MIN_N, TITLE_SHARE = 1_000, 0.002
GENRE_MIN_N, GENRE_SHARE = 100_000, 0.011


def _a(spark: SparkSession, tables_dir: str) -> RatingAnalysis:
    return RatingAnalysis.open(spark, tables_dir)


# cleaning and features ----------------------------------------------------
def clean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings: on the half-star scale, timed, repeated loads counted once."""
    return _a(spark, tables_dir).clean


def rating_log_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the rating log by check: nulls, off-scale, repeats, unknown movies, late rows."""
    a = _a(spark, tables_dir)
    return _quality(a.log, a.catalog)


def parse_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue titles split into clean title and debut year."""
    return _a(spark, tables_dir).parsed_catalog


def catalog_title_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue movies by title parse outcome."""
    return title_parse_outcomes(_a(spark, tables_dir).catalog)


def prepare_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ratings enriched with title, year, genres and nearest review month."""
    return _a(spark, tables_dir).features


# splits ---------------------------------------------------------------------
def stratified_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outer draw: stratum and picked flag of every feature row (p 0.1, salt 'outer')."""
    from marquee.operators.split import stratified_draw
    from marquee.plans.analysis import OUTER_P, OUTER_SALT

    a = _a(spark, tables_dir)
    return stratified_draw(a.features, OUTER_P, OUTER_SALT).select(
        "userId", "movieId", "timestamp", "rating", "stratum", "picked"
    )


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature row with split dev or validation."""
    return _a(spark, tables_dir).outer.select(*FEATURE_COLUMNS, "split")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dev row with split train or test."""
    return _a(spark, tables_dir).inner.select(*FEATURE_COLUMNS, "split")


def returned_holdout_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation candidates sent back to dev, with the keys that were unseen."""
    o = _a(spark, tables_dir).outer
    return o.where(F.col("candidate") & (F.col("split") == "dev")).select(
        "userId", "movieId", "timestamp", "rating", *[flag for _, flag in COVER_KEYS]
    )


def _coverage(split: DataFrame, check: str, fit: str, held: str) -> DataFrame:
    fit_rows = split.where(F.col("split") == fit)
    held_rows = split.where(F.col("split") == held)
    counts = split.agg(
        F.lit(check).alias("check"),
        F.count_if(F.col("split") == fit).cast("bigint").alias("fit_rows"),
        F.count_if(F.col("split") == held).cast("bigint").alias("held_rows"),
        F.count_if(F.col("candidate")).cast("bigint").alias("candidates"),
        F.count_if(F.col("candidate") & (F.col("split") == fit)).cast("bigint").alias("returned"),
    )
    key = ["userId", "movieId", "timestamp", "rating"]
    overlap = (
        fit_rows.select(*key)
        .join(held_rows.select(*key), key, "inner")
        .agg(F.lit(check).alias("check"), F.count(F.lit(1)).cast("bigint").alias("overlap"))
    )
    unseen_flag = F.lit(False)
    probe = held_rows
    for k, _ in COVER_KEYS:
        seen = fit_rows.select(k).distinct().withColumn(f"__seen_{k}", F.lit(True))
        probe = lookup(probe, seen, [k], broadcast=False)
        unseen_flag = unseen_flag | F.col(f"__seen_{k}").isNull()
    unseen = probe.agg(
        F.lit(check).alias("check"), F.count_if(unseen_flag).cast("bigint").alias("unseen")
    )
    # Three one-row aggregates, joined on their check label.
    return counts.join(overlap, "check").join(unseen, "check")


def split_coverage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes, overlap and unseen held-out levels of both splits (0 and 0 when correct)."""
    a = _a(spark, tables_dir)
    return _coverage(a.outer, "outer", "dev", "validation").unionByName(
        _coverage(a.inner, "inner", "train", "test")
    )


# descriptive statistics over dev -------------------------------------------
def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.dataset_summary(_a(spark, tables_dir).dev)


def rating_sparsity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.rating_sparsity(_a(spark, tables_dir).dev)


def global_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.global_mean(_a(spark, tables_dir).dev)


def ratings_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.count_by(_a(spark, tables_dir).dev, "movieId")


def ratings_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings (not movies) per debut year; a null year is its own row."""
    return describe.count_by(_a(spark, tables_dir).dev, "year")


def movie_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.mean_by(_a(spark, tables_dir).dev, "movieId")


def user_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.mean_by(_a(spark, tables_dir).dev, "userId")


def yearly_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.mean_by(_a(spark, tables_dir).dev, "year", out="avg_rating")


def monthly_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.mean_by(_a(spark, tables_dir).dev, "review_date", out="avg_rating")


def _dev_rows(a: RatingAnalysis) -> int:
    return a.dev.count()


def genre_interval(spark: SparkSession, tables_dir: str, min_n: int | None = None) -> DataFrame:
    """Mean ± 2 standard errors per genre combination with at least ``min_n`` dev ratings."""
    a = _a(spark, tables_dir)
    return describe.mean_interval(a.dev, "genres", min_n or scaled_min_n(_dev_rows(a), GENRE_SHARE, GENRE_MIN_N))


def top_most_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.top_most_rated(_a(spark, tables_dir).dev, "title", 10)


def top_highest_rated(spark: SparkSession, tables_dir: str, min_n: int | None = None, k: int = 10) -> DataFrame:
    """The ``k`` best-rated titles among those with at least ``min_n`` dev ratings."""
    a = _a(spark, tables_dir)
    return describe.top_highest_rated(a.dev, min_n or scaled_min_n(_dev_rows(a), TITLE_SHARE, TITLE_MIN_N), "title", k)


def popular_title_rows(spark: SparkSession, tables_dir: str, min_n: int | None = None) -> DataFrame:
    """Dev rows of titles with at least ``min_n`` dev ratings, with the title's size."""
    a = _a(spark, tables_dir)
    rows = describe.rows_of_large_groups(a.dev, min_n or scaled_min_n(_dev_rows(a), TITLE_SHARE, TITLE_MIN_N), "title")
    return rows.select("userId", "movieId", "timestamp", "rating", "title", "title_n")


def title_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.title_rating_stats(_a(spark, tables_dir).dev)


# distributions and trends ----------------------------------------------------
def hist_movie_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histogram(movie_mean_rating(spark, tables_dir), "average_rating", width=0.1)


def hist_user_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histogram(user_mean_rating(spark, tables_dir), "average_rating", width=0.1)


def hist_movie_count_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histogram(ratings_per_movie(spark, tables_dir), "n", bins=50, log10=True)


def trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LOESS of the yearly mean rating against debut year, with a 95% band."""
    pts = yearly_mean_rating(spark, tables_dir).where(F.col("year").isNotNull())
    return loess(pts, "year", "avg_rating")


def trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LOESS of the monthly mean rating against the month (days since 1970-01-01)."""
    pts = monthly_mean_rating(spark, tables_dir).withColumn("x", F.unix_date("review_date"))
    return loess(pts, "x", "avg_rating")
