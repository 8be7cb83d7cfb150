"""Validation of the rating log: the clean ratings every analysis reads, and its report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.time import SECONDS_PER_DAY

# The star scale: half stars from 0.5 to 5.
RATING_SCALE = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

RATING_KEY = ["userId", "movieId", "rating", "timestamp"]

# A row arriving more than this long after its rating was given is late.
LATE_AFTER_SECONDS = 30 * SECONDS_PER_DAY


def on_scale(rating) -> F.Column:
    return rating.isin(RATING_SCALE)


def is_valid(log: DataFrame) -> F.Column:
    """On the star scale and timed."""
    return on_scale(log["rating"]) & log["timestamp"].isNotNull()


def clean_ratings(log: DataFrame) -> DataFrame:
    """Valid ratings with repeated loads counted once.

    A rating is one (userId, movieId, rating, timestamp); re-ratings at
    another time stay separate. ``distinct`` aggregates partially before the
    shuffle, so copies collapse map-side and no key is hot (the shuffle key
    is the whole rating).
    """
    return log.where(is_valid(log)).select(*RATING_KEY).distinct()


def by_user(log: DataFrame) -> DataFrame:
    """``log`` in ranges of users, so that a stored copy has each user's ratings in one place.

    Sums by user over such a copy are nearly complete before they are shuffled. A very active user's ratings may
    spread over several ranges, by movie.
    """
    return log.repartitionByRange("userId", "movieId")


def is_late(loaded_at, timestamp) -> F.Column:
    """Loaded more than 30 days after the rating's instant (microsecond precision)."""
    return F.unix_micros(loaded_at) > (timestamp + LATE_AFTER_SECONDS) * 1_000_000


def rating_log_quality(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Counts of the log's rows by check, one row per check.

    One scan computes the row-level checks; the distinct-rating count and the
    unknown-movie count come from the clean ratings.
    """
    valid = is_valid(log)
    row_checks = log.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(log["rating"].isNull()).alias("null_rating"),
        F.count_if(log["rating"].isNotNull() & ~on_scale(log["rating"])).alias("off_scale"),
        F.count_if(log["timestamp"].isNull()).alias("null_timestamp"),
        F.count_if(valid).alias("valid"),
        F.count_if(log["timestamp"].isNotNull() & is_late(log["loaded_at"], log["timestamp"])).alias(
            "late"
        ),
    )
    clean = clean_ratings(log)
    known = catalog.select("movieId").distinct().withColumn("__known", F.lit(True))
    clean_checks = (
        clean.join(known, "movieId", "left")
        .agg(
            F.count(F.lit(1)).alias("clean"),
            F.count_if(F.col("__known").isNull()).alias("unknown_movie"),
        )
    )
    counts = row_checks.unpivot(
        [], ["rows", "null_rating", "off_scale", "null_timestamp", "valid", "late"], "check", "n"
    ).unionByName(clean_checks.unpivot([], ["clean", "unknown_movie"], "check", "n"))
    # repeated = valid - clean, from the eight count rows.
    repeated = counts.agg(
        F.lit("repeated").alias("check"),
        (
            F.sum(F.when(F.col("check") == "valid", F.col("n")))
            - F.sum(F.when(F.col("check") == "clean", F.col("n")))
        ).alias("n"),
    )
    return counts.unionByName(repeated).select("check", F.col("n").cast("bigint").alias("n"))
