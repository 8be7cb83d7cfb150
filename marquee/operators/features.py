"""Catalogue parsing and the feature table the model and reports read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.time import nearest_month_start
from marquee.functions.titles import clean_title, debut_year, has_year_bracket, strip_edges, year_text
from marquee.operators.joins import checked_broadcast

FEATURE_COLUMNS = [
    "userId",
    "movieId",
    "rating",
    "timestamp",
    "title",
    "year",
    "genres",
    "review_date",
]


def parse_titles(catalog: DataFrame) -> DataFrame:
    """One row per catalogue movie: clean title, debut year and genres.

    Titles are parsed once per movie rather than once per rating.
    """
    return catalog.select(
        "movieId",
        clean_title(F.col("title")).alias("title"),
        debut_year(F.col("title")).alias("year"),
        "genres",
    )


def title_parse_outcomes(catalog: DataFrame) -> DataFrame:
    """Movies per parse outcome: year, range, bad_year, no_match, plus padded titles."""
    stripped = strip_edges(F.col("title"))
    text = year_text(stripped)
    year = debut_year(F.col("title"))
    outcome = (
        F.when(~has_year_bracket(stripped), "no_match")
        .when(year.isNull(), "bad_year")
        .when(F.length(text) > 4, "range")
        .otherwise("year")
    )
    per_outcome = catalog.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("movies"))
    padded = catalog.agg(
        F.lit("padded").alias("outcome"),
        F.count_if(stripped != F.col("title")).alias("movies"),
    )
    return per_outcome.unionByName(padded).select(
        "outcome", F.col("movies").cast("bigint").alias("movies")
    )


def prepare_features(ratings: DataFrame, parsed_catalog: DataFrame) -> DataFrame:
    """Enrich ratings with title, year and genres and the nearest review month.

    A rating of a movie missing from the catalogue is kept with null
    attributes. The catalogue is broadcast when its size is checked small, so
    the skewed movie key never meets a shuffle; past the limit a shuffle join
    runs and adaptive execution splits the hot movie's partition.
    """
    catalog = checked_broadcast(parsed_catalog.select("movieId", "title", "year", "genres"))
    return (
        ratings.join(catalog, "movieId", "left")
        .withColumn("review_date", nearest_month_start(F.col("timestamp")))
        .select(*FEATURE_COLUMNS)
    )
