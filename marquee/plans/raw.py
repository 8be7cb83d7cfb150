"""The whole analysis from raw files: text lines, catalogue revisions and zipped deliveries, up to the final model's error."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import describe
from marquee.operators.cleaning import RATING_KEY, clean_ratings
from marquee.plans import ingest, model
from marquee.plans.analysis import INNER_P, OUTER_P, TUNING_LAMBDAS, RatingAnalysis, scaled_min_n
from marquee.plans.reports import GENRE_MIN_N, GENRE_SHARE, TITLE_MIN_N, TITLE_SHARE
from marquee.sources.store import TableStore, fingerprint
from marquee.sources.tables import table_path


class RawAnalysis(RatingAnalysis):
    """The analysis of ratings and a catalogue that come as DataFrames; ``key`` stands for their content."""

    def __init__(self, spark: SparkSession, ratings: DataFrame, catalog: DataFrame, key: str, shares: tuple[float, float], lambdas: Sequence[float], store: TableStore):
        self.spark, self.ratings, self.movies, self.key, self.store = spark, ratings, catalog, key, store
        self.outer_p, self.inner_p = shares
        self.lambdas = [float(x) for x in lambdas]

    @property
    def catalog(self) -> DataFrame:
        return self.movies

    @cached_property
    def clean(self) -> DataFrame:
        return self.stage("clean_ratings", lambda: clean_ratings(self.ratings.repartition("userId")))


def model_from_raw_files(
    spark: SparkSession,
    tables_dir: str,
    validation_share: float = OUTER_P,
    test_share: float = INNER_P,
    lambdas: Sequence[float] = TUNING_LAMBDAS,
    title_min_n: int | None = None,
    genre_min_n: int | None = None,
    rating_files: str | None = None,
    movie_files: str | None = None,
    archive_files: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Read, clean and split all delivered ratings, tune and fit the model, and return its validation error as one row.

    Rating lines, deliveries and catalogue revisions come from the tables ``rating_lines``, ``rating_drops``
    and ``movie_lines`` of ``tables_dir``, or from the folders ``rating_files`` and ``movie_files`` (text) and ``archive_files`` (zip)
    where these are given; the catalogue that the revisions go into is ``movie_catalog``. A rating that came several times, in whatever
    files, counts once. Unreadable lines and archives are set aside.

    All steps are stored below ``output`` (default: the shared work folder): the splits, and in ``results`` what was set aside, the
    most-rated and best-rated titles and the genre table of dev, the final model's mean and effects, and both results tables.
    A run with the same input and parameters reads them.
    """
    paths = [rating_files or table_path(tables_dir, "rating_lines"), archive_files or table_path(tables_dir, "rating_drops"),
             movie_files or table_path(tables_dir, "movie_lines"), table_path(tables_dir, "movie_catalog")]
    lines = ingest.parsed_rating_lines(spark, paths[0], text=rating_files is not None)
    drops = ingest.delivered_lines(spark, paths[1], files_of_archives=archive_files is not None)
    movies = ingest.merged_catalog(spark, paths[3], paths[2], text=movie_files is not None)

    parsed = lines.where("good").select(*RATING_KEY).unionByName(drops["lines"].where("problem is null and good").select(*RATING_KEY))
    shares, lambdas = (validation_share, test_share), list(lambdas)
    key = fingerprint(spark, paths, shares, lambdas, title_min_n, genre_min_n)
    a = RawAnalysis(spark, parsed, movies.select("movieId", "title", "genres"), f"raw-{key}", shares, lambdas, TableStore(spark, output))

    n_dev = a.dev.count()
    best, effects = a.best[0], a.final
    title_n, genre_n = title_min_n or scaled_min_n(n_dev, TITLE_SHARE, TITLE_MIN_N), genre_min_n or scaled_min_n(n_dev, GENRE_SHARE, GENRE_MIN_N)
    results = {
        "bad_rating_lines": lambda: ingest.bad_lines(lines),
        "bad_deliveries": lambda: ingest.bad_deliveries(drops),
        "bad_movie_lines": lambda: ingest.bad_lines(ingest.parsed_movie_lines(spark, paths[2], text=movie_files is not None)),
        "most_rated": lambda: describe.top_most_rated(a.dev, "title", 10),
        "best_rated": lambda: describe.top_highest_rated(a.dev, title_n, "title", 10),
        "genres": lambda: describe.mean_interval(a.dev, "genres", genre_n),
        "final_model": lambda: model.model_export(a, effects, best),
        "leaderboard": lambda: model.test_results(a),
        "final_report": lambda: model.validation_results(a),
        "summary": lambda: summary(a, parsed),
    }
    for name, table in results.items():
        found = a.stage(f"results/{name}", table)
    return found


def summary(a: RatingAnalysis, parsed: DataFrame) -> DataFrame:
    """Sizes and settings of the analysis and the final model's validation RMSE, as one row."""
    counts = F.lit(parsed.count()).cast("bigint").alias("n_parsed"), F.lit(a.clean.count()).cast("bigint").alias("n_ratings")
    return model.validated(a).select(*counts, "n_dev", "n_validation", "lam", "mu", "rmse")
