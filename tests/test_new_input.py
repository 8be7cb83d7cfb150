"""Jobs after their input grew or was replaced, and the defaults that depend on its size."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marquee.operators.cleaning import RATING_KEY, is_valid
from marquee.operators.joins import broadcast_rows
from marquee.plans import reports
from marquee.plans.analysis import scaled_min_n
from marquee.session import shared_folder
from marquee.sources.tables import read_rating_log
from marquee.streaming.jobs import streaming_movie_stats


@pytest.fixture
def tables(spark, data_root, tmp_path):
    """A folder whose rating_log is a folder of part files, and a function that adds rows to it."""
    for name in ("movie_catalog", "rating_log"):
        source = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        kept = source if name == "movie_catalog" else source.where("userId % 3 > 0").repartition(3)
        kept.write.parquet(f"{tmp_path}/{name}.parquet")
    rest = spark.read.parquet(f"{data_root}/sf0.001/rating_log.parquet").where("userId % 3 = 0")
    return str(tmp_path), lambda: rest.coalesce(1).write.mode("append").parquet(f"{tmp_path}/rating_log.parquet")


def test_minimum_group_sizes():
    assert scaled_min_n(9_000_055, reports.TITLE_SHARE, reports.TITLE_MIN_N) == 1_000
    assert scaled_min_n(9_000_055, reports.GENRE_SHARE, reports.GENRE_MIN_N) == 99_001
    assert scaled_min_n(10**12, reports.GENRE_SHARE, reports.GENRE_MIN_N) == 100_000
    assert scaled_min_n(5_000, reports.TITLE_SHARE, reports.TITLE_MIN_N) == 10


def test_wide_tables_are_broadcast_with_fewer_rows(spark):
    narrow = spark.range(1)
    wide = narrow.select("id", *(F.lit(1.0).alias(f"v{k}") for k in range(31)))
    assert broadcast_rows(narrow) == 32 * broadcast_rows(wide)


def test_session_sees_new_input(spark, tables):
    folder, add = tables
    before = reports.clean_ratings(spark, folder).count()
    add()
    after = reports.clean_ratings(spark, folder)
    log = read_rating_log(spark, folder)
    assert after.count() == log.where(is_valid(log)).dropDuplicates(RATING_KEY).count() > before


def test_stream_reads_part_files_and_goes_on_with_new_ones(spark, tables):
    folder, add = tables

    def expected():
        log = read_rating_log(spark, folder)
        valid = log.where(is_valid(log)).dropDuplicates(RATING_KEY)
        return {r["movieId"]: (r["n"], pytest.approx(r["m"])) for r in valid.groupBy("movieId").agg(F.count("*").alias("n"), F.avg("rating").alias("m")).collect()}

    def found():
        return {r["movieId"]: (r["n"], r["mean_rating"]) for r in streaming_movie_stats(spark, folder).collect()}

    def progress():
        root = Path(shared_folder(spark).removeprefix("file:")) / "marquee-streams"
        return {p.name: len(list((p / "checkpoint" / "commits").glob("[0-9]*"))) for p in root.glob("movie_stats-*")}

    assert found() == expected()
    first = progress()
    add()
    assert found() == expected()
    second = progress()
    assert set(second) == set(first)  # the same checkpoint, one more batch
    assert sum(second.values()) == sum(first.values()) + 1
