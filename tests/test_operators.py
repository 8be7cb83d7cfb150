"""Operators on small rows built here, each checked against a brute-force answer.

The rows are invented for these tests; several are deliberately odd (nulls,
repeats, off-scale values, malformed lines).
"""

from __future__ import annotations

import datetime
import hashlib
import itertools
import math
import time
import uuid
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.functions.titles import clean_title, debut_year
from marquee.operators.cleaning import clean_ratings
from marquee.operators.effects import Part, fit_effects
from marquee.operators.histogram import histogram
from marquee.operators.split import last_drawn, stratified_draw
from marquee.plans.analysis import RatingAnalysis
from marquee.sources.archives import archive_files, member_lines
from marquee.sources.delimited import parse_movie_lines, parse_rating_lines
from marquee.sources.store import TableStore

RATING_SCHEMA = "userId int, movieId int, rating double, timestamp long"


def _stager(spark, tmp_path):
    def materialize(name, table):
        path = str(tmp_path / f"{name}-{uuid.uuid4().hex}")
        table.write.parquet(path)
        return spark.read.parquet(path)

    return materialize


def test_clean_ratings_drops_invalid_and_repeats(spark):
    rows = [
        (1, 10, 4.0, 100),
        (1, 10, 4.0, 100),  # the same rating loaded twice
        (1, 10, 3.0, 200),  # a re-rating at another time stays
        (2, 10, 4.2, 100),  # off the half-star scale
        (2, 11, 0.0, 100),  # below the scale
        (3, 12, 5.0, None),  # no time
        (3, 12, None, 100),
        (None, 13, 2.5, 300),  # null user is still a rating
    ]
    got = sorted(clean_ratings(spark.createDataFrame(rows, RATING_SCHEMA)).collect(), key=str)
    want = sorted({r for r in rows if r[2] in {x / 2 for x in range(1, 11)} and r[3] is not None}, key=str)
    assert [tuple(r) for r in got] == want


@pytest.mark.parametrize(
    "raw, title, year",
    [
        ("Toy Story (1995)", "Toy Story", 1995),
        ("  Heat (1995)  ", "Heat", 1995),
        ("Series (2002-2004)", "Series", 2002),
        ("No Year Here", "No Year Here", None),
        ("Odd (19x5)", "Odd (19x5)", None),
        ("Brackets (In Title) (1980)", "Brackets (In Title)", 1980),
        (" Spaced (2001) ", "Spaced", 2001),
        (None, None, None),
    ],
)
def test_title_and_year(spark, raw, title, year):
    df = spark.createDataFrame([(raw,)], "t string")
    got = df.select(clean_title(F.col("t")).alias("title"), debut_year(F.col("t")).alias("year")).first()
    assert (got["title"], got["year"]) == (title, year)


def test_histogram_matches_counting(spark):
    values = [0.05, 0.1, 0.15, 0.99, 1.0, 2.35, None, 2.35, 4.999, 0.25]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = sorted((r["bin"], r["n"]) for r in histogram(df, "x", width=0.5).collect())
    # Bins are centred on multiples of the width and closed on the right.
    counts: dict[int, int] = {}
    for v in values:
        if v is not None:
            b = next(b for b in range(-2, 20) if (b - 0.5) * 0.5 < v <= (b + 0.5) * 0.5)
            counts[b] = counts.get(b, 0) + 1
    want = [(b, counts.get(b, 0)) for b in range(min(counts), max(counts) + 1)]
    assert got == want


def test_parse_rating_lines_quarantines_bad_lines(spark):
    lines = [
        "1::10::4.5::838985046",
        "2::11::3::838983525\r",  # a Windows line end
        "3::12::x::838983525",  # unreadable rating
        "4::13::4.0",  # a field missing
        "5::14::2.5::838983525::extra",
        "::15::1.0::838983525",
        "6::16::1.0::99999999999",  # time beyond 32 bits
        "",
    ]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_no int, line string")
    got = {r["line_no"]: r for r in parse_rating_lines(df).collect()}
    assert [i for i in range(len(lines)) if got[i]["good"]] == [0, 1]
    assert (got[0]["userId"], got[0]["movieId"], got[0]["rating"], got[0]["timestamp"]) == (1, 10, 4.5, 838985046)
    assert (got[1]["rating"], got[1]["timestamp"]) == (3.0, 838983525)
    assert all(got[i]["userId"] is None for i in range(2, len(lines)))


def test_member_lines_of_zip_files(spark, tmp_path):
    (tmp_path / "later").mkdir()
    for name, text in {"a.zip": "1::2::3::4\n5::6::7::8\n", "later/b.zip": "9::9::1::1"}.items():
        with zipfile.ZipFile(tmp_path / name, "w") as archive:
            archive.writestr("drop/Ratings.DAT", text)
    (tmp_path / "damaged.zip").write_bytes(b"PK made up for the test")
    found = member_lines(archive_files(spark, str(tmp_path)), carry=["archive_name"]).collect()
    got = {(r["archive_name"].rsplit("/", 1)[1], r["line_no"], r["line"], r["problem"] is None) for r in found}
    assert got == {("a.zip", 1, "1::2::3::4", True), ("a.zip", 2, "5::6::7::8", True), ("b.zip", 1, "9::9::1::1", True), ("damaged.zip", None, None, False)}


def test_parse_movie_lines_keeps_title_text(spark):
    lines = [
        '1::Toy Story (1995)::Animation|Children',
        '2::"Quoted, with: colon" (1990)::Drama',
        "3::No Genres (1990)::",
        "x::Bad Id (1990)::Drama",
    ]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_no int, line string")
    got = {r["line_no"]: r for r in parse_movie_lines(df).collect()}
    assert [got[i]["good"] for i in range(4)] == [True, True, False, False]
    assert got[1]["title"] == '"Quoted, with: colon" (1990)'


def _effect_rows(spark, n_rows: int, seed: int):
    rng = np.random.default_rng(seed)
    genres = ["Drama", "Comedy", "Drama|War", None]
    movie_attrs = {m: (genres[m % 4], 1990 + m % 3) for m in range(8)}
    rows = []
    for _ in range(n_rows):
        m = int(rng.integers(0, 8))
        g, y = movie_attrs[m]
        month = datetime.date(2000, int(rng.integers(1, 4)), 1)
        rows.append((int(rng.integers(0, 9)), m, float(rng.integers(1, 11)) / 2, g, y, month))
    schema = "userId int, movieId int, rating double, genres string, year int, review_date date"
    return rows, spark.createDataFrame(rows, schema)


def test_sequential_effects_are_shrunken_means(spark, tmp_path):
    rows, df = _effect_rows(spark, 50, seed=3)
    mu = sum(r[2] for r in rows) / len(rows)
    lam = 2.0
    model = fit_effects(df, mu, [0.0, lam], _stager(spark, tmp_path))
    movie = {r["movieId"]: (r["v0"], r["v1"]) for r in model.table("movie").collect()}
    for m, vals in itertools.groupby(sorted(rows, key=lambda r: r[1]), key=lambda r: r[1]):
        res = [r[2] - mu for r in vals]
        assert movie[m][0] == pytest.approx(sum(res) / len(res))
        assert movie[m][1] == pytest.approx(sum(res) / (len(res) + lam))


def test_draw_leaves_rows_where_they_are(spark):
    rows = spark.createDataFrame([(u, m, 1.0 + (u * m) % 5, u + m) for u in range(20) for m in range(10)], "userId long, movieId long, rating double, timestamp long")
    placed = rows.repartition(3).withColumn("at", F.spark_partition_id())
    drawn = stratified_draw(placed, 0.1, "outer").withColumn("now", F.spark_partition_id())
    assert drawn.where("at != now").count() == 0
    assert drawn.where("picked").count() == sum(-(-r["n"] // 10) for r in drawn.groupBy("stratum").agg(F.count(F.lit(1)).alias("n")).collect())


@pytest.mark.parametrize("p", [0.0, 0.1, 0.5, 1.0])
def test_draw_takes_the_first_rows_by_hash(spark, p):
    rows = [(u, m, 1.0 + (u * m) % 5, u + m) for u in range(60) for m in range(20)] + [(99, m, 0.5, 1) for m in range(3)]
    df = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    bands = {}
    for r in stratified_draw(df, p, "outer").collect():
        digest = hashlib.md5(f"outer:{r['userId']}:{r['movieId']}:{r['timestamp']}".encode()).hexdigest()
        bands.setdefault(r["stratum"], []).append((digest, r["picked"]))
    for band in bands.values():
        assert [picked for _, picked in sorted(band)] == [i < math.ceil(p * len(band)) for i in range(len(band))]


def test_last_drawn_row_outside_the_expected_stretch_is_not_guessed(spark):
    hashes = [f"{i:032x}" for i in range(1000)]  # made-up hashes, all at the low end
    tagged = spark.createDataFrame([(0, h, 3.0) for h in hashes], "stratum int, __h string, rating double")
    assert last_drawn(tagged, {0: 1000}, 0.1, 8.0, "rating") == []
    (found,) = last_drawn(tagged, {0: 1000}, 0.1, 1000.0, "rating")
    assert found["place"] == hashes[99]


def test_stored_ratings_have_each_user_in_one_place(spark, tmp_path):
    log = spark.range(12_000).selectExpr("id % 400 as userId", "id % 37 as movieId", "4.0D as rating", "id as timestamp", "timestamp_seconds(id) as loaded_at")
    log.repartition(4).write.parquet(f"{tmp_path}/rating_log.parquet")
    spark.createDataFrame([(1, "Alpha (1995)", "Drama")], "movieId long, title string, genres string").write.parquet(f"{tmp_path}/movie_catalog.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        clean = RatingAnalysis(spark, str(tmp_path)).clean
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    places = clean.select("userId", F.input_file_name().alias("file")).distinct()
    assert clean.count() == 12_000
    assert places.select("file").distinct().count() > 1
    assert places.count() < 400 + 8  # a user may lie on the border of two


def test_values_for_all_lambdas_follow_from_one_sum(spark, tmp_path):
    _, df = _effect_rows(spark, 50, seed=3)
    rows = df.withColumn("fold", F.pmod("userId", F.lit(2)))
    lambdas = [3.0 + i / 10 for i in range(31)]
    parts = [Part(3.0, F.col("fold") == 0), Part(3.5, F.col("fold") == 1)]
    for model in (fit_effects(df, 3.2, lambdas, _stager(spark, tmp_path)), fit_effects(rows, None, lambdas, _stager(spark, tmp_path), parts=parts, carry=["fold"])):
        table = model.table("movie")
        side, values = model.side("movie", "movieId", table)
        assert len(side.columns) == 1 + 2 * max(1, len(model.parts))  # not one for each lambda
        found = table.join(side, "movieId").select(F.array(*model.values()).alias("stored"), F.array(*values).alias("found")).collect()
        for r in found:
            assert r["found"] == [v if v is None else pytest.approx(v, rel=1e-12, abs=1e-15) for v in r["stored"]]


def test_splits_are_written_without_a_sort(spark, data_root, monkeypatch):
    asked = []
    stage = TableStore.stage
    monkeypatch.setattr(TableStore, "stage", lambda self, name, build, partition_by=(): asked.append((name, list(partition_by))) or stage(self, name, build, partition_by))
    a = RatingAnalysis(spark, f"{data_root}/sf0.001")
    assert a.outer.where("split = 'validation'").count() > 0
    splits = [by for name, by in asked if "_split_" in name]
    assert splits and not any(splits)  # Spark sorts the rows of each task by the columns that folders are made for
