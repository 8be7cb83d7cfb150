"""Ingestion: stored tables that take in new files only, and the analysis from raw files to the model's error."""

from __future__ import annotations

import datetime
import glob
import io
import re
import zipfile

import pytest
from plain import plain_fit, plain_rmse

from marquee.cli import parameter
from marquee.operators.cleaning import RATING_SCALE
from marquee.plans import raw
from marquee.sources.delimited import text_lines

LOG = "userId long, movieId long, rating double, timestamp long, loaded_at timestamp"
DROPS = "drop_id long, archive_name string, received_at timestamp, payload binary"
NOW = datetime.datetime(2003, 1, 1)


def archive(text: str) -> bytearray:
    """A delivery made up for the test."""
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("drop/Ratings.dat", text)
    return bytearray(data.getvalue())


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_lines_are_numbered_across_blocks(spark, tmp_path):
    texts = {"a.dat": [f"line {i}" for i in range(2000)], "b.dat": ["", "x\r", "ü"]}
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = {(r["file_name"].rsplit("/", 1)[1], r["line_no"]): r["line"] for r in text_lines(spark, [str(tmp_path / n) for n in texts]).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {(name, i + 1): line for name, lines in texts.items() for i, line in enumerate(lines)}


def test_model_from_text_and_zip_files(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    good, zipped = [], []
    (tmp_path / "ratings").mkdir(), (tmp_path / "movies").mkdir(), (tmp_path / "zips").mkdir()
    lines = [r["line"] for r in spark.read.parquet(f"{tables}/rating_lines.parquet").orderBy("file_name", "line_no").collect()]
    for k in range(3):  # spread over files in another way than in the table
        (tmp_path / "ratings" / f"{k}.dat").write_text("".join(x + "\n" for x in lines[k::3]), encoding="utf-8", newline="")
    movies = spark.read.parquet(f"{tables}/movie_lines.parquet").orderBy("line_no").collect()
    (tmp_path / "movies" / "movies.dat").write_text("".join(r["line"] + "\n" for r in movies), encoding="utf-8", newline="")
    for r in spark.read.parquet(f"{tables}/rating_drops.parquet").collect():
        (tmp_path / "zips" / f"{r['drop_id']}.zip").write_bytes(r["payload"])
        try:
            with zipfile.ZipFile(io.BytesIO(r["payload"])) as z:
                name = next(n for n in z.namelist() if n.lower() == "drop/ratings.dat")
                zipped += z.read(name).decode().split("\n")
        except zipfile.BadZipFile:
            pass
    line = re.compile(r" *(-?\d+) *:: *(-?\d+) *:: *(-?\d+(?:\.\d+)?) *:: *(-?\d{1,10}) *\r?")
    good = [m.groups() for x in lines + zipped if (m := line.fullmatch(x)) and int(m[4]) < 2**31]
    clean = {(int(u), int(m), float(r), int(t)) for u, m, r, t in good if float(r) in RATING_SCALE}

    folders = {"rating_files": f"{tmp_path}/ratings", "movie_files": f"{tmp_path}/movies", "archive_files": f"{tmp_path}/zips"}
    found = raw.model_from_raw_files(spark, tables, validation_share=0.2, lambdas=[3.0, 5.0], output=f"{tmp_path}/out", **folders).first()
    assert found["n_ratings"] == len(clean) == found["n_dev"] + found["n_validation"]
    assert found["n_parsed"] == len(good) and found["lam"] in (3.0, 5.0)

    read = lambda name: spark.read.parquet(*glob.glob(f"{tmp_path}/out/raw-*/{name}/*") or glob.glob(f"{tmp_path}/out/*/{name}/*"))
    outer, inner = read("outer_split_p0.2_outer"), read("inner_of_p0.2_split_p0.2_inner")
    train = inner.where("split = 'train'").collect()
    mu = sum(r["rating"] for r in train) / len(train)
    effects = plain_fit(outer.where("split = 'dev'").collect(), mu, found["lam"])
    assert found["mu"] == pytest.approx(mu)
    assert found["rmse"] == pytest.approx(plain_rmse(outer.where("split = 'validation'").collect(), mu, effects))
    assert read("results/final_model").count() == 1 + sum(map(len, effects.values()))
    assert read("results/leaderboard").count() == 8 and read("results/bad_rating_lines").count() > 0


def test_parameters_of_the_command_line():
    assert [parameter(x) for x in ("k=20", "lambdas=[3, 4.5]", "output=/data/out", "x=a=b")] == [("k", 20), ("lambdas", [3, 4.5]), ("output", "/data/out"), ("x", "a=b")]
