"""Results of jobs over small tables, worked out again in plain Python."""

from __future__ import annotations

import datetime
import math
import re
from collections import Counter, defaultdict

import pytest
from plain import plain_fit, plain_rmse
from pyspark.sql import functions as F
from marquee.operators.effects import EFFECTS
from marquee.plans import approx, model, reports
from marquee.plans.analysis import RatingAnalysis

SCALE = {x / 2 for x in range(1, 11)}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def a(request, spark, data_root):
    return RatingAnalysis.open(spark, f"{data_root}/{request.param}")


@pytest.fixture(scope="module")
def sides(a):
    return {name: getattr(a, name).collect() for name in ("train", "test", "dev", "validation")}


def test_rating_log_quality(spark, a):
    rows = a.log.withColumn("seconds", F.col("loaded_at").cast("long")).collect()
    known = {r["movieId"] for r in a.catalog.collect()}
    valid = [(r["userId"], r["movieId"], r["rating"], r["timestamp"]) for r in rows if r["rating"] in SCALE and r["timestamp"] is not None]
    expected = {
        "rows": len(rows),
        "null_rating": sum(r["rating"] is None for r in rows),
        "off_scale": sum(r["rating"] is not None and r["rating"] not in SCALE for r in rows),
        "null_timestamp": sum(r["timestamp"] is None for r in rows),
        "valid": len(valid),
        "repeated": len(valid) - len(set(valid)),
        "clean": len(set(valid)),
        "unknown_movie": sum(r[1] not in known for r in set(valid)),
        "late": sum(r["timestamp"] is not None and r["seconds"] is not None and r["seconds"] - r["timestamp"] > 30 * 86400 for r in rows),
    }
    assert {r["check"]: r["n"] for r in reports.rating_log_quality(spark, a.tables_dir).collect()} == expected


def test_catalog_title_quality(spark, a):
    expected = Counter({"year": 0, "range": 0, "bad_year": 0, "no_match": 0, "padded": 0})
    for r in a.catalog.collect():
        title = (r["title"] or "").strip()
        expected["padded"] += title != (r["title"] or "")
        found = re.fullmatch(r"(.*) \(([0-9 \-]*)\)", title)
        text = found and found[2]
        year = text and (text.split("-")[0] if len(text) > 4 else text).strip()
        expected["no_match" if not found else "bad_year" if not (year or "").isdigit() else "range" if len(text) > 4 else "year"] += 1
    found = {r["outcome"]: r["movies"] for r in reports.catalog_title_quality(spark, a.tables_dir).collect()}
    assert {k: n for k, n in found.items() if n} == {k: n for k, n in expected.items() if n}


def test_split_coverage_check(spark, a, sides):
    found = {r["check"]: r for r in reports.split_coverage_check(spark, a.tables_dir).collect()}
    for check, fit, held in (("outer", "dev", "validation"), ("inner", "train", "test")):
        r = found[check]
        assert (r["fit_rows"], r["held_rows"]) == (len(sides[fit]), len(sides[held]))
        assert r["candidates"] == r["held_rows"] + r["returned"]
        assert r["overlap"] == len(set(sides[fit]) & set(sides[held])) == 0
        levels = {k: {x[k] for x in sides[fit]} for _, k in EFFECTS}
        assert r["unseen"] == sum(any(x[k] not in levels[k] for k in levels) for x in sides[held]) == 0


def plain_histogram(values, bins):
    """{bin: (lower edge, upper edge, values)} in the units of ``values``."""
    width = (max(values) - min(values)) / (bins - 1) or 0.1
    at = Counter(math.ceil(x / width - 0.5 - 1e-8) for x in values)
    return {b: ((b - 0.5) * width, (b + 0.5) * width, at[b]) for b in range(min(at), max(at) + 1)}


def test_hist_movie_count_log(spark, a, sides):
    counts = Counter(r["movieId"] for r in sides["dev"])
    expected = {b: pytest.approx((10**lo, 10**hi, n)) for b, (lo, hi, n) in plain_histogram([math.log10(n) for n in counts.values()], 50).items()}
    assert {r["bin"]: (r["lo"], r["hi"], r["n"]) for r in reports.hist_movie_count_log(spark, a.tables_dir).collect()} == expected


def test_hist_effects(spark, a, sides):
    effects = plain_fit(sides["train"], a.mu, 0.0)
    found = defaultdict(dict)
    for r in model.hist_effects(spark, a.tables_dir).collect():
        found[r["effect"]][r["bin"]] = (r["lo"], r["hi"], r["n"])
    assert set(found) == set(effects)
    for name, levels in effects.items():
        assert found[name] == {b: pytest.approx(x) for b, x in plain_histogram(list(levels.values()), 10).items()}


def test_regularised_effects(spark, a, sides):
    expected = {(e, None if k is None else str(k)): v for e, levels in plain_fit(sides["train"], a.mu, 5.0).items() for k, v in levels.items()}
    assert {(r["effect"], r["level"]): r["value"] for r in model.regularised_effects(spark, a.tables_dir).collect()} == pytest.approx(expected)


def test_validation_scores(spark, a, sides):
    effects, held = plain_fit(sides["dev"], a.mu, a.best[0]), sides["validation"]
    score = lambda rows: pytest.approx(plain_rmse(rows, a.mu, effects))
    total = model.rmse_score(spark, a.tables_dir).first()
    assert (total["n"], total["rmse"]) == (len(held), score(held))
    report = {r["position"]: r for r in model.final_report(spark, a.tables_dir).collect()}
    assert (report[1]["RMSE"], report[1]["Difference"]) == (0.8649, None)
    assert report[2]["RMSE"] == pytest.approx(total["rmse"], abs=5.1e-6) and report[2]["Difference"] == pytest.approx(total["rmse"] - 0.8649, abs=5.1e-6)
    genres = defaultdict(list)
    for r in held:
        genres[r["genres"]].append(r)
    assert {r["genres"]: (r["n"], r["rmse"]) for r in model.validation_error_by_genre(spark, a.tables_dir).collect()} == {g: (len(x), score(x)) for g, x in genres.items()}
    activity, buckets = Counter(r["userId"] for r in sides["dev"]), defaultdict(list)
    for r in held:
        n = activity[r["userId"]]
        buckets["1-9" if n < 10 else "10-99" if n < 100 else "100-999" if n < 1000 else "1000+"].append(r)
    found = {r["bucket"]: (r["n_users"], r["n"], r["rmse"]) for r in model.validation_error_by_activity(spark, a.tables_dir).collect()}
    assert found == {b: (len({r["userId"] for r in x}), len(x), score(x)) for b, x in buckets.items()}


def test_approximate_statistics(spark, a):
    rows = a.features.collect()
    found = approx.approx_summary(spark, a.tables_dir).first()
    assert found["n_ratings"] == len(rows)
    for column, key in (("n_users", "userId"), ("n_movies", "movieId"), ("n_genres", "genres")):
        assert found[column] == pytest.approx(len({r[key] for r in rows} - {None}), rel=0.05)
    genres, years = defaultdict(list), defaultdict(Counter)
    for r in rows:
        genres[r["genres"]].append(r["rating"])
        years[datetime.datetime.fromtimestamp(r["timestamp"], datetime.UTC).year][r["movieId"]] += 1
    for r in approx.approx_genre_quartiles(spark, a.tables_dir).collect():
        of = sorted(genres.pop(r["genres"]))
        assert r["n"] == len(of)
        assert [r["q1"], r["median"], r["q3"]] == [of[math.ceil(q * len(of)) - 1] for q in (0.25, 0.5, 0.75)]
    assert not genres
    heavy = {(y, m): n for y, counts in years.items() for m, n in counts.items() if n >= 0.01 * counts.total()}
    assert {(r["year"], r["movieId"]): r["est"] for r in approx.approx_heavy_movies(spark, a.tables_dir).collect()} == heavy
