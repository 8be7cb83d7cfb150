"""Repeated draws, ranking quality, monthly effects and audiences against plain Python on small tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from marquee.operators.effects import EFFECTS
from marquee.operators.features import parse_titles
from marquee.plans import audience, model
from marquee.plans.analysis import RatingAnalysis


@pytest.fixture(scope="module")
def analysis(spark, data_root):
    return RatingAnalysis.open(spark, f"{data_root}/sf0.001")


def values(a):
    return {e: {r[k]: r["v0"] for r in a.final.table(e).collect()} for e, k in EFFECTS}


def monthly(rows, errors, penalty):
    """Effects of (movie, month) and then of (user, month) in plain Python."""
    effects = []
    for key in ("movieId", "userId"):
        groups = defaultdict(list)
        for r, e in zip(rows, errors, strict=True):
            groups[r[key], r["review_date"]].append(e)
        effects.append({k: sum(v) / (len(v) + penalty) for k, v in groups.items()})
        errors = [e - effects[-1][r[key], r["review_date"]] for r, e in zip(rows, errors, strict=True)]
    return effects


def named(genres):
    return {x for x in (genres or "").split("|") if x not in ("", "(no genres listed)")}


def test_raters_make_room_for_others(spark):
    # Made up for the test: the two best users of movie 1 rated it; movies 1 and 2 are alike; movie 3 has no genres.
    movies = spark.createDataFrame([(1, "a", "X|Y", 3.0), (2, "b", "Y||X", 3.0), (3, "c", None, 3.0)], "movieId long, title string, genres string, value double")
    users = spark.createDataFrame([(u, u / 10, {"X": 0.2} if u < 3 else None) for u in range(6)], "userId long, effect double, taste map<string,double>")
    rated = spark.createDataFrame([(5, 1), (4, 1), (4, 1), (3, 9)], "userId long, movieId long")
    found = {(r["movieId"], r["rank"]): r["userId"] for r in audience.audience(movies, users, rated, 2).collect()}
    assert found == {(1, 1): 2, (1, 2): 3, (2, 1): 5, (2, 2): 4, (3, 1): 5, (3, 2): 4}
