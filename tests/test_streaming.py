"""Streams: the same result for any batching, and progress that outlives new releases."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict

import pytest

from marquee.plans import model
from marquee.sources import store
from marquee.streaming import arrivals, jobs

LOG = "userId long, movieId long, rating double, timestamp long, loaded_at timestamp"
DAY = 86_400
START = 1_000_000_000


def log_rows():
    """Ratings made up for the test; a third come again, some of them before the copy that is read first."""
    rng = random.Random(1)
    rows = []
    for i in range(300):
        at = START + rng.randint(0, 200) * DAY
        loaded = datetime.datetime.fromtimestamp(at + rng.randint(0, 60) * DAY, datetime.UTC).replace(tzinfo=None)
        rating = (None if i % 50 == 0 else i % 9, i % 13, rng.randint(1, 10) / 2, at)
        rows.append((*rating, loaded))
        if i % 3 == 0:
            rows.append((*rating, loaded + datetime.timedelta(days=rng.randint(-50, 50))))
    return rows + [(1, 1, 9.0, START, datetime.datetime(2001, 1, 1)), (1, 1, 4.0, None, datetime.datetime(2001, 1, 1))]


def first_loads(rows):
    firsts = {}
    for *rating, loaded in rows:
        if rating[2] <= 5 and rating[3] is not None:
            firsts[tuple(rating)] = min(loaded, firsts.get(tuple(rating), loaded))
    return firsts


@pytest.mark.parametrize("files", [1, 4])
def test_first_arrival_counts_for_any_batching(spark, tmp_path, monkeypatch, files):
    rows = log_rows()
    random.Random(files).shuffle(rows)
    late = Counter()
    for (_, _, _, at), loaded in first_loads(rows).items():
        late[loaded.replace(tzinfo=datetime.UTC).timestamp() > at + 30 * DAY] += 1
    add = lambda some: spark.createDataFrame(some, LOG).coalesce(1).write.mode("append").parquet(f"{tmp_path}/rating_log.parquet")
    for k in range(files):
        add(rows[k : 300 : files])
    jobs.streaming_monthly_stats(spark, str(tmp_path)).collect()
    monkeypatch.setattr(store, "code_digest", lambda: "another release")
    add(rows[300:])
    found = jobs.streaming_monthly_stats(spark, str(tmp_path)).collect()
    assert (sum(r["n"] for r in found), sum(r["late"] for r in found)) == (sum(late.values()), late[True])
    assert sum(r["n"] * r["avg_rating"] for r in found) == pytest.approx(sum(r[2] for r in first_loads(rows)))


def test_monitor_keeps_its_model(spark, tmp_path, monkeypatch):
    rows = log_rows()
    add = lambda some: spark.createDataFrame(some, LOG).coalesce(1).write.mode("append").parquet(f"{tmp_path}/rating_log.parquet")
    spark.createDataFrame([(m, f"M{m} (1990)", "Drama") for m in range(13)], "movieId long, title string, genres string").write.parquet(f"{tmp_path}/movie_catalog.parquet")
    add(rows[:250])
    made = []

    def constant(spark, tables_dir):
        """A model that predicts 3 for all users but one, and another constant when it is fitted again."""
        made.append(3.0 + len(made))
        levels = [("mu", None, made[-1])] + [("user", str(u), 0.0) for u in range(8)] + [("user", None, 0.0), ("genres", "Drama", 0.0), ("year", "1990", 0.0)]
        months = {r[3] // DAY // 28 for r in rows if r[3]}
        dates = {datetime.date(2001 + k // 12, k % 12 + 1, 1) for k in range(6, 36)} if months else set()
        levels += [("month", str(d), 0.0) for d in dates] + [("movie", str(m), 0.0) for m in range(13)]
        return spark.createDataFrame(levels, "effect string, level string, value double")

    monkeypatch.setattr(model, "final_model_export", constant)
    jobs.streaming_score_monitor(spark, str(tmp_path)).collect()
    add(rows[250:])
    found = {r["load_month"]: (r["n"], r["n_scored"], r["rmse"]) for r in jobs.streaming_score_monitor(spark, str(tmp_path)).collect()}
    assert made == [3.0]
    expected = defaultdict(list)
    for (user, _, rating, _), loaded in first_loads(rows).items():
        expected[loaded.date().replace(day=1)].append(None if user == 8 else (rating - 3) ** 2)
    for month, errors in expected.items():
        known = [e for e in errors if e is not None]
        assert found[month] == (len(errors), len(known), pytest.approx((sum(known) / len(known)) ** 0.5, abs=1e-6) if known else None)
    assert len(found) == len(expected)


def test_small_files_share_a_batch(spark, tmp_path):
    rows = log_rows()
    results = []
    for name, files_per_batch, batches in (("alone", 1, 6), ("together", None, 1)):
        folder = tmp_path / name
        for k in range(6):
            spark.createDataFrame(rows[k::6], LOG).coalesce(1).write.mode("append").parquet(f"{folder}/rating_log.parquet")
        months = jobs.streaming_monthly_stats(spark, str(folder), files_per_batch).collect()
        movies = jobs.streaming_movie_stats(spark, str(folder), files_per_batch).collect()
        results.append((sorted((r["review_date"], r["n"], round(r["avg_rating"], 9), r["late"]) for r in months), sorted((r["movieId"], r["n"], round(r["mean_rating"], 9)) for r in movies)))
        for job, output in (("monthly_stats", "changes"), ("movie_stats", "updates")):
            written = jobs.BatchLedger(spark, f"{jobs._job_folder(spark, str(folder), job)}/{output}").complete()
            assert len([b for b in written.values() if spark.read.parquet(b).count()]) == batches
    assert results[0] == results[1]


def test_many_ratings_share_a_state():
    # A call of Python for each group costs more than the ratings in it, unless there are many.
    assert 6_000_000 / arrivals.GROUPS > 1_000
