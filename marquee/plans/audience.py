"""Who would like a movie that nobody could rate yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.effects import value_col
from marquee.operators.features import parse_titles
from marquee.operators.joins import checked_broadcast, lookup
from marquee.plans.analysis import RatingAnalysis
from marquee.plans.ingest import ingest_movie_lines

NO_GENRES = "(no genres listed)"


def kinds(genres: Column) -> Column:
    """The distinct genre names in a ``|``-joined list; null and ``(no genres listed)`` have none."""
    parts = F.filter(F.split(genres, r"\|"), lambda x: (x != "") & (x != NO_GENRES))
    return F.coalesce(F.array_distinct(parts), F.array().cast("array<string>"))


def tastes(left_over: DataFrame, lam: float) -> DataFrame:
    """(userId, taste): by genre name, how much more than predicted a user likes it, shrunken by ``lam``.

    ``left_over`` has userId, genres and ``error``, the rating less its prediction.
    """
    rows = left_over.select("userId", F.explode(kinds(F.col("genres"))).alias("kind"), "error")
    each = rows.groupBy("userId", "kind").agg((F.sum("error") / (F.count(F.lit(1)) + lam)).alias("value"))
    return each.groupBy("userId").agg(F.map_from_entries(F.collect_list(F.struct("kind", "value"))).alias("taste"))


def audience(movies: DataFrame, users: DataFrame, rated: DataFrame, k: int) -> DataFrame:
    """The ``k`` users with the highest score for each movie, without those who rated it.

    ``movies``: movieId, title, genres and ``value``, the score's part that is the same for all users; ``users``: userId,
    ``effect`` and ``taste``; ``rated``: userId, movieId. Movies with equal genres and value have one
    order of users, so each such profile is scored once, against all users; only its first ones leave
    their task. As many more are kept as rated a movie of the profile.
    """
    profile = ["kinds", "value"]
    movies = movies.withColumn("kinds", F.array_sort(kinds(F.col("genres"))))
    seen = rated.select("userId", "movieId").distinct().join(checked_broadcast(movies.select("movieId")), "movieId", "left_semi")
    raters = seen.groupBy("movieId").agg(F.count(F.lit(1)).alias("raters"))
    movies = movies.join(raters, "movieId", "left").fillna({"raters": 0})
    profiles = movies.groupBy(*profile).agg(F.max("raters").alias("raters"))
    deepest = k + (profiles.agg(F.max("raters")).first()[0] or 0)

    total = F.aggregate("kinds", F.lit(0.0), lambda s, x: s + F.coalesce(F.col("taste")[x], F.lit(0.0)))
    liking = F.when(F.size("kinds") > 0, total / F.size("kinds")).otherwise(0.0)
    scored = users.join(checked_broadcast(profiles)).select(*profile, "raters", "userId", (F.col("value") + F.col("effect") + liking).alias("score"))
    best = [F.round("score", 6).desc(), F.col("userId")]
    first = scored.withColumn("nth", F.row_number().over(Window.partitionBy(*profile).orderBy(*best))).where(F.col("nth") <= deepest)
    offered = movies.select("movieId", "title", *profile).join(first.where(F.col("nth") <= F.col("raters") + k).drop("raters"), profile)
    open_ = offered.join(seen, ["movieId", "userId"], "left_anti")
    ranked = open_.withColumn("rank", F.row_number().over(Window.partitionBy("movieId").orderBy("nth")))
    return ranked.where(F.col("rank") <= k).select("movieId", "rank", "userId", "title", "score")


def new_movie_audience(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each movie of the catalogue revision that the catalogue lacks, the ``k`` users likely to enjoy it most.

    The final model gives the user's, the genres' and the year's effect (none for a new level), and what it leaves over of a
    user's dev ratings gives the taste in the movie's genres.
    """
    a = RatingAnalysis.open(spark, tables_dir)
    lam = a.best[0]
    new = parse_titles(ingest_movie_lines(spark, tables_dir)).join(a.catalog.select("movieId"), "movieId", "left_anti")
    value = F.lit(a.mu)
    for name, key in (("genres", "genres"), ("year", "year")):
        new = lookup(new, a.final.table(name).select(key, F.col(value_col(0)).alias(f"_{name}")), [key])
        value = value + F.coalesce(f"_{name}", F.lit(0.0))
    movies = new.select("movieId", "title", "genres", value.alias("value"))
    left_over = a.final.predict(a.dev).select("userId", "genres", (F.col("rating") - F.col("pred")).alias("error"))
    found = a.stage(f"tastes_{lam:g}", lambda: tastes(left_over, lam))
    users = a.final.table("user").select("userId", F.col(value_col(0)).alias("effect")).join(found, "userId", "left")
    return audience(movies, users, a.features, k)
