"""Predictions of a stored model for rows that have no features yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.time import nearest_month_start
from marquee.operators.effects import EFFECTS
from marquee.operators.features import parse_titles
from marquee.operators.joins import lookup


def with_predictions(rows: DataFrame, catalog: DataFrame, model: DataFrame) -> DataFrame:
    """``rows`` with ``pred`` by a model in its stored form (effect, level, value); null where a level is unknown."""
    columns = rows.columns
    rows = lookup(rows, parse_titles(catalog).select("movieId", "year", "genres"), ["movieId"]).withColumn("review_date", nearest_month_start(F.col("timestamp")))
    pred = F.lit(float(model.where(F.col("effect") == "mu").first()["value"]))
    for effect, key in EFFECTS:
        side = model.where(F.col("effect") == effect).select(F.col("level").alias(f"_level_{effect}"), F.col("value").alias(f"_{effect}"))
        rows = lookup(rows.withColumn(f"_level_{effect}", F.col(key).cast("string")), side, [f"_level_{effect}"])
        pred = pred + F.col(f"_{effect}")
    return rows.select(*columns, pred.alias("pred"))
