"""Model jobs: stepwise effects, the lambda sweep, the final fit and the result tables.

Each public function takes (spark, tables_dir) and returns a DataFrame. Only
scalars (the train mean and the chosen lambda) ever reach the Python driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.effects import EffectModel, rmse, sweep_scores, stepwise_scores as _stepwise
from marquee.operators.folds import cross_validated_curve
from marquee.operators.histogram import histogram
from marquee.operators.joins import lookup
from marquee.operators.joint import fit_joint_ridge
from marquee.plans.analysis import (
    DEFAULT_LAMBDA,
    OBJECTIVE_RMSE,
    SWEEP_OMIT,
    TUNING_LAMBDAS,
    RatingAnalysis,
    fingerprint_text,
)

# Folds of the cross-validated lambda choice.
CV_FOLDS = 5

# Labels of the stepwise models, in order of the effects they add.
STEP_LABELS = ["naive", "movie", "user", "genre", "year", "month"]

# Method names of the results table, in display order.
METHOD_OBJECTIVE = "Project objective"
STEP_METHODS = [
    "Naive model",
    "Movie effects (b_i)",
    "Movie + User effects (b_u)",
    "Movie, User and Genre effects (b_g)",
    "Movie, User, Genre and Year effects (b_y)",
    "Movie, User, Genre, Year and Review Date effects (b_r)",
]
METHOD_REGULARISED = "Regularised Movie, User, Genre, Year and Review Date effects"
METHOD_FINAL = "Validation of Final Model"

# Activity bands of a user by dev ratings: (label, lowest count).
ACTIVITY_BANDS = [("1-9", 1), ("10-99", 10), ("100-999", 100), ("1000+", 1000)]


def _a(spark: SparkSession, tables_dir: str) -> RatingAnalysis:
    return RatingAnalysis.open(spark, tables_dir)


def naive_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train mean predicted for every test row, and its RMSE."""
    a = _a(spark, tables_dir)
    mu = F.lit(a.mu)
    return a.test.agg(
        mu.alias("mu"),
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        rmse(mu, F.col("rating")).alias("rmse"),
    )


def _effect_table(spark: SparkSession, tables_dir: str, name: str, out: str) -> DataFrame:
    model = _a(spark, tables_dir).stepwise
    key = dict((n, k) for n, k, _ in model.tables)[name]
    return model.table(name).select(key, "n", F.col("v0").alias(out))


def movie_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _effect_table(spark, tables_dir, "movie", "b_i")


def user_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _effect_table(spark, tables_dir, "user", "b_u")


def genre_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _effect_table(spark, tables_dir, "genres", "b_g")


def year_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _effect_table(spark, tables_dir, "year", "b_y")


def month_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _effect_table(spark, tables_dir, "month", "b_r")


def stepwise_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test RMSE of the mean alone and of each model adding one unregularised effect."""
    a = _a(spark, tables_dir)
    return _stepwise(a.stepwise, a.test, labels=STEP_LABELS)


def regularised_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shrunken effects on train at lambda 5, as (effect, level, n, value)."""
    return _a(spark, tables_dir).regularised(DEFAULT_LAMBDA).long_form()


def hist_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histogram of each unregularised effect's values, one count per level."""
    model = _a(spark, tables_dir).stepwise
    values = model.long_form().select("effect", "value")
    return histogram(values, "value", bins=10, by=["effect"])


def tune_lambda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test RMSE for each lambda of the grid 3.0, 3.1, ..., 6.0."""
    return _a(spark, tables_dir).curve.select("lam", "rmse")


def best_lambda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lambda with the smallest test RMSE (smallest lambda on a tie)."""
    return smallest_rmse(_a(spark, tables_dir).curve)


def smallest_rmse(curve: DataFrame) -> DataFrame:
    return (
        curve.where(F.col("rmse").isNotNull())
        .orderBy(F.col("rmse").asc(), F.col("lam").asc())
        .limit(1)
        .select("lam", "rmse")
    )


def _final_predictions(a: RatingAnalysis) -> DataFrame:
    return a.final.predict(a.validation.select("userId", "movieId", "timestamp", "rating", "title", "year", "genres", "review_date"))


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation rows with the final model's prediction and its error."""
    p = _final_predictions(_a(spark, tables_dir))
    return p.select(
        "userId",
        "movieId",
        "timestamp",
        "rating",
        "pred",
        (F.col("pred") - F.col("rating")).alias("error"),
    )


def rmse_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the final model on validation; null when any prediction is missing."""
    p = predict_ratings(spark, tables_dir)
    return p.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), rmse(F.col("pred"), F.col("rating")).alias("rmse")
    )


def final_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best lambda refitted on dev with the train mean, scored once on validation."""
    return validated(_a(spark, tables_dir))


def validated(a: RatingAnalysis) -> DataFrame:
    """The final model's sizes, settings and validation RMSE, as one row."""
    lam = a.best[0]
    n_dev = a.dev.count()
    p = _final_predictions(a)
    return p.agg(
        F.lit(lam).alias("lam"),
        F.lit(a.mu).alias("mu"),
        F.lit(n_dev).cast("bigint").alias("n_dev"),
        F.count(F.lit(1)).cast("bigint").alias("n_validation"),
        rmse(F.col("pred"), F.col("rating")).alias("rmse"),
    )


def _results_table(scores: DataFrame, with_rank: bool) -> DataFrame:
    """``scores`` (position, Method, score) → RMSE and Difference rounded to 5 places."""
    out = scores.select(
        F.col("position").cast("int").alias("position"),
        "Method",
        F.round(F.col("score"), 5).alias("RMSE"),
        F.when(F.col("Method") != METHOD_OBJECTIVE, F.round(F.col("score") - OBJECTIVE_RMSE, 5)).alias(
            "Difference"
        ),
        "score",
    )
    if with_rank:
        out = out.withColumn(
            "by_rmse",
            F.row_number()
            .over(Window.orderBy(F.col("score").asc_nulls_last(), F.col("Method").asc()))
            .cast("int"),
        )
    return out.drop("score")


def leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objective, stepwise test RMSEs and the best regularised test RMSE."""
    return test_results(_a(spark, tables_dir))


def test_results(a: RatingAnalysis) -> DataFrame:
    """The results table of all models scored on test."""
    steps = _stepwise(a.stepwise, a.test, labels=STEP_LABELS)
    names = F.element_at(F.array(*[F.lit(m) for m in STEP_METHODS]), F.col("step") + 1)
    step_rows = steps.select((F.col("step") + 2).alias("position"), names.alias("Method"), F.col("rmse").alias("score"))
    best = smallest_rmse(a.curve).select(
        F.lit(8).alias("position"), F.lit(METHOD_REGULARISED).alias("Method"), F.col("rmse").alias("score")
    )
    objective = a.spark.range(1).select(
        F.lit(1).alias("position"), F.lit(METHOD_OBJECTIVE).alias("Method"), F.lit(OBJECTIVE_RMSE).alias("score")
    )
    return _results_table(objective.unionByName(step_rows).unionByName(best), with_rank=True)


def final_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The objective and the final model's validation RMSE."""
    return validation_results(_a(spark, tables_dir))


def validation_results(a: RatingAnalysis) -> DataFrame:
    """The results table of the final model."""
    final = validated(a).select(
        F.lit(2).alias("position"), F.lit(METHOD_FINAL).alias("Method"), F.col("rmse").alias("score")
    )
    objective = a.spark.range(1).select(
        F.lit(1).alias("position"), F.lit(METHOD_OBJECTIVE).alias("Method"), F.lit(OBJECTIVE_RMSE).alias("score")
    )
    return _results_table(objective.unionByName(final), with_rank=False)


def model_export(a: RatingAnalysis, model: EffectModel, lam: float) -> DataFrame:
    """Model as data: one row per effect level plus the mean, with the lambda."""
    n_train = a.train.count()
    mu_row = a.spark.range(1).select(
        F.lit("mu").alias("effect"),
        F.lit(None).cast("string").alias("level"),
        F.lit(n_train).cast("bigint").alias("n"),
        F.lit(model.mu).alias("value"),
    )
    return model.long_form().unionByName(mu_row).withColumn("lam", F.lit(float(lam)))


def final_model_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final model (dev fit at the best lambda, train mean) as one long table."""
    a = _a(spark, tables_dir)
    return a.stage(
        f"final_model_lam{a.best[0]:g}", lambda: model_export(a, a.final, a.best[0])
    )


def validation_error_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation RMSE of the final model per genre combination."""
    p = _final_predictions(_a(spark, tables_dir))
    return p.groupBy("genres").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), rmse(F.col("pred"), F.col("rating")).alias("rmse")
    )


def validation_error_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation RMSE of the final model per review month, to see whether its error drifts."""
    p = _final_predictions(_a(spark, tables_dir))
    return p.groupBy("review_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), rmse(F.col("pred"), F.col("rating")).alias("rmse")
    )


def validation_error_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation RMSE of the final model by the user's number of dev ratings."""
    a = _a(spark, tables_dir)
    activity = a.dev.groupBy("userId").agg(F.count(F.lit(1)).alias("__activity"))
    p = lookup(_final_predictions(a), activity, ["userId"])
    band = F.lit(None).cast("string")
    for label, low in ACTIVITY_BANDS:
        band = F.when(F.col("__activity") >= low, F.lit(label)).otherwise(band)
    return (
        p.withColumn("bucket", band)
        .groupBy("bucket")
        .agg(
            F.count_distinct("userId").cast("bigint").alias("n_users"),
            F.count(F.lit(1)).cast("bigint").alias("n"),
            rmse(F.col("pred"), F.col("rating")).alias("rmse"),
        )
    )


def rating_model_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole analysis, from ratings and catalogue to the final results table.

    Each step is written as it completes (features, the four splits, the
    tuning curve, the final model and both result tables), so a failure in a
    later step leaves the earlier outputs in place and a rerun resumes from
    them.
    """
    a = _a(spark, tables_dir)
    # Reading each staged step writes it first when no complete copy exists.
    for _step in (a.features, a.outer, a.inner, a.curve):
        pass
    final_model_export(spark, tables_dir)
    a.stage("leaderboard", lambda: leaderboard(spark, tables_dir))
    return a.stage("final_report", lambda: final_report(spark, tables_dir)).orderBy("position")


def _joint(a: RatingAnalysis, lambdas: Sequence[float]) -> EffectModel:
    tag = fingerprint_text(f"joint_{lambdas}_{a.mu!r}")
    return fit_joint_ridge(a.train, a.mu, lambdas, lambda name, table: a.stage(f"{tag}/{name}", lambda: table))


def joint_ridge_effects(spark: SparkSession, tables_dir: str, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Effects minimising the penalised squared error jointly, with the train mean fixed."""
    return _joint(_a(spark, tables_dir), [lam]).long_form()


def joint_ridge_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test RMSE of the jointly penalised fit for each lambda of the tuning grid, beside that of the effects fitted in order."""
    a = _a(spark, tables_dir)
    joint = a.stage("joint_curve", lambda: sweep_scores(_joint(a, a.lambdas), a.test))
    return joint.join(a.curve.withColumnRenamed("rmse", "sequential_rmse"), "lam").select("lam", "rmse", "sequential_rmse")


def kfold_lambda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated tuning curve over five folds of dev, with the chosen lambda flagged.

    Columns: lam, rmse (mean held-out RMSE over folds), folds, n_scored,
    n_returned (rows with a level that no other fold has; they train every fold's model)
    and best (the smallest rmse, smallest lambda on a tie).
    """
    a = _a(spark, tables_dir)
    tag = fingerprint_text(f"kfold_{CV_FOLDS}_{TUNING_LAMBDAS}")

    def materialize(name: str, table: DataFrame) -> DataFrame:
        return a.stage(f"{tag}/{name}", lambda: table)

    curve = a.stage(
        f"{tag}/curve",
        lambda: cross_validated_curve(a.dev, TUNING_LAMBDAS, materialize, CV_FOLDS, omit=SWEEP_OMIT),
    )
    order = Window.orderBy(F.col("rmse").asc_nulls_last(), F.col("lam").asc())
    return curve.select(
        "lam",
        "rmse",
        "folds",
        "n_scored",
        "n_returned",
        (F.row_number().over(order) == 1).alias("best"),
    )
