"""The rating analysis as staged steps over one folder of input tables.

    rating_log ─ clean ─┐
    movie_catalog ─ parse titles ─┴─ features ─ outer split (dev / validation)
                                                 └─ inner split of dev (train / test)
    train ─ stepwise effects (lambda 0), tuning sweep (31 lambdas) ─ best lambda
    dev ─ final effects at the best lambda ─ validation score

Every step that later steps read more than once is written as Parquet under
the shared work folder (``spark.checkpoint.dir``), keyed by a fingerprint of
the input files and the parameters. A rerun, or another job over the same
inputs, reads the complete copy instead of rebuilding, and a failure in a
later step leaves the earlier outputs intact.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.cleaning import by_user, clean_ratings
from marquee.operators.effects import EffectModel, fit_effects, sweep_scores
from marquee.operators.features import FEATURE_COLUMNS, parse_titles, prepare_features
from marquee.operators.split import repair_holdout, stratified_draw
from marquee.sources.store import TableStore, fingerprint
from marquee.sources.tables import read_movie_catalog, read_rating_log, table_path

OUTER_P, OUTER_SALT = 0.1, "outer"
INNER_P, INNER_SALT = 0.2, "inner"

# The tuning grid: 3.0 to 6.0 in steps of 0.1, built exactly as (30 + i) / 10.
TUNING_LAMBDAS = [(30 + i) / 10 for i in range(31)]
DEFAULT_LAMBDA = 5.0

# The reported target score.
OBJECTIVE_RMSE = 0.8649

# In the tuning sweep the month effect's residual leaves out the year
# effect, as the original analysis did; predictions still add it.
SWEEP_OMIT = {"month": ["year"]}

_OPEN: dict[tuple[int, str], "RatingAnalysis"] = {}


class RatingAnalysis:
    """Staged steps of the analysis for one input folder."""

    outer_p, inner_p = OUTER_P, INNER_P
    outer_salt = OUTER_SALT
    lambdas = TUNING_LAMBDAS

    def __init__(self, spark: SparkSession, tables_dir: str, store: TableStore | None = None):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self.store = store or TableStore(spark)
        self.key = fingerprint(
            spark,
            [table_path(self.tables_dir, "rating_log"), table_path(self.tables_dir, "movie_catalog")],
        )

    @classmethod
    def open(cls, spark: SparkSession, tables_dir: str) -> "RatingAnalysis":
        """Shared instance per session and folder, so scalars are computed once.

        New or rewritten input files make a new one.
        """
        k, fresh = (id(spark), tables_dir.rstrip("/")), cls(spark, tables_dir)
        if k not in _OPEN or _OPEN[k].key != fresh.key:
            _OPEN[k] = fresh
        return _OPEN[k]

    def redrawn(self, outer_salt: str) -> "RatingAnalysis":
        """The same analysis with another draw of the validation rows; its steps are stored on their own."""
        again = RatingAnalysis(self.spark, self.tables_dir, self.store)
        again.key, again.outer_salt = f"{self.key}/drawn-{outer_salt}", outer_salt
        again.clean, again.features = self.clean, self.features
        return again

    def stage(self, name: str, build, partition_by=()) -> DataFrame:
        return self.store.stage(f"analysis-{self.key}/{name}", build, partition_by)

    # inputs -------------------------------------------------------------
    @property
    def log(self) -> DataFrame:
        return read_rating_log(self.spark, self.tables_dir)

    @property
    def catalog(self) -> DataFrame:
        return read_movie_catalog(self.spark, self.tables_dir)

    @property
    def parsed_catalog(self) -> DataFrame:
        return parse_titles(self.catalog)

    @cached_property
    def clean(self) -> DataFrame:
        return self.stage("clean_ratings", lambda: clean_ratings(by_user(self.log)))

    @cached_property
    def features(self) -> DataFrame:
        return self.stage("features", lambda: prepare_features(self.clean, self.parsed_catalog))

    # splits -------------------------------------------------------------
    @cached_property
    def outer(self) -> DataFrame:
        """Features with ``split`` dev/validation, candidate flag and repair flags."""
        return self.repaired("outer", self.features, self.outer_p, self.outer_salt, "dev", "validation")

    def repaired(self, name: str, rows: DataFrame, p: float, salt: str, fit: str, held: str) -> DataFrame:
        """``rows`` split in two."""
        name = f"{name}_split_p{p}_{salt}"

        def build() -> DataFrame:
            drawn = stratified_draw(rows, p, salt)
            return repair_holdout(drawn, fit, held, store=lambda levels: self.stage(f"{name}_unseen", lambda: levels))

        # One table for both sides: a folder for each would have every task sort its rows in memory before it writes.
        return self.stage(name, build)

    @property
    def dev(self) -> DataFrame:
        return self.outer.where(F.col("split") == "dev").select(*FEATURE_COLUMNS)

    @property
    def validation(self) -> DataFrame:
        return self.outer.where(F.col("split") == "validation").select(*FEATURE_COLUMNS)

    @cached_property
    def inner(self) -> DataFrame:
        """Dev rows with ``split`` train/test, candidate flag and repair flags."""
        return self.repaired(f"inner_of_p{self.outer_p}", self.dev, self.inner_p, INNER_SALT, "train", "test")

    @property
    def train(self) -> DataFrame:
        return self.inner.where(F.col("split") == "train").select(*FEATURE_COLUMNS)

    @property
    def test(self) -> DataFrame:
        return self.inner.where(F.col("split") == "test").select(*FEATURE_COLUMNS)

    # model --------------------------------------------------------------
    @cached_property
    def mu(self) -> float:
        """Mean train rating."""
        return float(self.train.agg(F.avg("rating")).first()[0])

    def fit(self, rows_name: str, rows: DataFrame, lambdas, mu: float, omit=None) -> EffectModel:
        tag = f"fit_{rows_name}_{self.outer_p}_{self.inner_p}_{'_'.join(f'{x:g}' for x in lambdas)}_{mu!r}_{sorted((omit or {}).items())}"
        digest = fingerprint_text(tag)

        def materialize(effect: str, table: DataFrame) -> DataFrame:
            return self.stage(f"{digest}/{effect}", lambda: table)

        return fit_effects(rows, mu, lambdas, materialize, omit=omit)

    @cached_property
    def stepwise(self) -> EffectModel:
        """Unregularised effects on train (lambda 0)."""
        return self.fit("train", self.train, [0.0], self.mu)

    def regularised(self, lam: float = DEFAULT_LAMBDA, mu: float | None = None) -> EffectModel:
        return self.fit("train", self.train, [lam], self.mu if mu is None else mu)

    @cached_property
    def sweep(self) -> EffectModel:
        return self.fit("train", self.train, self.lambdas, self.mu, omit=SWEEP_OMIT)

    @cached_property
    def curve(self) -> DataFrame:
        """Tuning curve ``(lam, rmse)`` on test."""
        return self.stage(
            f"tuning_curve_{fingerprint_text(repr((self.lambdas, self.outer_p, self.inner_p)))}",
            lambda: sweep_scores(self.sweep, self.test),
        )

    @cached_property
    def best(self) -> tuple[float, float | None]:
        """Lambda with the smallest non-null test RMSE; the smallest lambda on a tie."""
        row = (
            self.curve.where(F.col("rmse").isNotNull())
            .orderBy(F.col("rmse").asc(), F.col("lam").asc())
            .first()
        )
        if row is None:
            return float(self.lambdas[0]), None
        return float(row["lam"]), float(row["rmse"])

    @cached_property
    def final(self) -> EffectModel:
        """Refit on dev at the best lambda, keeping the train mean."""
        return self.fit("dev", self.dev, [self.best[0]], self.mu)


def fingerprint_text(text: str) -> str:
    import hashlib

    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def scaled_min_n(rows_count: int, share: float, most: int) -> int:
    """Least group size for a report: ``most``, or a share of the rows where that is less."""
    return min(most, math.ceil(share * rows_count))
