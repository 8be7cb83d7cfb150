"""Histograms that return the numbers behind a plot.

Bins are closed on the right and centred on multiples of the width ``w``:
``bin = ceil(x / w - 0.5 - 1e-8)``, with edges ``(bin -/+ 0.5) * w``. Given a
bin count ``B`` instead of a width, ``w = (max - min) / (B - 1)``, or 0.1
when all values are equal. Empty bins between the first and last occupied
bin are emitted with count 0. On a log scale the binning runs on
``log10(x)`` and the edges are mapped back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ZERO_RANGE_WIDTH = 0.1
EDGE_NUDGE = 1e-8


def histogram(
    values: DataFrame,
    col: str,
    width: float | None = None,
    bins: int | None = None,
    log10: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Counts per bin of ``col`` (one histogram per ``by`` group).

    Output: ``by..., bin, lo, hi, n``. Nulls (and non-positive values on a
    log scale) are left out.
    """
    if (width is None) == (bins is None):
        raise ValueError("give exactly one of width and bins")
    groups = list(by)
    source = values.where(F.col(col) > 0) if log10 else values
    x = F.log10(F.col(col)) if log10 else F.col(col).cast("double")
    pts = source.select(*groups, x.alias("__x")).where(F.col("__x").isNotNull())
    key = groups or ["__g"]
    if not groups:
        pts = pts.withColumn("__g", F.lit(0))

    if width is not None:
        widths = pts.groupBy(*key).agg(F.lit(float(width)).alias("__w"))
    else:
        span = F.max("__x") - F.min("__x")
        widths = pts.groupBy(*key).agg(
            F.when(span > 0, span / F.lit(float(bins - 1)))
            .otherwise(F.lit(ZERO_RANGE_WIDTH))
            .alias("__w")
        )
    # One width row per group: the number of groups bounds the broadcast.
    binned = pts.join(F.broadcast(widths), key).withColumn(
        "bin", F.ceil(F.col("__x") / F.col("__w") - 0.5 - EDGE_NUDGE).cast("bigint")
    )
    counts = binned.groupBy(*key, "bin").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.first("__w").alias("__w")
    )
    spans = counts.groupBy(*key).agg(
        F.min("bin").alias("__lo"), F.max("bin").alias("__hi"), F.first("__w").alias("__w")
    )
    grid = spans.select(
        *key, "__w", F.explode(F.sequence(F.col("__lo"), F.col("__hi"))).alias("bin")
    )
    out = grid.join(counts.drop("__w"), key + ["bin"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0).cast("bigint"))
    )
    lo = (F.col("bin") - 0.5) * F.col("__w")
    hi = (F.col("bin") + 0.5) * F.col("__w")
    if log10:
        lo, hi = F.pow(F.lit(10.0), lo), F.pow(F.lit(10.0), hi)
    return out.select(*groups, "bin", lo.alias("lo"), hi.alias("hi"), "n")
