"""Repeatable stratified hold-out splits with level repair.

The draw keeps the rating distribution: rows fall into bands between the
quartiles of the rating, and each band gives up ``ceil(p * rows)`` rows. The
rows taken are those first in the order of an MD5 hash of a salt and the
row key, so the same rows are drawn whatever the partitioning.

Ranking each band with one window would put every row of a band in one
task. But hashes are spread evenly, so the last row taken lies close to the share
``p`` of their range: one pass counts the rows before that stretch and ranks the few
within it. The last row taken then decides about all rows of the band, in place.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from marquee.operators.joins import lookup

QUANTILES = [0.0, 0.25, 0.5, 0.75, 1.0]

# Feature keys a held-out row must share with the fitting side, in check order,
# with the name of the flag that marks a level unseen there.
COVER_KEYS = [
    ("movieId", "new_movie"),
    ("userId", "new_user"),
    ("year", "new_year"),
    ("genres", "new_genres"),
    ("review_date", "new_month"),
]

ROW_KEY = ["userId", "movieId", "timestamp"]


def quartile_breaks(rows: DataFrame, label: str = "rating") -> tuple[list[float], int]:
    """Distinct 0/25/50/75/100% quantiles (linear interpolation) and the row count.

    ``percentile`` is exact and keeps one counter per distinct value, which
    is cheap for star ratings.
    """
    got = rows.agg(
        F.percentile(F.col(label), QUANTILES).alias("q"), F.count(F.lit(1)).alias("n")
    ).first()
    if got["n"] == 0:
        return [], 0
    breaks: list[float] = []
    for q in got["q"]:
        if not breaks or q != breaks[-1]:
            breaks.append(float(q))
    return breaks, int(got["n"])


def stratum_of(label, breaks: Sequence[float]) -> F.Column:
    """Number of inner breaks strictly below the label."""
    inner = list(breaks[1:-1])
    expr = F.lit(0)
    for b in inner:
        expr = expr + F.when(label > F.lit(b), 1).otherwise(0)
    return expr.cast("int")


def hash_stretch(n: int, p: float, width: float) -> tuple[str, str]:
    """Hashes between which the share ``p`` of ``n`` rows ends, but for a deviation of more than ``width`` sigma.

    It holds about sqrt(n) rows. The bounds are the first digits, and ``g``, which follows all hashes.
    """
    reach = width * (math.sqrt(p * (1 - p) / n) + 1 / n)
    low, high = (int((p + side * reach) * 16**8) for side in (-1, 1))
    return f"{max(0, low):08x}", f"{high:08x}" if high < 16**8 else "g"


def draw_hash(salt: str, key_cols: Sequence[str] = ROW_KEY) -> F.Column:
    """Lower-case hex MD5 of ``salt:key1:key2:...`` (integers in plain decimal)."""
    return F.md5(F.concat_ws(":", F.lit(salt), *[F.col(c).cast("string") for c in key_cols]))


def last_drawn(tagged: DataFrame, sizes: dict[int, int], p: float, width: float, label: str) -> list[Row]:
    """(stratum, hash, label) of the last row drawn from each stratum in ``sizes``, where it lies in its :func:`hash_stretch`."""
    place = F.lit(None).cast("string")
    for stratum, n in sizes.items():
        low, high = hash_stretch(n, p, width)
        near = F.when(F.col("__h") < low, "").when(F.col("__h") >= high, "g").otherwise(F.col("__h"))
        place = F.when(F.col("stratum") == stratum, near).otherwise(place)
    inside = F.length("place") > 1
    rows = tagged.select("stratum", place.alias("place"), label).where("place is not null").select("stratum", "place", F.when(inside, F.col(label)).alias(label))
    by_stratum = Window.partitionBy("stratum")
    upto = F.sum("n").over(by_stratum.orderBy("place", label).rowsBetween(Window.unboundedPreceding, 0))
    counts = rows.groupBy("stratum", "place", label).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("upto", upto).withColumn("need", F.ceil(F.lit(float(p)) * F.sum("n").over(by_stratum)))
    return counts.where((F.col("upto") - F.col("n") < F.col("need")) & (F.col("upto") >= F.col("need")) & inside).select("stratum", "place", label).collect()


def stratified_draw(
    rows: DataFrame,
    p: float,
    salt: str,
    label: str = "rating",
    key_cols: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """``rows`` plus ``stratum`` (int) and ``picked`` (boolean).

    ``rows`` must be unique on ``key_cols`` plus ``label`` and have no null
    label; stage it first, as it is scanned several times.
    """
    breaks, _ = quartile_breaks(rows, label)
    stratum = stratum_of(F.col(label), breaks)
    tagged = rows.withColumn("stratum", stratum).withColumn("__h", draw_hash(salt, key_cols))
    left = {r["stratum"]: r["n"] for r in rows.groupBy(stratum.alias("stratum")).agg(F.count(F.lit(1)).alias("n")).collect()}  # four at most

    last, width = [], 8.0
    while left:
        found = last_drawn(tagged, left, p, width, label)
        last += found
        left = {s: n for s, n in left.items() if s not in {r["stratum"] for r in found} and p > 0}
        width *= 16  # in the end all rows are ranked
    picked = F.lit(False)
    for stratum, h, value in last:
        before = (F.col("__h") < h) | ((F.col("__h") == h) & (F.col(label) <= value))
        picked = F.when(F.col("stratum") == stratum, before).otherwise(picked)
    return tagged.withColumn("picked", picked).drop("__h")


def repair_holdout(
    drawn: DataFrame,
    fit_name: str,
    held_name: str,
    cover_keys: Sequence[tuple[str, str]] = COVER_KEYS,
    store: Callable[[DataFrame], DataFrame] = lambda levels: levels,
) -> DataFrame:
    """Assign each drawn row to the fitting or the held-out side.

    Picked rows are candidates; the rest form the base. A candidate is held
    out only when each cover key, taken on its own, occurs in the base (null
    matching null); otherwise it joins the fitting side. One pass, checked
    against the base only. Output: every row once with ``split``,
    ``candidate`` and one ``new_*`` flag per key (null for base rows).

    ``store`` keeps the levels that only candidates have. They are few, so rows are
    looked up where they are.
    """
    keys = [key for key, _ in cover_keys]
    absent = [F.grouping(key).alias(f"__no_{key}") for key in keys]
    levels = drawn.groupingSets([[F.col(key)] for key in keys], *map(F.col, keys)).agg(F.min("picked").alias("__unseen"), *absent)
    unseen = store(levels.where("__unseen"))
    out, returned = drawn, F.lit(False)
    for key, flag in cover_keys:
        out = lookup(out, unseen.where(F.col(f"__no_{key}") == 0).select(key, "__unseen"), [key])
        out = out.withColumn(flag, F.when(F.col("picked"), F.col("__unseen").isNotNull())).drop("__unseen")
        returned = returned | F.col(flag)
    held = F.col("picked") & ~returned
    return out.withColumn("split", F.when(held, F.lit(held_name)).otherwise(F.lit(fit_name))).withColumnRenamed("picked", "candidate")
