"""Join helpers: null-safe lookups and broadcasts behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

# A lookup side is broadcast only when it takes at most so many bytes; above
# it the planner picks a shuffle join (adaptive execution still may broadcast
# at run time, and splits skewed partitions of the large side).
BROADCAST_BYTES = 128 << 20
# Assumed bytes of a value whose size its type does not fix, and of any other.
TEXT_BYTES, VALUE_BYTES = 64, 16


def broadcast_rows(small: DataFrame) -> int:
    """Most rows that ``small`` may have for a broadcast, by the width of its columns."""
    width = sum(VALUE_BYTES if isinstance(f.dataType, (NumericType, DatetimeType, BooleanType)) else TEXT_BYTES for f in small.schema)
    return BROADCAST_BYTES // max(1, width)


def checked_broadcast(small: DataFrame) -> DataFrame:
    """``small`` with a broadcast hint when its rows, at their width, take at most ``BROADCAST_BYTES``.

    Counting runs one job; call it on lookup tables that are already staged
    or cheap to scan.
    """
    max_rows = broadcast_rows(small)
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast: bool | None = None,
) -> DataFrame:
    """Join ``table`` onto ``rows`` by ``keys`` with null matching null.

    ``broadcast``: True broadcasts ``table`` (its size is known to be
    small), None counts it first (:func:`checked_broadcast`), False leaves the
    strategy to the planner. The key columns of ``rows`` are kept.
    """
    renamed = table
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__key_{k}")
    if broadcast is None:
        renamed = checked_broadcast(renamed)
    elif broadcast:
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(renamed[f"__key_{k}"])
        cond = c if cond is None else cond & c
    out = rows.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__key_{k}" for k in keys])
