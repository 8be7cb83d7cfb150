"""Repeated loads of a rating in a stream: the copy that was loaded first counts, whenever it is read."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Plain numbers only, as these leave Python fastest; the columns get their types and nulls in Spark.
CHANGES = "userId long, movieId long, timestamp long, rating double, loaded_at long, sign int"
#: A rating as it is kept in the state; times in microseconds.
KEPT = np.dtype([("userId", "<i8"), ("movieId", "<i8"), ("timestamp", "<i8"), ("rating", "<f8"), ("loaded_at", "<i8")])
NO_USER, NO_MOVIE = -(1 << 63), -(1 << 63)
# Groups that share a state. Each costs a call of Python in a batch however few ratings it gets, so they are few; a
# group's state stays below 4 MB up to 400 million ratings.
GROUPS = 1 << 12


def keep_first(kept: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(all ratings with their first copies, those added, those taken back) after ``new`` ones have come."""
    both = np.concatenate([kept, new])
    old = np.arange(len(both)) < len(kept)
    order = np.lexsort((~old, both["loaded_at"], both["rating"], both["timestamp"], both["movieId"], both["userId"]))
    both, old = both[order], old[order]
    key = both[["userId", "movieId", "timestamp", "rating"]]
    first = np.concatenate(([True], key[1:] != key[:-1])) if len(both) else np.zeros(0, bool)
    return both[first], both[first & ~old], both[~first & old]


def first_arrivals(ratings: DataFrame, groups: int = GROUPS) -> DataFrame:
    """A stream of changes to the set of distinct ratings, each rating with its earliest ``loaded_at``.

    ``sign`` is 1 for a rating to add and -1 for one to take back, as an earlier copy has come. So the sum over
    all changes is the same however the rows are spread over batches. The state holds 40 bytes per rating, by a hash of
    user and movie, so no group is larger for a very active user or a popular movie.
    """

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(frames))
        new = np.zeros(len(rows), KEPT)
        for name in ("userId", "movieId", "timestamp", "rating", "micros"):
            new["loaded_at" if name == "micros" else name] = rows[name].to_numpy()
        kept = np.frombuffer(state.get[0], KEPT) if state.exists else np.zeros(0, KEPT)
        every, plus, minus = keep_first(kept, new)
        state.update((every.tobytes(),))
        changes = np.concatenate([plus, minus])
        if len(changes):
            yield pd.DataFrame({name: changes[name] for name in KEPT.names} | {"sign": np.repeat(np.array([1, -1], np.int32), [len(plus), len(minus)])})

    keyed = ratings.select(
        F.coalesce("userId", F.lit(NO_USER)).alias("userId"), F.coalesce("movieId", F.lit(NO_MOVIE)).alias("movieId"), "rating", "timestamp",
        F.unix_micros("loaded_at").alias("micros"),
    ).withColumn("part", F.pmod(F.xxhash64("userId", "movieId"), F.lit(groups)).cast("int"))
    changes = keyed.groupBy("part").applyInPandasWithState(update, CHANGES, "ratings binary", "update", GroupStateTimeout.NoTimeout)
    return changes.select(
        F.nullif("userId", F.lit(NO_USER)).alias("userId"), F.nullif("movieId", F.lit(NO_MOVIE)).alias("movieId"), "rating", "timestamp",
        F.timestamp_micros("loaded_at").alias("loaded_at"), "sign",
    )
