"""Find documents that hold passages of a benchmark.

An item leaks where ``window`` of its words in a row occur in a document (all of its
words, if it has fewer). Instead of comparing every window with every place, each window
is looked up by one short shingle only: its rarest, by the shingles' counts over all
documents. As a window must occur whole, one shingle is all the prefix that it needs. A place
with that shingle is a candidate; it must leave room for the window on both sides, and its
words are then compared one by one.

Everything is DataFrame expressions. Benchmark windows are broadcast in blocks of
bounded size, so a benchmark of any size works; documents are never shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import same, stored

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 3
BLOCK_ROWS = 100_000


def words(text: Column) -> Column:
    """Words of letters, digits and all beyond ASCII, with A to Z in lower case; none for null."""
    plain = F.octet_length(text) == F.char_length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(lower, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def shingle(of: Column, at: Column, n: int) -> Column:
    """Hash of ``n`` words from position ``at`` on; beyond the end words are left out."""
    return F.xxhash64(F.lit(n), *(F.get(of, at + k) for k in range(n)))


def windows_of(items: DataFrame, window: int) -> DataFrame:
    """(words, items): each distinct window with the ids, as text, of the items that have it."""
    n = F.size("_words")
    cut = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("_words")).filter(n > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(n - window, F.lit(0)) + 1)).alias("at")
    cut = cut.select("item_id", "_words", starts).select("item_id", F.slice("_words", F.col("at"), F.lit(window)).alias("window"))
    return cut.groupBy("window").agg(F.collect_set("item_id").alias("items"))


def in_blocks(small: DataFrame, key: str, use: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Union of ``use`` over blocks of ``small`` that are small enough to broadcast."""
    n = max(1, ceil(small.count() / BLOCK_ROWS))
    parts = [small] if n == 1 else [small.filter(F.pmod(F.xxhash64(key), F.lit(n)) == k) for k in range(n)]
    return reduce(DataFrame.union, [use(F.broadcast(p)) for p in parts])


def leaks(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Every document with n_words, n_hit (its words inside any leaked window) and items (ids of the items that leaked, sorted as text).

    Documents are told apart by doc_id and text, so rows that share a doc_id are judged each
    by its own text, and exact repeats get the same answer. Items without words never leak,
    and an item without an id counts as a hit but is not listed.
    """
    split = docs.select("doc_id", F.xxhash64("text").alias("_text"), words(F.col("text")).alias("_words"))
    n_words = F.size("_words")

    wanted = stored(windows_of(items, window), "windows")
    sizes = [r[0] for r in wanted.select(F.least(F.size("window"), F.lit(SHINGLE)).alias("n")).distinct().collect()] or [SHINGLE]
    size = F.size("window")
    places = reduce(DataFrame.union, [
        wanted.filter(F.least(size, F.lit(SHINGLE)) == n).select("window", "items", F.explode(F.sequence(F.lit(0), size - n)).alias("inside"))
        .select("window", "items", "inside", shingle(F.col("window"), F.col("inside"), n).alias("shingle"))
        for n in sizes
    ])

    at = split.select("doc_id", "_text", "_words", F.posexplode("_words").alias("_at", "_word"))
    here = [shingle(F.col("_words"), F.col("_at"), n) for n in sizes]
    at = at.withColumn("_shingle", here[0] if len(here) == 1 else F.explode(F.array(*here)))

    known = stored(places.select(F.col("shingle").alias("_known")).distinct(), "shingles")
    counts = in_blocks(known, "_known", lambda some: at.select("_shingle").join(some, F.col("_shingle") == F.col("_known")).groupBy("_known").count())
    ranked = places.join(stored(counts, "rarity"), F.col("shingle") == F.col("_known"), "left")
    # A window with a shingle that no document has cannot occur.
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "inside", "shingle")).alias("least")
    anchors = stored(ranked.groupBy("window").agg(rarest, F.first("items").alias("items")).filter("least.count > 0").select("window", "items", "least.inside", "least.shingle"), "anchors")

    start = F.col("_at") - F.col("inside")
    fits = (F.col("_shingle") == F.col("shingle")) & (start >= 0) & (start + size <= n_words)
    exact = F.slice("_words", F.greatest(start, F.lit(0)) + 1, size) == F.col("window")
    hits = in_blocks(anchors, "shingle", lambda some: at.join(some, fits & exact).select("doc_id", "_text", start.alias("start"), (start + size).alias("end"), "items"))

    spans = F.array_sort(F.collect_set(F.struct("start", "end")))
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    step = lambda a, x: F.struct((a.n + F.greatest(F.lit(0), x.end - F.greatest(x.start, a.reach))).alias("n"), F.greatest(a.reach, x.end).alias("reach"))
    found = hits.groupBy("doc_id", "_text").agg(
        F.aggregate(spans, none, step, lambda a: a.n).alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    every = split.select("doc_id", "_text", n_words.alias("n_words"))
    return every.join(found, same(every, found, ["doc_id", "_text"]), "left").select(
        every["doc_id"], every["_text"], F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def keep_unleaked(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no benchmark window, with their columns as they were."""
    found = leaks(docs, items, window).filter("n_hit > 0").select(F.col("doc_id").alias("_doc_id"), F.col("_text").alias("_of")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(F.col("_doc_id")) & (F.xxhash64(docs["text"]) == F.col("_of")), "left_anti")
