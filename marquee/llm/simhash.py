"""Near-duplicate documents by SimHash fingerprints, compared around anchor points.

Fingerprints within a few bits of each other are to be found without comparing all
pairs. Cut the 64 bits into three parts; of two fingerprints that differ in ``bits``
places, some two parts together differ in ``2 * bits // 3`` at most. The anchors of two
parts are pairs of words of the binary Golay code, 16.8 million; every part lies within
3 bits of exactly one of its 4,096 words. A linked pair has a point halfway between its
members, and the anchor nearest to that point is at most the covering radius plus half
their distance away from both. So a fingerprint is copied to each anchor that is no farther
(about 29, for up to 4 bits), and those that meet at an anchor are compared.

Equal texts and equal fingerprints count once. An anchor returns a spanning forest of its
links, never all pairs, and crowded anchors are split into cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marquee.llm.components import connected
from marquee.llm.tables import stored

SEED = 42
PARTS = ((0, 22), (22, 21), (43, 21))  # first bit, bits
COVERING_RADIUS = 3
CELL = 8_192
BUCKET_ROWS = 250_000


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """A bit is 1 if more than half of the shingles' hashes have it. No words: 0."""
    words = text.lower().split()  # for bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        block = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, _text, fingerprint) of every whole text, ``_text`` its hash; the fingerprint is a long with the same 64 bits.

    Null texts have no words.
    """

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or b"", shingle) for t in batch.column("text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("_text"), pa.array(found)], ["doc_id", "_text", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("_text"), F.col("text").cast("binary"))
    return texts.mapInArrow(made, "doc_id long, _text long, fingerprint long")


@lru_cache(maxsize=1)
def anchors() -> np.ndarray:
    """The 4,096 words of the binary Golay code of length 23, from its generator polynomial."""
    generator, words = 0b101011100011, np.zeros(1, np.int64)
    for k in range(12):
        words = np.concatenate((words, words ^ (generator << k)))
    return words


def beside(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of equal entries in two ascending arrays."""
    first = np.searchsorted(right, left, "left")
    times = np.searchsorted(right, left, "right") - first
    one = np.repeat(np.arange(len(left)), times)
    inside = np.arange(len(one)) - np.repeat(np.cumsum(times) - times, times)
    return one, first[one] + inside


def near_anchors(prints: DataFrame, bits: int) -> DataFrame:
    """(fingerprint, anchor): each fingerprint at all anchors where a link of it may show."""
    reach = (2 * bits // len(PARTS) + 1) // 2  # beyond the covering radius, over both parts

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = anchors()
        for batch in batches:
            values = np.asarray(batch.column("fingerprint"))
            for at in range(0, len(values), 1024):
                some = values[at : at + 1024]
                near = []
                for first, width in PARTS:
                    piece = (some >> first) & ((1 << width) - 1)
                    away = np.bitwise_count(piece[:, None] ^ code[None, :])
                    row, word = np.nonzero(away <= COVERING_RADIUS + reach)
                    near.append((row, word, np.maximum(away[row, word].astype(np.int64) - COVERING_RADIUS, 0)))
                for pair, ((row, word, beyond), (row_2, word_2, beyond_2)) in enumerate(combinations(near, 2)):
                    one, two = beside(row, row_2)
                    met = beyond[one] + beyond_2[two] <= reach
                    one, two = one[met], two[met]
                    anchor = (pair << 24) + (word[one] << 12) + word_2[two]
                    yield pa.RecordBatch.from_pydict({"fingerprint": some[row[one]], "anchor": anchor})

    return prints.mapInArrow(placed, "fingerprint long, anchor long")


def forest(cells: np.ndarray, values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between values of one cell that differ in at most ``bits`` bits.

    Links that those between closer rows imply are left out, so groups of any size return few.
    """
    order = np.lexsort((values, cells))
    cells, values = cells[order], values[order]
    group = np.arange(len(values))
    here, apart = group[:-1], 0
    found = [values[:0]], [values[:0]]
    while len(here):
        apart += 1
        here = here[here + apart < len(values)]
        here = here[cells[here] == cells[here + apart]]
        a = here[np.bitwise_count((values[here] ^ values[here + apart]).view(np.uint64)) <= bits]
        a = a[group[a] != group[a + apart]]
        found[0].append(values[a])
        found[1].append(values[a + apart])
        b = a + apart
        while len(a):  # join the groups of all new links
            low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
            np.minimum.at(group, high, low)
            while (group[group] != group).any():
                group = group[group]
            open_ = group[a] != group[b]
            a, b = a[open_], b[open_]
    return np.concatenate(found[0]), np.concatenate(found[1])


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """(a, b): links between distinct fingerprints that join all those within ``bits`` bits of each other.

    The fingerprints at a crowded anchor are dealt into lines, and each two lines make a
    cell, so every pair still meets. Cells travel in buckets of bounded size.
    """
    at = stored(near_anchors(prints, bits), "anchors")
    crowded = at.groupBy("anchor").agg(F.ceil(F.count("*") / F.lit(CELL)).cast("int").alias("lines")).filter("lines > 1")
    lines = F.coalesce("lines", F.lit(1))
    line = F.pmod(F.xxhash64("fingerprint"), lines).cast("int")
    dealt = at.join(stored(crowded, "crowded-anchors"), "anchor", "left").select(
        "anchor", "fingerprint", lines.alias("lines"), line.alias("line"), F.explode(F.sequence(F.lit(0), lines - 1)).alias("other")
    )
    cell = F.xxhash64("anchor", F.least("line", "other"), F.greatest("line", "other"))
    cells = dealt.filter("lines = 1 or line <> other").select(cell.alias("cell"), "fingerprint")
    buckets = at.count() // BUCKET_ROWS + 1

    def compared(bucket: pa.Table) -> pa.Table:
        a, b = forest(bucket.column("cell").to_numpy(), bucket.column("fingerprint").to_numpy(), bits)
        return pa.table({"a": a, "b": b})

    return cells.groupBy(F.pmod("cell", F.lit(buckets)).alias("bucket")).applyInArrow(compared, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """(doc_id, _text, fingerprint, component_id, kept) of every document.

    Documents whose fingerprints differ in at most ``bits`` bits are linked, and
    component_id is the smallest doc_id that links lead to. Documents without words
    have fingerprint 0 and are linked like any other. A missing doc_id never becomes a
    component_id unless the whole component lacks one. ``kept`` marks one document of each
    component, the first by doc_id; rows that repeat it, text and all, are the same document.
    """
    found = stored(fingerprints(docs, shingle), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_text")).alias("first")
    prints = stored(found.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    roots = connected(near_links(prints.select("fingerprint"), bits), "links")
    of = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = of.groupBy("root").agg(F.min("first").alias("least"))
    components = of.join(least, "root").select(F.col("fingerprint").alias("_of"), "least")
    kept = F.col("doc_id").eqNullSafe(F.col("least.doc_id")) & (F.col("_text") == F.col("least._text"))
    return found.join(components, F.col("fingerprint") == F.col("_of")).select(
        "doc_id", "_text", "fingerprint", F.col("least.doc_id").alias("component_id"), kept.alias("kept")
    )


def keep_first(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """One document of each group of near-duplicates, the first by doc_id, with its columns as they were."""
    kept = near_duplicates(docs, shingle, bits).filter("kept").select(F.col("doc_id").alias("_doc_id"), F.col("_text").alias("_of")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(F.col("_doc_id")) & (F.xxhash64(docs["text"]) == F.col("_of")), "left_semi")
