"""Remove text that repeats earlier documents, byte for byte, by prefix-free parsing.

A string of ``LENGTH`` bytes counts as a copy if it also starts in a document with a smaller
doc_id. There are as many such strings as bytes, so they are not compared one by one. A
rolling hash picks triggers: of the hashes inside each string, the smallest. Equal strings have
equal triggers at equal places, so a text falls into phrases, the strings that share a trigger,
wherever it is copied to.

1. Phrases are compared by hash: one that an earlier document has is a copy as a whole.
   In highly repetitive text that settles nearly everything.
2. Different phrases with one trigger may still share strings, as at the edges of a copy. These
   phrases form the dictionary. Its suffixes are sorted by their first ``LENGTH`` bytes; each group of equal
   ones belongs to its earliest document, and is a copy in the others.

As a phrase carries the bytes that its last string needs, the order of the phrases after it
(the suffix array of the parse) is not needed to compare strings of bounded length.

Rows travel as packed arrays, a bucket of triggers at a time, and buckets grow in number with
the text. Before they travel, what a batch holds twice is sent once. Triggers inside very common passages,
followed by many different texts, are found on a sample and handled string by string, so they spread over all
buckets; the sample changes the way, never the result. Copies settled in a batch need no bucket of their trigger
and are dealt over all of them, so a passage that every document has does not fill one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored

LENGTH = 50
TRIGGER = 18  # longer ones stand less often in texts that share nothing else
BUCKET_BYTES = 16 << 20
BLOCK = 1 << 20
SETTLED_ROWS = 1 << 16
FACTOR = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def powers(inverse: bool) -> np.ndarray:
    """Powers of the rolling hash's factor, or of its inverse, modulo 2**64."""
    base = np.full(BLOCK + 1, pow(FACTOR, -1 if inverse else 1, 1 << 64), np.uint64)
    base[0] = 1
    return np.multiply.accumulate(base)


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def phrases(text: bytes, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, strings, trigger, phrase): first string and number of strings of each phrase, hash of its trigger and of all its bytes.

    A phrase with a trigger in ``crowded`` is returned string by string, each its own trigger.
    """
    parts = [phrases_of_block(text[at : at + BLOCK], at, crowded) for at in range(0, max(1, len(text) - LENGTH + 1), BLOCK - LENGTH + 1)]
    return parts[0] if len(parts) == 1 else tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def phrases_of_block(text: bytes, first: int, crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """Phrases of up to ``BLOCK`` bytes. Blocks overlap by one string less a byte; a phrase that a block's edge cuts is two."""
    n = len(text)
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    back = powers(True)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(byte_values()[np.frombuffer(text, np.uint8)] * powers(False)[:n], out=sums[1:])
    hashes = mixed((sums[TRIGGER:] - sums[:-TRIGGER]) * back[: n - TRIGGER + 1])
    least, at = hashes, np.arange(len(hashes), dtype=np.int32)
    width, wanted = 1, LENGTH - TRIGGER + 1  # the leftmost smallest hash of each string, by doubling
    while width < wanted:
        step = min(width, wanted - width)
        left = least[:-step] <= least[step:]
        least, at = np.where(left, least[:-step], least[step:]), np.where(left, at[:-step], at[step:])
        width += step
    start = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    strings = np.diff(np.append(start, len(at)))
    ends = start + strings + LENGTH - 1
    inside = (at[start] - start).astype(np.uint64)  # equal phrases have their trigger at the same place
    phrase = mixed((sums[ends] - sums[start]) * back[start] + inside + (strings.astype(np.uint64) << np.uint64(8)))
    trigger = hashes[at[start]]
    if len(crowded):  # in ascending order
        common = crowded[np.minimum(np.searchsorted(crowded, trigger), len(crowded) - 1)] == trigger
        single = stretches(start[common], strings[common])
        own = mixed((sums[single + LENGTH] - sums[single]) * back[single])
        start, strings = np.concatenate((start[~common], single)), np.concatenate((strings[~common], np.ones(len(single), np.int64)))
        trigger, phrase = np.concatenate((trigger[~common], own)), np.concatenate((phrase[~common], own))
    return start + first, strings, trigger, phrase


def arrays(row: dict[str, np.ndarray | bytes | int]) -> dict[str, object]:
    return {k: v.tobytes() if isinstance(v, np.ndarray) else v for k, v in row.items()}


def batch_of(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([arrays(r) for r in rows], schema)


def fields(**kinds: pa.DataType) -> pa.Schema:
    return pa.schema(list(kinds.items()))


SENT = fields(bucket=pa.int32(), docs=pa.binary(), doc=pa.binary(), nth=pa.binary(), trigger=pa.binary(), phrase=pa.binary(), copied_doc=pa.binary(), copied=pa.binary())
STRINGS = fields(bucket=pa.int32(), docs=pa.binary(), doc=pa.binary(), start=pa.binary(), strings=pa.binary(), bytes=pa.binary())
JUDGED = fields(doc_id=pa.int64(), nth=pa.int32(), open=pa.bool_())
COPIES = fields(doc_id=pa.int64(), start=pa.int64(), strings=pa.int32())
SQL_TYPES = {pa.binary(): "binary", pa.int32(): "int", pa.int64(): "long", pa.bool_(): "boolean"}
LAST = np.iinfo(np.int64).max


def sql(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {SQL_TYPES[f.type]}" for f in schema)


def ids_of(batch: pa.RecordBatch) -> np.ndarray:
    """doc_ids; rows without one come after all others."""
    return np.array([LAST if d is None else d for d in batch.column("doc_id").to_pylist()], np.int64)


def read(table: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), kind) for x in table.column(name)]


def later_than_first(doc: np.ndarray, trigger: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """For rows sorted by phrase: whether an earlier document has the same phrase."""
    if not len(doc):
        return np.zeros(0, bool)
    new = np.concatenate(([True], (phrase[1:] != phrase[:-1]) | (trigger[1:] != trigger[:-1])))
    return doc > np.minimum.reduceat(doc, np.flatnonzero(new))[np.cumsum(new) - 1]


def send_phrases(texts: DataFrame, buckets: int, crowded: np.ndarray) -> DataFrame:
    """Packed phrases by bucket of their triggers. Copies of a phrase inside one batch are settled here."""

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = ids_of(batch)
            found = [phrases(t.as_py() or b"", crowded) for t in batch.column("text")]
            sizes = [len(x[0]) for x in found]
            if not sum(sizes):
                continue
            doc = np.repeat(np.arange(len(found), dtype=np.int32), sizes)
            nth = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])
            trigger, phrase = (np.concatenate([x[k] for x in found]) for k in (2, 3))
            order = np.argsort(phrase)
            doc, nth, trigger, phrase = doc[order], nth[order], trigger[order], phrase[order]
            copied = later_than_first(doc_ids[doc], trigger, phrase)
            of = (trigger % np.uint64(buckets)).astype(np.uint16 if buckets < 1 << 16 else np.int32)
            by_bucket = np.argsort(of, kind="stable")
            by_bucket = by_bucket[~copied[by_bucket]]
            none = np.zeros(0, np.int32)
            for rows in np.split(by_bucket, np.flatnonzero(np.diff(of[by_bucket])) + 1):
                docs, index = np.unique(doc[rows], return_inverse=True)
                yield batch_of([{"bucket": int(of[rows[0]]), "docs": doc_ids[docs], "doc": index.astype(np.int32), "nth": nth[rows],
                                 "trigger": (trigger[rows] // np.uint64(buckets)).astype(np.uint32), "phrase": phrase[rows], "copied_doc": none, "copied": none}], SENT)
            settled = np.flatnonzero(copied)
            settled = settled[np.argsort(doc[settled], kind="stable")]
            for at in range(0, len(settled), SETTLED_ROWS):
                rows = settled[at : at + SETTLED_ROWS]
                docs, index = np.unique(doc[rows], return_inverse=True)
                anywhere = int(mixed(doc_ids[docs[:1]].view(np.uint64) + np.uint64(at))[0] % np.uint64(buckets))
                yield batch_of([{"bucket": anywhere, "docs": doc_ids[docs], "doc": none, "nth": none, "trigger": none, "phrase": none,
                                 "copied_doc": index.astype(np.int32), "copied": nth[rows]}], SENT)

    return texts.mapInArrow(sent, sql(SENT))


def settle_phrases(bucket: pa.Table) -> pa.Table:
    """A row per phrase that is a copy as a whole, or ``open``: to be compared string by string."""
    docs = read(bucket, "docs", np.int64)
    doc = np.concatenate([d[x] for d, x in zip(docs, read(bucket, "doc", np.int32), strict=True)])
    nth, trigger, phrase = (np.concatenate(read(bucket, c, k)) for c, k in (("nth", np.int32), ("trigger", np.uint32), ("phrase", np.uint64)))
    order = np.argsort(phrase)
    doc, nth, trigger, phrase = doc[order], nth[order], trigger[order], phrase[order]
    copied = later_than_first(doc, trigger, phrase)
    # Of what is left, triggers with different phrases in different documents are open.
    left = np.flatnonzero(~copied)
    left = left[np.argsort(trigger[left])]
    open_ = left[:0]
    if len(left):
        other = np.concatenate(([True], trigger[left[1:]] != trigger[left[:-1]]))
        begins = np.flatnonzero(other)
        differ = lambda x: np.minimum.reduceat(x[left], begins) < np.maximum.reduceat(x[left], begins)
        open_ = left[(differ(doc) & differ(phrase))[np.cumsum(other) - 1]]
    sent_doc = [d[x] for d, x in zip(docs, read(bucket, "copied_doc", np.int32), strict=True)]
    doc_ids, places = np.concatenate([doc[open_], doc[copied], *sent_doc]), np.concatenate([nth[open_], nth[copied], *read(bucket, "copied", np.int32)])
    return pa.Table.from_arrays([pa.array(doc_ids), pa.array(places), pa.array(np.arange(len(doc_ids)) < len(open_))], schema=JUDGED)


def stretches(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for ``size`` places each, one stretch after the other."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())


def send_strings(texts: DataFrame, buckets: int, crowded: np.ndarray) -> DataFrame:
    """The dictionary: the bytes of all open phrases, by bucket of their triggers."""

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, found = ids_of(batch), []
            for k, (packed, open_) in enumerate(zip(batch.column("packed"), batch.column("open"), strict=True)):
                text = zstandard.decompress(packed.as_py())
                start, strings, trigger, _ = phrases(text, crowded)
                which = open_.values.to_numpy()
                which = which[which < len(start)]
                data = np.frombuffer(text, np.uint8)[stretches(start[which], strings[which] + LENGTH - 1)]
                found.append((np.full(len(which), k, np.int32), start[which], strings[which], trigger[which] % np.uint64(buckets), data))
            if not found:
                continue
            doc, start, strings, of, data = (np.concatenate(x) for x in zip(*found, strict=True))
            begins = np.cumsum(strings + LENGTH - 1) - (strings + LENGTH - 1)
            order = np.argsort(of, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(of[order])) + 1) if len(order) else ():
                docs, index = np.unique(doc[rows], return_inverse=True)
                some = data[stretches(begins[rows], strings[rows] + LENGTH - 1)]
                yield batch_of([{"bucket": int(of[rows[0]]), "docs": doc_ids[docs], "doc": index.astype(np.int32), "start": start[rows], "strings": strings[rows].astype(np.uint8), "bytes": some}], STRINGS)

    return texts.mapInArrow(sent, sql(STRINGS))


def settle_strings(bucket: pa.Table) -> pa.Table:
    """Runs of strings that an earlier document has, from the sorted suffixes of the dictionary."""
    doc = np.concatenate([d[x] for d, x in zip(read(bucket, "docs", np.int64), read(bucket, "doc", np.int32), strict=True)])
    start, strings = np.concatenate(read(bucket, "start", np.int64)), np.concatenate(read(bucket, "strings", np.uint8)).astype(np.int64)
    data = np.concatenate(read(bucket, "bytes", np.uint8))
    sizes = strings + LENGTH - 1
    at = stretches(np.cumsum(sizes) - sizes, strings)
    doc, start = np.repeat(doc, strings), stretches(start, strings)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    # Equal suffixes agree in these bytes, too, so a share at a time can be sorted.
    share = (data[at].astype(np.uint16) * 7 + data[at + LENGTH // 2] * np.uint16(5) + data[at + LENGTH - 1]) % 16
    copied = np.zeros(len(at), bool)
    for k in range(16):
        some = np.flatnonzero(share == k)
        if len(some):
            group = np.unique(suffixes[at[some]].view(f"S{LENGTH}").ravel(), return_inverse=True)[1]
            earliest = np.full(group.max() + 1, LAST)
            np.minimum.at(earliest, group, doc[some])
            copied[some] = doc[some] > earliest[group]
    doc, start = doc[copied], start[copied]
    begins = np.flatnonzero(np.concatenate((np.ones(min(1, len(doc)), bool), (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1))))
    runs = np.diff(np.append(begins, len(doc))).astype(np.int32)
    return pa.Table.from_arrays([pa.array(doc[begins]), pa.array(start[begins]), pa.array(runs)], schema=COPIES)


def cut_out(texts: DataFrame, crowded: np.ndarray) -> DataFrame:
    """What is left of each text after all copied strings are removed from it."""
    kinds = fields(doc_id=pa.int64(), kept=pa.binary(), n_bytes=pa.int64(), n_removed=pa.int64(), n_spans=pa.int64())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, packed, copied, places in zip(*(batch.column(c) for c in ("doc_id", "packed", "copied", "places")), strict=True):
                text = zstandard.decompress(packed.as_py())
                edge = np.zeros(len(text) + 1, np.int64)
                if copied.is_valid and len(copied):
                    start, strings, _, _ = phrases(text, crowded)
                    which = copied.values.to_numpy()
                    which = which[which < len(start)]
                    np.add.at(edge, start[which], 1)
                    np.add.at(edge, start[which] + strings[which] + LENGTH - 1, -1)
                if places.is_valid and len(places):
                    start, strings = (places.values.field(c).to_numpy() for c in ("start", "strings"))
                    inside = start <= len(text) - LENGTH
                    np.add.at(edge, start[inside], 1)
                    np.add.at(edge, np.minimum(start + strings + LENGTH - 1, len(text))[inside], -1)
                gone = np.cumsum(edge[:-1]) > 0
                spans = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                doc_id = doc_id.as_py()
                rows.append({"doc_id": None if doc_id == LAST else doc_id, "kept": kept, "n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": spans})
            yield batch_of(rows, kinds)

    return texts.mapInArrow(cut, sql(kinds))


def crowded_triggers(texts: DataFrame, sample_documents: int = 2000, share: float = 0.01) -> np.ndarray:
    """Triggers that stand in different phrases in over ``share`` of the documents, by a sample of bounded size."""
    part = min(1.0, 2 * sample_documents / max(1, texts.count()))
    few = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000)).orderBy(F.xxhash64("doc_id")).limit(sample_documents)
    kinds = fields(trigger=pa.int64(), phrase=pa.int64())

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [phrases(t.as_py() or b"", np.zeros(0, np.uint64)) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([x[k] for x in found]).view(np.int64)) for k in (2, 3)], schema=kinds)

    often = few.mapInArrow(sent, sql(kinds)).groupBy("trigger").agg(F.count_distinct("phrase").alias("n"))
    found = often.filter(F.col("n") > max(20, share * sample_documents)).select("trigger").collect()
    return np.sort(np.array([r[0] for r in found], np.int64).view(np.uint64))


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) of every document.

    ``kept`` has the UTF-8 bytes that no copied string covers, ``n_spans`` counts the runs
    removed. Strings are judged on the input, not on what is left of it. Null texts are
    empty. Documents without a doc_id count as the last ones; rows that share a doc_id never
    copy each other, and each loses what any of them copies at the same place.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST))).alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(bytearray())).alias("text"))
    buckets = max(1, ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BUCKET_BYTES))
    crowded = crowded_triggers(texts)

    def squeezed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([press.compress(t.as_py()) for t in batch.column("text")], pa.binary())], ["doc_id", "packed"])

    packed = texts.mapInArrow(squeezed, "doc_id long, packed binary")  # texts travel compressed
    judged = stored(send_phrases(texts, buckets, crowded).groupBy("bucket").applyInArrow(settle_phrases, sql(JUDGED)), "phrases")
    open_ = judged.filter("open").groupBy("doc_id").agg(F.collect_list("nth").alias("open"))
    strings = send_strings(packed.join(open_, "doc_id"), buckets, crowded).groupBy("bucket").applyInArrow(settle_strings, sql(COPIES))
    found = judged.filter("not open").select("doc_id", "nth", F.lit(None).cast("struct<start:long,strings:int>").alias("run"))
    found = found.union(strings.select("doc_id", F.lit(None).cast("int"), F.struct("start", "strings")))
    found = found.groupBy("doc_id").agg(F.collect_list("nth").alias("copied"), F.collect_list("run").alias("places"))
    return cut_out(packed.join(found, "doc_id", "left"), crowded)
