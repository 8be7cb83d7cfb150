"""Pack documents into training sequences of a fixed length with little padding.

Only lengths matter to a packing, and there are no more lengths than tokens in a
sequence. So best-fit runs over the counts of pieces by length, the longest first,
and yields slots: "pieces 40 to 90 of length 700 lie at offset 1300 of sequences
12 to 62". Pieces then take the slots by joining on their rank within their length.
The plan's size depends on the sequence length, not on the number of documents.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import numbered, stored
from marquee.llm.tokenizing import shipped

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
SLOTS = "of_length long, first_rank long, last_rank long, per_sequence long, first_sequence long, at long"


def cut_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id``, and cut those longer than ``capacity``.

    A null text counts as empty and becomes a piece of its end id alone.
    """
    worker = shipped(docs.sparkSession, tokenizer_json)
    end, step = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = worker().encode(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), step)):
                    piece = ids[at : at + step]
                    rows.append((doc_id, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = [c.split()[0] for c in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit, longest first, over counts of pieces by length.

    Sequences with equal room are kept together as runs (first, number). Each slot
    row is (length, first rank, last rank, pieces per sequence, first sequence,
    offset of the first piece there).
    """
    runs: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []  # ascending, those with runs
    slots, opened = [], 0

    def put(room: int, first: int, number: int) -> None:
        if room and number:
            if room not in runs:
                insort(rooms, room)
            runs.setdefault(room, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if (k := bisect_left(rooms, length)) < len(rooms):
                room = rooms[k]
                first, number = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[k]
            else:
                room, first = capacity, opened
                number = -(-left // (capacity // length))
                opened += number
            each = min(room // length, left)
            used = min(number, left // each)
            slots.append((length, rank, rank + used * each - 1, each, first, capacity - room))
            put(room - each * length, first, used)
            put(room, first + used, number - used)
            rank, left = rank + used * each, left - used * each
    return slots


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to pieces of at most ``capacity`` tokens.

    ``pieces`` has doc_id, piece and length. It should be a stored table, as it is
    read for the counts and again for the ranks. Repeated rows are packed one by one.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # a row per length
    slots = pieces.sparkSession.createDataFrame(plan_slots(counts, capacity), SLOTS)
    ranked = numbered(pieces, "length", ["doc_id", "piece"], "_rank")
    taken = ranked.join(
        F.broadcast(slots), (F.col("length") == F.col("of_length")) & F.col("_rank").between(F.col("first_rank"), F.col("last_rank"))
    )
    nth = F.col("_rank") - F.col("first_rank")
    return taken.select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("at") + nth % F.col("per_sequence") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize, cut and pack all documents: a row per piece with its place in a sequence."""
    return pack(stored(cut_pieces(docs, tokenizer_json, end_id, capacity), "pieces"), capacity)
