"""Token ids of documents in compressed files that give single documents back fast.

The ids of each document are serialized (little-endian, 16 bits where the
vocabulary allows) and compressed on their own by zstandard with one shared
dictionary, trained on the serialized ids of a sample: a short document has too
little of its own to compress well. Frames lie back to back in blocks of about a
megabyte, in ascending order of doc_id; each block keeps the offsets of its
documents and the hash of the dictionary, so one document costs one block read
and one frame.

A folder holds ``blocks`` (a row per block) and ``dictionary`` (one row), both
Parquet, so any store that Spark reaches can hold it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tokenizing import shipped

BLOCK_BYTES = 1 << 20
BLOCK_DOCUMENTS = 4096

BLOCKS = (
    "part int, block int, first_doc_id long, last_doc_id long, start_in_part long, n_tokens long, "
    "doc_ids array<long>, lengths array<long>, ends array<long>, id_bytes int, dictionary string, frames binary"
)


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary; where the samples are too few to train one, their own bytes serve."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def loaded(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int | None = None,
    sample_documents: int = 512,
    dictionary_bytes: int = 64 << 10,
    level: int = 3,
) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, to a new ``folder``.

    The dictionary is trained on ``sample_documents`` documents, chosen by a hash
    of doc_id; all others are only compressed with it. Null texts count as empty.
    Documents without a doc_id come first, and documents that share one are kept
    in the order of a hash of their texts. Only ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    worker = shipped(spark, tokenizer_json)
    end = b"" if end_id is None else np.uint32(end_id).tobytes()
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def packed(text: str, id_bytes: int) -> tuple[int, bytes]:
        ids = worker().encode(text) + end
        return len(ids) // 4, ids if id_bytes == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = 2 if worker().tokenizer.get_vocab_size() <= 1 << 16 else 4
            found = [packed(t, size)[1] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"ids": pa.array(found, pa.binary())})

    share = min(1.0, 2 * sample_documents / max(1, texts.count()))  # so that tasks offer the driver few more than it takes
    few = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    few = few.orderBy(F.xxhash64("doc_id"), "text").limit(sample_documents)
    dictionary = train_dictionary([r[0] for r in few.mapInArrow(sampled, "ids binary").collect()], dictionary_bytes)
    name = hashlib.sha256(dictionary).hexdigest()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 2 if worker().tokenizer.get_vocab_size() <= 1 << 16 else 4
        press = zstandard.ZstdCompressor(level=level, dict_data=loaded(dictionary))
        part, block, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, lengths, ends, frames = [], [], [], bytearray()

        def row() -> pa.RecordBatch:
            known = [d for d in doc_ids if d is not None]
            values = (part, block, min(known, default=None), max(known, default=None), start, sum(lengths),
                      doc_ids, lengths, ends, size, name, bytes(frames))
            kinds = [pa.int32(), pa.int32(), *[pa.int64()] * 4, *[pa.list_(pa.int64())] * 3, pa.int32(), pa.string(), pa.binary()]
            columns = [c.split()[0] for c in BLOCKS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], columns)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                n, ids = packed(text.as_py(), size)
                frames += press.compress(ids)
                doc_ids.append(doc_id), lengths.append(n), ends.append(len(frames))
                if len(frames) >= BLOCK_BYTES or len(ends) >= BLOCK_DOCUMENTS:
                    yield row()
                    block, start = block + 1, start + sum(lengths)
                    doc_ids, lengths, ends, frames = [], [], [], bytearray()
        if ends:
            yield row()

    # Spark samples the range's keys on the driver, so the key holds no texts.
    order = ["doc_id", F.xxhash64("text")]
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{folder}/blocks")
    spark.range(1).select(F.lit(name).alias("hash"), F.lit(bytearray(dictionary)).alias("dictionary")).write.parquet(f"{folder}/dictionary")


def read_blocks(blocks: DataFrame, dictionary: bytes, wanted: int | None = None) -> DataFrame:
    """(doc_id, start_in_part, part, ids) of the documents in ``blocks``, or of one of them."""
    name = hashlib.sha256(dictionary).hexdigest()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor(dict_data=loaded(dictionary))
        for batch in batches:
            for row in range(batch.num_rows):
                of = {c: batch.column(c)[row] for c in batch.schema.names}
                if of["dictionary"].as_py() != name:
                    raise ValueError("the block was written with another dictionary")
                frames, ends, doc_ids = memoryview(of["frames"].as_buffer()), of["ends"].as_py(), of["doc_ids"].as_py()
                lengths, kind = of["lengths"].as_py(), f"<u{of['id_bytes'].as_py()}"
                starts = np.cumsum([of["start_in_part"].as_py(), *lengths])
                take = [i for i, d in enumerate(doc_ids) if wanted is None or d == wanted]
                ids = [np.frombuffer(press.decompress(frames[ends[i - 1] if i else 0 : ends[i]]), kind).astype("<u4").tobytes() for i in take]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([of["part"].as_py()] * len(take), pa.int32()),
                    "doc_id": pa.array([doc_ids[i] for i in take], pa.int64()),
                    "start_in_part": pa.array([int(starts[i]) for i in take], pa.int64()),
                    "ids": pa.array(ids, pa.binary()),
                })

    return blocks.mapInArrow(documents, "part int, doc_id long, start_in_part long, ids binary")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document: ``start`` counts the ids before it in the corpus,
    ``ids`` are packed little-endian 32-bit integers."""
    blocks = spark.read.parquet(f"{folder}/blocks")
    before = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)  # a row per written part
    parts = blocks.groupBy(F.col("part").alias("of")).agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("of", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    found = read_blocks(blocks, spark.read.parquet(f"{folder}/dictionary").first()["dictionary"])
    return found.join(F.broadcast(parts), F.col("part") == F.col("of")).select(
        "doc_id", (F.col("first") + F.col("start_in_part")).alias("start"), "ids"
    )


def read_document(spark: SparkSession, folder: str, doc_id: int) -> list[list[int]]:
    """The ids of one document (of each, if several share the doc_id), from the blocks that may hold it."""
    blocks = spark.read.parquet(f"{folder}/blocks").filter((F.col("first_doc_id") <= doc_id) & (F.col("last_doc_id") >= doc_id))
    found = read_blocks(blocks, spark.read.parquet(f"{folder}/dictionary").first()["dictionary"], doc_id)
    return [np.frombuffer(r["ids"], "<u4").tolist() for r in found.select("ids").collect()]
