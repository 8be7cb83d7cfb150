"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before has written and decides about all of it:

1. quality rules reject documents,
2. later copies of repeated runs of lines go,
3. one document of each group of near-duplicates stays,
4. documents with passages of a benchmark go,
5. the rest is tokenized and packed into sequences.

``run(spark, tables_dir)`` applies them to the table ``documents`` of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, line_dedup, packing, quality, simhash
from marquee.llm.queries import tokenizer_file
from marquee.llm.tables import stored, table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass all quality rules."""
    return quality.keep_good(docs)


def own_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without lines copied from earlier ones.

    What is left of a copy, near copies included, is a fragment: a document that keeps less than a third of its
    text, or fewer words than the quality rules ask for, goes.
    """
    found = line_dedup.without_copied_lines(docs.withColumn("_before", F.char_length("text")))
    words = F.size(F.split(F.trim(F.regexp_replace("text", r"[ \t\n\x0B\f\r]+", " ")), " "))
    own = (words >= quality.LEAST_WORDS) & (3 * F.char_length("text") >= F.col("_before"))
    left = found.filter((F.col("_lines_removed") == 0) | own)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group whose SimHash fingerprints are linked by at most four bits."""
    return simhash.keep_first(docs, shingle=4, bits=4)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without any ten-word passage of the benchmark."""
    return decontamination.keep_unleaked(docs, table(spark, tables_dir, "benchmark"), window=10)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A row per piece of a document with its place in a sequence of at most 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json", None), end_id=0, capacity=2048)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", own_lines),
    ("simhash near-dedup", distinct_documents),
    ("benchmark decontamination", clean_of_benchmark),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages; each one's result is written to the shared folder and read by the next."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
