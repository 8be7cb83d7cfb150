"""Jobs over the tables of a folder: each takes (spark, tables_dir) and returns a DataFrame.

Token jobs find their tokenizer files in the folder that the environment variable
TOKENIZER_DIR names, or in the one passed as ``tokenizer_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    decontamination, line_dedup, packing, personal_data, quality, quality_model, repeated_text, sharding, simhash, token_files, token_pairs, toxicity, whitening,
)
from marquee.llm.tables import new_folder, table
from marquee.llm.tokenizing import tokenizer_text


def tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return tokenizer_text(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def write_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids to compressed files, read them back, and return each document's place and checksum."""
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(table(spark, tables_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=2)
    read = token_files.read_token_files(spark, folder)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def pack_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of at most 2,048 tokens."""
    docs = table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=0, capacity=2048)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document, and whether the rules keep it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = quality.judge(docs, quality.measured_order(docs), measures=counts)
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    kept = ~base_failed & F.col("rejected_by").isNull()
    return found.select("doc_id", *counts, base_failed.alias("base_failed"), kept.alias("kept"), "rejected_by")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents by a lexicon that is learnt from four fifths of the labels."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lexicon = toxicity.learn_from(docs, table(spark, tables_dir, "labels").filter(~held_out))
    found = toxicity.score_toxicity(docs, lexicon)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of four-word shingles and the groups that links of up to four bits make."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=4, bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 40 shards of nearly equal size by language, source and length."""
    found = sharding.kd_shards(table(spark, tables_dir, "documents"), shards=40)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words lie in ten-word passages of the benchmark, and from which items."""
    found = decontamination.leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' texts without later copies of repeated runs of lines."""
    found = line_dedup.without_copied_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.withColumnRenamed("_lines_removed", "lines_removed")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.personal_data(table(spark, tables_dir, "documents"))
    number = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    counts = [number(kind) for kind in personal_data.KINDS]
    base = F.sha2(personal_data.listed("base").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, personal_data.listed("spans").alias("spans"))


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left without the 50-byte strings that earlier documents have."""
    found = repeated_text.without_repeats(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents by a factorisation machine that is fitted to four fifths of the labels."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality_model.learn_quality(docs, table(spark, tables_dir, "labels").filter(~held_out), metadata=["n_chars"])
    found = quality_model.score_quality(docs, model, metadata=["n_chars"])
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 16) -> DataFrame:
    """The leading whitened components of every embedding, a row each."""
    rows = whitening.whole_numbers(table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    fitted = whitening.fit_whitening(rows, components)
    explained = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
    every = whitening.whiten(rows, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return every.select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(fitted.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how common their pairs are in the corpus."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    found = token_pairs.align_tokens(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir), pieces, digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
