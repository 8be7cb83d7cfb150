"""Structured Streaming jobs over arriving ratings and deliveries.

Each job reads its table as a file stream, keeps its progress and state in a
checkpoint under the shared work folder, and writes every micro-batch once
through :class:`~marquee.streaming.sink.BatchLedger`. Run as given here the
stream processes everything available and stops (``availableNow``); a rerun
or a restart after a stop resumes from the checkpoint, so no row is lost or
counted twice. The returned DataFrame is the stored result after the run.

Repeated loads of a rating count once. Where it matters which copy counts, it is
the one loaded first (:mod:`~marquee.streaming.arrivals`). Copies may arrive any time apart, so the keys are kept
without a watermark; on a large stream use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps that state on
disk and spreads it over the shuffle partitions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.time import nearest_month_start, utc_month_start
from marquee.operators.cleaning import RATING_KEY, is_late, is_valid
from marquee.operators.scoring import with_predictions
from marquee.session import shared_folder
from marquee.sources.archives import DEFAULT_MEMBER, member_lines
from marquee.sources.delimited import parse_rating_lines
from marquee.sources.store import TableStore
from marquee.sources.tables import (
    RATING_DROPS,
    RATING_LOG,
    conform,
    read_movie_catalog,
    table_path,
)
from marquee.streaming.arrivals import first_arrivals
from marquee.streaming.sink import BatchLedger, latest_per_key

# Raised when what a job's checkpoint or stored batches hold changes.
LAYOUT = 3

# Input of a batch, unless a number of files is given. A batch has fixed costs, so small files share one.
BATCH_BYTES = 1 << 30


def _stream(spark: SparkSession, tables_dir: str, name: str, spec: dict, files_per_batch: int | None) -> DataFrame:
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    # A stream takes a folder or a pattern; this pattern fits the table whether it is one file or a folder of them.
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    raw = spark.readStream.schema(schema).option(*limit).parquet(f"{path[:-1]}[{path[-1]}]")
    return conform(raw, spec, name)


def _job_folder(spark: SparkSession, tables_dir: str, job: str) -> str:
    """The job's folder for these tables: the same after new releases and as files come and go."""
    of = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/marquee-streams/{job}-v{LAYOUT}-{of}"


def _run(stream: DataFrame, folder: str, handle, output_mode: str = "update") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", folder + "/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _valid_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None) -> DataFrame:
    log = _stream(spark, tables_dir, "rating_log", RATING_LOG, files_per_batch)
    return log.where(is_valid(log))


def streaming_movie_stats(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running count and mean rating per movie over distinct valid ratings."""
    folder = _job_folder(spark, tables_dir, "movie_stats")
    ledger = BatchLedger(spark, folder + "/updates")
    stats = _valid_stream(spark, tables_dir, files_per_batch).dropDuplicates(RATING_KEY).groupBy("movieId").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.sum("rating").alias("total")
    )
    _run(stats, folder, lambda df, batch_id: ledger.write(df, batch_id))
    current = latest_per_key(ledger.read("movieId bigint, n bigint, total double"), ["movieId"], ["n", "total"])
    return current.select("movieId", "n", (F.col("total") / F.col("n")).alias("mean_rating"))


def streaming_monthly_stats(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Ratings, mean rating and late arrivals per review month, late rows included.

    Each batch stores what it changes per month, so the result is a sum over a few rows per batch.
    """
    folder = _job_folder(spark, tables_dir, "monthly_stats")
    ledger = BatchLedger(spark, folder + "/changes")

    def handle(changes: DataFrame, batch_id: int) -> None:
        sign, late = F.col("sign").cast("bigint"), is_late(F.col("loaded_at"), F.col("timestamp"))
        months = changes.groupBy(nearest_month_start(F.col("timestamp")).alias("review_date")).agg(
            F.sum(sign).alias("n"), F.sum(sign * F.col("rating")).alias("total"), F.sum(F.when(late, sign).otherwise(0)).alias("late")
        )
        ledger.write(months, batch_id)

    _run(first_arrivals(_valid_stream(spark, tables_dir, files_per_batch)), folder, handle)
    months = ledger.read("review_date date, n bigint, total double, late bigint").groupBy("review_date").agg(*(F.sum(c).alias(c) for c in ("n", "total", "late")))
    return months.where("n > 0").select("review_date", "n", (F.col("total") / F.col("n")).alias("avg_rating"), "late")


def streaming_score_monitor(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Error of a fixed model on arriving ratings, per calendar month of arrival.

    The model is the final one of the stream's first run. It is stored beside the checkpoint, so
    all batches are scored alike.
    """
    from marquee.plans.model import final_model_export

    folder = _job_folder(spark, tables_dir, "score_monitor")
    model = TableStore(spark, folder).stage("model", lambda: final_model_export(spark, tables_dir))
    catalog = TableStore(spark, folder).stage("catalog", lambda: read_movie_catalog(spark, tables_dir))
    ledger = BatchLedger(spark, folder + "/changes")

    def handle(changes: DataFrame, batch_id: int) -> None:
        scored, sign = with_predictions(changes, catalog, model), F.col("sign").cast("bigint")
        known = F.col("pred").isNotNull()
        months = scored.groupBy(utc_month_start(F.col("loaded_at")).alias("load_month")).agg(
            F.sum(sign).alias("n"), F.sum(F.when(known, sign).otherwise(0)).alias("n_scored"), F.sum(sign * F.pow(F.col("pred") - F.col("rating"), 2)).alias("sse")
        )
        ledger.write(months, batch_id)

    _run(first_arrivals(_valid_stream(spark, tables_dir, files_per_batch)), folder, handle)
    months = ledger.read("load_month date, n bigint, n_scored bigint, sse double").groupBy("load_month").agg(*(F.sum(c).alias(c) for c in ("n", "n_scored", "sse")))
    rmse = F.when(F.col("n_scored") > 0, F.sqrt(F.greatest(F.col("sse"), F.lit(0.0)) / F.col("n_scored")))
    return months.where("n > 0").select("load_month", "n", "n_scored", rmse.alias("rmse"))


DROP_COLUMNS = ["drop_id", "line_no", "userId", "movieId", "rating", "timestamp", "received_at"]


def streaming_drop_ingest(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Ingest zipped deliveries as they arrive, each archive once across batches and restarts.

    A ledger of archive digests already taken (name, SHA-256, size) is kept
    with the output; a delivery whose digest is in the ledger, or repeats an
    earlier row of its own batch, is recorded as skipped and not parsed.
    """
    folder = _job_folder(spark, tables_dir, "drop_ingest")
    lines = BatchLedger(spark, folder + "/lines")
    seen = BatchLedger(spark, folder + "/archives")
    seen_schema = "archive_name string, digest string, size int, drop_id bigint, first_drop_id bigint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in lines.complete():
            return
        digests = batch.select(
            "drop_id", "archive_name", "received_at",
            F.sha2(F.col("payload"), 256).alias("digest"), F.length("payload").alias("size"),
        )
        earlier = seen.read(seen_schema).where(F.col("batch_id") < batch_id)
        taken = earlier.where(F.col("drop_id") == F.col("first_drop_id")).select(
            "archive_name", "digest", "size", F.col("drop_id").alias("__prior")
        )
        firsts = digests.groupBy("archive_name", "digest", "size").agg(
            F.min(F.struct("received_at", "drop_id")).alias("__first")
        )
        judged = (
            digests.join(firsts, ["archive_name", "digest", "size"])
            .join(taken, ["archive_name", "digest", "size"], "left")
            .select(
                "archive_name", "digest", "size", "drop_id",
                F.coalesce(F.col("__prior"), F.col("__first.drop_id")).alias("first_drop_id"),
            )
        )
        # The judgement is stored first; a replay of this batch re-derives the
        # same rows from the same earlier batches.
        seen.write(judged, batch_id)
        stored = spark.read.parquet(seen.complete()[batch_id])
        keep = stored.where(F.col("drop_id") == F.col("first_drop_id")).select("drop_id")
        kept = batch.join(keep, "drop_id", "left_semi")
        parsed = parse_rating_lines(member_lines(kept, DEFAULT_MEMBER, carry=["drop_id", "received_at"]))
        lines.write(parsed, batch_id)

    drops = _stream(spark, tables_dir, "rating_drops", RATING_DROPS, files_per_batch)
    _run(drops, folder, handle, output_mode="append")
    schema = (
        "drop_id bigint, received_at timestamp, line_no bigint, line string, problem string, "
        "good boolean, userId bigint, movieId bigint, rating double, timestamp bigint"
    )
    return lines.read(schema).where(F.col("problem").isNull() & F.col("good")).select(*DROP_COLUMNS)


def streamed_drop_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable archives and bad lines seen by :func:`streaming_drop_ingest`."""
    streaming_drop_ingest(spark, tables_dir)
    folder = _job_folder(spark, tables_dir, "drop_ingest")
    rows = BatchLedger(spark, folder + "/lines").read(
        "drop_id bigint, line_no bigint, line string, problem string, good boolean"
    )
    return rows.where(F.col("problem").isNotNull() | ~F.col("good")).select(
        "drop_id", "line_no", "line", F.coalesce("problem", F.lit("unparsable line")).alias("reason")
    )
