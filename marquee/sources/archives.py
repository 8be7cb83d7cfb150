"""Lines of a named member inside zip archives, read from files or held as binary rows.

Each row's payload is opened in the task that holds it (``mapInPandas``), so
archives are read in parallel, one at a time per task, and only their lines
leave the Python worker. The member path is matched case-insensitively. An
archive that cannot be read, or lacks the member, yields one problem row
instead of lines.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.joins import checked_broadcast, lookup

DEFAULT_MEMBER = "drop/ratings.dat"


def archive_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(archive_name, received_at, payload) of the zip files at ``path``: a file, a folder with all below it, a pattern, or a list of these.

    Names may have any ending. A file may have up to 2 GB, the most that a binary value holds.
    """
    if path == []:
        return spark.createDataFrame([], "archive_name string, received_at timestamp, payload binary")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(
        F.col("path").alias("archive_name"), F.col("modificationTime").alias("received_at"), F.col("content").alias("payload")
    )


def _member_lines(payload: bytes, member: str) -> tuple[list[str], str | None]:
    """(lines, problem) of one archive."""
    try:
        with zipfile.ZipFile(io.BytesIO(payload)) as zf:
            wanted = member.lower()
            names = [n for n in zf.namelist() if n.lower() == wanted]
            if not names:
                return [], f"no member {member}"
            text = zf.read(names[0]).decode("utf-8")
    except UnicodeDecodeError as e:
        return [], f"member is not UTF-8: {e.reason}"
    except Exception as e:  # a damaged archive fails in many ways (zip, zlib, EOF)
        return [], f"unreadable archive: {type(e).__name__}"
    pieces = text.split("\n")
    if pieces and pieces[-1] == "":
        pieces.pop()
    return pieces, None


def member_lines(
    archives: DataFrame,
    member: str = DEFAULT_MEMBER,
    payload_col: str = "payload",
    carry: Sequence[str] = ("drop_id",),
) -> DataFrame:
    """One row per member line: ``carry..., line_no, line, problem`` (problem null).

    Unreadable archives give one row with ``line_no`` and ``line`` null and
    the reason in ``problem``.
    """
    carry = list(carry)
    fields = {f.name: f.dataType.simpleString() for f in archives.schema.fields}
    schema = ", ".join(f"`{c}` {fields[c]}" for c in carry)
    schema += ", line_no bigint, line string, problem string"

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for i in range(len(pdf)):
                row = pdf.iloc[i]
                lines, problem = _member_lines(row[payload_col], member)
                if problem is not None:
                    out = {c: [row[c]] for c in carry}
                    out.update(line_no=[None], line=[None], problem=[problem])
                else:
                    n = len(lines)
                    out = {c: [row[c]] * n for c in carry}
                    out.update(line_no=list(range(1, n + 1)), line=lines, problem=[None] * n)
                yield pd.DataFrame(out).astype({"line_no": "Int64"})

    return archives.select(*carry, payload_col).mapInPandas(explode, schema)


ARCHIVE_KEY = ["archive_name", "digest", "size"]


def archive_digests(drops: DataFrame) -> DataFrame:
    """(drop_id, archive_name, received_at, digest, size): payloads as SHA-256 and length, so their bytes never cross the network."""
    return drops.select(
        "drop_id", "archive_name", "received_at", F.sha2(F.col("payload"), 256).alias("digest"), F.length("payload").alias("size")
    )


def first_deliveries(digests: DataFrame) -> DataFrame:
    """The first delivery of each archive: by ``received_at``, then ``drop_id``, among rows of one name and content."""
    firsts = digests.groupBy(*ARCHIVE_KEY).agg(F.min(F.struct("received_at", "drop_id")).alias("first"))
    return firsts.select(*ARCHIVE_KEY, "first.drop_id", "first.received_at")


def without_known(drops: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``drops`` without re-deliveries, of each other or of the archives in ``known``, and with ``digest`` and ``size``.

    Re-deliveries are a small share of the drops; their ids are broadcast when
    the count allows, so the payload-carrying side is not shuffled.
    """
    digests = archive_digests(drops)
    later = lookup(digests, first_deliveries(digests).select(*ARCHIVE_KEY, F.col("drop_id").alias("first")), ARCHIVE_KEY)
    again = F.col("drop_id") != F.col("first")
    if known is not None:
        later = lookup(later, known.select(*ARCHIVE_KEY).distinct().withColumn("known", F.lit(True)), ARCHIVE_KEY)
        again = again | F.col("known").isNotNull()
    kept = drops.join(checked_broadcast(later.where(again).select("drop_id")), "drop_id", "left_anti")
    return kept.withColumns({"digest": F.sha2(F.col("payload"), 256), "size": F.length("payload")})
