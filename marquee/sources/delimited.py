"""Parsing of raw ``::``-separated rating and catalogue lines.

Lines are judged and parsed with column expressions (regular expressions and
casts run in the JVM), so a raw file of any size parses in one scan. Every
line ends up either as a typed row or, untouched, in quarantine; nothing is
dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.joins import checked_broadcast

SEPARATOR = "::"
INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

RATING_FIELDS = ["userId", "movieId", "rating", "timestamp"]


def text_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """(file_name, line_no, line) of text files, with lines counted from 1 in each file.

    Spark reads a large file in blocks, in parallel. The lines of each block are counted first, so a
    line's number is its place in its block after all lines of the blocks before.
    """
    if not files:
        return spark.createDataFrame([], "file_name string, line_no bigint, line string")
    raw = spark.read.option("lineSep", "\n").text(files).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = raw.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    blocks = blocks.select("file_name", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = raw.join(checked_broadcast(blocks), ["file_name", "block"])
    return numbered.select("file_name", (F.col("at") - F.col("first") + F.col("before") + 1).alias("line_no"), "line")


def without_trailing_cr(line: Column) -> Column:
    """The line with one trailing carriage return removed."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Fields between exact ``::`` separators, empty fields kept."""
    return F.split(without_trailing_cr(line), SEPARATOR, -1)


def _int_field(parts: Column, i: int) -> tuple[Column, Column]:
    """(is a plain decimal integer, value as bigint) of field ``i`` after trimming spaces."""
    text = F.trim(F.get(parts, i))
    ok = text.rlike(INTEGER_TEXT) & text.try_cast("bigint").isNotNull()
    return ok, text.try_cast("bigint")


def parse_rating_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``lines`` plus ``good`` (boolean) and the four typed rating fields.

    A good line has exactly four fields; ids and timestamp are decimal
    integers (the timestamp within 32 bits, as the file format stores
    seconds), and the rating is a decimal number such as ``4`` or ``3.5``.
    Values are not range-checked further.
    """
    parts = split_fields(F.col(line_col))
    user_ok, user = _int_field(parts, 0)
    movie_ok, movie = _int_field(parts, 1)
    ts_ok, ts = _int_field(parts, 3)
    rating_text = F.trim(F.get(parts, 2))
    rating_ok = rating_text.rlike(DECIMAL_TEXT)
    good = (
        (F.size(parts) == 4)
        & user_ok
        & movie_ok
        & rating_ok
        & ts_ok
        & ts.between(INT32_MIN, INT32_MAX)
    )
    good = F.coalesce(good, F.lit(False))
    return lines.select(
        "*",
        good.alias("good"),
        F.when(good, user).alias("userId"),
        F.when(good, movie).alias("movieId"),
        F.when(good, rating_text.try_cast("double")).alias("rating"),
        F.when(good, ts).alias("timestamp"),
    )


def parse_movie_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``lines`` plus ``good`` and the typed ``movieId``, ``title``, ``genres``.

    A good line has exactly three fields, a decimal integer id and non-empty
    genres. Quotes, commas and single colons in a title are data; the title
    is kept exactly as written.
    """
    parts = split_fields(F.col(line_col))
    id_ok, movie = _int_field(parts, 0)
    genres = F.get(parts, 2)
    good = F.coalesce((F.size(parts) == 3) & id_ok & (F.length(genres) > 0), F.lit(False))
    return lines.select(
        "*",
        good.alias("good"),
        F.when(good, movie).alias("movieId"),
        F.when(good, F.get(parts, 1)).alias("title"),
        F.when(good, genres).alias("genres"),
    )
