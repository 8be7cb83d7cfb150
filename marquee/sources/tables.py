"""Typed readers for the rating service's Parquet tables.

Each reader checks that the required columns exist with a compatible type and
casts them to the documented type; a missing or mistyped column fails the run
before any analysis starts. Only the needed columns are selected, so the
Parquet scan reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)
_TIME = (T.TimestampType, T.TimestampNTZType)

# column -> (accepted source types, target type)
RATING_LOG = {
    "userId": (_INTEGRAL, "bigint"),
    "movieId": (_INTEGRAL, "bigint"),
    "rating": (_NUMERIC, "double"),
    "timestamp": (_INTEGRAL, "bigint"),
    "loaded_at": (_TIME, "timestamp"),
}
MOVIE_CATALOG = {
    "movieId": (_INTEGRAL, "bigint"),
    "title": ((T.StringType,), "string"),
    "genres": ((T.StringType,), "string"),
}
RAW_LINES = {
    "file_name": ((T.StringType,), "string"),
    "line_no": (_INTEGRAL, "bigint"),
    "line": ((T.StringType,), "string"),
}
RATING_DROPS = {
    "drop_id": (_INTEGRAL, "bigint"),
    "archive_name": ((T.StringType,), "string"),
    "received_at": (_TIME, "timestamp"),
    "payload": ((T.BinaryType,), "binary"),
}


class SchemaMismatch(ValueError):
    """A required column is missing or has an unusable type."""


def conform(df: DataFrame, spec: dict, table: str = "table") -> DataFrame:
    """Select the columns of ``spec`` from ``df``, checked and cast to their target types."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name, (accepted, target) in spec.items():
        if name not in fields:
            raise SchemaMismatch(f"{table}: required column {name!r} is missing")
        if not isinstance(fields[name], accepted):
            raise SchemaMismatch(
                f"{table}: column {name!r} has type {fields[name].simpleString()}, "
                f"expected {target}"
            )
        cols.append(F.col(name).cast(target).alias(name))
    return df.select(*cols)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_files(spark: SparkSession, files: list[str], spec: dict, table: str) -> DataFrame:
    """Some part files of a table, with the columns of ``spec``; none give no rows."""
    if not files:
        return spark.createDataFrame([], ", ".join(f"{name} {target}" for name, (_, target) in spec.items()))
    return conform(spark.read.parquet(*files), spec, table)


def read_rating_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(tables_dir, "rating_log")), RATING_LOG, "rating_log")


def read_movie_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(
        spark.read.parquet(table_path(tables_dir, "movie_catalog")), MOVIE_CATALOG, "movie_catalog"
    )


def read_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(tables_dir, "rating_lines")), RAW_LINES, "rating_lines")


def read_movie_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(tables_dir, "movie_lines")), RAW_LINES, "movie_lines")


def read_rating_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(
        spark.read.parquet(table_path(tables_dir, "rating_drops")), RATING_DROPS, "rating_drops"
    )
