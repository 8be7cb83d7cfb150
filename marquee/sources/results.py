"""Write a job's result table as data instead of printing it."""

from __future__ import annotations

from pyspark.sql import DataFrame

FORMATS = ("parquet", "csv", "json")


def write_result(df: DataFrame, path: str, fmt: str = "parquet", single_file: bool = False) -> None:
    """Write ``df`` to ``path`` in ``fmt`` (parquet, csv with a header, or json lines).

    ``single_file`` coalesces to one partition first, for small report tables
    such as the results table; leave it off for row-level outputs so every
    task writes its own part file.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)
