"""Reading and storing tables, and numbering rows inside groups of any size."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import shared_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/marquee-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then neither repeat its work nor depend on the executors that
    did it.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def same(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Condition that all ``keys`` agree, null with null."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def numbered(rows: DataFrame, group: str, order: Sequence[str], name: str, buckets: int = 4096) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in the column ``name``.

    A window over whole groups would put a large group into one task. Here each
    group is dealt into buckets by a hash of ``order``, as many as its share of
    all rows asks for, so no task gets more than about 1/``buckets`` of the
    rows; each bucket is numbered on its own, from where the one before ends.
    ``rows`` is read three times, so pass a stored table. The groups must be few
    (shards, lengths): their counts are broadcast. Null is a group, too.
    """
    part = F.pmod(F.xxhash64(*order), F.col("_parts")).alias("_part")
    total = F.sum("_n").over(Window.partitionBy(F.lit(1)))
    parts = rows.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("_n"))
    parts = parts.select("_group", F.ceil(F.col("_n") * F.lit(buckets) / total).alias("_parts"))
    dealt = rows.join(F.broadcast(parts), F.col(group).eqNullSafe(F.col("_group"))).select(*rows.columns, part)
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.count("*").alias("_n"))
        .select("_group", "_of", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    found = dealt.withColumn("_inside", inside)
    matched = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of"))
    return found.join(F.broadcast(starts), matched).select(*rows.columns, (F.col("_start") + F.col("_inside")).alias(name))
