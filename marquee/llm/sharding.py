"""Shards of equal size whose documents resemble each other: a k-d tree over metadata.

All documents start in one node. A node that holds several shards is cut along the
dimension in which its documents spread widest, at the weighted median (or the
share of bytes that its two sides' shards make up), until each leaf is one shard.
Medians are found for all nodes at once, by counting bytes in ever finer ranges of
the sort key; no node's rows meet in one task.

Equal texts belong together: they take the metadata of the one with the smallest doc_id, and inside a cut the key
goes on with a hash of the text and then of the doc_id. A cut goes through a group of equal texts only where
the group is too large to stay whole.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import numbered, stored

KEY_BITS, STEP_BITS = 62, 10
#: Of a key's bits, those after the place: a hash of the text, then one of the doc_id.
TIE_BITS, TEXT_BITS = 41, 26


def ranks(rows: DataFrame, column: str) -> DataFrame:
    """(value, rank) of all distinct values of a column, the rank from 0 to 1. Null is the first.

    Values are dealt into ranges, and each is numbered on its own, from where the one before it ends.
    """
    values = stored(rows.select(F.col(column).alias("value")).distinct().repartitionByRange("value").withColumn("part", F.spark_partition_id()), "values")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    starts = values.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    nth = F.row_number().over(Window.partitionBy("part").orderBy("value")) - 1
    last = max(1, values.count() - 1)
    return values.withColumn("nth", nth).join(F.broadcast(starts), "part").select("value", ((F.col("start") + F.col("nth")) / last).alias("rank"))


def magnitude(c: Column) -> Column:
    """A number's place in its order, from 0 to 1. Null is 0."""
    return F.coalesce(F.log1p(F.greatest(c.cast("double"), F.lit(0.0))) / 45.0, F.lit(0.0))


def metadata_places(docs: DataFrame, dimensions: Sequence[str], size: Column) -> DataFrame:
    """(doc_id, size, text_crc32, _tie, _d0, ...): each document's place in every dimension; equal texts share theirs."""
    kinds = dict(docs.dtypes)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"), size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_text"),
        *(F.col(c).alias(f"_m{k}") for k, c in enumerate(dimensions)),
    )
    for k, c in enumerate(dimensions):
        if kinds[c] == "string":
            of = ranks(rows, f"_m{k}").withColumnsRenamed({"value": "_value", "rank": f"_d{k}"})
            rows = rows.join(of, F.col(f"_m{k}").eqNullSafe(F.col("_value"))).drop("_value")
        else:
            rows = rows.withColumn(f"_d{k}", magnitude(F.col(f"_m{k}")))
    rows = stored(rows.drop(*(f"_m{k}" for k in range(len(dimensions)))), "places")
    dims = [f"_d{k}" for k in range(len(dimensions))]
    first = F.min(F.struct("doc_id", *dims)).alias("_first")
    copies = stored(rows.groupBy("_text", "text_crc32").agg(F.count("*").alias("_n"), first).filter("_n > 1").drop("_n"), "equal-texts")
    like = F.shiftrightunsigned("_text", 64 - TEXT_BITS) * (1 << (TIE_BITS - TEXT_BITS)) + F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - TIE_BITS + TEXT_BITS)
    return rows.join(copies, ["_text", "text_crc32"], "left").select(
        "doc_id", "size", "text_crc32", like.alias("_tie"), *(F.coalesce(f"_first.{d}", d).alias(d) for d in dims), magnitude(F.col("size")).alias(f"_d{len(dims)}")
    )


def cut_nodes(rows: DataFrame, nodes: dict[int, dict], exact_bytes: float) -> dict[int, int]:
    """For each node, the sort key up to which its rows go left: as near as can be to its share of the bytes.

    ``rows`` has node, key and size. Every pass counts bytes and rows in 1,024
    ranges of each node's keys and goes on inside the range with the cut, until that
    range holds under ``exact_bytes``.
    """
    spark = rows.sparkSession
    found: dict[int, int] = {}
    going = {n: (0, x["left_bytes"]) for n, x in nodes.items()}  # known leading bits of the key, bytes still to go left
    bits = 0
    while going:
        width = min(STEP_BITS, KEY_BITS - bits)
        rest = KEY_BITS - bits - width
        at = F.broadcast(spark.createDataFrame([(n, p) for n, (p, _) in going.items()], "of int, prefix long"))
        inside = rows.join(at, F.col("node") == F.col("of")).filter(F.shiftright("key", KEY_BITS - bits) == F.col("prefix"))
        counted = inside.groupBy("node", F.shiftright("key", rest).alias("range")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        ranges: dict[int, list] = {n: [] for n in going}
        for r in sorted(counted.collect()):
            ranges[r["node"]].append((r["range"], r["size"], r["n"]))
        bits += width
        for n, (_, wanted) in list(going.items()):
            last = going[n][0] << width
            for value, size, count in ranges[n]:
                if size > wanted:
                    if count > 1 and size > exact_bytes and rest:
                        going[n] = (value, wanted)
                    else:
                        found[n] = ((value + (2 * wanted >= size)) << rest) - 1
                    break
                wanted, last = wanted - size, value + 1
            else:
                found[n] = (last << rest) - 1
            if n in found:
                del going[n]
    return found


def whole_groups(rows: DataFrame, cuts: dict[int, int], most_bytes: float) -> dict[int, int]:
    """``cuts`` moved to the nearer end of the group of equal texts that they go through, where it has no more than ``most_bytes``."""
    if not cuts:
        return cuts
    low = TIE_BITS - TEXT_BITS
    at = F.broadcast(rows.sparkSession.createDataFrame(list(cuts.items()), "of int, cut long"))
    inside = rows.join(at, (F.col("node") == F.col("of")) & (F.shiftright("key", low) == F.shiftright("cut", low)))
    left = F.sum(F.when(F.col("key") <= F.col("cut"), F.col("size")).otherwise(0))
    sizes = {r["node"]: (r["size"], r["left"]) for r in inside.groupBy("node").agg(F.sum("size").alias("size"), left.alias("left")).collect()}  # a row per node
    moved = {}
    for n, cut in cuts.items():
        size, left = sizes.get(n, (0, 0))
        first = cut >> low << low
        moved[n] = cut if size > most_bytes else first + (1 << low) - 1 if 2 * left >= size else first - 1
    return moved


def kd_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None, dimensions: Sequence[str] = ("lang", "source")) -> DataFrame:
    """Assign every document to a shard: doc_id, size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 bytes plus 16, so documents without a text count, too.
    Give the number of ``shards`` or the ``target_bytes`` of each. ``dimensions`` are
    columns of ``docs``; the text's size is one more. ``slot`` numbers a shard's
    documents from 0 without gaps. Sizes differ by about one document or a
    hundredth of a shard for each cut that leads to it; with fewer documents than shards some stay empty.
    Equal texts are in one shard, unless together they are larger than that.
    """
    dims = [f"_d{k}" for k in range(len(dimensions) + 1)]
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    rows = stored(metadata_places(docs, dimensions, size), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, math.ceil(total / target_bytes))
    exact = total / shards / 1000

    spans = [f(d) for d in dims for f in (F.min, F.max)]
    whole = rows.agg(*spans).first()
    spread = [(whole[2 * k + 1] or 0) - (whole[2 * k] or 0) for k in range(len(dims))]
    placed, leaves = rows.withColumn("node", F.lit(0)), {0: (0, shards)}  # node: its first shard and their number
    while any(n > 1 for _, n in leaves.values()):
        nodes = {}
        for r in placed.groupBy("node").agg(F.sum("size").alias("size"), *spans).collect():  # a row per node
            first, n = leaves[r["node"]]
            if n > 1:
                wide = [(r[3 + 2 * k] - r[2 + 2 * k]) / s if s else 0.0 for k, s in enumerate(spread)]
                k = wide.index(max(wide))
                nodes[r["node"]] = {"dim": k, "low": r[2 + 2 * k], "span": (r[3 + 2 * k] - r[2 + 2 * k]) or 1.0, "left_bytes": r["size"] * (n // 2) / n}
        tree = placed.sparkSession.createDataFrame([(n, x["dim"], float(x["low"]), float(x["span"])) for n, x in nodes.items()] or [(-1, 0, 0.0, 1.0)], "_of int, _dim int, _low double, _span double")
        value = F.element_at(F.array(*dims), F.col("_dim") + 1)
        scaled = F.floor((value - F.col("_low")) / F.col("_span") * float((1 << 21) - 1)).cast("long")
        keyed = placed.join(F.broadcast(tree), F.col("node") == F.col("_of"), "left").withColumn("key", F.shiftleft(scaled, TIE_BITS) + F.col("_tie"))
        keyed = stored(keyed, "keys")
        cuts = whole_groups(keyed, cut_nodes(keyed.filter("key is not null").select("node", "key", "size"), nodes, exact), 25 * exact)
        after = placed.sparkSession.createDataFrame([(n, cuts[n]) for n in nodes] or [(-1, 0)], "_node int, _cut long")
        right = F.when(F.col("key") > F.col("_cut"), 1).otherwise(0)
        placed = keyed.join(F.broadcast(after), F.col("node") == F.col("_node"), "left").select(*rows.columns, (F.col("node") * 2 + right).alias("node"))
        leaves = {2 * k + side: (f + side * (n // 2), (n - n // 2 if side else n // 2) if n > 1 else 1 - side) for k, (f, n) in leaves.items() for side in (0, 1) if n > 1 or not side}
    shard_of = placed.sparkSession.createDataFrame([(k, f) for k, (f, _) in leaves.items()], "_leaf int, shard int")
    found = placed.join(F.broadcast(shard_of), F.col("node") == F.col("_leaf")).select("doc_id", "size", "text_crc32", "_tie", "shard")
    return numbered(stored(found, "shards"), "shard", ["_tie", "doc_id"], "slot").drop("_tie")


def write_shards(docs: DataFrame, shards: DataFrame, folder: str) -> None:
    """Write the documents to ``folder``, one subfolder per shard, by the shards that :func:`kd_shards` gave them.

    Rows that share a doc_id are told apart by their texts; those that share both go to one shard.
    """
    of = shards.groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_crc32").alias("_crc32")).agg(F.min("shard").alias("_shard"))
    same = docs["doc_id"].eqNullSafe(F.col("_doc_id")) & (F.crc32(F.coalesce(docs["text"], F.lit("")).cast("binary")) == F.col("_crc32"))
    docs.join(of, same).drop("_doc_id", "_crc32").write.partitionBy("_shard").parquet(folder)
