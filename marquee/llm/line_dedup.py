"""Delete later copies of runs of lines that occur more than once in a corpus.

Every line begins a suffix: itself and the lines after it in its document. Suffixes are grouped by their first lines with
prefix doubling. In step k, two suffixes share a group of 2k lines if they share a group of k lines, and so do the
suffixes k lines further on. A group is an interval of the suffix array whose members have that many lines in common. It is named by its
earliest member, so the order between different groups need not be worked out. Groups of one end there;
doubling goes on until no group is left, so the steps are as many as the longest repeated run has binary digits.

A suffix that is not the earliest of its group begins a later copy of a run, and the lines under all these copies go.
Lines without a visible character neither count nor end a run.

A line that is repeated alone may be there by chance, as short lines often are. It counts as a run only if it is long, or
a header or footer: at the top or bottom of several documents, and elsewhere no more often than that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import stored

LONG_LINE, EDGES = 50, 3
DOCUMENT = ("doc", "_text")
PLACE = (*DOCUMENT, "n")
NO_ID = -(1 << 63)


def document_key(docs: DataFrame) -> tuple[Column, Column]:
    """A document is known by its doc_id, a missing one before all others, and a hash of its text."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("_text")


def visible_lines(docs: DataFrame) -> DataFrame:
    """(doc, _text, n, at, edge, id, check, long): visible lines, numbered from 0, with their place among all lines and two hashes."""
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("at"), x.alias("line")))
    shown = docs.select(*document_key(docs), F.filter(lines, lambda x: x.line.rlike(r"\S")).alias("lines"))
    every = shown.select(*DOCUMENT, F.size("lines").alias("of"), F.posexplode("lines").alias("n", "x"))
    edge = (F.col("of") > 2) & ((F.col("n") == 0) | (F.col("n") == F.col("of") - 1))
    return every.select(
        *PLACE, "x.at", edge.alias("edge"), F.xxhash64("x.line").alias("id"), F.xxhash64(F.lit(1), "x.line").alias("check"), (F.char_length("x.line") >= LONG_LINE).alias("long")
    )


def grouped(places: DataFrame, key: tuple[str, str], name: str, *more: Column) -> DataFrame:
    """``places`` whose ``key`` occurs more than once, with ``first``, the earliest place that has it."""
    often = places.groupBy(*key).agg(F.count("*").alias("_n"), F.min(F.struct(*PLACE)).alias("first"), *more).filter("_n > 1")
    return places.join(stored(often, name), list(key))


def later(places: DataFrame) -> Column:
    return F.struct(*PLACE) != F.col("first")


def copied_lines(docs: DataFrame) -> DataFrame:
    """(doc, _text, copied): the numbers of each document's lines that are in later copies of runs, in order.

    Earlier means a smaller doc_id, or a place further up in the same document. Rows that repeat a doc_id and its
    text count as one document.
    """
    ids = grouped(visible_lines(docs), ("id", "check"), "repeated-lines", F.count_if("edge").alias("edges"))
    alone = F.col("long") | (F.col("edges") >= EDGES) & (2 * F.col("edges") >= F.col("_n"))
    group = stored(ids.select(*PLACE, "at", F.when(later(ids) & alone, 1).otherwise(0).alias("length"), "first").dropDuplicates([*PLACE]), "line-groups")
    copies = group.select(*PLACE, "at", "length")
    k = 1
    while not group.isEmpty():
        after = group.select(*DOCUMENT, (F.col("n") - k).alias("n"), F.col("first").alias("next"))
        pairs = group.select(*PLACE, F.col("first").alias("begin")).join(after, list(PLACE))
        group = stored(grouped(pairs, ("begin", "next"), "repeated-runs").select(*PLACE, "first"), "run-groups")
        k *= 2
        copies = copies.union(group.filter(later(group)).select(*PLACE, F.lit(None).cast("int"), F.lit(k)))
    # A line is in a copy if one that begins at it or further up reaches it.
    reach = F.max(F.col("n") + F.col("length")).over(Window.partitionBy(*DOCUMENT).orderBy("n"))
    gone = copies.withColumn("reach", reach).filter("at is not null and reach > n")
    return gone.groupBy(*DOCUMENT).agg(F.array_sort(F.collect_set("at")).alias("copied"))


def without_copied_lines(docs: DataFrame) -> DataFrame:
    """The documents without the later copies of repeated runs of lines, and how many lines each lost.

    Columns stay as they were, but for ``text``; ``_lines_removed`` is added. A text that
    loses all its lines becomes empty; null stays null.
    """
    copied = copied_lines(docs).select(F.col("doc").alias("_doc"), F.col("_text").alias("_of"), F.col("copied").alias("_copied"))
    doc, text_hash = document_key(docs)
    found = docs.join(copied, (doc == F.col("_doc")) & (text_hash == F.col("_of")), "left")

    def left(lines: Column) -> Column:
        low = F.concat(F.array(F.lit(0)), F.transform("_copied", lambda at: at + 1))
        edges = F.arrays_zip(low.alias("low"), F.concat("_copied", F.array(F.size(lines))).alias("high"))
        return F.array_join(F.flatten(F.transform(edges, lambda e: F.slice(lines, e.low + 1, e.high - e.low))), "\n")

    # As an element of an array, the lines are split once, not again for each slice.
    text = F.transform(F.array(F.split(docs["text"], "\n")), left)[0]
    return found.select(
        *(F.when(F.col("_copied").isNull(), docs[c]).otherwise(text).alias(c) if c == "text" else docs[c] for c in docs.columns),
        F.when(F.col("_copied").isNull(), 0).otherwise(F.size("_copied")).cast("long").alias("_lines_removed"),
    )
