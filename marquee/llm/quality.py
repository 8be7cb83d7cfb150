"""Reject low-quality documents by a cascade of rules that stops at the first rejection.

A rule's place in the cascade decides what a run costs: a cheap rule that rejects
much should go first. ``measured_order`` runs every rule on a sample, on its own,
and orders the rules by documents rejected per second of work. The order changes the
cost and the reason given for a rejection, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 10


class Measures:
    """Counts of one text, each worked out when a rule first asks for it.

    Words are what lies between the characters of ``SPACES``; a null text has none.
    """

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def data(self) -> bytes:
        return self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that have a word."""
        return [x for x in self.data.split(b"\n") if x.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside five-word windows that the text has twice or more."""
        n = self.n_words - 4
        if n < 2:
            return 0
        known: dict[bytes, int] = {}
        one = np.fromiter((known.setdefault(w, len(known)) for w in self.words), np.int64, self.n_words)
        two = ranked(one[:-1], one[1:])
        five = ranked(ranked(two[:-2], two[2:])[:n], one[4:])
        edge = np.zeros(n + 6, np.int64)
        found = np.flatnonzero(np.bincount(five)[five] > 1)
        np.add.at(edge, found, 1)
        np.add.at(edge, found + 5, -1)
        return int((np.cumsum(edge) > 0).sum())

    @cached_property
    def n_upper(self) -> int:
        """Words without a lower-case letter that have one in upper case."""
        return sum(map(str.isupper, self.text.split()))


def ranked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Equal numbers for equal pairs."""
    return np.unique(a * (int(b.max(initial=0)) + 1) + b, return_inverse=True)[1]


Rule = Callable[[Measures], bool]

#: Each is true for a document to reject.
RULES: dict[str, Rule] = {
    "few_words": lambda m: m.n_words < LEAST_WORDS,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
    "symbols": lambda m: 10 * m.n_symbols > 3 * m.n_words,
    "repeated_lines": lambda m: 10 * m.n_dup_lines > 3 * len(m.lines),
    "shouting": lambda m: 2 * m.n_upper > m.n_words,
}
BASE_RULES = ("few_words", "repeated_words")


def measured_order(docs: DataFrame, rules: dict[str, Rule] = RULES, sample_documents: int = 2000) -> list[str]:
    """Names of ``rules``, those that reject most per second first.

    The sample has about ``sample_documents`` documents, chosen by a hash of
    doc_id. Each rule is timed on fresh measures, so no rule profits from another's.
    """
    names = list(rules)
    share = min(1.0, sample_documents / max(1, docs.count()))

    def tried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, hits = np.zeros(len(names)), np.zeros(len(names))
        for batch in batches:
            for text in batch.column("text"):
                text = text.as_py()
                for k, name in enumerate(names):
                    began = time.perf_counter()
                    hits[k] += rules[name](Measures(text))
                    spent[k] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": names, "spent": spent, "hits": hits})

    few = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text")
    found = few.mapInArrow(tried, "rule string, spent double, hits double").groupBy("rule").sum("spent", "hits").collect()
    worth = {r[0]: r[2] / max(r[1], 1e-9) for r in found}
    return sorted(names, key=lambda name: (-worth.get(name, 0.0), names.index(name)))


def judge(docs: DataFrame, order: Sequence[str], rules: dict[str, Rule] = RULES, measures: Sequence[str] = ()) -> DataFrame:
    """Every document's verdict: its columns, then ``rejected_by``, the first rule in ``order`` that rejects it.

    ``rejected_by`` is null for documents to keep. ``measures`` names counts of
    :class:`Measures` to return as well; without them, a rejected document costs
    no more than the rules up to the one that rejects it. Only ``text`` is read;
    the columns of ``docs`` come back as they are, null texts included (they have no words).
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, reasons = [], []
            for text in batch.column("text"):
                m = Measures(text.as_py())
                counts.append([getattr(m, name) for name in measures])
                reasons.append(next((name for name in order if rules[name](m)), None))
            columns = [*batch.columns, *(pa.array([c[k] for c in counts], pa.int64()) for k in range(len(measures))), pa.array(reasons, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *measures, "rejected_by"])

    added = "".join(f", {name} long" for name in measures) + ", rejected_by string"
    return docs.mapInArrow(judged, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + added)


def keep_good(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """The documents that no rule rejects, with their columns as they were."""
    return judge(docs, measured_order(docs, rules), rules).filter("rejected_by is null").drop("rejected_by")
