"""A quality classifier of whole texts: a factorisation machine over words, structure and metadata.

Each text becomes a sparse vector: its words, hashed into a fixed number of places and weighted by
how often they occur; statistics of its structure (case, signs, repetition, lengths), each cut into
steps so that every step has a weight of its own; and metadata columns that the caller names.

The machine scores a constant, a weight per feature, and one interaction per pair of features: the
product of two short vectors. Pairs are not listed. For each of the vectors' places, the sum over all
pairs is half the square of the sum less the sum of the squares, so a score takes time linear in the text.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_PLACES = 1 << 14
STEPS = 12
SIGNS = re.compile(r"[^\w\s.,;:'()-]")
#: Shares between 0 and 1, then counts on a log scale.
STATISTICS = (
    "upper words", "words with signs", "signs per character", "commonest word", "distinct words", "words like the one before",
    "distinct lines", "capitals at line starts", "digits", "words", "words per line", "characters per word",
)


def structure(text: str, words: list[str], counts: Counter) -> list[float]:
    """The statistics of a text, each from 0 to 1; all 0 without words."""
    n = len(words)
    if not n:
        return [0.0] * len(STATISTICS)
    lines = [x for x in text.split("\n") if x.strip()] or [text]
    signs = SIGNS.findall(text)
    logs = (n / 1e5, n / len(lines) / 1e3, len(text) / n / 1e2)
    return [
        sum(map(str.isupper, words)) / n, min(1.0, len(signs) / n), len(signs) / len(text), max(counts.values()) / n, len(counts) / n,
        sum(map(str.__eq__, words, words[1:])) / n, len(set(lines)) / len(lines), sum(x.lstrip()[0].isupper() for x in lines) / len(lines),
        sum(map(text.count, "0123456789")) / len(text), *(min(1.0, math.log1p(1e3 * x) / math.log1p(1e3)) for x in logs),
    ]


class Features:
    """Turns a text and its metadata into (places, values)."""

    def __init__(self, metadata: Sequence[str] = (), most_words: int = 500_000):
        self.metadata, self.most_words = list(metadata), most_words
        self.known: dict[str, int] = {}
        self.places = WORD_PLACES + STEPS * len(STATISTICS) + 64 * len(self.metadata)

    def place(self, word: str) -> int:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= self.most_words:
                self.known.clear()
            found = self.known[word] = zlib.crc32(word.lower().encode("utf-8", "replace")) % WORD_PLACES
        return found

    def of(self, text: str | None, values: Sequence[object] = ()) -> tuple[np.ndarray, np.ndarray]:
        text = text or ""
        words = text.split()
        counts = Counter(words)
        hashed: dict[int, float] = {}
        for word, n in counts.items():
            k = self.place(word)
            hashed[k] = hashed.get(k, 0.0) + n
        weights = np.sqrt(np.fromiter(hashed.values(), float, len(hashed)))
        weights /= np.sqrt((weights**2).sum()) or 1.0
        steps = [WORD_PLACES + STEPS * k + min(STEPS - 1, int(STEPS * x)) for k, x in enumerate(structure(text, words, counts))]
        first = WORD_PLACES + STEPS * len(STATISTICS)
        more = [first + 64 * k + self.step(v) for k, v in enumerate(values)]
        places = np.concatenate([np.fromiter(hashed, np.int32, len(hashed)), np.array(steps + more, np.int32)])
        return places, np.concatenate([weights, np.ones(len(steps) + len(more))]).astype(np.float32)

    @staticmethod
    def step(value: object) -> int:
        """Place of a metadata value among 64: none first, numbers by their power of two, the rest by hash."""
        if value is None or value != value:
            return 0
        if isinstance(value, (int, float)):
            return 1 + min(30, int(math.log2(1 + max(0.0, min(float(value), 1e9)))))
        return 32 + zlib.crc32(str(value).encode("utf-8", "replace")) % 32


@dataclass
class FactorisationMachine:
    """``constant``, ``weights`` by place, and a row of ``factors`` by place."""

    constant: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, places: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(score before the logistic curve, sums by factor) of the texts whose features begin at ``starts``."""
        scaled = self.factors[places] * values[:, None]
        sums = np.add.reduceat(scaled, starts, axis=0)
        pairs = 0.5 * (sums**2 - np.add.reduceat(scaled**2, starts, axis=0)).sum(axis=1)
        return self.constant + np.add.reduceat(self.weights[places] * values, starts) + pairs, sums

    def score(self, places: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(places, values, starts)[0], -30, 30)))


def joined(texts: Sequence[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of many texts, one after the other, and where each begins. No text is without features."""
    sizes = np.fromiter((len(p) for p, _ in texts), np.int64, len(texts))
    return np.concatenate([p for p, _ in texts]), np.concatenate([v for _, v in texts]), np.cumsum(sizes) - sizes


def fit(
    texts: Sequence[tuple[np.ndarray, np.ndarray]], labels: Sequence[int], places: int,
    rank: int = 8, passes: int = 12, batch: int = 128, rate: float = 0.05, penalty: float = 1e-5, seed: int = 7,
) -> FactorisationMachine:
    """Fit to 0/1 labels by gradient steps whose size adapts to each place (Adagrad). Without texts, every score is 0.5."""
    rng = np.random.default_rng(seed)
    y = np.asarray(labels, float)
    share = (y.sum() + 1) / (len(y) + 2)
    model = FactorisationMachine(math.log(share / (1 - share)), np.zeros(places), rng.normal(0, 0.05, (places, rank)))
    seen_w, seen_f, seen_c = np.full(places, 1e-4), np.full((places, rank), 1e-4), 1e-4
    for _ in range(passes):
        order = rng.permutation(len(texts))
        for some in np.array_split(order, max(1, len(order) // batch)) if len(order) else ():
            at, x, starts = joined([texts[i] for i in some])
            raw, sums = model.raw(at, x, starts)
            slope = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y[some]
            sizes = np.diff(np.append(starts, len(at)))
            each = np.repeat(slope, sizes) * x / len(some)
            used, index = np.unique(at, return_inverse=True)
            g_w = np.bincount(index, each) + penalty * model.weights[used]
            inner = np.repeat(sums, sizes, axis=0) - model.factors[at] * x[:, None]
            g_f = np.stack([np.bincount(index, each * inner[:, k]) for k in range(rank)], axis=1) + penalty * model.factors[used]
            seen_w[used] += g_w**2
            seen_f[used] += g_f**2
            seen_c += slope.mean() ** 2
            model.weights[used] -= 2 * rate * g_w / np.sqrt(seen_w[used])
            model.factors[used] -= rate * g_f / np.sqrt(seen_f[used])
            model.constant -= rate * slope.mean() / math.sqrt(seen_c)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), examples: int = 8000) -> FactorisationMachine:
    """Fit the machine to at most ``examples`` labelled documents.

    ``labels`` has doc_id and quality (0 or 1; rows without one are left out). The examples are chosen by a
    hash of doc_id, which bounds what the fit needs; only their features, not their texts, leave the tasks.
    """
    of = labels.filter("quality is not null").select(F.col("doc_id").alias("_doc_id"), F.col("quality").cast("int").alias("_quality"))
    few = of.orderBy(F.xxhash64("_doc_id"), "_doc_id", "_quality").limit(examples)
    rows = docs.join(F.broadcast(few), F.col("doc_id") == F.col("_doc_id")).select("_doc_id", "_quality", F.col("text").alias("_text"), *metadata)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(metadata)
        for batch in batches:
            found = [features.of(t.as_py(), m) for t, m in zip(batch.column("_text"), metadata_rows(batch, metadata), strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("_doc_id").cast(pa.int64()), batch.column("_quality"), pa.array([p.tobytes() for p, _ in found], pa.binary()), pa.array([v.tobytes() for _, v in found], pa.binary()),
            ], ["doc_id", "quality", "places", "weights"])

    found = rows.mapInArrow(described, "doc_id long, quality int, places binary, weights binary").collect()
    found.sort(key=lambda r: (r["doc_id"], r["quality"], bytes(r["places"])))
    texts = [(np.frombuffer(r["places"], np.int32), np.frombuffer(r["weights"], np.float32)) for r in found]
    return fit(texts, [r["quality"] for r in found], Features(metadata).places)


def metadata_rows(batch: pa.RecordBatch, metadata: Sequence[str]) -> list[tuple]:
    """The metadata values of each row."""
    return list(zip(*(batch.column(c).to_pylist() for c in metadata), strict=True)) if metadata else [()] * batch.num_rows


def score_quality(docs: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = ()) -> DataFrame:
    """(doc_id, score) of every whole text: the nearer to 1, the likelier it is good.

    Null texts are empty, and an empty text has a score, too. ``metadata`` must be as in the fit. Rows
    that repeat a doc_id are scored one by one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed: places times factors

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, machine = Features(metadata), sent.value
        for batch in batches:
            scores = []
            rows = list(zip(batch.column("_text"), metadata_rows(batch, metadata), strict=True))
            for first in range(0, len(rows), 256):
                scores.append(machine.score(*joined([features.of(t.as_py(), m) for t, m in rows[first : first + 256]])))
            yield pa.RecordBatch.from_arrays([batch.column("_doc_id"), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("_doc_id"), F.col("text").alias("_text"), *metadata).mapInArrow(scored, "doc_id long, score double")
