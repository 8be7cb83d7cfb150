"""Align the tokens of two tokenizers and count, over a corpus, which of them meet.

Both tokenizers cut one text, so their tokens cover the same bytes. Where both end a token, a group ends; inside a
group, a token of one is linked to each token of the other that shares a byte with it. The count of a pair of ids is the
number of documents that hold it linked.

1. Each task aligns its documents and adds up, for each pair, how many of them hold it.
2. Pairs fall into segments by a hash. A minimal perfect hash over a segment's distinct pairs numbers them without gaps, at about
   three bits a pair. Counts are then plain vectors, indexed by that number, and are summed in a tree:
   first over branches of tasks, then over the branches. The pair itself is kept at its number, to tell pairs that were never seen.
3. A second pass aligns the documents again and looks up their pairs' counts.

Neither tokenizer merges across the white space before a word (which is checked against the vocabulary), so texts are aligned
word by word, and words that a task has seen are not aligned again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.tables import stored
from marquee.llm.tokenizing import byte_values, word_encoder

SEGMENTS = 256
UNITS_AT_ONCE = 2000
#: Pairs whose counts are sent to all tasks at once, at 16 bytes each; more pairs take more passes.
PAIRS_AT_ONCE = 12_000_000
#: A blank or line end before a word, the word, and white space that ends the text.
UNITS = re.compile(r"[ \n]+[^ \n]+(?:[ \n]+\Z)?")
#: Other white space, or the character that the quick cut uses: such texts are aligned in one piece.
UNUSUAL = re.compile(r"[^\S \n]|\x00")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")

PART = pa.schema([("segment", pa.int32()), ("part", pa.int32()), ("pairs", pa.binary()), ("counts", pa.binary())])
HASHES = pa.schema([("segment", pa.int32()), ("n", pa.int64()), ("levels", pa.list_(pa.binary())), ("pairs", pa.binary())])
VECTOR = pa.schema([("segment", pa.int32()), ("vector", pa.binary())])
SQL_TYPES = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary", pa.list_(pa.binary()): "array<binary>", pa.string(): "string"}


def sql(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {SQL_TYPES[f.type]}" for f in schema)


def mixed(pairs: np.ndarray, level: int) -> np.ndarray:
    """A hash of each pair, another one for each level."""
    x = pairs.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def segment_of(pairs: np.ndarray) -> np.ndarray:
    return (mixed(pairs, 99) % np.uint64(SEGMENTS)).astype(np.int32)


class PerfectHash:
    """Numbers ``n`` known keys from 0 to n - 1.

    Each level has twice as many bits as keys left. Keys that are alone at their bit stay there and
    are numbered by the set bits before it; the others go on to the next level.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels  # of 0 and 1, a byte each while in use
        self.ranks = []
        before = 0
        for bits in levels:
            self.ranks.append(before + np.cumsum(bits, dtype=np.int64) - bits)
            before += int(bits.sum())

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 2 * len(keys) + 1
            at = (mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone.astype(np.uint8))
            keys = keys[~alone[at]]
        return cls(levels)

    def packed(self) -> list[bytes]:
        return [np.append(np.packbits(bits), np.uint8(len(bits) % 8)).tobytes() for bits in self.levels]

    @classmethod
    def unpacked(cls, levels: list[bytes]) -> PerfectHash:
        found = []
        for level in levels:
            data = np.frombuffer(level, np.uint8)
            over = int(data[-1])
            found.append(np.unpackbits(data[:-1])[: 8 * (len(data) - 1) - (8 - over if over else 0)])
        return cls(found)

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys; a key that was not known gets any number, or -1."""
        found, going = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            at = (mixed(keys[going], level) % np.uint64(len(bits))).astype(np.int64)
            here = bits[at] == 1
            found[going[here]] = ranks[at[here]]
            going = going[~here]
        return found


class Aligner:
    """Aligns the tokens of units: a word with the white space before it, or a whole text.

    ``known`` keeps what was found, for up to ``most_units`` units and those of the texts at hand.
    """

    def __init__(self, tokenizer_json: str, piece_model: bytes, most_units: int = 1_100_000):
        self.known: dict[str, tuple[str, int, int, int, bytes] | None] = {}
        self.most_units = most_units
        self.a = word_encoder(tokenizer_json)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        letters = byte_values()
        vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        hexed = [BYTE_PIECE.fullmatch(p) for p in pieces]
        self.b_bytes = [bytes([int(m[1], 16)]) if m else p.replace("▁", " ").encode() for p, m in zip(pieces, hexed, strict=True)]
        # No piece may reach over the white space that begins a word.
        self.by_word = not any(re.search(r"[^▁]▁|\n", p) for p in pieces)
        written = lambda n, end: np.array([f"{i}{end}" for i in range(n)], object)
        self.sizes = [np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes)]
        self.inner = [written(len(table), ",") for table in (self.a_bytes, self.b_bytes)]
        self.last = [written(len(self.a_bytes), "|"), written(len(self.b_bytes), ";")]

    def units(self, text: str) -> list[str]:
        """A blank and the text in pieces that no token crosses; none for an empty text."""
        if not text:
            return []
        text = " " + text
        if not self.by_word or UNUSUAL.search(text):
            return [text]
        if "  " in text or " \n" in text or "\n " in text or "\n\n" in text or text[-1] in " \n":
            return UNITS.findall(text) or [text]
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:]

    def learn(self, texts: Iterable[Iterable[str]]) -> None:
        """Align all units of these texts that are not in ``known``."""
        if len(self.known) > self.most_units:
            self.known.clear()
        new = [u for u in set().union(*texts) if u not in self.known]
        self.known.update(zip(new, self.align(new), strict=True))

    def align(self, units: list[str]) -> list[tuple[str, int, int, int, bytes] | None]:
        """For each unit (groups as text, ids of the first, ids of the second, groups, linked pairs), or None where the tokens' bytes are not the unit's."""
        open_ended = {i for i, u in enumerate(units) if u[-1].isspace()}  # more white space after them would change their tokens
        found = dict(zip((i for i in range(len(units)) if i not in open_ended), self.align_joined([u for i, u in enumerate(units) if i not in open_ended]), strict=True))
        return [self.align_joined([u])[0] if i in open_ended else found[i] for i, u in enumerate(units)]

    def align_joined(self, units: list[str]) -> list[tuple[str, int, int, int, bytes] | None]:
        """:meth:`align` for units that may follow each other in one text, which is faster to encode than many."""
        if len(units) > UNITS_AT_ONCE:
            return [x for i in range(0, len(units), UNITS_AT_ONCE) for x in self.align_joined(units[i : i + UNITS_AT_ONCE])]
        if not units:
            return []
        text = "".join(units)
        data = text.encode()
        # The second tokenizer puts a blank of its own first, which only a text with one needs.
        ids = self.a(text), self.b.encode(text[1:], num_threads=1) if text[0] == " " else self.b.encode(text, num_threads=1)[1:]
        whole = all(b"".join(map(table.__getitem__, i)) == data for table, i in zip((self.a_bytes, self.b_bytes), ids, strict=True))
        ids = [np.array(i, np.int64) for i in ids]
        ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids, strict=True)]
        edges = np.cumsum([len(u) for u in units] if text.isascii() else [len(u.encode()) for u in units])
        if whole:
            marks = np.zeros(len(data) + 1, np.int8)  # 1 where the first ends a token, 2 where the second does, 3 for both
            marks[ends[0]] = 1
            marks[ends[1]] += 2
            whole = bool((marks[edges] == 3).all())
        if not whole:
            half = len(units) // 2
            return self.align_joined(units[:half]) + self.align_joined(units[half:]) if half else [None]
        # Between two ends of either kind, one token of each lies.
        points, cuts = np.flatnonzero(marks), np.flatnonzero(marks == 3)
        pairs = (ids[0][np.searchsorted(ends[0], points)] << 32 | ids[1][np.searchsorted(ends[1], points)]).tobytes()
        group = [np.searchsorted(cuts, e) for e in ends]
        said = [np.where(marks[e] == 3, last[i], inner[i]) for e, i, last, inner in zip(ends, ids, self.last, self.inner, strict=True)]
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        said = np.concatenate(said)[order].tolist()
        to = [np.searchsorted(e, edges, "right") for e in (*ends, cuts, points)]
        n_a, n_b, n_groups = (np.diff(t, prepend=0).tolist() for t in to[:3])
        texts, links = (to[0] + to[1]).tolist(), (8 * to[3]).tolist()
        return [
            ("".join(said[s:e])[:-1], a, b, g, pairs[i:j])
            for s, e, a, b, g, i, j in zip([0, *texts], texts, n_a, n_b, n_groups, [0, *links], links)
        ]


@lru_cache(maxsize=1)
def kept_aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """One aligner for each Python worker, kept between tasks and passes."""
    return Aligner(tokenizer_json, piece_model)


def tasks_aligner(spark, tokenizer_json: str, piece_model: bytes) -> Callable[[], Aligner]:
    """A function for tasks that returns their aligner; the files (a few MB) travel once per executor."""
    sent = spark.sparkContext.broadcast((tokenizer_json, piece_model))
    return lambda: kept_aligner(*sent.value)


def counted(texts: DataFrame, aligner: Callable[[], Aligner]) -> DataFrame:
    """(segment, part, pairs, counts): for each task and segment, the pairs that its documents hold and how many hold each."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner()
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def rows() -> pa.RecordBatch:
            of = segment_of(pairs)
            order = np.argsort(of, kind="stable")
            parts = np.split(order, np.flatnonzero(np.diff(of[order])) + 1)
            part = TaskContext.get().partitionId()
            return pa.RecordBatch.from_pylist([{"segment": int(of[p[0]]), "part": part, "pairs": pairs[p].tobytes(), "counts": counts[p].tobytes()} for p in parts], PART)

        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                texts = [set(align.units(t)) for t in batch.column("text").slice(first, 1000).to_pylist()]
                align.learn(texts)
                held = [[align.known[u] for u in units] for units in texts]
                held = [b"" if None in mine else b"".join([m[4] for m in mine]) for mine in held]
                every = np.frombuffer(b"".join(held), np.int64)
                doc = np.repeat(np.arange(len(held)), [len(h) // 8 for h in held])
                distinct, index = np.unique(every, return_inverse=True)
                once = np.unique(doc * max(1, len(distinct)) + index) % max(1, len(distinct))
                pairs, index = np.unique(np.concatenate([pairs, distinct]), return_inverse=True)
                counts = np.bincount(index, np.concatenate([counts, np.bincount(once, minlength=len(distinct))]), len(pairs)).astype(np.int64)
                if len(pairs) > 4_000_000:
                    yield rows()
                    pairs, counts = pairs[:0], counts[:0]
        if len(pairs):
            yield rows()

    return texts.mapInArrow(found, sql(PART))


def numbered_pairs(parts: DataFrame) -> DataFrame:
    """(segment, n, levels, pairs): each segment's perfect hash, and its pairs in the order of their numbers."""

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, segment = np.zeros(0, np.int64), None
        for batch in batches:
            segment = batch.column("segment")[0].as_py()
            keys = np.unique(np.concatenate([keys, *(np.frombuffer(p.as_buffer(), np.int64) for p in batch.column("pairs"))]))
        numbers = PerfectHash.of(keys)
        ordered = np.zeros_like(keys)
        ordered[numbers.index(keys)] = keys
        yield pa.RecordBatch.from_pylist([{"segment": segment, "n": len(keys), "levels": numbers.packed(), "pairs": ordered.tobytes()}], HASHES)

    return parts.groupBy("segment").applyInArrow(built, sql(HASHES))


def summed_counts(parts: DataFrame, hashes: DataFrame, branches: int) -> DataFrame:
    """(segment, vector): documents by pair number, summed over the parts of each branch and then over the branches."""

    def branch(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return VECTOR.empty_table()
        numbers = PerfectHash.unpacked(right.column("levels")[0].as_py())
        total = np.zeros(right.column("n")[0].as_py(), np.int64)
        for pairs, counts in zip(left.column("pairs"), left.column("counts"), strict=True):
            total[numbers.index(np.frombuffer(pairs.as_buffer(), np.int64))] += np.frombuffer(counts.as_buffer(), np.int64)
        return pa.Table.from_pylist([{"segment": left.column("segment")[0].as_py(), "vector": total.tobytes()}], VECTOR)

    def trunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, segment = None, None
        for batch in batches:
            segment = batch.column("segment")[0].as_py()
            for vector in batch.column("vector"):
                mine = np.frombuffer(vector.as_buffer(), np.int64)
                total = mine.copy() if total is None else total + mine
        yield pa.RecordBatch.from_pylist([{"segment": segment, "vector": total.tobytes()}], VECTOR)

    dealt = parts.withColumn("branch", F.col("part") % branches)
    functions = hashes.select("segment", "n", "levels", F.explode(F.sequence(F.lit(0), F.lit(branches - 1))).alias("branch"))
    sums = dealt.groupBy("segment", "branch").cogroup(functions.groupBy("segment", "branch")).applyInArrow(branch, sql(VECTOR))
    return sums.groupBy("segment").applyInArrow(trunk, sql(VECTOR))


def pair_counts(texts: DataFrame, aligner: Callable[[], Aligner]) -> DataFrame:
    """(segment, n, levels, pairs, vector) of all linked pairs of the corpus, stored."""
    parts = stored(counted(texts, aligner), "pair-parts")
    last = parts.agg(F.max("part")).first()[0] or 0
    hashes = stored(numbered_pairs(parts), "pair-numbers")
    return stored(hashes.join(summed_counts(parts, hashes, int((last + 1) ** 0.5)), "segment"), "pair-counts")


def highest_counts(table: DataFrame) -> np.ndarray:
    """The highest count of each id of the first tokenizer, by id: as many numbers as its vocabulary has."""
    kind = pa.schema([("a", pa.int64()), ("most", pa.int64())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, vector in zip(batch.column("pairs"), batch.column("vector"), strict=True):
                a, index = np.unique(np.frombuffer(pairs.as_buffer(), np.int64) >> 32, return_inverse=True)
                most = np.zeros(len(a), np.int64)
                np.maximum.at(most, index, np.frombuffer(vector.as_buffer(), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(most)], schema=kind)

    rows = table.select("pairs", "vector").mapInArrow(found, sql(kind)).groupBy("a").agg(F.max("most").alias("most")).collect()
    best = np.zeros(max((r["a"] for r in rows), default=-1) + 1, np.int64)
    for r in rows:
        best[r["a"]] = r["most"]
    return best


class Counts:
    """Looks up the counts of pairs in some segments."""

    def __init__(self, rows: list[Row]):
        self.of = {r["segment"]: (PerfectHash.unpacked([bytes(x) for x in r["levels"]]), np.frombuffer(r["pairs"], np.int64), np.frombuffer(r["vector"], np.int64)) for r in rows}

    def __call__(self, pairs: np.ndarray) -> np.ndarray:
        """Each pair's count; 0 for pairs of other segments and for any that the corpus does not have."""
        distinct, back = np.unique(pairs, return_inverse=True)
        found, of = np.zeros(len(distinct), np.int64), segment_of(distinct)
        order = np.argsort(of, kind="stable")
        for some in np.split(order, np.flatnonzero(np.diff(of[order])) + 1):
            if len(some) and int(of[some[0]]) in self.of:
                numbers, known, vector = self.of[int(of[some[0]])]
                at = numbers.index(distinct[some])
                found[some] = np.where((at >= 0) & (known[at] == distinct[some]), vector[at], 0)
        return found[back]


ALIGNED = pa.schema([
    ("doc_id", pa.int64()), ("row", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
    ("n_best", pa.int64()), ("count_sum", pa.int64()), ("groups", pa.string()),
])


def looked_up(texts: DataFrame, aligner: Callable[[], Aligner], rows: list[Row], best: np.ndarray, groups: Callable[[str], str]) -> DataFrame:
    """Align every document again, with the sums over its links' counts."""
    sent = texts.sparkSession.sparkContext.broadcast((rows, best))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, counts, highest = aligner(), Counts(sent.value[0]), sent.value[1]
        known: dict[str, tuple | None] = {}  # with the sums over the counts of each unit's links
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                if len(known) > align.most_units:
                    known.clear()
                texts = [align.units(t) for t in part.column("text").to_pylist()]
                align.learn(texts)
                new = [(u, align.known[u]) for u in set().union(*texts) if u not in known]
                known.update((u, None) for u, got in new if got is None)
                new = [(u, got) for u, got in new if got is not None]
                if new:
                    pairs = np.frombuffer(b"".join(got[4] for _, got in new), np.int64)
                    sizes = np.array([len(got[4]) // 8 for _, got in new])
                    n, starts = counts(pairs), np.cumsum(sizes) - sizes
                    sums, tops = np.add.reduceat(n, starts).tolist(), np.add.reduceat((n > 0) & (n == highest[pairs >> 32]), starts, dtype=np.int64).tolist()
                    known.update((u, (*got[:4], t, s)) for (u, got), t, s in zip(new, tops, sums, strict=True))
                out = []
                for units in texts:
                    mine = [known[u] for u in units]
                    if not mine or None in mine:
                        out.append((0, 0, 0, 0, 0, 0, ""))
                        continue
                    said, a, b, cuts, top, total = zip(*mine, strict=True)
                    a, b, cuts = sum(a), sum(b), sum(cuts)
                    out.append((a, b, cuts, a + b - cuts, sum(top), sum(total), groups(";".join(said))))
                columns = [pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), list(ALIGNED)[2:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("row"), *columns], schema=ALIGNED)

    return texts.mapInArrow(found, sql(ALIGNED))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def align_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes, digest: bool = False, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """A row per document: its tokens in both tokenizers, the groups they form, and how common its links are in the corpus.

    ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3`` (with ``digest``, its SHA-256), ``n_links`` counts the pairs of occurrences
    that share a byte, ``count_sum`` adds up their counts, and ``n_best`` counts the links that no other partner of
    their first id surpasses. Null and empty texts, and texts that a tokenizer does not give back byte for byte, have no tokens: zeros and
    an empty text. Rows that repeat a doc_id count as documents of their own.
    """
    aligner = tasks_aligner(docs.sparkSession, tokenizer_json, piece_model)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0).cast("long").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    table = pair_counts(texts, aligner)
    best = highest_counts(table)
    shown = sha256 if digest else str
    sizes = sorted((r["segment"], r["n"]) for r in table.select("segment", "n").collect())  # a row per segment
    shares: list[list[int]] = [[]]
    room = pairs_at_once
    for segment, n in sizes:
        if n > room and shares[-1]:
            shares.append([])
            room = pairs_at_once
        shares[-1].append(segment)
        room -= n
    if len(shares) > 1:
        texts = texts.withColumn("row", F.monotonically_increasing_id())
        texts = stored(texts, "numbered-texts")
    found = [looked_up(texts, aligner, table.filter(F.col("segment").isin(share)).collect() if share else [], best, shown) for share in shares]
    if len(found) == 1:
        return found[0].drop("row")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    same = [F.first(c).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links")]
    return every.groupBy("doc_id", "row").agg(*same, F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"), F.first("groups").alias("groups")).drop("row")
