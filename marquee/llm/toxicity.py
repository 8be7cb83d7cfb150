"""Toxicity scores from a weighted lexicon, matched in one pass over each text.

Texts are folded first, so that letters of other alphabets that look alike and
digits that stand for letters do not hide a word. The lexicon holds beginnings of
words with weights, learnt from labelled documents, and exception phrases, in which a
listed word is harmless. An Aho-Corasick automaton finds all of them at once; the
weights found, per 1,000 words of the text, give the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters of the Cyrillic and Greek alphabets and the Latin ones that they look like.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x", "ı": "i",
}
#: Digits and signs written for letters. As 1 stands for i and for l, these two count as one letter.
SUBSTITUTES = {"0": "o", "1": "i", "l": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
FOLD = str.maketrans(LOOKALIKES | SUBSTITUTES)
WORD = re.compile(r"[^\W_](?:[^\W_]|[@$](?=[^\W_]))*")

SHORTEST, LONGEST = 3, 10


def folded_words(text: str | None) -> list[str]:
    """Words of a text, in lower case and folded; signs count as letters only inside a word."""
    return [w.translate(FOLD) for w in WORD.findall((text or "").lower())]


@dataclass
class Lexicon:
    """``weights`` by folded beginning of a word, ``exceptions`` as folded phrases of two words,
    and the two numbers that turn a text's weight per 1,000 words into a score."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    slope: float = 1.0
    base: float = -3.0

    def automaton(self) -> ahocorasick.Automaton:
        """Words are matched from their beginning, which the blank before them marks."""
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(" " + entry, (len(entry) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        found.make_automaton()
        return found

    def density(self, words: list[str], automaton: ahocorasick.Automaton) -> float:
        """Weight of the entries in a text per 1,000 words, on a log scale; of several entries in one word the heaviest counts."""
        if not len(automaton) or not words:
            return 0.0
        hits: dict[int, float] = {}
        harmless: list[tuple[int, int]] = []
        for end, (length, weight) in automaton.iter(f" {' '.join(words)} "):
            at = end - length + 1
            if weight is None:
                harmless.append((at, end))
            else:
                hits[at] = max(weight, hits.get(at, 0.0))
        if harmless:
            hits = {at: w for at, w in hits.items() if not any(a <= at < b for a, b in harmless)}
        return math.log1p(1000 * sum(hits.values()) / len(words))

    def score(self, density: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.base + self.slope * density))))


def learn_lexicon(examples: Iterable[tuple[str | None, int]], least: int = 4, least_share: float = 0.01, least_weight: float = 2.5) -> Lexicon:
    """A lexicon from (text, toxic) rows.

    An entry's weight is the log of how much oftener it occurs in toxic documents. It
    needs ``least_weight`` and enough toxic documents: ``least`` and ``least_share`` of
    them, more than chance gives among so many candidates. Entries that tell most, by weight times documents, are taken first, and no
    entry is the beginning of another. A word that copies of one toxic document share
    comes before the same few words each time; such words are left out.
    """
    rows = [(folded_words(text), int(toxic)) for text, toxic in examples]
    toxic = [ws for ws, y in rows if y]
    clean = [ws for ws, y in rows if not y]
    starts = lambda ws: {w[:k] for w in set(ws) for k in range(SHORTEST, min(len(w), LONGEST) + 1)}
    bad = Counter(s for ws in toxic for s in starts(ws))
    by_chance, share = math.log(len(bad) + 1) + 2, len(toxic) / max(1, len(rows))
    bad = {s: n for s, n in bad.items() if n >= max(least, least_share * len(toxic))}
    good = Counter(s for ws in clean for s in starts(ws) if s in bad)
    weight = {s: math.log((n / len(toxic)) / ((good[s] + 0.5) / (len(clean) + 1))) for s, n in bad.items()}
    likelihood = lambda s: bad[s] * math.log(bad[s] / (bad[s] + good[s]) / share)
    weight = {s: w for s, w in weight.items() if w >= least_weight and likelihood(s) >= by_chance}
    followed: dict[str, set[str]] = {s: set() for s in weight}
    for ws in toxic:
        for w, after in zip(ws, [*ws[1:], ""], strict=False):
            for k in range(SHORTEST, min(len(w), LONGEST) + 1):
                if w[:k] in followed:
                    followed[w[:k]].add(after)
    weight = {s: w for s, w in weight.items() if len(followed[s]) >= 2 + bad[s] / 3}
    entries: dict[str, float] = {}
    begun: set[str] = set()
    for s in sorted(weight, key=lambda s: (-weight[s] * bad[s], -len(s), s)):
        before = {s[:k] for k in range(SHORTEST, len(s) + 1)}
        if s not in begun and not before & entries.keys():
            entries[s] = weight[s]
            begun |= before

    listed = lambda w: any(w[:k] in entries for k in range(SHORTEST, len(w) + 1))
    phrases = lambda ws: {f"{a} {b}" for a, b in zip(ws, ws[1:], strict=False) if listed(a) or listed(b)}
    harmless = Counter(p for ws in clean for p in phrases(ws))
    harmful = {p for ws in toxic for p in phrases(ws)} if harmless else set()
    found = Lexicon(entries, {p for p, n in harmless.items() if n >= least and p not in harmful})
    automaton = found.automaton()
    fit_score(found, [(found.density(ws, automaton), y) for ws, y in rows])
    return found


def fit_score(lexicon: Lexicon, points: list[tuple[float, int]], steps: int = 50, penalty: float = 0.05) -> None:
    """Logistic regression of the label on the density, by Newton's method."""
    a, b = -2.0, 0.0
    for _ in range(steps if points else 0):
        ga, gb, haa, hab, hbb = -penalty * a, -penalty * b, penalty, 0.0, penalty
        for x, y in points:
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * x))))
            q = p * (1 - p)
            ga, gb = ga + y - p, gb + (y - p) * x
            haa, hab, hbb = haa + q, hab + q * x, hbb + q * x * x
        det = haa * hbb - hab * hab
        da, db = (hbb * ga - hab * gb) / det, (haa * gb - hab * ga) / det
        a, b = a + max(-2.0, min(2.0, da)), b + max(-2.0, min(2.0, db))
        if abs(da) + abs(db) < 1e-6:
            break
    lexicon.base, lexicon.slope = a, max(b, 0.0)


def learn_from(docs: DataFrame, labels: DataFrame, examples_per_class: int = 2000) -> Lexicon:
    """Learn the lexicon from up to ``examples_per_class`` toxic and as many clean labelled documents.

    The sample is chosen by a hash of doc_id and bounds what the learning needs; every
    document is scored with the result. Rows without a label are left out.
    """
    of = labels.filter("toxic is not null").select(F.col("doc_id").alias("_doc_id"), "toxic")
    few = [of.filter(F.col("toxic") == y).orderBy(F.xxhash64("_doc_id"), "_doc_id").limit(examples_per_class) for y in (0, 1)]
    rows = docs.join(F.broadcast(few[0].union(few[1])), F.col("doc_id") == F.col("_doc_id")).select("doc_id", "text", "toxic")
    return learn_lexicon((r["text"], r["toxic"]) for r in sorted(rows.collect(), key=lambda r: (r["doc_id"], r["text"] or "")))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score) of every whole text; a text without words gets the score of one without entries."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            scores = [lexicon.score(lexicon.density(folded_words(t.as_py()), automaton)) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")
