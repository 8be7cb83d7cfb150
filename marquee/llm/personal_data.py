"""Find personal data: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns with checks (Luhn, value ranges, digit counts) find the sure cases.
Looser patterns propose more spans, of which many are something else. No labelled spans
are needed to tell: several weak labelers vote on each candidate (a
gazetteer of prefixes and endings, words in front of it, its grouping, what it touches), and expectation-
maximisation estimates from all candidates how reliable each labeler is. Strict spans, which are nearly always right, keep it
from taking true for false. Its probabilities then train a logistic classifier of the votes and of features of the span
itself, which decides about the loose candidates. Strict spans always stay.

All work on rows is DataFrame expressions. Votes take few distinct values, so only their
counts reach the driver, however many candidates there are.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import same, stored

KINDS = ("email", "ip", "card", "phone")

#: Strict patterns. Possessive groups keep the regex engine from recursing on long runs; they match the same text.
STRICT = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Looser patterns: addresses with "at" spelt out, IP addresses of version 6, other separators, numbers without a country code.
LOOSE = {
    "email": r"[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
    "ip": r"(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}",
    "card": r"[0-9]{4}(?:[ ./_-]{1,2}[0-9]{4}){3}",
    "phone": r"\(?[0-9]{3,4}\)?[ ./-]{1,2}[0-9]{3,4}[ .-][0-9]{3,5}",
}
#: What a text must hold for its kind's patterns to be worth trying.
HINT = {"email": r"@|[\[(]at[\])]", "ip": r"[0-9]\.[0-9]|:[0-9A-Fa-f]{1,4}:", "card": r"[0-9]{4}|[0-9][ -][0-9]", "phone": r"[0-9][ ().0-9/-]{3}"}
#: Endings and prefixes that are common for each kind.
GAZETTEER = {
    "email": r"(?i)(?:\.|dot[\])] ?)(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|ch|at|nl)$", "ip": r"^(?:10|127|172|192|2001|fe80|fd[0-9a-f]{2})[.:]",
    "card": r"^[3-6]", "phone": r"^\+?(?:1|33|34|39|4[134579])[ (.-]|^\(?0",
}
#: Words that announce each kind within 30 characters before it.
CONTEXT = {"email": r"(?i)mail|contact|write", "ip": r"(?i)\bip\b|host|server|addr", "card": r"(?i)card|visa|credit|pay", "phone": r"(?i)phone|\btel|call|fax|mobile"}
#: Groupings as people write them.
SHAPE = {"email": r"^[A-Za-z0-9]", "ip": r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$", "card": r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$", "phone": r"[0-9]{3}[ .-][0-9]{4}$|\)"}
#: Usual lengths.
LENGTH = {"email": (8, 50), "ip": (7, 39), "card": (16, 23), "phone": (9, 20)}
LABELERS = ("gazetteer", "context", "shape", "apart")
FEATURES = ("length", "varied")
#: How sure a strict span is to be right.
SURE = 0.98


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    n = F.char_length(digits)

    def weighed(k: Column) -> Column:
        d = F.substring(digits, n - k, F.lit(1)).cast("int")
        return F.when(k % 2 == 1, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), weighed), F.lit(0), lambda a, x: a + x) % 10 == 0


def checked(kind: Column, value: Column) -> Column:
    """Whether a match of a strict pattern passes its kind's check."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.char_length(digits)
    bare = lambda p: F.regexp_replace(p, "^0+", "")
    part = lambda p: (F.char_length(bare(p)) <= 3) & (F.concat(F.lit("0"), F.substring(bare(p), 1, 3)).cast("int") <= 255)
    return (
        F.when(kind == "ip", F.forall(F.split(value, r"\."), part))
        .when(kind == "card", F.when(n.between(16, 19), luhn(digits)).otherwise(False))
        .when(kind == "phone", n.between(8, 15))
        .otherwise(True)
    )


def matches(docs: DataFrame) -> DataFrame:
    """(doc_id, _text, kind, strict, start, end, value, before) of all matches of all patterns.

    Splitting a text at a pattern gives what lies between its matches, so the lengths of
    both, added up in order, give the places.
    """
    text = F.coalesce("text", F.lit(""))

    def found(kind: str, pattern: str, strict: bool) -> Column:
        pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
        none = F.array().cast("array<struct<gap:string,value:string>>")
        return F.struct(F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), F.when(text.rlike(HINT[kind]), pairs).otherwise(none).alias("pairs"))

    kinds = [found(k, p, s) for patterns, s in ((STRICT, True), (LOOSE, False)) for k, p in patterns.items()]
    some = docs.filter(text.rlike(r"[0-9@]|[\[(]at[\])]|:")).select("doc_id", F.xxhash64("text").alias("_text"), F.explode(F.array(*kinds)).alias("m"))
    rows = some.select("doc_id", "_text", "m.kind", "m.strict", F.posexplode("m.pairs").alias("nth", "pair")).filter("pair.value is not null")
    # Rows that repeat a document, text and all, make the same matches.
    rows = rows.distinct().select("*", F.char_length("pair.gap").alias("_gap"), F.char_length("pair.value").alias("_length"))
    so_far = Window.partitionBy("doc_id", "_text", "kind", "strict").orderBy("nth")
    end = F.sum(F.col("_gap") + F.col("_length")).over(so_far)
    return rows.select(
        "doc_id", "_text", "kind", "strict", (end - F.col("_length")).alias("start"), end.alias("end"),
        F.col("pair.value").alias("value"), F.substring("pair.gap", -30, 30).alias("before"),
    )


def votes(spans: DataFrame) -> DataFrame:
    """Add a column for each labeler (1 for, 0 against) and for each feature of the span.

    No context counts against, weakly, as its reliability will tell.
    """
    of = lambda values: F.coalesce(*(F.when(F.col("kind") == k, v) for k, v in values.items())).cast("int")
    match = lambda patterns, c: of({k: F.col(c).rlike(p) for k, p in patterns.items()})
    length = F.char_length("value")
    return spans.select(
        "*", match(GAZETTEER, "value").alias("v_gazetteer"), match(CONTEXT, "before").alias("v_context"), match(SHAPE, "value").alias("v_shape"),
        (~F.col("before").rlike(r"[A-Za-z0-9.,:_/-]$")).cast("int").alias("v_apart"),
        of({k: length.between(low, high) for k, (low, high) in LENGTH.items()}).alias("f_length"),
        (F.size(F.array_distinct(F.split(F.regexp_replace("value", r"[^A-Za-z0-9]", ""), ""))) > 4).cast("int").alias("f_varied"),
    )


def reliabilities(counts: dict[tuple[int, ...], int], steps: int = 100) -> dict[tuple[int, ...], float]:
    """Probability that a candidate is personal data, by its votes and whether it is a strict span (the first entry), by expectation-maximisation.

    Labelers are taken as independent given the truth, each with its own rates of voting for
    true and for false spans. A labeler never counts against what it votes for: where its rate for false spans
    comes out higher, it has no say.
    """
    total, n = sum(counts.values()), len(next(iter(counts))) - 1
    prior, yes, no = 0.5, [0.7] * n, [0.2] * n
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(steps):
        for v in counts:
            true = prior * math.prod(p if x else 1 - p for x, p in zip(v[1:], yes, strict=True))
            false = (1 - prior) * math.prod(p if x else 1 - p for x, p in zip(v[1:], no, strict=True))
            chance[v] = SURE if v[0] else true / (true + false)
        loose = sum(c for v, c in counts.items() if not v[0])
        prior = (sum(c * chance[v] for v, c in counts.items() if not v[0]) + 1) / (loose + 2)
        mass = sum(c * chance[v] for v, c in counts.items())
        for k in range(n):
            voted = sum(c * chance[v] for v, c in counts.items() if v[k + 1])
            against = sum(c * (1 - chance[v]) for v, c in counts.items() if v[k + 1])
            yes[k], no[k] = (voted + 1.4) / (mass + 2), (against + 0.4) / (total - mass + 2)
            if yes[k] < no[k]:
                yes[k] = no[k] = (voted + against + 1) / (total + 2)
    return chance


def train_classifier(counts: dict[tuple[int, ...], int], chance: dict[tuple[int, ...], float], steps: int = 500) -> list[float]:
    """Weights (the first is the constant) of a logistic regression of the probabilities on votes and features.

    ``counts`` has the features after the votes, ``chance`` the votes alone. Whether a span is strict is not an input.
    """
    n = len(next(iter(chance)))
    weights, total = [0.0] * len(next(iter(counts))), sum(counts.values())
    for _ in range(steps):
        slope = [-0.001 * w for w in weights]
        for v, c in counts.items():
            p = 1 / (1 + math.exp(-weights[0] - sum(w for w, x in zip(weights[1:], v[1:], strict=True) if x)))
            for k, x in enumerate((1, *v[1:])):
                slope[k] += x * c * (chance[v[:n]] - p) / total
        weights = [w + 2 * s for w, s in zip(weights, slope, strict=True)]
    return weights


def classifier(seen: dict[tuple[int, ...], int]) -> list[float]:
    """Weights for one kind, from how many candidates have each (strict, votes..., features...)."""
    by_votes: dict[tuple[int, ...], int] = defaultdict(int)
    for v, c in seen.items():
        by_votes[v[: len(LABELERS) + 1]] += c
    return train_classifier(seen, reliabilities(by_votes))


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, _text, base, spans) of every document: arrays of (kind, start, end), in that order.

    ``base`` has the spans of the strict patterns that pass their checks, ``spans`` these and the
    loose candidates that the classifier takes for personal data, where they overlap no strict
    span. Places count code points, from 0, the end exclusive. Null texts have none. Rows that
    share a doc_id are told apart by their texts.
    """
    found = stored(votes(matches(docs).filter(~F.col("strict") | checked(F.col("kind"), F.col("value")))), "candidates")
    names = [*(f"v_{name}" for name in LABELERS), *(f"f_{name}" for name in FEATURES)]
    counts: dict[str, dict[tuple[int, ...], int]] = defaultdict(dict)
    for r in found.groupBy("kind", F.col("strict").cast("int").alias("sure"), *names).count().collect():  # 4 kinds of 128 vectors at most
        counts[r["kind"]][tuple(r[n] for n in ("sure", *names))] = r["count"]
    taken = F.lit(False)
    for kind, seen in counts.items():
        weights = classifier(seen)
        score = sum((w * F.col(n) for w, n in zip(weights[1:], names, strict=True)), F.lit(weights[0]))
        taken = taken | (F.col("kind") == kind) & (score > 0)

    span = F.struct(F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("of"), "start", "end", "kind")
    both = found.filter(F.col("strict") | taken).groupBy("doc_id", "_text").agg(
        F.array_sort(F.collect_list(F.when(F.col("strict"), span))).alias("base"), F.array_sort(F.collect_list(F.when(~F.col("strict"), span))).alias("more")
    )
    apart = F.filter("more", lambda a: ~F.exists("base", lambda b: (a.start < b.end) & (b.start < a.end)))
    both = both.select("doc_id", "_text", "base", F.array_sort(F.concat("base", apart)).alias("spans"))
    every = docs.select("doc_id", F.xxhash64("text").alias("_text"))
    none = F.array().cast(both.schema["base"].dataType)
    return every.join(both, same(every, both, ["doc_id", "_text"]), "left").select(
        every["doc_id"], every["_text"], F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans")
    )


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def mask(docs: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind in brackets; other columns stay as they were."""
    found = personal_data(docs).filter(F.size("spans") > 0).distinct().withColumnsRenamed({"doc_id": "_doc_id", "_text": "_of", "base": "_base", "spans": "_spans"})
    joined = docs.join(found, docs["doc_id"].eqNullSafe(F.col("_doc_id")) & (F.xxhash64(docs["text"]) == F.col("_of")), "left")
    by_start = F.array_sort(F.transform("_spans", lambda s: F.struct(s.start, s.end, s.kind)))
    none = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    cut = lambda a, s: F.substring(docs["text"], (a.at + 1).cast("int"), F.greatest(s.start - a.at, F.lit(0)).cast("int"))
    step = lambda a, s: F.when(s.start < a.at, a).otherwise(F.struct(F.concat(a.done, cut(a, s), F.lit("["), s.kind, F.lit("]")).alias("done"), s.end.alias("at")))
    masked = F.aggregate(by_start, none, step, lambda a: F.concat(a.done, F.substring(docs["text"], (a.at + 1).cast("int"), F.char_length(docs["text"]))))
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), docs["text"]).otherwise(masked)).select(*docs.columns)
