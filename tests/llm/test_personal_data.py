"""Personal data against plain Python; all addresses and numbers are made up for the test."""

import random
import re

from marquee.llm import personal_data


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain_base(text):
    text, found = text or "", []
    for kind, pattern in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([\x20-]?[0-9])+"),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0, "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}
            if good[kind]:
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(found)


TEXTS = [
    None, "", "nothing here", "mail: a.b@c.org, x@y and é👍 b@mail7.example.com.", "a@b.cd_x@e.fg", "10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 001.002.003.0255",
    "card 4539 1488 0343 6467 or 4539148803436468, 4539-1488-0343-6467-1", "call +1 (017) 555-7713, +49 30 1234567 or + 1 2; +123 (", "1 2 3 4 " * 3000, "9" * 20000, "9.9" * 3000,
    "+1 (017) 555-7713" * 2, "phone (030) 555-7713 or write to jo[at]post.example.com", "0.0.0.0@1.1.1.1", "99999999999999999001.1.1.1",
]


def test_base_spans(spark):
    rows = [(i, t, "s") for i, t in enumerate(TEXTS)] + [(3, "b@c.de", "s"), (3, TEXTS[3], "s"), (None, "x b@c.de", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = personal_data.personal_data(docs).select("doc_id", personal_data.listed("base").alias("base"), personal_data.listed("spans").alias("spans")).collect()
    assert sorted((repr(r["doc_id"]), r["base"]) for r in found) == sorted((repr(i), plain_base(t)) for i, t, _ in rows)
    assert all(set(filter(None, r["base"].split(","))) <= set(r["spans"].split(",")) for r in found)
    masked = {r["doc_id"]: r for r in personal_data.mask(docs.filter("doc_id <> 3")).collect()}
    assert masked[4]["text"] == "[email]_x@e.fg" if plain_base(TEXTS[4]) == "email:0:6" else masked[4]["text"].startswith("[email]")
    assert masked[2] == (2, "nothing here", "s") and masked[0]["text"] is None
    assert personal_data.personal_data(docs.limit(0)).count() == 0


def test_reliabilities_find_the_bad_labeler():
    """Three labelers that agree and one that votes at random: the votes of the first three decide."""
    counts = {(0, a, b, c, d): 90 if a == b == c else 5 for a in (0, 1) for b in (0, 1) for c in (0, 1) for d in (0, 1)}
    chance = personal_data.reliabilities(counts)
    assert chance[0, 1, 1, 1, 0] > 0.9 and chance[0, 0, 0, 0, 1] < 0.1 and abs(chance[0, 1, 1, 1, 0] - chance[0, 1, 1, 1, 1]) < 0.05
    weights = personal_data.train_classifier(counts, chance)
    assert weights[0] < 0 < min(weights[1:4]) and abs(weights[4]) < 0.5


def test_strict_spans_keep_their_class():
    """Addresses in which hardly any labeler has a say still score high, and so do others that look the same."""
    counts = {(1, 0, 0, 1, 1, 1, 1): 170, (1, 1, 0, 1, 1, 1, 1): 10, (0, 0, 0, 0, 0, 1, 1): 40}
    weights = personal_data.classifier(counts)
    score = lambda *v: weights[0] + sum(w for w, x in zip(weights[1:], v, strict=True) if x)
    assert score(0, 0, 1, 1, 1, 1) > 2 and score(0, 0, 0, 0, 1, 1) < 0


def test_spans_without_a_strict_form_are_added(spark):
    rng = random.Random(4)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    name = lambda: "".join(rng.choice("abcdeklmnor") for _ in range(7))
    texts = [f"Please call +49 {number(3)} {number(3)}-{number(4)} or write to {name()}@{name()}.com today" for _ in range(60)]
    personal = [f"Please call 0{number(2)} {number(3)}-{number(4)} today" for _ in range(20)] + [f"Please write to {name()} (at) {name()}.com today" for _ in range(20)]
    others = [f"part x{number(4)}/{number(4)}.{number(3)} of lot {name()}" for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts + personal + others)), "doc_id long, text string")
    found = {r["doc_id"]: len(r["spans"]) - len(r["base"]) for r in personal_data.personal_data(docs).collect()}
    assert sum(found[i] for i in range(60)) == 0
    assert sum(found[i] == 1 for i in range(60, 100)) >= 36
    assert sum(found[i] for i in range(100, 140)) <= 2
