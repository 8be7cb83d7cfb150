"""Benchmark leaks against a search window by window, on small rows made up for the test."""

import random
import re

from marquee.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_leaks(text, items, window):
    mine, hit, found = words(text), set(), set()
    for item_id, item in items:
        theirs = words(item)
        n = min(window, len(theirs))
        for i in range(len(theirs) - n + 1) if n else ():
            for at in range(len(mine) - n + 1):
                if mine[at : at + n] == theirs[i : i + n]:
                    hit.update(range(at, at + n))
                    found.add(str(item_id))
    return len(mine), len(hit), sorted(found)


def test_leaks(spark, monkeypatch):
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice(["a", "the", "of", "É", "b2", "x"]) for _ in range(n))
    items = [(1, some(9)), (2, some(4)), (3, "rare"), (4, "of the"), (5, None), (6, "!!"), (7, some(30)), (7, some(6)), (12, "The, OF x é a b2"), (None, "lost words here now")]
    texts = [None, "", "...", "Rare!", "é É the of", items[6][1].upper(), f"{items[0][1]}, {items[0][1]} {some(3)}", "lost words here now", *(some(n) for n in (1, 3, 40, 300, 300))]
    rows = [(i, t, "n") for i, t in enumerate(texts)] + [(3, "the second text of this id", "n"), (3, "Rare!", "n"), (None, "so rare", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_hit string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    named = [i for i in items if i[0] is not None]
    for window, block in ((5, 100_000), (3, 60)):  # 60: the windows are broadcast in several blocks
        monkeypatch.setattr(decontamination, "BLOCK_ROWS", block)
        found = sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in decontamination.leaks(docs, bench, window).collect()), key=repr)
        expected = [(d, plain_leaks(t, items, window)[0], plain_leaks(t, items, window)[1], plain_leaks(t, named, window)[2]) for d, t, _ in rows]
        assert found == sorted(expected, key=repr)
    kept = decontamination.keep_unleaked(docs, bench, 3)
    assert sorted(map(repr, kept.collect())) == sorted(repr(r) for r in docs.collect() if not plain_leaks(r["text"], items, 3)[1])
    assert decontamination.leaks(docs.limit(0), bench).count() == 0
    assert {r["n_hit"] for r in decontamination.leaks(docs, bench.limit(0)).collect()} == {0}
