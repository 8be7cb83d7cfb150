"""Line runs against a comparison of all places, on small rows made up for the test."""

import random
from collections import Counter

from marquee.llm import line_dedup

LONG = "a line of more than fifty characters that stands alone, so it counts by itself"


def plain_result(texts):
    """The texts without later copies of runs of two lines or more, and of single lines that are long, headers or footers."""
    split = [(t or "").split("\n") for t in texts]
    visible = [[i for i, line in enumerate(lines) if line.strip()] for lines in split]
    places = [(d, i) for d, at in enumerate(visible) for i in range(len(at))]
    lines = {(d, i): split[d][visible[d][i]] for d, i in places}
    often, edges = Counter(lines.values()), Counter(lines[d, i] for d, i in places if len(visible[d]) > 2 and i in (0, len(visible[d]) - 1))
    gone = set()
    for k, (d, i) in enumerate(places):
        for e, j in places[:k]:
            n = 0
            while (d, i + n) in lines and lines[d, i + n] == lines.get((e, j + n)):
                n += 1
            line = lines[d, i]
            if n > 1 or n and (len(line) >= 50 or edges[line] >= 3 and 2 * edges[line] >= often[line]):
                gone.update((d, visible[d][i + m]) for m in range(n))
    return [None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone) for d, t in enumerate(texts)]


def test_later_copies_go(spark):
    rng = random.Random(2)
    line = lambda: rng.choice(["a", "b", "c", "d", "e", " ", "", "ü", LONG])
    texts = [None, "", "\n\n", "x\ny\nz", "w\nx\ny\nz\n", LONG, f"one\n{LONG}", "a\na\na\na", *("\n".join(line() for _ in range(rng.randint(1, 12))) for _ in range(25))]
    whole = "\n".join(f"line {i}" for i in range(37))
    texts += [whole, whole, "own\n" + whole + "\nend", *[LONG] * 20]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, rank string")
    found = line_dedup.without_copied_lines(docs)
    assert found.columns == [*docs.columns, "_lines_removed"]
    assert {r["doc_id"]: r["text"] for r in found.collect()} == dict(enumerate(plain_result(texts)))
    assert line_dedup.without_copied_lines(docs.limit(0)).count() == 0
    twice = docs.filter("doc_id in (3, 4)").union(docs.filter("doc_id = 3")).union(spark.createDataFrame([(None, "p\nq", "x"), (None, "o\np\nq", "x")], docs.schema))
    assert len(line_dedup.without_copied_lines(twice).collect()) == 5


def test_short_headers_and_footers_go(spark):
    texts = [f"Our shop\nitem {i} is new\nand costs {i} coins\nCall us" for i in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["_lines_removed"]) for r in line_dedup.without_copied_lines(docs).collect()}
    assert found == {0: (texts[0], 0)} | {i: (f"item {i} is new\nand costs {i} coins", 2) for i in range(1, 5)}


def test_passages_with_blank_lines_go(spark):
    menu = "Tea\n\nCake\n \nSoup"
    docs = spark.createDataFrame([(1, f"{menu}\n\nopen on Monday"), (2, f"open on Friday\n\n{menu}")], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_dedup.without_copied_lines(docs).collect()}
    assert found == {1: f"{menu}\n\nopen on Monday", 2: "open on Friday\n\n\n "}


def test_short_lines_repeated_by_chance_stay(spark):
    texts = [f"first {i}\nOf.\nmiddle {i}\nlast {i}" for i in range(9)] + ["Of.", "Of.\nThat's all", "So\nOf.\nThat's all"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_dedup.without_copied_lines(docs).collect()}
    assert found == dict(enumerate([*texts[:-1], "So"]))
