"""Removal of repeated bytes against a search string by string, on small rows made up for the test."""

import random

import numpy as np

from marquee.llm import repeated_text

N = repeated_text.LENGTH


def plain_result(rows):
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - N + 1):
            first[data[i : i + N]] = min(doc_id, first.get(data[i : i + N], doc_id))
    out = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - N + 1):
            if first[data[i : i + N]] < doc_id:
                gone[i : i + N] = [True] * N
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (bytes(b for b, g in zip(data, gone, strict=True) if not g), len(data), sum(gone), spans)
    return out


def test_copies_go(spark, monkeypatch):
    rng = random.Random(8)
    some = lambda n: "".join(rng.choice("abcdefghij é\n") for _ in range(n))
    parts = [some(n) for n in (30, 49, 50, 51, 80, 300)]
    texts = [None, "", "a" * 49, "a" * 50, "a" * 200, "ab" * 70, "b" + "ab" * 60]
    for _ in range(60):
        texts.append("".join(rng.choice([*parts, some(rng.randint(0, 60))]) for _ in range(rng.randint(1, 6))))
    long = some(900)
    texts += [long, long, long[:400] + "X" + long[401:], long[100:], *(parts[2] + some(70) for _ in range(60)), "\0" * 60, "\0" * 70]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, kept string")
    expected = plain_result(rows)
    found = lambda: {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in repeated_text.without_repeats(docs).collect()}
    assert found() == expected
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", 3000)
    triggers = np.unique(np.concatenate([repeated_text.phrases(t.encode(), np.zeros(0, np.uint64))[2] for t in texts if t]))
    monkeypatch.setattr(repeated_text, "crowded_triggers", lambda _: triggers[::3])
    assert found() == expected
    monkeypatch.setattr(repeated_text, "BLOCK", 200)
    assert {d: repeated_text.phrases((t or "").encode(), np.zeros(0, np.uint64))[1].sum() for d, t in rows} == {d: max(0, len((t or "").encode()) - N + 1) for d, t in rows}


def test_a_passage_of_all_documents_fills_no_bucket(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "SETTLED_ROWS", 100)
    rng = random.Random(2)
    passage = "".join(rng.choice("abcdefghij ") for _ in range(120))
    docs = spark.createDataFrame([(i, passage.encode()) for i in range(3000)], "doc_id long, text binary").coalesce(1)
    sent = repeated_text.send_phrases(docs, 50, np.zeros(0, np.uint64)).selectExpr("bucket", "(length(doc) + length(copied_doc)) / 4 as n")
    sizes = [r["n"] for r in sent.groupBy("bucket").sum("n").toDF("bucket", "n").collect()]
    assert len(sizes) > 30 and max(sizes) < sum(sizes) / 5


def test_odd_rows(spark):
    text = "the same text of more than fifty bytes in two rows that have no id"
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (None, text)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in repeated_text.without_repeats(docs).collect()) == [(0, len(text)), (0, len(text)), (5, 0), (5, 0)]
    assert repeated_text.without_repeats(docs.limit(0)).count() == 0
