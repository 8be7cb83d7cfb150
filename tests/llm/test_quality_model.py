"""The factorisation machine against sums over all pairs, and its accuracy on labels that it has not seen."""

import math
import random

import numpy as np

from marquee.llm import quality_model as qm


def made_up(i):
    """A text made up for the test, and whether it is a good one: bad ones shout or repeat a word."""
    rng = random.Random(i)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(15, 80))]
    if i % 4:
        return " ".join(words), 1
    return (" ".join(words).upper() if i % 8 else " ".join(words[:1] * 40)), 0


def test_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(0)
    model = qm.FactorisationMachine(0.3, rng.normal(size=50), rng.normal(size=(50, 4)))
    texts = [(rng.choice(50, n, replace=False).astype(np.int32), rng.random(n).astype(np.float32)) for n in (1, 2, 9)]
    for (places, values), score in zip(texts, model.score(*qm.joined(texts)), strict=True):
        raw = 0.3 + sum(model.weights[p] * x for p, x in zip(places, values, strict=True))
        for i in range(len(places)):
            for j in range(i):
                raw += float(model.factors[places[i]] @ model.factors[places[j]]) * values[i] * values[j]
        assert math.isclose(score, 1 / (1 + math.exp(-raw)), rel_tol=1e-5)


def test_held_out_accuracy_and_odd_rows(spark):
    rows = [(i, *made_up(i), "x") for i in range(900)]
    docs = spark.createDataFrame([(i, t, s, i % 7 or None) for i, t, _, s in rows], "doc_id long, text string, score string, size int")
    labels = spark.createDataFrame([(i, y) for i, _, y, _ in rows[:600]] + [(601, None), (5000, 1)], "doc_id long, quality int")
    model = qm.learn_quality(docs, labels, metadata=["size"])
    found = {r["doc_id"]: r["score"] for r in qm.score_quality(docs, model, metadata=["size"]).collect()}
    right = sum((found[i] >= 0.5) == bool(y) for i, _, y, _ in rows[600:])
    assert right >= 290
    odd = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, " \n"), (3, "x" * 100_000), (4, "a\0� \U0001F600")], "doc_id long, text string")
    plain = qm.learn_quality(docs, labels)
    scores = [r["score"] for r in qm.score_quality(odd, plain).collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2]
    nothing = qm.learn_quality(docs, labels.limit(0))
    assert abs(qm.score_quality(odd, nothing).first()["score"] - 0.5) < 0.1
    assert qm.score_quality(odd.limit(0), plain).count() == 0
