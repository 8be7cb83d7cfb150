"""Whitening against dense linear algebra, on small rows made up for the test."""

import math

import numpy as np
import pytest

from marquee.llm import whitening as w


def test_eigenpairs_of_many_spectra():
    rng = np.random.default_rng(5)
    for spread in (np.ones(24), np.linspace(1, 40, 24), np.repeat([1.0, 5.0, 5.0, 9.0], 6), np.append(np.zeros(20), [3.0, 2.0, 1.0, 1e-3])):
        turn = np.linalg.qr(rng.normal(size=(24, 24)))[0]
        v = (turn * spread) @ turn.T
        v = (v + v.T) / 2
        cut = w.intervals(v, 8)
        found = [w.eigenpairs(v, *c) for c in cut]
        values = np.concatenate([x for x, _ in found])
        vectors = np.concatenate([x for _, x in found], axis=1)
        expected = np.sort(np.linalg.eigvalsh(v))[::-1]
        positive = int((expected > 1e-9).sum())
        assert len(values) >= min(8, positive)
        assert np.allclose(values, expected[: len(values)], rtol=1e-10, atol=1e-12)
        assert np.abs(v @ vectors - vectors * values).max() < 1e-9
        assert [w.above(v, (a + b) / 2) for a, b, _ in cut] == [int((expected > (a + b) / 2).sum()) for a, b, _ in cut]


def test_whitened_rows(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3
    nan, inf = float("nan"), float("inf")
    rows = [(i, x.tolist(), "x") for i, x in enumerate(data)] + [(300, data[0].tolist(), "y"), (300, data[0].tolist(), "y")]
    odd = [(400, None, ""), (401, [None] * 6, ""), (402, [1.0, nan, 0.0, 0.0, 0.0, 0.0], ""), (403, [inf] * 6, "")]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>, deviation string").repartition(5)
    whole = w.whole_numbers(df, "vector")
    fitted = w.fit_whitening(whole, 4)
    found = w.whiten(whole, fitted).collect()
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for v in data], object)
    distinct = np.unique(x.astype(np.int64), axis=0)
    v = np.cov(distinct.T.astype(float), bias=True)
    values, vectors = np.linalg.eigh(v)
    assert len(found) == 302 and fitted.n == len(distinct)
    assert np.allclose(fitted.values, values[::-1][:4]) and np.allclose(fitted.explained, values[::-1][:4] / np.trace(v))
    assert fitted.identity_error < 1e-9
    sums = distinct.sum(axis=0).tolist()
    for r in found:
        mine = x[r["vec_id"] % 300]
        assert int(r["deviation"]) == sum((fitted.n * int(c) - s) ** 2 for c, s in zip(mine, sums, strict=True))
        expected = (mine.astype(float) - distinct.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(r["whitened"]), np.abs(expected), atol=1e-8)


def test_few_and_large_vectors(spark):
    schema = "vec_id long, vector array<double>"
    none = w.whole_numbers(spark.createDataFrame([], schema), "vector")
    assert w.whiten(none, w.fit_whitening(none)).count() == 0
    one = w.whole_numbers(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema), "vector")
    assert [(r["whitened"], r["deviation"]) for r in w.whiten(one, w.fit_whitening(one)).collect()] == [([], 0)] * 3
    large = w.whole_numbers(spark.createDataFrame([(1, [1e13, 0.0]), (2, [-1e13, 1.0]), (3, [0.0, 5.0])], schema), "vector")
    fitted = w.fit_whitening(large)
    assert len(fitted.values) >= 1 and fitted.identity_error < 1e-6
    with pytest.raises(ValueError):
        w.fit_whitening(w.whole_numbers(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], schema), "vector"))
