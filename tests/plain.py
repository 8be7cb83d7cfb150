"""The rating model in plain Python, for comparison."""

from __future__ import annotations

from collections import defaultdict

from marquee.operators.effects import EFFECTS


def plain_fit(rows, mu, lam):
    """The five effects, fitted one after the other, as {effect: {level: value}}."""
    effects, left = {}, [r["rating"] - mu for r in rows]
    for name, key in EFFECTS:
        groups = defaultdict(list)
        for r, x in zip(rows, left, strict=True):
            groups[r[key]].append(x)
        effects[name] = {level: sum(v) / (len(v) + lam) for level, v in groups.items()}
        left = [x - effects[name][r[key]] for r, x in zip(rows, left, strict=True)]
    return effects


def plain_rmse(rows, mu, effects):
    errors = [mu + sum(effects[e][r[k]] for e, k in EFFECTS) - r["rating"] for r in rows]
    return (sum(x * x for x in errors) / len(errors)) ** 0.5
