"""Additive-effects rating model: mean plus shrunken per-level effects.

    pred = mu + b_movie[movieId] + b_user[userId] + b_genres[genres]
              + b_year[year] + b_month[review_date]
    b_k[level] = sum(rating - mu - earlier effects) / (rows in level + lambda)

Effects are fitted in order, each on the residual of the earlier ones.
Several lambdas are fitted together: every effect table carries one value
column per lambda (``v0``, ``v1``, ...), so a whole tuning grid costs five
grouped aggregations and one scoring pass instead of five per lambda. The
per-lambda sums are plain aggregate columns, which aggregate partially
before the shuffle, so a hot movie costs one partial row per task.

Lookups match null keys to null levels (a null year or genres is a level of
its own). A level missing from the model gives a null prediction.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import broadcast_rows, lookup

# (effect name, key column), in fitting order.
EFFECTS: list[tuple[str, str]] = [
    ("movie", "movieId"),
    ("user", "userId"),
    ("genres", "genres"),
    ("year", "year"),
    ("month", "review_date"),
]

# Effects with so many levels that rows must be looked up for them. Later ones have few.
LARGE = {"movie", "user"}

Materialize = Callable[[str, DataFrame], DataFrame]


def value_col(slot: int) -> str:
    return f"v{slot}"


def sum_col(slot: int) -> str:
    return f"sum_{slot}"


@dataclass(frozen=True)
class Part:
    """Rows with a fit of their own, such as all but one fold: those for which ``holds`` is true, and their mean."""

    mu: float | None
    holds: Column


@dataclass
class EffectModel:
    """A fitted model: ``mu`` and one table ``(key, n, v0..)`` per effect.

    With ``parts`` it holds a fit for each of them, and ``mu`` is not used: the values of the first part for all
    lambdas come first, then those of the second. A value is null where the part lacks the level. ``sizes`` holds each
    table's row count, taken once when it was stored, which decides whether
    lookups broadcast it. ``shrunken`` gives, for an effect whose levels have the same sum of residuals for all lambdas, the columns
    with their rows in each part: its values for all lambdas follow from those for the first.
    """

    mu: float | None
    lambdas: list[float]
    tables: list[tuple[str, str, DataFrame]] = field(default_factory=list)
    parts: list[Part] = field(default_factory=list)
    sizes: dict[str, int] = field(default_factory=dict)
    shrunken: dict[str, list[str]] = field(default_factory=dict)

    def means(self, part: str | None = None) -> list[Column]:
        """The mean of each slot, or with ``part`` that of the row's part for each lambda."""
        found = [F.lit(p.mu).cast("double") for p in self.parts for _ in self.lambdas] or [F.lit(self.mu)] * self.slots
        return self.of_part(found, part) if part else found

    def values(self, part: str | None = None) -> list[Column]:
        """The values of a table that was looked up, as in :meth:`means`."""
        found = [F.col(value_col(s)) for s in range(self.slots)]
        return self.of_part(found, part) if part else found

    def of_part(self, slots: list[Column], part: str) -> list[Column]:
        """Of one column per slot, those of the part whose number is in column ``part``."""
        step = len(self.lambdas)
        return [F.get(F.array(*slots[s::step]), F.col(part)) for s in range(step)]

    def side(self, name: str, key: str, table: DataFrame, part: str | None = None) -> tuple[DataFrame, list[Column]]:
        """The columns of an effect's table that a lookup needs, and from them the values as in :meth:`values`."""
        step = len(self.lambdas)
        if name not in self.shrunken or step == 1:
            return table.select(key, *self.values()), self.values(part)
        ns = [f"_n{i}" for i in range(len(self.shrunken[name]))]
        sums = [f"_s{i}" for i in range(len(ns))]
        rows = [F.col(n).cast("double").alias(to) for n, to in zip(self.shrunken[name], ns, strict=True)]
        totals = [(F.col(value_col(i * step)) * (F.col(n) + self.lambdas[0])).alias(to) for i, (n, to) in enumerate(zip(self.shrunken[name], sums, strict=True))]
        pairs = [(F.col(s), F.col(n)) for s, n in zip(sums, ns, strict=True)]
        if part:
            pairs = [tuple(F.get(F.array(*map(F.col, names)), F.col(part)) for names in (sums, ns))]
        return table.select(key, *rows, *totals), [total / (n + lam) for total, n in pairs for lam in self.lambdas]

    def add(self, name: str, key: str, table: DataFrame) -> None:
        self.tables.append((name, key, table))
        self.sizes[name] = table.count()

    @property
    def slots(self) -> int:
        return len(self.lambdas) * max(1, len(self.parts))

    def table(self, name: str) -> DataFrame:
        for n, _, t in self.tables:
            if n == name:
                return t
        raise KeyError(name)

    def with_effects(self, rows: DataFrame, upto: int | None = None, part: str | None = None) -> DataFrame:
        """``rows`` with columns ``<effect>_<slot>`` for the first ``upto`` effects, or with ``part`` those of the row's part.

        The largest table comes first: if it is too large for a broadcast, the rows that are
        shuffled for it are still narrow.
        """
        out, kept = rows, rows.columns
        wanted = self.tables[: upto if upto is not None else len(self.tables)]
        for name, key, table in sorted(wanted, key=lambda t: -self.sizes.get(t[0], 0)):
            side = table.select(key, *self.values())
            small = name in self.sizes and self.sizes[name] <= broadcast_rows(side)
            found = [value.alias(f"{name}_{s}") for s, value in enumerate(self.values(part))]
            out = lookup(out, side, [key], broadcast=small).select(*kept, *found)
            kept = out.columns
        return out

    def prediction(self, slot: int = 0, upto: int | None = None) -> Column:
        """mu plus the first ``upto`` effects in ``slot`` (after :meth:`with_effects`)."""
        expr = self.means()[slot]
        for name, _, _ in self.tables[: upto if upto is not None else len(self.tables)]:
            expr = expr + F.col(f"{name}_{slot}")
        return expr

    def summed(self, rows: DataFrame, omit: Collection[str] = (), part: str | None = None) -> DataFrame:
        """``rows`` with ``sum_<slot>``: mu plus all effects but those in ``omit``; with ``part``, one sum per lambda by the row's part.

        Each effect is added as it is looked up, so rows never carry more than two values per lambda. The largest
        table comes first, as in :meth:`with_effects`.
        """
        out, kept, totals = rows, rows.columns, self.means(part)
        for name, key, table in sorted((t for t in self.tables if t[0] not in omit), key=lambda t: -self.sizes.get(t[0], 0)):
            side, values = self.side(name, key, table, part)
            small = name in self.sizes and self.sizes[name] <= broadcast_rows(side)
            out = lookup(out, side, [key], broadcast=small)
            out = out.select(*kept, *[(total + value).alias(sum_col(s)) for s, (total, value) in enumerate(zip(totals, values, strict=True))])
            totals = [F.col(sum_col(s)) for s in range(len(totals))]
        return out.select(*kept, *[total.alias(sum_col(s)) for s, total in enumerate(totals)])

    def predict(self, rows: DataFrame, slot: int = 0) -> DataFrame:
        """``rows`` plus ``pred`` for one lambda slot."""
        return self.summed(rows).select(*rows.columns, F.col(sum_col(slot)).alias("pred"))

    def long_form(self, slot: int = 0) -> DataFrame:
        """All effects as ``(effect, level, n, value)``; level is the key as text."""
        parts = [
            t.select(
                F.lit(name).alias("effect"),
                F.col(key).cast("string").alias("level"),
                F.col("n").cast("bigint").alias("n"),
                F.col(value_col(slot)).alias("value"),
            )
            for name, key, t in self.tables
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def fit_effects(
    rows: DataFrame,
    mu: float | None,
    lambdas: Sequence[float],
    materialize: Materialize,
    effects: Sequence[tuple[str, str]] = EFFECTS,
    omit: Mapping[str, Sequence[str]] | None = None,
    label: str = "rating",
    parts: Sequence[Part] = (),
    carry: Sequence[str] = (),
) -> EffectModel:
    """Fit the effects in order for every lambda at once.

    Rows are read for the movie and user effects, and once more for all later ones, whose sums follow from each
    other by how many rows two levels share.

    ``omit`` maps an effect to earlier effects left out of its residual (they
    still count in predictions). ``materialize`` stores each effect table, so
    later stages read a small stored table instead of re-running the chain.
    Sums by user are small where ``rows`` have each user's ratings in one place, as the stored ratings do.
    ``parts`` fits one independent model to each of them, without a copy of the rows: a row adds to the sums of the parts that
    it is in. ``carry`` names the columns that their conditions read.
    """
    omit = omit or {}
    lams = [float(x) for x in lambdas]
    model = EffectModel(mu=None if parts else float(mu), lambdas=lams, parts=list(parts))
    keys = [k for _, k in effects]
    base = rows.select(*dict.fromkeys([*keys, label, *carry]))
    slots, part_of = range(model.slots), lambda s: s // len(lams)
    inside = lambda s, value: F.when(parts[part_of(s)].holds, value) if parts else value
    # Rows of a level, in all and in each part.
    ns = [f"n{p}" for p in range(len(parts))] or ["n"]
    counts = lambda: [F.count(F.lit(1)).cast("bigint").alias("n"), *[F.count_if(part.holds).alias(n) for part, n in zip(parts, ns)]]
    counted = list(dict.fromkeys(["n", *ns]))
    values = lambda: [(F.col(f"s{s}") / (F.col(ns[part_of(s)]) + F.lit(lams[s % len(lams)]))).alias(value_col(s)) for s in slots]
    sums = lambda: [F.sum(inside(s, F.col(label) - F.col(sum_col(s)))).alias(f"s{s}") for s in slots]
    first = [e for e in effects if e[0] in LARGE]
    if list(effects[: len(first)]) != first:
        raise ValueError(f"the effects of {sorted(LARGE)} are fitted before all others")
    for name, key in first:
        left = model.summed(base, omit.get(name, ()))
        alike = not model.tables  # what the mean leaves over is the same for all lambdas
        table = left.groupBy(key).agg(*counts(), *sums()).select(key, *(counted if alike else ["n"]), *values())
        model.add(name, key, materialize(name, table))
        if alike:
            model.shrunken[name] = ns

    later = dict(effects[len(first) :])
    if not later:
        return model
    by_key = lambda rows, sets, *found: rows.groupingSets([[*map(F.col, keys)] for keys in sets], *map(F.col, later.values())).agg(*[F.grouping(k).alias(f"_no_{k}") for k in later.values()], *found)
    of = lambda rows, *keys: rows.where(" and ".join(f"_no_{k} = {int(k not in keys)}" for k in later.values()))
    # What mu and the first effects leave over, by level of each later effect; one pass for those that leave out the same.
    left_over = {}
    for skip in {frozenset(omit.get(name, ())) - set(later) for name in later}:
        names = [name for name in later if frozenset(omit.get(name, ())) - set(later) == skip]
        found = by_key(model.summed(base, skip), [[later[n]] for n in names], *counts(), *sums())
        found = materialize("left_" + "_".join(names), found)
        left_over |= {name: of(found, later[name]).select(later[name], *counted, *[f"s{s}" for s in slots]) for name in names}
    # The later effects among themselves: a level's rows are counted by the other's levels, so no row is looked up again.
    pairs = [(e, name) for i, name in enumerate(later) for e in list(later)[:i] if e not in omit.get(name, ())]
    shared = materialize("shared_rows", by_key(base, [[later[e], later[n]] for e, n in pairs], *counts())) if pairs else None
    for name, key in later.items():
        table = left_over[name]
        for e in [e for e, n in pairs if n == name]:
            rows = lookup(of(shared, later[e], key).select(later[e], key, *ns), model.table(e).drop("n"), [later[e]])
            explained = rows.groupBy(key).agg(*[F.sum(F.col(ns[part_of(s)]) * F.col(value_col(s))).alias(f"_e{s}") for s in slots])
            table = lookup(table, explained, [key]).select(key, *counted, *[(F.col(f"s{s}") - F.col(f"_e{s}")).alias(f"s{s}") for s in slots])
        model.add(name, key, materialize(name, table.select(key, "n", *values())))
    return model


def rmse(pred: Column, label: Column) -> Column:
    """Root mean squared error; null when any prediction is null."""
    return F.when(
        F.count_if(pred.isNull()) == 0, F.sqrt(F.avg(F.pow(pred - label, 2)))
    )


def sweep_scores(model: EffectModel, rows: DataFrame, label: str = "rating") -> DataFrame:
    """``(lam, rmse)`` for every lambda slot, scored in one pass over ``rows``."""
    agg = model.summed(rows.select(*[key for _, key, _ in model.tables], label)).agg(
        *[rmse(F.col(sum_col(s)), F.col(label)).alias(f"r{s}") for s in range(model.slots)]
    )
    pairs = F.array(
        *[
            F.struct(F.lit(lam).alias("lam"), F.col(f"r{s}").alias("rmse"))
            for s, lam in enumerate(model.lambdas)
        ]
    )
    return agg.select(F.inline(pairs))


def stepwise_scores(
    model: EffectModel,
    rows: DataFrame,
    label: str = "rating",
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """``(step, model, rmse)``: the mean alone, then adding one effect at a time (slot 0)."""
    scored = model.with_effects(rows)
    names = list(labels) if labels else ["naive"] + [name for name, _, _ in model.tables]
    agg = scored.agg(
        *[rmse(model.prediction(0, upto=i), F.col(label)).alias(f"r{i}") for i in range(len(names))],
    )
    pairs = F.array(
        *[
            F.struct(F.lit(i).alias("step"), F.lit(n).alias("model"), F.col(f"r{i}").alias("rmse"))
            for i, n in enumerate(names)
        ]
    )
    return agg.select(F.inline(pairs))
