"""SimHash fingerprints and components against plain Python, on small rows made up for the test."""

import random

import numpy as np
from xxhash import xxh64_intdigest

from marquee.llm import simhash
from marquee.llm.components import connected


def plain_fingerprint(text, n=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits):
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_documents(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n)) for n in (1, 3, 4, 30, 200, 900)]
    texts = [None, "", " \n", "ÀB É c D e", *base, *base, base[-1].upper(), *(base[-1].replace("a", "z", k) for k in range(1, 12)), base[4] + " one"]
    docs = spark.createDataFrame([(i, t, "f") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    assert [found[i]["component_id"] for i in range(len(texts))] == plain_components(prints, 4)
    kept = simhash.keep_first(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(plain_components(prints, 4))) and kept.columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_links_join_all_close_fingerprints(spark, monkeypatch):
    rng = random.Random(9)
    prints = []
    for _ in range(60):
        one = rng.getrandbits(64)
        for _ in range(8):
            prints.append(one)
            for _ in range(rng.randint(1, 6)):
                one ^= 1 << rng.randrange(64)
    prints = sorted(set(prints))
    table = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint long")
    for cell in (simhash.CELL, 3):  # with 3, every crowded anchor is split
        monkeypatch.setattr(simhash, "CELL", cell)
        roots = {r["node"] % 2**64: r["root"] % 2**64 for r in connected(simhash.near_links(table, 4), "test").collect()}
        expected = plain_components(prints, 4)
        groups = {}
        for p, r in zip(prints, expected, strict=True):
            groups.setdefault(r, []).append(p)
        for group in groups.values():
            assert len({roots.get(p, p) for p in group}) == 1
        assert len({roots.get(p, p) for p in prints}) == len(groups)


def test_linked_fingerprints_share_an_anchor(spark):
    rng = random.Random(3)
    pairs = []
    for _ in range(400):
        one = rng.getrandbits(64)
        other = one
        for b in rng.sample(range(64), 4):
            other ^= 1 << b
        pairs.append(tuple(int(np.uint64(p).view(np.int64)) for p in (one, other)))
    table = spark.createDataFrame([(p,) for pair in pairs for p in pair], "fingerprint long")
    at = {}
    for row in simhash.near_anchors(table, 4).collect():
        at.setdefault(row["fingerprint"], set()).add(row["anchor"])
    assert all(at[a] & at[b] for a, b in pairs)
    assert sum(map(len, at.values())) < 40 * len(at)


def test_forest_joins_cells_on_their_own():
    rng = np.random.default_rng(4)
    values = np.concatenate([1 << rng.integers(0, 62, 300), rng.integers(0, 1 << 62, 300)])
    cells = rng.integers(0, 3, 600)
    a, b = simhash.forest(cells, values, 2)
    assert (np.bitwise_count(a ^ b) <= 2).all() and len(a) < 600
    for cell in range(3):
        one = set(values[(cells == cell)].tolist())
        close = {v for v in one if v.bit_count() == 1}
        reached, edges = {min(close)}, list(zip(a.tolist(), b.tolist(), strict=True))
        for _ in close:
            reached |= {y for x, y in edges if x in reached} | {x for x, y in edges if y in reached}
        assert close <= reached
    assert len(simhash.forest(cells[:0], values[:0], 2)[0]) == 0


def test_anchors_cover_every_word():
    code = simhash.anchors()
    assert len(set(code.tolist())) == 4096
    for word in np.random.default_rng(1).integers(0, 1 << 23, 500):
        assert (np.bitwise_count(code ^ word) <= 3).sum() == 1


def test_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id + 1 as a", "id as b").union(spark.sql("select 900L as a, 900L as b"))
    found = {r["node"]: r["root"] for r in connected(links, "chain").collect()}
    assert found == dict.fromkeys(range(301), 0)
