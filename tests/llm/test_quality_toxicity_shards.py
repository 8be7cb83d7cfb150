"""Quality rules, toxicity scores and shards on small rows made up for the test."""

import random
import re
import zlib
from collections import Counter, defaultdict

from marquee.llm import quality, sharding, toxicity

TEXTS = [None, "", " \n\t", "one", "a b c d e a b c d e x", "a b c", "x\nx\n\nx \ny\n \n", "#a* $%& <b>|", "w " * 40, "NO WAY " * 20, "ab\x0bcd\x0cef", "é ß ü"]


def plain_counts(text):
    """The counts, written out the slow way."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_and_verdicts(spark):
    many = TEXTS + [" ".join(f"w{(i * i) % 11}" for i in range(n)) for n in (9, 10, 60, 400)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(many)], "doc_id long, text string, kept string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    order = quality.measured_order(docs)
    assert sorted(order) == sorted(quality.RULES)
    for r in quality.judge(docs, order, measures=names).collect():
        assert tuple(r[n] for n in names) == plain_counts(many[r["doc_id"]])
        broken = [n for n in order if quality.RULES[n](quality.Measures(many[r["doc_id"]]))]
        assert r["rejected_by"] == (broken[0] if broken else None)
    good = "A calm sentence with more than ten different words stays here, of course."
    mixed = docs.union(spark.createDataFrame([(99, good, "x")], docs.schema))
    assert 99 in {r["doc_id"] for r in quality.keep_good(mixed).collect()}
    assert quality.keep_good(docs.limit(0)).columns == docs.columns
    assert quality.keep_good(docs.limit(0)).count() == 0


def toxic_corpus():
    """Invented texts; 'blarg' stands for an insult and 'blarg fish' for a harmless phrase."""
    rows = []
    for i in range(300):
        rng = random.Random(i)
        text = ["".join(rng.choice("abcdefghkmnorstu") for _ in range(5)) for _ in range(40)]
        if i % 3 == 0:
            text[7:8] = ["blarg"]
            text[20:20] = ["Blarg,"]
        elif i % 32 == 1:
            text[9:9] = ["blarg", "fish"]
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    return rows


def test_toxicity_on_held_out_rows(spark):
    rows = toxic_corpus()
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(900, None, 1.0), (901, "", 1.0), (902, "b1аrg yоu " + rows[1][1], 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 4] + [(900, None)], "doc_id long, toxic int")
    lexicon = toxicity.learn_from(docs, labels)
    assert "biarg fish" in lexicon.exceptions
    found = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, lexicon).collect()}
    assert len(found) == 303 and all(0 <= s <= 1 for s in found.values())
    assert all((found[i] >= 0.5) == bool(y) for i, _, y in rows if i % 4 == 0)
    assert found[900] == found[901] < 0.5 < found[902]  # the last hides the word behind a digit and a Cyrillic letter
    empty = toxicity.learn_from(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, empty).count() == 303


def test_shards_are_even_and_gapless(spark):
    texts = ["copy of a text" * 3] * 300 + [f"text {i} " * (i % 9) for i in range(700)] + [None, ""]
    rows = [(i, t, "en" if i % 3 else None, f"src{i % 5 if i % 2 else 0}", "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string")
    found = sharding.kd_shards(docs, shards=7).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(len(texts)))
    sizes, slots = Counter(), defaultdict(list)
    for r in found:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 4 * max(r["size"] for r in found)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.kd_shards(docs.limit(0), shards=7).count() == 0
    assert sharding.kd_shards(docs.limit(2), target_bytes=1).count() == 2


def test_equal_texts_share_a_shard(spark, tmp_path):
    rng = random.Random(8)
    names = ["website-a", "website-b", "website-c", None]  # alike in their first letters
    texts = ["".join(rng.choice("abcdef ") for _ in range(rng.randint(20, 400))) for _ in range(1500)]
    rows = [(i, texts[i], rng.choice(names), "x") for i in range(1500)]
    rows += [(2000 + i, texts[i % 300], rng.choice(names), "y") for i in range(600)] + [(7, "other text", "website-a", "x"), (8, texts[8], "website-a", "x"), (None, None, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard string")
    shards = sharding.kd_shards(docs, shards=8, dimensions=["source"])
    found = shards.collect()
    assert len(found) == len(rows)
    of, sizes = defaultdict(set), defaultdict(int)
    for r in found:
        of[r["text_crc32"]].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert all(len(s) == 1 for s in of.values())
    mean = sum(sizes.values()) / 8
    assert len(sizes) == 8 and all(0.9 * mean < s < 1.1 * mean for s in sizes.values())
    sharding.write_shards(docs, shards, f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(rows)


def test_ranks_of_values(spark):
    values = spark.createDataFrame([(v,) for v in ["b", "a", None, "c", "a", "bb"]], "v string")
    assert {r["value"]: r["rank"] for r in sharding.ranks(values, "v").collect()} == {None: 0.0, "a": 0.25, "b": 0.5, "bb": 0.75, "c": 1.0}
