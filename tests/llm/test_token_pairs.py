"""Token alignment against a comparison of all tokens of whole texts, on small rows made up for the test."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marquee.llm import token_pairs
from marquee.llm.tokenizing import tokenizer_text

TEXTS = [
    None, "", " ", "a  b", " lead", "trail ", "two\nlines\n\n here\n", "\nfirst", "tab\tand\r\nreturn", "naïve café, 12345 “quotes”", "日本語 text", "👍🏽 ok",
    "<|endoftext|> and <s>", "▁marked words", "non breaking space", "x" * 500, "zero\0 byte", "the same words again", "the same words again", " ".join(f"tokenization{i % 40}," for i in range(3000)),
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/piece_bpe_32k.model", "rb") as f:
        return tokenizer_text(f"{folder}/byte_bpe_50k.json"), f.read()


def plain(texts, files):
    """Rows as expected, from the byte ranges of all tokens of whole texts."""
    first, second = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    links, found = [], []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        b = second.encode(text or "")
        data = (" " + (text or "")).encode()
        # Characters of several bytes may be cut: places by the vocabulary's own letters, one per byte.
        a_ends = np.cumsum([len(first.id_to_token(i)) for i in a.ids]).tolist()
        pieces = [second.id_to_piece(i) for i in b]
        parts = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces, strict=True)]
        if not text or b"".join(parts) != data or a_ends[-1] != len(data):
            links.append(Counter())
            found.append((0, 0, 0, ""))
            continue
        b_ends = np.cumsum([len(p) for p in parts]).tolist()
        spans = lambda ends: list(zip([0, *ends[:-1]], ends, strict=True))
        links.append(Counter((i, j) for i, (s, e) in zip(a.ids, spans(a_ends), strict=True) for j, (t, u) in zip(b, spans(b_ends), strict=True) if s < u and t < e) if len(data) < 5000 else None)
        groups, low = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            inside = lambda ids, ends, low=low, end=end: ",".join(str(i) for i, e in zip(ids, ends, strict=True) if low < e <= end)
            groups.append(f"{inside(a.ids, a_ends)}|{inside(b, b_ends)}")
            low = end
        found.append((len(a.ids), len(b), len(groups), ";".join(groups)))
    return found, links


def test_alignment_and_counts(spark, files):
    texts = TEXTS[:-1]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(5)
    expected, links = plain(texts, files)
    count = Counter(pair for doc in links for pair in doc)
    best = Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    for at_once in (token_pairs.PAIRS_AT_ONCE, 20):  # one pass over the documents, and many
        found = {r["doc_id"]: r for r in token_pairs.align_tokens(docs, *files, pairs_at_once=at_once).collect()}
        assert len(found) == len(texts)
        for i, (want, mine) in enumerate(zip(expected, links, strict=True)):
            r = found[i]
            assert (r["n_a"], r["n_b"], r["n_groups"], r["groups"]) == want, texts[i]
            assert r["n_links"] == sum(mine.values())
            assert r["count_sum"] == sum(n * count[p] for p, n in mine.items())
            assert r["n_best"] == sum(n for p, n in mine.items() if count[p] == best[p[0]])


def test_long_and_missing_texts(spark, files):
    docs = spark.createDataFrame([(7, TEXTS[-1]), (7, TEXTS[-1]), (None, "a word")], "doc_id long, text string")
    found = token_pairs.align_tokens(docs, *files).collect()
    expected, _ = plain([TEXTS[-1]], files)
    assert [(r["n_a"], r["n_b"], r["n_groups"], r["groups"]) for r in found if r["doc_id"] == 7] == expected * 2
    assert token_pairs.align_tokens(docs.limit(0), *files).count() == 0


def test_perfect_hash_numbers_all_keys():
    rng = np.random.default_rng(4)
    for n in (0, 1, 2, 1000, 30_000):
        keys = np.unique(rng.integers(0, 1 << 49, n))
        numbers = token_pairs.PerfectHash.unpacked(token_pairs.PerfectHash.of(keys).packed())
        assert sorted(numbers.index(keys).tolist()) == list(range(len(keys)))
