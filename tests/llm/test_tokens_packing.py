"""Token files and packing against direct encoding, on small rows made up for the test."""

import os
import zlib
from array import array
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from marquee.llm import packing, tables, token_files
from marquee.llm.tokenizing import WordEncoder, tokenizer_text

ODD = [
    None, "", " ", "a  b", "a \n b\n\nc ", "\tx\r\ny", "don't  stop 'll", "a\x1cb c", "x y　z", "é ́a", "ΣΑΣ ΟΔΟΣ.",
    "12 5 ,, !! ", "  lead", "日本語 テキスト", "👍🏽 ok", "x" * 3000, "ab., c.", "a\0b c\0", "<|endoftext|> a<|endoftext|>b", "same text", "same text",
    " ".join(f"word{i % 700}," for i in range(9000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 if i else None, t, "size") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    return tokenizer_text(path), lambda t: whole.encode(t or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_as_whole_texts_do(name):
    text, whole = tokenizer(name)
    words = WordEncoder(text, max_words=50)  # so few that it starts afresh again and again
    for t in ODD:
        assert array("I", words.encode(t or "")).tolist() == whole(t)


def test_token_files_give_back_every_document(spark, docs, tmp_path):
    text, whole = tokenizer("byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{tmp_path}/files", text, end_id=2)
    found = sorted(token_files.read_token_files(spark, f"{tmp_path}/files").collect(), key=lambda r: r["start"])
    at = 0
    for row, (doc_id, t, _) in zip(found, docs.collect(), strict=True):  # made in ascending order, the missing id first
        ids = whole(t) + [2]
        assert (row["doc_id"], row["start"], array("I", bytes(row["ids"])).tolist()) == (doc_id, at, ids)
        at += len(ids)
    assert token_files.read_document(spark, f"{tmp_path}/files", 9) == [whole(ODD[3]) + [2]]


def test_token_files_of_no_documents(spark, docs, tmp_path):
    text, _ = tokenizer("byte_bpe_50k.json")
    token_files.write_token_files(docs.limit(0), f"{tmp_path}/files", text)
    assert token_files.read_token_files(spark, f"{tmp_path}/files").count() == 0


def test_packing_loses_nothing_and_fills_sequences(docs):
    text, whole = tokenizer("word_bpe_49k.json")
    rows = packing.pack_documents(docs, text, end_id=0, capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, t, _ in docs.collect():
        ids = whole(t) + [0]
        mine = sorted(pieces[doc_id], key=lambda r: r["piece"])
        assert [r["piece"] for r in mine] == list(range(-(-len(ids) // 256)))
        for r in mine:
            assert r["start"] == 256 * r["piece"] and r["ids_crc32"] == zlib.crc32(array("I", ids[r["start"] : r["start"] + r["length"]]).tobytes())
        assert sum(r["length"] for r in mine) == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 256) + 1
    assert packing.pack_documents(docs.limit(0), text, 0, 256).count() == 0


def test_plan_equals_best_fit_item_by_item():
    counts = {7: 5, 5: 9, 3: 30, 2: 4, 1: 11}
    rooms = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fit = min((r for r in rooms if r >= length), default=None)
            if fit is None:
                rooms.append(10 - length)
            else:
                rooms[rooms.index(fit)] -= length
    filled = defaultdict(int)
    for length, first, last, each, sequence, _ in packing.plan_slots(counts, 10):
        for k in range(last - first + 1):
            filled[sequence + k // each] += length
    assert sorted(10 - f for f in filled.values()) == sorted(rooms)


def test_numbering_is_gapless_in_every_group(spark):
    rows = spark.createDataFrame([(i % 3 or None, i // 2, "x") for i in range(500)], "g long, v long, _group string")
    for buckets in (1, 64):
        found = defaultdict(list)
        for r in tables.numbered(rows.drop("_group"), "g", ["v"], "n", buckets).collect():
            found[r["g"]].append(r["n"])
        assert {g: sorted(n) for g, n in found.items()} == {g: list(range(len(n))) for g, n in found.items()} and len(found) == 3
