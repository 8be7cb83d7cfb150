"""Whole texts to token ids with a tokenizer file, one distinct word at a time.

A tokenizer of the byte-pair family splits a text into words before it merges
anything, so a word's ids never depend on its neighbours. ``WordEncoder`` cuts a
text at the white space where such tokenizers always cut, encodes each distinct
word once and joins the stored ids, which is several times faster than encoding
running text and gives the same ids.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already

WORDS = re.compile(r" ?[^\s]+|\s+(?!\S)|\s")
# White space that tokenizers and Python may classify differently: texts that
# hold any are encoded in one piece.
UNUSUAL_SPACE = re.compile(r"[^\S \n\t\r]")
# Anything but single blanks and line ends between words, or a character that the quick cut uses.
NOT_PLAIN = re.compile(r"[^\S \n]|\x00")
LONGEST_STORED = 48
LETTERS = [chr(c) for c in (*range(65, 91), *range(97, 123), *range(0xC0, 0x100)) if chr(c).isalpha()]
LATIN = re.compile(f" ?[{''.join(LETTERS)}]+")


class WordEncoder(dict):
    """Packed ids (little-endian, unsigned, 32 bits) of words, by word.

    It holds ``max_words`` words at most and starts afresh beyond them, so its
    memory stays bounded however many words a corpus has. The names of special
    tokens inside a text become these tokens.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 1_500_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        named = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(named or [r"(?!)"]))
        self.max_words = max_words
        self.spelling = self.learn_spelling()

    def learn_spelling(self) -> dict[int, str]:
        """How the tokenizer writes each letter of Latin words, and the blank before them, for its merges."""
        rules, before = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        written = lambda t: "".join(x for x, _ in before.pre_tokenize_str(rules.normalize_str(t) if rules else t))
        return {ord(c): written(c) for c in LETTERS} | {32: written(" a")[: -len(written("a"))]}

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in (",", ".") and word[-2:-1].isalpha():  # a mark after a letter is a word of its own
            ids = self[word[:-1]] + self[word[-1]]
        elif LATIN.fullmatch(word):  # one word for sure: only merges are left to do
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(word.translate(self.spelling))]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= LONGEST_STORED:
            if len(self) >= self.max_words:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, without special tokens, as packed 32-bit integers."""
        return b"".join(map(self.__getitem__, self.cut(text)))

    def cut(self, text: str) -> list[str]:
        """The text in pieces that no token crosses; a blank leads the word after it."""
        if self.special.search(text):  # white space before a special token is cut in another way
            return [text]
        if NOT_PLAIN.search(text):
            return [text] if UNUSUAL_SPACE.search(text) else WORDS.findall(text)
        if "  " in text or " \n" in text or "\n " in text or "\n\n" in text or text[-1:].isspace() or text[:1].isspace():
            return WORDS.findall(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0") if text else []


def byte_values() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: itself where it is printable, else letters from U+0100 on, in order."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each Python worker and tokenizer, kept between tasks."""
    return WordEncoder(tokenizer_json)


#: How byte-level tokenizers cut a text before merging, where their file says ``use_regex``.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def word_encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    """A function from text to ids, in which the names of special tokens are ordinary text.

    A byte-level tokenizer whose merges rank as their ids do runs in tiktoken, which is several times faster on single words.
    """
    parts = json.loads(tokenizer_json)
    cut, model = parts["pre_tokenizer"] or {}, parts["model"]
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model.get("merges", ())]
    plain = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space") and not parts["normalizer"]
    if not plain or model.get("ignore_merges") or merged != sorted(merged):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    letters, special = byte_values(), {t["content"] for t in parts["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("own", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def tokenizer_text(path: str) -> str:
    """A tokenizer file's JSON. It is read once by the caller, so tasks need no file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def shipped(spark, tokenizer_json: str) -> Callable[[], WordEncoder]:
    """A function for tasks that returns their encoder; the file (a few MB) travels once per executor."""
    sent = spark.sparkContext.broadcast(tokenizer_json)
    return lambda: encoder(sent.value)
