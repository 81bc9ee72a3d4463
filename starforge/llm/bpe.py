"""Byte-level BPE encoding and decoding by a compiled token automaton.

Texts are split into words by the vocabulary's split pattern, each word is
encoded in one pass over its bytes by the automaton of ``automaton``, and
decoding joins the bytes of each token.  Ids equal those of the tokenizer file
the automaton was compiled from.

A null or empty text has no ids.  The text of a special token inside a document
becomes that token.  Decoding replaces bytes that are not valid UTF-8 with
U+FFFD, and gives null for null ids.
"""

from __future__ import annotations

import json
import re
import string
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import pandas_udf
from tokenizers import pre_tokenizers

from starforge.llm.automaton import Remembered, from_merges
from starforge.llm.corpus import limit_batches

#: Where a word ends: contractions, letters, digits, other signs, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters that every Unicode version classes alike; texts with others are split by the tokenizer library.
COMMON = re.compile(r"[\u0000-\u0557\u2000-\u206f\u20a0-\u20bf]*")
#: The same words in printable ASCII text.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^ A-Za-z0-9]+| +(?!\S)| +")
LETTERS_OR_SPACE = frozenset(" " + string.ascii_letters)
#: A space belongs to the word after it.
BEFORE_WORD = re.compile(r" (?=\S)")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder of one vocabulary; small enough to send to every worker."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError("a byte-level BPE tokenizer without a normalizer is needed")
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.automaton = from_merges(model["vocab"], map(tuple, merges))
        self.symbols = byte_symbols()
        of_symbol = {s: b for b, s in enumerate(self.symbols)}
        self.prefix_space = bool(split.get("add_prefix_space"))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: bytes(of_symbol[c] for c in t) for i, t in self.automaton.text.items()}
        self.labels |= {i: t.encode() for t, i in self.special.items()}
        self.known, self.known_words = Remembered(self.encode_piece), Remembered(self.encode_word, 100_000)

    def encode_piece(self, piece: str) -> bytes:
        """Ids (32-bit) of a piece of text that starts and ends where words do."""
        if piece.isascii() and piece.isprintable():
            words = [piece] if piece[1:].isalpha() and piece[0] in LETTERS_OR_SPACE else ASCII_WORDS.findall(piece)
            if len(words) > 1:  # each is a piece too, often seen without the signs around it
                return b"".join(map(self.known.__getitem__, words))
            words = [piece.replace(" ", self.symbols[0x20])]  # the others stand for themselves
        elif COMMON.fullmatch(piece):
            words = ["".join([self.symbols[b] for b in w.encode()]) for w in WORDS.findall(piece)]
        else:
            words = [w for w, _ in pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(piece)]
        if len(words) > 1:
            return b"".join(map(self.known_words.__getitem__, words))
        return self.encode_word(words[0])

    def encode_word(self, word: str) -> bytes:
        return array("i", self.automaton.encode(word)).tobytes()

    def encode_plain(self, text: str) -> bytes:
        if self.prefix_space and not text.startswith(" "):
            text = " " + text
        first, *rest = BEFORE_WORD.split(text) if "  " in text else text.split(" ")
        return (self.known[first] if first else b"") + b"".join(map(self.known.__getitem__, [" " + r for r in rest]))

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        parts = [text]
        if any(s in text for s in self.special):
            names = sorted(self.special, key=len, reverse=True)
            parts = re.split("(" + "|".join(map(re.escape, names)) + ")", text)
        codes = [np.int32(self.special[p]).tobytes() if p in self.special else self.encode_plain(p) for p in parts if p]
        return np.frombuffer(b"".join(codes), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


def load(spark: SparkSession, tokenizer_file: str):
    """Compile the tokenizer file once and share it with the workers (its size is that of the vocabulary)."""
    limit_batches(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(ByteBpe(f.read()))


def encoder(bpe) -> Callable[[Column], Column]:
    """Column function: text to token ids."""

    @pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        one = bpe.value.encode
        return pd.Series([one(t) for t in texts], dtype=object)

    return encode


def decoder(bpe) -> Callable[[Column], Column]:
    """Column function: token ids to text."""

    @pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        one = bpe.value.decode
        return pd.Series([None if i is None else one(i.tolist()) for i in ids], dtype=object)

    return decode


def round_trip(bpe) -> Callable[[Column], Column]:
    """Column function: text to its token ids and the text they decode to, without encoding twice."""

    @pandas_udf("ids array<int>, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        ids = [bpe.value.encode(t) for t in texts]
        return pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": [bpe.value.decode(i.tolist()) for i in ids]})

    return both
