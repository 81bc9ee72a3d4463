"""Encoding, decoding and token counts against the tokenizer libraries."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starforge.llm import bpe, token_counts

#: Made-up fragments that meet special cases of splitting and merging.
PARTS = ["a", "b", "the", " ", "  ", "in", "tion", "é", "\n", "...", "=", "ß", "梦", "😀", "12", "A", "\t", "\x00", "'s", "▁", "<|endoftext|>", "​", "\x85", "ՠ"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def texts(n):
    rng = random.Random(3)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))) for _ in range(n)] + [" " * i + "x" for i in range(40)]


def test_encoding_equals_library_on_random_texts(folder):
    path = f"{folder}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        own = bpe.ByteBpe(f.read())
    for text in texts(3000):
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids, repr(text)
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False), repr(text)


def test_word_encoding_equals_one_pass_over_all_positions(folder):
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as f:
        automaton = bpe.ByteBpe(f.read()).automaton
    rng = random.Random(5)
    words = ["".join(rng.choice("aebinrstĠ一") for _ in range(rng.randint(0, 25))) for _ in range(5000)]
    for word in words + ["ab" * 200, "a" * 401, "-" * 401]:
        assert automaton.encode(word) == automaton.encode_in_one_pass(word), word


def test_prefix_counts_equal_library_on_random_texts(folder):
    path = f"{folder}/piece_bpe_32k.model"
    library, own = SentencePieceProcessor(model_file=path), token_counts.PrefixCounter(path)
    for text in texts(800):
        assert own.prefix_counts(text).tolist() == [len(library.encode(text[:i])) for i in range(len(text) + 1)], repr(text)
        assert own.count(text) == len(library.encode(text))
        counts = own.prefix_counts(text)
        for budget in (0, 1, 3, 7):
            assert own.measure(text, budget) == (counts[-1], max(i for i, n in enumerate(counts) if n <= budget)), repr(text)


def test_columns(spark, docs, none, rows, folder):
    shared = bpe.load(spark, f"{folder}/byte_bpe_50k.json")
    found = docs.select("doc_id", "text", bpe.encoder(shared)(F.col("text")).alias("made")).withColumn("back", bpe.decoder(shared)(F.col("made")))
    assert found.where(F.col("back") != F.coalesce("text", F.lit(""))).isEmpty()
    both = docs.select("text", bpe.encoder(shared)(F.col("text")).alias("made"), bpe.round_trip(shared)(F.col("text")).alias("b"))
    assert both.where("made != b.ids OR b.decoded != coalesce(text, '')").isEmpty()
    counter = token_counts.load(spark, f"{folder}/piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    measured = docs.select("doc_id", token_counts.token_budget(F.col("text"), counter, 50).alias("m")).select("doc_id", "m.*").collect()
    assert Counter((r.doc_id, r.n_tokens) for r in measured) == Counter((i, len(library.encode(t or ""))) for i, t, _, _ in rows)
    by_id = {i: t or "" for i, t, _, _ in rows}
    assert all(len(library.encode(by_id[r.doc_id][: r.fitting_chars])) <= 50 for r in measured)
    assert none.select(bpe.encoder(shared)(F.col("text"))).count() == 0
