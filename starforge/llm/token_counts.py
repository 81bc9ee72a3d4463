"""Exact token counts at every prefix of a text.

One pass over a text finds, for each position, the token that ends there in the
encoding of the text so far.  The count at a position is the count where that
token starts, plus one.  The counts at all positions of a word are stored, so that
how many tokens a text or any truncation has, and how much of it fits a budget, are
answered without encoding again.

Works for SentencePiece BPE models without text normalization; the counts equal
the library's, without begin or end tokens.  A null or empty text has no
tokens.  Characters outside the vocabulary count one token per UTF-8 byte.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import pandas_udf
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from starforge.llm.automaton import Remembered, from_scores
from starforge.llm.corpus import limit_batches

#: The sign that stands for a space.
SPACE = "▁"
#: A run of spaces stays with the word after it.
SPACED_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PrefixCounter:
    """Counts tokens by prefix for one vocabulary; small enough to send to every worker."""

    def __init__(self, model_file: str):
        spec = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            spec.ParseFromString(f.read())
        norm = spec.normalizer_spec
        if spec.trainer_spec.model_type != 2 or norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix:
            raise ValueError("a BPE model that leaves texts as they are, but for a space put before them, is needed")
        model = SentencePieceProcessor(model_file=model_file)
        pieces = {
            model.id_to_piece(i): (i, model.get_score(i))
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        }
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("tokens that go on after a space aren't supported")
        self.automaton = from_scores(pieces)
        self.known = Remembered(self.stored_counts)

    def piece_counts(self, piece: str) -> list[int]:
        """Token count at every position of a piece that tokens don't cross."""
        counts = [0]
        sizes = self.automaton.sizes
        for end, token in enumerate(self.automaton.ends(piece), 1):
            if token < 0:
                counts.append(counts[-1] + len(piece[end - 1].encode()))
            else:
                counts.append(counts[end - sizes[token]] + 1)
        return counts[1:]

    def stored_counts(self, piece: str) -> bytes | list[int]:
        """The same, packed where each count fits a byte."""
        counts = self.piece_counts(piece)
        return bytes(counts) if max(counts) < 256 else counts

    @staticmethod
    def pieces(text: str) -> list[str]:
        text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " ":
            return SPACED_WORDS.findall(SPACE + text.replace(" ", SPACE))
        return [SPACE + w for w in text.split(" ")]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        known = self.known
        return sum([known[p][-1] for p in self.pieces(text)])

    def prefix_counts(self, text: str | None) -> np.ndarray:
        """Token count of the first 0, 1, 2, ... characters of the text."""
        if not text:
            return np.zeros(1, np.int32)
        before, counts = 0, []
        for piece in self.pieces(text):
            counts += [before + n for n in self.known[piece]]
            before = counts[-1]
        counts[0] = 0  # the space that encoding puts before a text isn't there yet
        return np.array(counts, np.int32)

    def measure(self, text: str | None, budget: int) -> tuple[int, int]:
        """Token count of the text, and length of its longest prefix with at most ``budget`` tokens."""
        if not text:
            return 0, 0
        known, pieces = self.known, self.pieces(text)
        total = sum([known[p][-1] for p in pieces])
        if total <= budget:
            return total, len(text)
        before, length = 0, -1  # without the space that encoding puts before a text
        for piece in pieces:
            counts = known[piece]
            if before + counts[-1] > budget:  # later pieces only begin beyond the budget
                fits = [i for i, n in enumerate(counts, 1) if before + n <= budget]
                return total, max(0, length + (fits[-1] if fits else 0))
            before, length = before + counts[-1], length + len(piece)
        return total, len(text)


def load(spark: SparkSession, model_file: str):
    """Compile the model once and share it with the workers (its size is that of the vocabulary)."""
    limit_batches(spark)
    return spark.sparkContext.broadcast(PrefixCounter(model_file))


def prefix_token_counts(counter) -> Callable[[Column], Column]:
    """Column function: an array with the token count of the first 0, 1, 2, ... characters."""

    @pandas_udf("array<int>")
    def counts(texts: pd.Series) -> pd.Series:
        return pd.Series([counter.value.prefix_counts(t) for t in texts], dtype=object)

    return counts


def token_budget(text: Column, counter, budget: int) -> Column:
    """Struct ``n_tokens, fitting_chars``: tokens of a text, and its longest prefix with at most ``budget`` (>= 0) of them."""

    @pandas_udf("n_tokens long, fitting_chars long")
    def measure(texts: pd.Series) -> pd.DataFrame:
        one = counter.value
        return pd.DataFrame([one.measure(t, budget) for t in texts], columns=["n_tokens", "fitting_chars"], dtype="int64")

    return measure(text)
