"""Removal of passages of lines that repeat across a corpus.

A passage is a run of lines with at least ``least_words`` words together.  Each line
is looked up in the shortest passage that begins with it and in the shortest that
ends with it.  Every longer passage that two texts share is made up of these, so all
of its lines are found, whatever stands before or after it and however long its lines
are.

Passages whose hash occurs more than once are gathered and compared by SHA-256.  The
first occurrence (smallest id, then earliest place) stays, and the lines of the others
are taken out of their texts.  A line only goes if an earlier copy of its passage
exists, so one copy of each line stays.  Within a text, occurrences that overlap the
first one stay.  Blank lines don't count in comparisons and go with the line before them.

Null texts stay null.  Texts without repeated passages stay as they are, and a text
that repeats as a whole becomes empty; no row is dropped.  Identical rows count as
one document and are treated alike.  Rows with a null id come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starforge.llm.corpus import limit_batches
from starforge.llm.filters import passes, repeat_filter
from starforge.session import materialize

#: Factor of the rolling hash, and its inverse modulo 2 ** 64.
ROLL = 0x9E3779B97F4A7C15
UNROLL = pow(ROLL, -1, 1 << 64)


def chunks(text: str) -> list[tuple[str, int, int]]:
    """The lines of a text with their words and hash; joined by newlines they are the text."""
    return [(line, len(line.split()), xxhash.xxh64_intdigest(line.encode())) for line in text.split("\n")]


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 0 to ``n - 1``, modulo 2 ** 64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def passages(text: str, least_words: int) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The lines that have words, and begin, end and hash of the shortest passages that begin or end with each."""
    filled = [c for c in chunks(text) if c[1]]
    n = len(filled)
    before = np.cumsum([0, *[words for _, words, _ in filled]])
    ends = np.maximum(np.searchsorted(before, before[:-1] + least_words), np.arange(1, n + 1))
    begins = np.minimum(np.searchsorted(before, before[1:] - least_words, "right") - 1, np.arange(n))
    spans = np.concatenate((np.arange(n) * (n + 1) + ends, (begins * (n + 1) + np.arange(1, n + 1))[begins >= 0]))
    begin, end = np.divmod(np.unique(spans[np.concatenate((ends <= n, np.ones(len(spans) - n, bool)))]), n + 1)
    rolled = np.zeros(n + 1, np.uint64)
    rolled[1:] = np.cumsum(np.array([h for _, _, h in filled], np.uint64) * powers(ROLL, n), dtype=np.uint64)
    return [line for line, _, _ in filled], begin, end, (rolled[end] - rolled[begin]) * powers(UNROLL, n + 1)[begin]


def without_lines(text: str, gone: set[int]) -> str:
    """``text`` without some of the lines that have words, counted from 0, and the blank ones after them."""
    kept, place, dropping, any_words = [], -1, False, False
    for line in text.split("\n"):
        if line.strip():
            place += 1
            dropping = place in gone
            any_words |= not dropping
        if not dropping:
            kept.append(line)
    return "\n".join(kept) if any_words else ""


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 10) -> DataFrame:
    """``docs`` with the repeats taken out of ``text_col``, and ``removed_chunks``: how many lines with words went."""

    limit_batches(docs.sparkSession)

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *[passages(t, least_words)[3] for t in batch["text"]]]), return_counts=True)
            yield pd.DataFrame({"hash": seen.view(np.int64), "n": n})

    key = F.xxhash64(F.col(id_col), F.col(text_col))
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), key.alias("key"), F.col(text_col).alias("text"))
    counted = texts.select("text").mapInPandas(hashes, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    repeated = materialize(counted.where("n > 1").select("hash"))
    suspects = docs.sparkSession.sparkContext.broadcast(repeat_filter(repeated, repeated.count()))

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, k, t in zip(batch["id"], batch["key"], batch["text"]):
                lines, begin, end, rolled = passages(t, least_words)
                may_repeat = passes(suspects.value, rolled)
                for a, b in zip(begin[may_repeat].tolist(), end[may_repeat].tolist()):
                    rows.append((i, k, a, b - a, hashlib.sha256("\n".join(lines[a:b]).encode()).digest()))
            if rows:
                yield pd.DataFrame(rows, columns=["id", "key", "place", "lines", "sha"])

    id_type = texts.schema["id"].dataType.simpleString()
    occurrences = texts.mapInPandas(candidates, f"id {id_type}, key long, place int, lines int, sha binary")
    first = occurrences.groupBy("sha").agg(F.min(F.struct("id", "key", "place")).alias("first"), F.count("*").alias("n")).where("n > 1")
    same_text = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("key") == F.col("first.key"))
    removed = (
        occurrences.join(first, "sha")
        .where(~same_text | (F.col("place") >= F.col("first.place") + F.col("lines")))
        .groupBy("id", "key")
        .agg(F.collect_set(F.struct("place", "lines")).alias("found"))  # at most two for each line of one text
        .select(F.col("id").alias("_id"), F.col("key").alias("_key"), F.expr("array_distinct(flatten(transform(found, f -> sequence(f.place, f.place + f.lines - 1))))").alias("places"))
    )

    @pandas_udf("string")
    def without(values: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([t if gone is None else without_lines(t, set(gone.tolist())) for t, gone in zip(values, places)], dtype=object)

    marked = docs.join(removed, key.eqNullSafe(F.col("_key")) & F.col(id_col).eqNullSafe(F.col("_id")), "left")
    gone = F.coalesce(F.size("places"), F.lit(0))
    return marked.select(
        *[without(F.col(c), F.col("places")).alias(c) if c == text_col else docs[c] for c in docs.columns],
        F.greatest(gone, F.lit(0)).alias("removed_chunks"),
    )
