"""Exact duplicates by an exchange of compressed fingerprints.

Documents are equal when their texts are identical after lower-casing A-Z.  Only
texts that may have a twin are shuffled:

1. Each partition sorts the fingerprints of its texts and sends them, as
   Golomb-coded differences, to the owners of their value ranges.
2. An owner finds the fingerprints that came more than once and answers with a
   bitmap over its range.
3. Texts whose bit is set are grouped by their bytes.  Copies are combined before
   the shuffle, so a text that a third of all documents share arrives once from
   each task.

The bitmaps have a limited size (see ``filters``); a bit set by another
fingerprint costs a comparison, never a result.  A null text counts as empty.  Of
equal texts the row with the largest id stays; of identical rows one does, and a
null id comes last.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.filters import may_repeat, prefix_bits
from starforge.session import materialize

#: Bits of a fingerprint: the first ones of the text's SHA-256.
FINGERPRINT_BITS = 64
#: Value ranges, each with one owner, as a power of two.
OWNER_BITS = 8

A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalized(text: str) -> Column:
    return F.translate(F.coalesce(F.col(text), F.lit("")), A_TO_Z, A_TO_Z.lower())


def golomb_encode(values: np.ndarray, rest_bits: int) -> bytes:
    """Differences of sorted unsigned numbers: quotient by 2**rest_bits in unary, then the remainder."""
    gaps = np.diff(values, prepend=np.uint64(0))
    high = (gaps >> np.uint64(rest_bits)).astype(np.int64)
    ends = np.cumsum(high + 1 + rest_bits)
    bits = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    stops = ends - rest_bits - 1
    starts = stops - high
    unary = np.cumsum(np.bincount(starts, minlength=len(bits) + 1) - np.bincount(stops, minlength=len(bits) + 1))[:-1]
    bits[:] = unary
    for i in range(rest_bits):
        bits[stops + 1 + i] = (gaps >> np.uint64(rest_bits - 1 - i)) & np.uint64(1)
    return np.packbits(bits).tobytes()


def golomb_decode(code: bytes, count: int, rest_bits: int) -> np.ndarray:
    """The ``count`` sorted numbers of ``golomb_encode``."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    zeros = np.flatnonzero(bits == 0)
    stops, at = np.zeros(count, np.int64), 0
    places = zeros.tolist()
    following = np.searchsorted(zeros, np.arange(len(bits) + 1)).tolist()
    for i in range(count):  # each number starts where the one before it ends
        stop = places[following[at]]
        stops[i], at = stop, stop + 1 + rest_bits
    starts = np.concatenate(([0], stops[:-1] + 1 + rest_bits)).astype(np.int64)[:count]
    gaps = (stops - starts).astype(np.uint64) << np.uint64(rest_bits)
    for i in range(rest_bits):
        gaps |= bits[stops + 1 + i].astype(np.uint64) << np.uint64(rest_bits - 1 - i)
    return np.cumsum(gaps, dtype=np.uint64)


def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Coded fingerprints of one partition for each owner, with a mark on those it has seen twice itself."""
    parts = [b["fingerprint"].to_numpy(np.int64).view(np.uint64) for b in batches if len(b)]
    if not parts:
        return
    values, seen = np.unique(np.concatenate(parts), return_counts=True)
    range_bits = FINGERPRINT_BITS - OWNER_BITS
    owners = (values >> np.uint64(range_bits)).astype(np.int64)
    edges = np.searchsorted(owners, np.arange((1 << OWNER_BITS) + 1))
    for owner, (a, b) in enumerate(zip(edges, edges[1:])):
        if a < b:
            inside = values[a:b] & np.uint64((1 << range_bits) - 1)
            rest_bits = max(0, range_bits - int(b - a).bit_length())
            marks = np.packbits(seen[a:b] > 1).tobytes()
            yield pd.DataFrame({"owner": [owner], "count": [int(b - a)], "rest_bits": [rest_bits], "code": [golomb_encode(inside, rest_bits)], "twice": [marks]})


def answer(messages: pd.DataFrame, bits: int) -> pd.DataFrame:
    """Bitmap of the repeated fingerprints of one owner's range."""
    values, twice = [], []
    for m in messages.itertuples():
        found = golomb_decode(m.code, m.count, m.rest_bits)
        values.append(found)
        twice.append(found[np.unpackbits(np.frombuffer(m.twice, np.uint8))[: m.count] == 1])
    distinct, senders = np.unique(np.concatenate(values), return_counts=True)
    repeated = np.concatenate([distinct[senders > 1], *twice])
    marks = np.zeros(1 << (bits - OWNER_BITS), np.uint8)
    marks[(repeated >> np.uint64(FINGERPRINT_BITS - bits)).astype(np.int64)] = 1
    return pd.DataFrame({"owner": [int(messages["owner"].iloc[0])], "bitmap": [np.packbits(marks, bitorder="little").tobytes()]})


def exchange(fingerprints: DataFrame, rows: int) -> np.ndarray:
    """Filter of the fingerprints that occur more than once, gathered from the owners' bitmaps."""
    bits = prefix_bits(rows)
    sent = fingerprints.mapInPandas(send, "owner int, count long, rest_bits int, code binary, twice binary")
    answers = sent.groupBy("owner").applyInPandas(lambda m: answer(m, bits), "owner int, bitmap binary").toArrow().to_pandas()
    whole = np.zeros((1 << OWNER_BITS, 1 << (bits - OWNER_BITS - 3)), np.uint8)
    for owner, bitmap in answers.itertuples(index=False):
        whole[owner] = np.frombuffer(bitmap, np.uint8)
    return whole.ravel().view(np.uint64)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (lowercase hex)."""
    texts = docs.select(F.col(id_col).alias("id"), normalized(text_col).alias("text")).withColumn("sha", F.sha2("text", 256))
    # Eight bytes of the digest as a signed number.
    half = [F.conv(F.substring("sha", start, 8), 16, 10).cast("long") for start in (1, 9)]
    texts = texts.withColumn("fingerprint", F.shiftleft(half[0], 32).bitwiseOR(half[1]))
    # Identical rows share the largest id; the first of them stays.
    same = Window.partitionBy("id", "sha").orderBy("id")
    known = texts.select("id", "sha", "fingerprint")
    known = materialize(known.withColumn("first_copy", F.row_number().over(same) == 1))
    suspects = known.sparkSession.sparkContext.broadcast(exchange(known.select("fingerprint"), known.count()))
    groups = (
        texts.where(may_repeat(F.col("fingerprint"), suspects))
        .groupBy("text")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("sha"), "keep_id", "group_size")
    )
    found = known.join(groups, "sha", "left")
    keep_id, stays = F.coalesce("keep_id", "id"), F.coalesce("keep_id", "id").eqNullSafe(F.col("id"))
    return found.select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (stays & F.col("first_copy")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
