"""SimHash near-duplicate groups, found exactly by Hamming distance.

A fingerprint holds the majority bit, over all word shingles of a text, of each
of the 64 bits of their hashes.  Documents whose fingerprints differ in few bits
are linked; a component is everything reachable over links.

Copies are reduced to distinct fingerprints first.  These go to overlapping
shards: the 64 bits are cut into bands, and two fingerprints that differ in at
most ``bits`` bits agree in all but ``bits`` bands, so they meet in a shard
keyed by the bands they share.  Within a shard a vantage-point tree splits the
fingerprints by their Hamming distance from a vantage point; a query goes into
each branch that the triangle inequality can't exclude, so points near a
boundary are sought on both sides.  Each shard returns a spanning forest of its
links, never all pairs.

Null texts count as empty; texts without words have fingerprint zero and are
linked like any other.  An empty table gives an empty result.  Rows with a null
id are linked too, but lend no id to their component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starforge.llm.components import connected_components
from starforge.llm.corpus import limit_batches
from starforge.session import materialize

#: Seed of the shingle hash.
SEED = 42
#: Bands of the fingerprint beyond those that differing bits can touch.
SHARED_BANDS = 2
#: Fingerprints of a tree's leaf, which are compared one by one.
LEAF = 64


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """Fingerprint of one text as an unsigned number."""
    words = (text or "").encode().lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint as a signed 64-bit number; ``hex`` shows its bits."""

    @pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


class Links:
    """Joins indices into groups and keeps one link for each join."""

    def __init__(self, size: int):
        self.group = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Every ``a[i]`` and ``b[i]`` end in one group, named by its smallest index."""
        while len(a):
            x, y = self.group[a], self.group[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.group, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := self.group[self.group], self.group):
                self.group = up


def search_tree(points: np.ndarray, bits: int) -> np.ndarray:
    """The group of each of ``points``, linked where within ``bits`` of each other.

    Builds the vantage-point tree branch by branch and takes the queries along,
    so that only one path of it is in memory.
    """
    links, everything = Links(len(points)), np.arange(len(points))
    todo = [(everything, everything)]
    while todo:
        members, queries = todo.pop()
        if len(members) > LEAF:
            vantage = points[members[0]]
            apart = np.bitwise_count(points[members] ^ vantage).astype(np.int16)
            radius = int(np.median(apart))
            inner, outer = members[apart <= radius], members[apart > radius]
            if len(inner) and len(outer):
                asked = np.bitwise_count(points[queries] ^ vantage).astype(np.int16)
                todo.append((inner, queries[asked <= radius + bits]))
                todo.append((outer, queries[asked > radius - bits]))
                continue
        for at in range(0, len(members), LEAF):
            some = members[at : at + LEAF]
            for q in range(0, len(queries), 1 << 15):
                part = queries[q : q + (1 << 15)]
                near = np.bitwise_count(points[part][:, None] ^ points[some][None, :]) <= bits
                i, j = np.nonzero(near)
                links.join(part[i], some[j])
    return links.group


def shard_links(batches: Iterator[pd.DataFrame], bits: int) -> Iterator[pd.DataFrame]:
    """Links within the shards of one partition, whose rows are sorted by shard."""
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    shard = np.concatenate([f["shard"].to_numpy() for f in frames])
    signed = np.concatenate([f["fingerprint"].to_numpy() for f in frames])
    points = signed.view(np.uint64)
    starts = np.flatnonzero(np.concatenate(([True], shard[1:] != shard[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(shard)])))
    links = Links(len(shard))
    small = np.repeat(sizes <= LEAF, sizes)
    for step in range(1, int(min(LEAF, sizes.max()))):  # small shards, all at once
        i = np.flatnonzero((shard[step:] == shard[:-step]) & small[step:])
        i = i[np.bitwise_count(points[i + step] ^ points[i]) <= bits]
        links.join(i, i + step)
    for start, size in zip(starts[sizes > LEAF].tolist(), sizes[sizes > LEAF].tolist()):
        links.group[start : start + size] = start + search_tree(points[start : start + size], bits)
    joined = np.flatnonzero(links.group != np.arange(len(shard)))
    yield pd.DataFrame({"src": signed[joined], "dst": signed[links.group[joined]]})


def shards_of(value: Column, bits: int) -> Column:
    """Keys of the shards of a fingerprint: one for each choice of bands that two near ones may share."""
    bands = bits + SHARED_BANDS
    edges = [64 * i // bands for i in range(bands + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for which, chosen in enumerate(combinations(masks, SHARED_BANDS)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(which), value.bitwiseAND(F.lit(signed).cast("long"))))
    return F.array(*keys)


def near_links(distinct: DataFrame, bits: int) -> DataFrame:
    """Links ``src, dst`` that connect all fingerprints within ``bits`` of each other."""
    dealt = distinct.select(F.explode(shards_of(F.col("fingerprint"), bits)).alias("shard"), "fingerprint")
    return (
        dealt.repartition("shard")
        .sortWithinPartitions("shard", "fingerprint")
        .mapInPandas(lambda batches: shard_links(batches, bits), "src long, dst long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, bits: int = 4
) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (signed) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most ``bits``
    differing bits, the document itself included.
    """
    limit_batches(docs.sparkSession)
    prints = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    groups = connected_components(near_links(distinct, bits))
    first = groups.join(distinct, groups.node == distinct.fingerprint).groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = groups.join(first, "component").select(F.col("node").alias("fingerprint"), "component_id")
    named = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
