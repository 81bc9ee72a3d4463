"""Compression of vectors to short codes by a codebook for each part (product quantization).

Vectors are scaled to whole numbers and cut into equal parts.  Each part position has
a small codebook; a vector's code names the nearest entry of each.  Codebooks start
from the vectors with the smallest ids and are refined over all vectors for a fixed
number of rounds, in integer arithmetic, so that results don't depend on how rows are
partitioned.

The nearest entry is found by equal-average search.  The squared distance of two parts
is at least the squared gap of their sums over their dimension.  Entries are sorted by
sum, and a search expands outward from the part's own sum until that bound strictly
exceeds the best distance; ties go to the entry with the lower index.

Vectors that are null, or hold a null or a component that isn't finite, are left out,
and so are those of another length than the one with the smallest id.  Components
beyond +-``LARGEST`` count as that much.  A length that isn't a multiple of the parts is
filled up with zeros.  With fewer vectors than entries the codebooks are smaller; equal
vectors get equal codes; an empty table gives an empty result.  Rows with a null id come
last where codebooks start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.corpus import limit_batches
from starforge.operators.joins import lookup_join
from starforge.session import materialize

#: Whole steps of a component of size one.
SCALE = 4096
#: Components are cut off here, which keeps squared distances within 64 bits.
LARGEST = 1 << 14
#: A gap that no entry has, where one side has none left.
NOTHING = 1 << 40


class Codebook:
    """The entries of one part position, ordered by the sum of their components."""

    def __init__(self, entries: np.ndarray):
        """``entries``: whole numbers, one row for each entry."""
        self.entries = entries
        sums = entries.sum(1)
        self.order = np.argsort(sums, kind="stable")
        self.sums = sums[self.order]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of each row, and its squared distance."""
        n, size, dimension = len(parts), len(self.order), parts.shape[1]
        own = parts.sum(1)
        best = np.full(n, np.iinfo(np.int64).max)
        index = np.full(n, size)
        above = np.searchsorted(self.sums, own)
        below = above - 1
        rows = np.arange(n)
        while len(rows):
            low, high, mine = below[rows], above[rows], own[rows]
            gap_low = np.where(low >= 0, mine - self.sums[np.maximum(low, 0)], NOTHING)
            gap_high = np.where(high < size, self.sums[np.minimum(high, size - 1)] - mine, NOTHING)
            gap = np.minimum(gap_low, gap_high)
            limit = best[rows]
            # gap * gap / dimension > limit, without rounding or overflow
            open_ = (gap < NOTHING) & (gap * gap <= np.where(limit > np.iinfo(np.int64).max // dimension, np.iinfo(np.int64).max, limit * dimension))
            rows, low, high, down, limit = rows[open_], low[open_], high[open_], (gap_low <= gap_high)[open_], limit[open_]
            entry = self.order[np.where(down, low, high)]
            below[rows[down]] -= 1
            above[rows[~down]] += 1
            away = parts[rows] - self.entries[entry]
            distance = np.einsum("ij,ij->i", away, away)
            better = (distance < limit) | ((distance == limit) & (entry < index[rows]))
            best[rows[better]], index[rows[better]] = distance[better], entry[better]
        return index, best


def whole_numbers(vectors: pa.Array, length: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors of a column, and their components as whole numbers, ``width`` each."""
    sizes = np.diff(vectors.offsets.to_numpy())
    fitting = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False) & (sizes == length))
    values = vectors.take(pa.array(fitting)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(fitting), length)
    finite = np.isfinite(values).all(1)  # a null reads as NaN
    whole = np.zeros((int(finite.sum()), width), np.int32)
    whole[:, :length] = np.floor(np.clip(values[finite], -LARGEST, LARGEST) * SCALE)
    return fitting[finite], whole


def unpack(column: pa.Array, width: int) -> np.ndarray:
    """Whole numbers of packed vectors, one row each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(len(column), width).astype(np.int64)


def fit(packed: DataFrame, first: np.ndarray, parts: int, rounds: int) -> list[np.ndarray]:
    """Codebooks of each part position, refined from the vectors ``first`` over all of ``packed``."""
    width = first.shape[1]
    size = width // parts
    books = [first[:, p * size : (p + 1) * size].astype(np.int64) for p in range(parts)]
    columns = ", ".join(f"s{i} long" for i in range(size))
    for _ in range(rounds):
        known = [Codebook(b) for b in books]

        def sums(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts, len(first), size + 1), np.int64)
            for batch in batches:
                whole = unpack(batch.column(0), width)
                for p, book in enumerate(known):
                    part = whole[:, p * size : (p + 1) * size]
                    index, _ = book.nearest(part)
                    order = np.argsort(index, kind="stable")
                    used, starts = np.unique(index[order], return_index=True)
                    if len(used):
                        total[p, used, 0] += np.diff(np.append(starts, len(index)))
                        total[p, used, 1:] += np.add.reduceat(part[order], starts)
            part, entry = np.nonzero(total[:, :, 0])
            cells = total[part, entry]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), *[pa.array(c) for c in cells.T]],
                ["part", "entry", "n", *[f"s{i}" for i in range(size)]],
            )

        found = packed.select("vector").mapInArrow(sums, f"part int, entry int, n long, {columns}")
        totals = found.groupBy("part", "entry").agg(F.sum("n"), *[F.sum(f"s{i}") for i in range(size)])
        for part, entry, n, *cell in totals.collect():  # one row for each entry of a codebook
            books[part][entry] = np.array(cell, np.int64) // n
    return books


def encode_vectors(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
) -> DataFrame:
    """``id_col, label_col, code, error, label_error, codebooks_sha256`` of each usable vector.

    ``code`` has two hex digits for each part.  ``error`` is the squared distance between a
    vector and what its code stands for, ``label_error`` its sum over rows with the same
    label (nulls are one).  ``codebooks_sha256`` is the digest of all entries' components,
    joined by commas.
    """
    spark = rows.sparkSession
    limit_batches(spark)
    known = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    start = known.where(usable).orderBy(F.col("id").asc_nulls_last(), "vector").select("vector")
    least = start.first()
    kinds = {f.name: f.dataType.simpleString() for f in known.schema.fields}
    result = f"id {kinds['id']}, label {kinds['label']}"
    if least is None:
        found = spark.createDataFrame([], f"{result}, code string, error long, label_error long, codebooks_sha256 string")
        return found.withColumnsRenamed({"id": id_col, "label": label_col})
    length = len(least[0])
    width = -(-length // parts) * parts
    first = start.where(F.size("vector") == length).limit(entries).toArrow()["vector"].combine_chunks()
    first = whole_numbers(first, length, width)[1]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, whole = whole_numbers(batch.column(2), length, width)
            ids = [batch.column(i).take(pa.array(at)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*ids, pa.array([w.tobytes() for w in whole], pa.binary())], ["id", "label", "vector"])

    packed = materialize(known.mapInArrow(pack, f"{result}, vector binary"))
    books = fit(packed, first, parts, rounds)
    final, size = [Codebook(b) for b in books], width // parts
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = unpack(batch.column(2), width)
            nearest = [book.nearest(whole[:, p * size : (p + 1) * size]) for p, book in enumerate(final)]
            codes = np.stack([i for i, _ in nearest], 1).astype(np.uint8)
            error = np.sum([d for _, d in nearest], 0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)],
                ["id", "label", "code", "error"],
            )

    coded = materialize(packed.mapInArrow(encode, f"{result}, code string, error long"))
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    found = lookup_join(coded, by_label, "label", "label", null_safe=True)
    return found.select(F.col("id").alias(id_col), F.col("label").alias(label_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
