"""Bottom-k sketches of documents.

A sketch holds the ``SIZE`` smallest hashes of a text's word shingles.  Sketches of
parts merge into the sketch of the whole, and two of them estimate resemblance
(shared among all shingles), containment (shared among one's own) and the number of
distinct shingles; all three are exact for texts with at most ``SIZE`` shingles.

A sketch is written as text.  Null and empty texts, and those without words, have
the empty sketch; texts with fewer words than a shingle have one hash.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

SIZE = 256
SHINGLE_WORDS = 5
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Powers:
    """Powers of the hash base and its inverse, as many as the longest text so far needs."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            size = max(size, 2 * len(cls.up), 1 << 16)
            one = np.ones(1, np.uint64)
            cls.up = np.cumprod(np.concatenate((one, np.full(size - 1, BASE))))
            cls.down = np.cumprod(np.concatenate((one, np.full(size - 1, BASE_INVERSE))))
        return cls.up, cls.down


def shingle_hashes(text: str) -> np.ndarray:
    """Hash of every shingle of a text, from one running sum over its bytes."""
    raw = np.frombuffer(b" " + text.encode() + b" ", np.uint8)
    space = (raw == 0x20) | ((raw >= 0x09) & (raw <= 0x0D))
    turns = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = turns[::2], turns[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = Powers.of(len(raw) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)])))
    words = mixed((sums[ends] - sums[starts]) * down[starts])
    size = min(SHINGLE_WORDS, len(words))
    rolled = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        rolled = rolled * BASE + words[i : i + len(rolled)]
    return mixed(rolled)


def smallest(hashes: np.ndarray) -> np.ndarray:
    return np.unique(hashes)[:SIZE]


def sketch_of(text: str | None) -> np.ndarray:
    return smallest((shingle_hashes(text or "") >> np.uint64(32)).astype(np.uint32))


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sketch of two parts together."""
    return smallest(np.concatenate((a, b)))


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles among all of both texts; 1 for two empty ones."""
    both = merge(a, b)
    return len(np.intersect1d(np.intersect1d(a, b, assume_unique=True), both, assume_unique=True)) / len(both) if len(both) else 1.0


def distinct_shingles(a: np.ndarray) -> float:
    """Estimated number of distinct shingles."""
    return float(len(a)) if len(a) < SIZE else (SIZE - 1) / ((float(a[-1]) + 1) / 2**32)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has too."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b) * distinct_shingles(merge(a, b)) / distinct_shingles(a))


def written(a: np.ndarray) -> str:
    return base64.b64encode(a.astype(">u4").tobytes()).decode()


def read(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), ">u4").astype(np.uint32)


def sketch(text: Column) -> Column:
    """Sketch of a text column."""

    @pandas_udf("string")
    def sketches(texts: pd.Series) -> pd.Series:
        return pd.Series([written(sketch_of(t)) for t in texts], dtype=object)

    return sketches(text)


def likeness(a: Column, b: Column) -> Column:
    """Estimated resemblance of two sketch columns."""

    @pandas_udf("double")
    def estimate(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([resemblance(read(x), read(y)) for x, y in zip(left, right)], dtype="float64")

    return estimate(a, b)
