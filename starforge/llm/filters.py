"""A filter of limited size for fingerprints that occur more than once.

The filter has one bit for each prefix of a fingerprint.  It never misses a
repeated fingerprint; others that share its prefix pass too and are weeded out by
the exact comparison that follows.  More repeats than it was sized for cost more
comparisons, not results, so it can be broadcast whatever the corpus holds.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Bits of the smallest and the largest filter (32 MB), as powers of two.
SMALLEST, LARGEST = 16, 28
#: Bits for each repeated fingerprint: one in so many others passes.
SPARSE = 64


def prefix_bits(repeated: int) -> int:
    """Length of the prefixes for this many repeated fingerprints."""
    return min(LARGEST, max(SMALLEST, math.ceil(math.log2(SPARSE * max(repeated, 1)))))


def repeat_filter(fingerprints: DataFrame, repeated: int) -> np.ndarray:
    """The filter of a one-column table of 64-bit fingerprints, as 64-bit words."""
    bits = prefix_bits(repeated)
    place = F.shiftrightunsigned(F.col(fingerprints.columns[0]), 64 - bits)
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    rows = fingerprints.select(place.alias("place")).select(F.shiftright("place", 6).alias("word"), bit.alias("bit"))
    found = rows.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow().to_pandas()
    words = np.zeros(1 << (bits - 6), np.int64)
    words[found["word"].to_numpy(int)] = found["bits"].to_numpy()
    return words.view(np.uint64)


def passes(words: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Which fingerprints (unsigned) the filter lets through."""
    bits = len(words).bit_length() - 1 + 6
    place = fingerprints >> np.uint64(64 - bits)
    return (words[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def may_repeat(fingerprint: Column, words) -> Column:
    """Whether a fingerprint column passes a filter that was broadcast."""

    @pandas_udf("boolean")
    def test(values: pd.Series) -> pd.Series:
        return pd.Series(passes(words.value, values.to_numpy(np.int64).view(np.uint64)))

    return test(fingerprint)
