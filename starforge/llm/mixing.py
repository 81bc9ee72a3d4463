"""Interleaving sources so that every stretch of a corpus has the target mix.

Each source is put in a random order and cut into blocks of equal size; a document
belongs to the block in which it begins.  As in proportionate-fair
scheduling, block ``j`` of a source with weight ``w`` may not come before slot
``floor(j / w)`` and must come before slot ``ceil((j + 1) / w)``; filling each slot
with the waiting block whose deadline is earliest keeps every source less than one
block from its share at every point; in characters, less than one block and one
document.  Blocks in which no document begins, since a long one runs through them,
leave their slots empty.

Weights are rounded to multiples of one part in ``PERIOD``, so the order of blocks
repeats and only one period is worked out, whatever the size of the corpus.  When a
source has no blocks left, the others share its slots by their weights.

No row is dropped.  A null source is a source of its own.  Sources without a weight
come after all others, in proportion to their size.  The number of sources is that
of the target weights, not of the data.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Slots after which the order of sources repeats.
PERIOD = 4096
#: Ranges of hashes, as a power of two, in which the documents of a source are sorted.
RANGE_BITS = 12


def shares(weights: dict, period: int = PERIOD) -> dict:
    """Slots of each source in a period: at least one, in proportion to its weight, with the given sum."""
    total = sum(weights.values())
    exact = {s: max(1.0, w / total * period) for s, w in weights.items()}
    scale = (period - len(exact)) / max(sum(exact.values()) - len(exact), 1e-9)
    exact = {s: 1 + (e - 1) * scale for s, e in exact.items()}
    slots = {s: int(e + 1e-9) for s, e in exact.items()}
    for s in sorted(exact, key=lambda s: slots[s] - exact[s])[: period - sum(slots.values())]:
        slots[s] += 1
    return slots


def one_period(slots: dict) -> dict:
    """Slots of each source's blocks in one period, earliest deadline first."""
    period = sum(slots.values())
    windows = sorted((j * period // n, -(-(j + 1) * period // n), i) for i, n in enumerate(slots.values()) for j in range(n))
    order: list[list[int]] = [[] for _ in slots]
    waiting: list[tuple[int, int]] = []
    at = 0
    for slot in range(period):
        while at < period and windows[at][0] <= slot:
            heapq.heappush(waiting, windows[at][1:])
            at += 1
        order[heapq.heappop(waiting)[1]].append(slot)
    return {s: np.array(o, np.int64) for s, o in zip(slots, order)}


def plan(blocks: dict, weights: dict) -> dict:
    """For each source: ``(first block, first slot, slots of a period)`` of each stretch with the same sources.

    ``blocks`` has the number of blocks of every source.
    """
    left = {s: n for s, n in blocks.items() if n}
    stretches: dict = {s: [] for s in blocks}
    start = 0
    while left:
        active = {s: weights[s] for s in left if weights.get(s, 0) > 0} or {s: blocks[s] for s in left}
        period = max(PERIOD, 2 * len(active))
        order = one_period(shares(active, period))
        # The stretch ends with the last block of the source that runs out first.
        end = min((left[s] - 1) // len(o) * period + int(o[(left[s] - 1) % len(o)]) for s, o in order.items()) + 1
        for s, o in order.items():
            stretches[s].append((blocks[s] - left[s], start, o, period))
            left[s] -= end // period * len(o) + int(np.searchsorted(o, end % period))
        left = {s: n for s, n in left.items() if n}
        start += end
    return stretches


def tempered(sizes: dict, power: float) -> dict:
    """Weights between the sources' natural shares (``power`` 1) and equal ones (0)."""
    return {s: float(n) ** power for s, n in sizes.items() if n}


def mix(
    docs: DataFrame,
    weights: dict | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    block_chars: int = 100_000,
    power: float = 0.5,
) -> DataFrame:
    """``docs`` with ``block`` (within the source) and ``slot`` (over all sources); sort by ``slot`` to read the mix.

    ``weights`` maps sources to their target shares; without it they are the sources' sizes to the ``power``.
    """
    size = (F.coalesce(F.length(text_col), F.lit(0)) + 1).cast("long")
    key = F.xxhash64(F.lit("block"), F.col(id_col), F.col(text_col))
    sized = docs.withColumns({"_size": size, "_key": key}).withColumn("_range", F.shiftrightunsigned("_key", 64 - RANGE_BITS).cast("int"))
    begins: dict = {}
    for source, part, n in sized.groupBy(source_col, "_range").agg(F.sum("_size")).collect():  # at most 2 ** RANGE_BITS for each source
        begins.setdefault(source, np.zeros((1 << RANGE_BITS) + 1, np.int64))[part + 1] = n
    begins = {s: np.cumsum(n) for s, n in begins.items()}
    sizes = {s: int(n[-1]) for s, n in begins.items()}
    blocks = {s: -(-n // block_chars) for s, n in sizes.items()}
    stretches = plan(blocks, tempered(sizes, power) if weights is None else weights)
    shared = docs.sparkSession.sparkContext.broadcast((begins, stretches))

    @pandas_udf("block long, slot long")
    def place(sources: pd.Series, ranges: pd.Series, before: pd.Series) -> pd.DataFrame:
        starts, runs = shared.value
        sources = sources.astype(object).where(sources.notna(), None)
        block, slot = np.zeros(len(ranges), np.int64), np.zeros(len(ranges), np.int64)
        for source in set(sources):
            rows = np.flatnonzero([s == source for s in sources])
            mine = (starts[source][ranges.to_numpy()[rows]] + before.to_numpy()[rows]) // block_chars
            firsts = np.array([r[0] for r in runs[source]])
            which = np.searchsorted(firsts, mine, side="right") - 1
            for i in set(which.tolist()):
                first, start, order, period = runs[source][i]
                on = mine[which == i] - first
                slot[rows[which == i]] = start + on // len(order) * period + order[on % len(order)]
            block[rows] = mine
        return pd.DataFrame({"block": block, "slot": slot})

    earlier = Window.partitionBy(source_col, "_range").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    summed = sized.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    placed = summed.withColumn("_placed", place(F.col(source_col), F.col("_range"), F.col("_before")))
    return placed.select(*docs.columns, "_placed.block", "_placed.slot")
