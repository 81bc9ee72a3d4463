"""Join building blocks for star schemas.

Facts are joined to dimensions that hold one row per key (many-to-one
lookups).  Two hazards matter at scale:

* **Broadcasting a side that grows with the data.**  :func:`bounded_broadcast`
  broadcasts only after proving the row count is under a bound with a
  ``limit(n + 1).count()`` probe; otherwise the join stays a shuffle join and
  adaptive execution may still convert it at run time from measured sizes.
* **Hot keys.**  One product or customer can carry a large share of all
  fact rows, which would land in one shuffle partition.
  :func:`hot_key_buckets` finds keys above a row threshold with a map-side
  combined count, and :func:`lookup_join` spreads each hot key over as many
  salt buckets as its size requires, replicating only that key's single
  dimension row.  Non-hot keys keep salt 0, so nothing else is copied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import materialize

# Upper bound on rows for an explicit broadcast of a dimension side.
BROADCAST_MAX_ROWS = 500_000
# Fact rows a single join task should receive for one key.
ROWS_PER_TASK = 2_000_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (stops counting early)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` if its size is proven under ``max_rows``, else ``df``."""
    if max_rows and row_count_at_most(df, max_rows):
        return F.broadcast(df)
    return df


def hot_key_buckets(df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``_hot, _buckets``: each value of ``key`` with more than ``rows_per_task`` rows, NULL included.

    The count is a partial (map-side) aggregation of one column, and the
    result holds at most ``total / rows_per_task`` keys.
    """
    counts = df.groupBy(F.col(key).alias("_hot")).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.filter(F.col("_rows") > rows_per_task)
    return materialize(hot.select("_hot", F.ceil(F.col("_rows") / rows_per_task).cast("int").alias("_buckets")))


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "left",
    *,
    null_safe: bool = False,
    hot="auto",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small`` (unique per key) on ``big_key = small_key``.

    ``small``'s key column is kept only when its name differs from
    ``big_key``.  With ``null_safe`` NULL keys match each other.  ``hot`` is
    the result of :func:`hot_key_buckets`, a function returning it (called
    only when needed, e.g. a count over a cheaper source of the same keys),
    ``"auto"`` to compute it from ``big``, or None.  Hot keys matter only
    when ``small`` is too large to broadcast.
    """
    same_name = big_key == small_key
    right = small.withColumnRenamed(small_key, "_lk") if same_name else small
    rkey = "_lk" if same_name else small_key

    def cond(lhs: DataFrame, rhs: DataFrame, extra: Sequence[Column] = ()) -> Column:
        c = lhs[big_key].eqNullSafe(rhs[rkey]) if null_safe else lhs[big_key] == rhs[rkey]
        for e in extra:
            c = c & e
        return c

    if broadcast_max_rows and row_count_at_most(small, broadcast_max_rows):
        right = F.broadcast(right)
        joined = big.join(right, cond(big, right), how)
    else:
        if isinstance(hot, str):
            hot = hot_key_buckets(big.select(big_key), big_key)
        elif callable(hot):
            hot = hot()
        if hot is not None and not hot.isEmpty():
            joined = _salted_join(big, right, big_key, rkey, how, hot, cond)
        else:
            joined = big.join(right, cond(big, right), how)
    if same_name and how not in ("left_semi", "left_anti", "semi", "anti"):
        joined = joined.drop("_lk")
    return joined


def _salted_join(big: DataFrame, right: DataFrame, big_key: str, rkey: str, how: str, hot: DataFrame, cond) -> DataFrame:
    """Spread each hot key over its salt buckets; copy only its dimension row.

    The salt of a fact row is a hash of the whole row, so it is the same on
    every task retry.  Hot keys are few, however many rows there are, since
    each has a task's worth of rows or more; they are broadcast, so that the
    fact is shuffled once, by key and salt.
    """
    hot = F.broadcast(hot)

    def with_buckets(df: DataFrame, key: str) -> DataFrame:
        found = df.join(hot, df[key].eqNullSafe(hot["_hot"]), "left")
        return found.withColumn("_buckets", F.coalesce("_buckets", F.lit(1))).drop("_hot")

    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.col("_buckets"))
    left = with_buckets(big, big_key).withColumn("_salt", salt).drop("_buckets")
    copies = F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1))
    right = with_buckets(right, rkey).withColumn("_salt", copies).drop("_buckets")
    joined = left.join(right, cond(left, right, [left["_salt"] == right["_salt"]]), how)
    return joined.drop(left["_salt"]).drop(right["_salt"])
