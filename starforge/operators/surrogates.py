"""Gap-free surrogate keys.

Keys are the rank of the natural key (ascending, binary/code-point order for
text, NULL last), offset by the largest key already in use.  A global
``row_number()`` would pull the whole dimension into one task, so the
numbering is distributed the way ``zipWithIndex`` is:

1. range-partition by the natural key and sort within partitions;
2. tag every row with ``monotonically_increasing_id()``, whose upper bits
   are the partition index and lower bits the row's position in it;
3. checkpoint, so sampled range bounds and positions are fixed;
4. count rows per partition (one tiny aggregate), turn the counts into
   start offsets, and add them back with a broadcast join whose size is the
   number of partitions.

The result equals the global ranking whatever the input partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import checkpoint_dir, materialize

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _key_order(keys: list[str]) -> list[Column]:
    return [F.col(k).asc_nulls_last() for k in keys]


def assign_surrogates(
    df: DataFrame,
    natural_key: str | list[str],
    surrogate_key: str,
    start_after: int | Column = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows of ``df`` ``start_after + 1 .. start_after + N``.

    Rows are ranked by ``natural_key`` (one or more columns, NULL last);
    the natural key must be unique in ``df``.  ``start_after`` may be a
    one-row, one-column DataFrame column expression from
    :func:`max_surrogate`'s frame via ``F.lit`` or an int.
    """
    keys = [natural_key] if isinstance(natural_key, str) else list(natural_key)
    spark = df.sparkSession
    checkpoint_dir(spark)
    base = start_after if isinstance(start_after, Column) else F.lit(int(start_after))
    # Members are computed once; sampling the key ranges and numbering read them.
    df = materialize(df)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(n, *_key_order(keys))
        .sortWithinPartitions(*_key_order(keys))
        .withColumn("_row_tag", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("_row_tag"), _POSITION_BITS)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    numbered = (
        ranged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part", "left")
        .withColumn(
            surrogate_key,
            (base + F.col("_offset") + F.col("_row_tag").bitwiseAND(F.lit(_POSITION_MASK)) + 1).cast("bigint"),
        )
        .drop("_part", "_offset", "_row_tag")
    )
    return numbered


def max_surrogate(dim: DataFrame, surrogate_key: str) -> DataFrame:
    """One row ``max_key``: the greatest key in use, 0 for an empty dimension."""
    return dim.agg(F.coalesce(F.max(surrogate_key), F.lit(0)).cast("bigint").alias("max_key"))


def max_surrogate_value(dim: DataFrame, surrogate_key: str) -> int:
    """The greatest key in use as a Python int (one aggregate row to the driver)."""
    return int(max_surrogate(dim, surrogate_key).first()["max_key"])
