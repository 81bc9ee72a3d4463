"""Reduce landed table versions to current state.

Landed tables keep every version of every row.  These operators pick the
current one:

* :func:`latest_by_key` - per key, the row with the greatest version time;
  ties between different rows go to the greatest row compared column by
  column (NULL lowest).  It is one hash aggregation of ``max(struct(...))``,
  so Spark combines map-side and shuffles at most one row per key per task.
* :func:`latest_version_rows` - per group, *all* rows of the group's latest
  version (order lines: an order's lines are replaced as a whole).
* :func:`snapshot_numbers` - numbers the versions of each file 1, 2, ...
  by landing time, computed on the small set of distinct versions and
  joined back, so no file's rows are ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.joins import bounded_broadcast


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    version: str = "landed_at",
    drop: Sequence[str] = ("src_file",),
) -> DataFrame:
    """Latest row per key; output is keys, the other columns, then ``version``.

    Exact repeats collapse to one row.  Rows tied on ``version`` resolve to
    the greatest remaining column values in table order, NULL lowest.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c not in drop and c != version]
    packed = F.struct(*[F.col(c) for c in [version] + others]).alias("_latest")
    reduced = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    ordered = [c for c in df.columns if c not in drop and c != version]
    return reduced.select(
        *[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in ordered],
        F.col(f"_latest.{version}").alias(version),
    )


def latest_version_rows(
    df: DataFrame,
    group: Sequence[str],
    version: str = "landed_at",
) -> DataFrame:
    """All rows of each group's latest version, duplicates kept.

    A window partitioned by the group keeps the rows in place (no second
    scan and join); a group is one order's lines across its versions.
    """
    w = Window.partitionBy(*group)
    return (
        df.withColumn("_latest_version", F.max(version).over(w))
        .filter(F.col(version) == F.col("_latest_version"))
        .drop("_latest_version")
    )


def snapshot_numbers(
    df: DataFrame,
    file_col: str = "src_file",
    version: str = "landed_at",
    number_col: str = "snapshot_no",
    max_versions: int = 1_000_000,
) -> DataFrame:
    """Add ``snapshot_no`` (1 = first landing of its file) and ``is_latest``.

    Versions are ranked on the distinct (file, version) pairs, a table that
    grows with the number of file drops, not with rows.  It is broadcast
    only after its size is checked.
    """
    versions = df.select(file_col, version).distinct()
    w = Window.partitionBy(file_col).orderBy(version)
    ranked = versions.withColumn(number_col, F.dense_rank().over(w)).withColumn(
        "is_latest", F.col(number_col) == F.max(number_col).over(Window.partitionBy(file_col))
    )
    ranked = bounded_broadcast(ranked, max_versions)
    return df.join(ranked, [file_col, version], "inner")


def current_snapshot_rows(df: DataFrame, which: str, **kwargs) -> DataFrame:
    """Rows of the ``first`` or ``latest`` snapshot of every file, combined."""
    numbered = snapshot_numbers(df, **kwargs)
    if which == "first":
        cond = F.col("snapshot_no") == 1
    elif which == "latest":
        cond = F.col("is_latest")
    else:
        raise ValueError(which)
    return numbered.filter(cond).drop("snapshot_no", "is_latest")
