"""Type-1 slowly changing dimension operators.

A stored dimension holds ``natural key, attributes, surrogate key``.  A batch
holds ``natural key, attributes`` with one row per key.  Natural keys match
null-safely, so the all-NULL unknown member is a member like any other.

* :func:`new_members`      batch rows whose key is not stored (anti join)
* :func:`matched_members`  batch rows whose key is stored, with its key
* :func:`change_flags`     per matched key, whether a tracked column differs
* :func:`scd1_update`      overwrite tracked columns of changed members
* :func:`continue_surrogates` number new members after the stored maximum
* :func:`upsert_dimension` update plus insert; never deletes
* :func:`attribute_changes` every tracked value that a run of snapshots overwrites

Every operator is a join on the natural key; none collects data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.compare import any_changed
from starforge.model import DimensionSpec
from starforge.operators.surrogates import assign_surrogates, max_surrogate_value

_STORED = "_stored_key"


def _stored_keys(stored: DataFrame, natural_key: str, surrogate_key: str | None = None) -> DataFrame:
    cols = [F.col(natural_key).alias(_STORED)]
    if surrogate_key:
        cols.append(F.col(surrogate_key))
    return stored.select(*cols)


def new_members(batch: DataFrame, stored: DataFrame, natural_key: str) -> DataFrame:
    """Batch rows whose natural key (NULL equal to NULL) is not stored."""
    keys = _stored_keys(stored, natural_key)
    return batch.join(keys, batch[natural_key].eqNullSafe(keys[_STORED]), "left_anti")


def matched_members(batch: DataFrame, stored: DataFrame, natural_key: str, surrogate_key: str) -> DataFrame:
    """Batch rows whose key is stored, with the stored surrogate key attached."""
    keys = _stored_keys(stored, natural_key, surrogate_key)
    return batch.join(keys, batch[natural_key].eqNullSafe(keys[_STORED]), "inner").drop(_STORED)


def change_flags(
    stored: DataFrame,
    batch: DataFrame,
    natural_key: str,
    surrogate_key: str,
    tracked: Sequence[str],
    null_safe: bool = True,
) -> DataFrame:
    """``natural key, surrogate key, changed`` for keys present on both sides."""
    old = stored.select(
        F.col(natural_key).alias(_STORED), F.col(surrogate_key), *[F.col(c).alias(f"_old_{c}") for c in tracked]
    )
    new = batch.select(F.col(natural_key), *[F.col(c).alias(f"_new_{c}") for c in tracked])
    joined = new.join(old, new[natural_key].eqNullSafe(old[_STORED]), "inner")
    changed = any_changed(
        [(F.col(f"_old_{c}"), F.col(f"_new_{c}")) for c in tracked], null_safe=null_safe
    )
    return joined.select(F.col(natural_key), F.col(surrogate_key), changed.alias("changed"))


def scd1_update(
    stored: DataFrame,
    batch: DataFrame,
    natural_key: str,
    tracked: Sequence[str],
    null_safe: bool = True,
) -> DataFrame:
    """Stored rows with tracked columns overwritten where the batch changed them.

    Every stored row is returned once; keys, surrogate keys and untracked
    columns never change, and batch-only keys are not added.  With
    ``null_safe=False`` a change only to or from NULL goes unnoticed.
    """
    # The probe is non-NULL exactly on rows that found a batch match, which
    # also covers the null-safe match of the NULL (unknown member) key.
    new = batch.select(
        F.col(natural_key).alias(_STORED),
        F.lit(True).alias("_probe"),
        *[F.col(c).alias(f"_new_{c}") for c in tracked],
    )
    joined = stored.join(new, stored[natural_key].eqNullSafe(new[_STORED]), "left")
    changed = any_changed([(F.col(c), F.col(f"_new_{c}")) for c in tracked], null_safe=null_safe)
    overwrite = F.col("_probe").isNotNull() & changed
    out_cols: list[Column] = []
    for c in stored.columns:
        if c in tracked:
            out_cols.append(F.when(overwrite, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    return joined.select(*out_cols)


def continue_surrogates(
    new: DataFrame, natural_key: str, surrogate_key: str, start_after: int
) -> DataFrame:
    """Number new members ``start_after + 1 ..`` in natural-key order, NULL last."""
    return assign_surrogates(new, natural_key, surrogate_key, start_after=start_after)


def checked_members(batch: DataFrame, dim: DimensionSpec) -> DataFrame:
    """The members of a batch; the job that reads them fails if a natural key repeats.

    The check is part of the plan, so a load stops before it publishes anything.
    """
    nk = dim.natural_key
    others = [c for c in dim.member_columns if c != nk]
    found = batch.groupBy(nk).agg(F.max(F.struct(*others)).alias("_member"), F.count("*").alias("_rows"))
    message = F.concat(F.lit(f"{dim.name}: {nk} "), F.coalesce(F.col(nk).cast("string"), F.lit("NULL")), F.lit(" occurs more than once"))
    member = F.when(F.col("_rows") > 1, F.raise_error(message)).otherwise(F.col("_member"))
    return found.select(nk, member.alias("_member")).select(nk, *[F.col(f"_member.{c}").alias(c) for c in others])


def upsert_dimension(stored: DataFrame | None, batch: DataFrame, dim: DimensionSpec, null_safe: bool = True) -> DataFrame:
    """Type-1 upsert of ``batch`` into ``stored`` (None means the dimension is new).

    Changed tracked attributes are overwritten, new members get keys after
    the stored maximum, and nothing is deleted.  Applying the same batch
    twice gives the same result.  A natural key that repeats in the batch is an error.
    """
    nk, sk = dim.natural_key, dim.surrogate_key
    batch = checked_members(batch, dim)
    columns = dim.member_columns + [sk]
    if stored is None:
        return assign_surrogates(batch.select(*dim.member_columns), nk, sk).select(*columns)
    updated = scd1_update(stored.select(*columns), batch, nk, dim.tracked, null_safe=null_safe)
    fresh = new_members(batch.select(*dim.member_columns), stored, nk)
    numbered = continue_surrogates(fresh, nk, sk, max_surrogate_value(stored, sk))
    return updated.select(*columns).unionByName(numbered.select(*columns))


def one_per_key(rows: DataFrame, key: str, origin: str, precedence: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key (NULL is one key): that of the origin named first in ``precedence``.

    Origins that ``precedence`` doesn't name come last.

    Without a precedence a repeated key raises an error, since it would
    multiply the rows of every lookup.
    """
    if precedence is None:
        repeated = rows.groupBy(key).count().where("count > 1").first()
        if repeated:
            raise ValueError(f"{key} {repeated[key]!r} occurs {repeated['count']} times; name a precedence")
        return rows
    others = [c for c in rows.columns if c != key]
    known = F.array_position(F.array(*[F.lit(p) for p in precedence]), F.col(origin))
    rank = F.when(known > 0, known).otherwise(len(precedence) + 1)
    first = rows.groupBy(key).agg(F.min(F.struct(rank.alias("_rank"), *others)).alias("_first"))
    return first.select(*[F.col(c) if c == key else F.col(f"_first.{c}").alias(c) for c in rows.columns])


def attribute_changes(history: DataFrame, dim: DimensionSpec, version: str = "landed_at") -> DataFrame:
    """One row per snapshot, member and tracked column whose value differs from the member's previous one.

    An update stores every tracked value, so a member's stored state is its row
    in the last snapshot that had it.  NULL differs from any value; a member's
    first snapshot changes nothing.
    """
    sources = {name: source for name, source in dim.attributes if name in dim.tracked}
    before = Window.partitionBy(dim.source_key).orderBy(version)
    compared = history.select(
        F.col(dim.source_key).cast("string").alias("natural_key"),
        F.col(version).alias("refreshed_at"),
        F.lag(F.lit(True)).over(before).alias("_stored"),
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.lag(source).over(before).cast("string").alias("old_value"),
                    F.col(source).cast("string").alias("new_value"),
                )
                for name, source in sources.items()
            ]
        ).alias("_values"),
    )
    changed = F.filter("_values", lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return compared.where("_stored").select(
        F.lit(dim.name).alias("dimension"), "natural_key", "refreshed_at", F.inline(changed)
    )
