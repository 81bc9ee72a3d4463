"""The customer dimension across landed customer snapshots.

Customer snapshots land several times; snapshot *n* of a file is its n-th
landing.  These jobs exercise the dimension operators on them: the first
snapshot is the stored dimension, the latest snapshot is the incoming
batch, and the replay applies every snapshot in landing order.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.model import CUSTOMERS
from starforge.operators import scd
from starforge.operators.surrogates import assign_surrogates, max_surrogate
from starforge.operators.versions import current_snapshot_rows, snapshot_numbers
from starforge.plans import landing
from starforge.session import scratch_path, materialize
from starforge.sinks.store import TableStore
from starforge.sources.raw import RawLayer

DIM = CUSTOMERS
MEMBER_COLUMNS = DIM.member_columns  # customer_id, company_name, contact_name, phone, fax, city


def snapshot_batch(raw: RawLayer, which: str) -> DataFrame:
    """Distinct member rows of the ``first`` or ``latest`` snapshot of every file."""
    rows = current_snapshot_rows(raw.oltp("customers"), which)
    return rows.select(*MEMBER_COLUMNS).distinct()


def stored_dimension(raw: RawLayer) -> DataFrame:
    """The first snapshot numbered 1..N by customer id (NULL last)."""
    return assign_surrogates(snapshot_batch(raw, "first"), DIM.natural_key, DIM.surrogate_key)


def assign_initial_surrogates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First customer snapshot with gap-free surrogate keys in customer-id order."""
    return stored_dimension(RawLayer(spark, raw_dir)).select(*MEMBER_COLUMNS, DIM.surrogate_key)


def max_surrogate_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Greatest surrogate key of the stored customer dimension (0 if empty)."""
    return max_surrogate(stored_dimension(RawLayer(spark, raw_dir)), DIM.surrogate_key)


def new_dimension_members(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest-snapshot customers whose id is not in the stored dimension."""
    raw = RawLayer(spark, raw_dir)
    return scd.new_members(snapshot_batch(raw, "latest"), stored_dimension(raw), DIM.natural_key)


def matched_dimension_members(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest-snapshot customers already stored, with their stored key."""
    raw = RawLayer(spark, raw_dir)
    return scd.matched_members(snapshot_batch(raw, "latest"), stored_dimension(raw), DIM.natural_key, DIM.surrogate_key)


def changed_members(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per matched customer, whether a tracked attribute changed (NULL-aware)."""
    raw = RawLayer(spark, raw_dir)
    return scd.change_flags(
        stored_dimension(raw), snapshot_batch(raw, "latest"), DIM.natural_key, DIM.surrogate_key, DIM.tracked
    )


def scd1_update(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stored customers with changed tracked attributes overwritten from the latest snapshot."""
    raw = RawLayer(spark, raw_dir)
    stored = stored_dimension(raw)
    return scd.scd1_update(stored, snapshot_batch(raw, "latest"), DIM.natural_key, DIM.tracked).select(
        *MEMBER_COLUMNS, DIM.surrogate_key
    )


def scd1_update_null_unsafe(spark: SparkSession, raw_dir: str) -> DataFrame:
    """As :func:`scd1_update`, but changes only to or from NULL go unnoticed (SQL ``<>``)."""
    raw = RawLayer(spark, raw_dir)
    stored = stored_dimension(raw)
    return scd.scd1_update(
        stored, snapshot_batch(raw, "latest"), DIM.natural_key, DIM.tracked, null_safe=False
    ).select(*MEMBER_COLUMNS, DIM.surrogate_key)


def continue_surrogates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """New latest-snapshot customers numbered after the stored maximum."""
    raw = RawLayer(spark, raw_dir)
    stored = materialize(stored_dimension(raw))
    fresh = scd.new_members(snapshot_batch(raw, "latest"), stored, DIM.natural_key)
    start = int(max_surrogate(stored, DIM.surrogate_key).first()["max_key"])
    return scd.continue_surrogates(fresh, DIM.natural_key, DIM.surrogate_key, start).select(
        *MEMBER_COLUMNS, DIM.surrogate_key
    )


def upsert_dimension(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store the first snapshot, upsert the latest one into a new version; the new state."""
    raw = RawLayer(spark, raw_dir)
    store = TableStore(spark, warehouse_dir or scratch_path(spark, "warehouse"))
    store.write(DIM.name, stored_dimension(raw))
    merged = scd.upsert_dimension(store.read(DIM.name), snapshot_batch(raw, "latest"), DIM)
    store.write(DIM.name, merged)
    return store.read(DIM.name).select(*MEMBER_COLUMNS, DIM.surrogate_key)


def replay_snapshot_upserts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The customer dimension after upserting every snapshot in landing order.

    Successive type-1 upserts have a closed form, computed in one pass:
    a member's key is its rank by (first snapshot holding it, customer id),
    because each batch numbers its new members after the running maximum
    and keys never have gaps; its tracked attributes come from the latest
    snapshot holding it, and untracked ones from the first.
    """
    raw = RawLayer(spark, raw_dir)
    rows = snapshot_numbers(raw.oltp("customers")).select("snapshot_no", *MEMBER_COLUMNS).distinct()
    tracked = list(DIM.tracked)
    untracked = DIM.untracked
    history = rows.groupBy(DIM.natural_key).agg(
        F.min("snapshot_no").alias("_first"),
        F.max(F.struct("snapshot_no", *tracked)).alias("_last"),
        F.min(F.struct("snapshot_no", *untracked)).alias("_initial"),
    )
    members = history.select(
        DIM.natural_key,
        "_first",
        *[F.col(f"_last.{c}").alias(c) for c in tracked],
        *[F.col(f"_initial.{c}").alias(c) for c in untracked],
    )
    numbered = assign_surrogates(members, ["_first", DIM.natural_key], DIM.surrogate_key)
    return numbered.select(*MEMBER_COLUMNS, DIM.surrogate_key)


def load_customers_all_feeds(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    precedence: tuple[str, ...] | None = ("database", "api"),
) -> DataFrame:
    """Load one customer dimension from the database and the API; a customer in both keeps the first feed's row."""
    dim = replace(DIM, attributes=DIM.attributes + (("feed", "feed"),), tracked=DIM.tracked + ("city", "feed"))
    stacked = landing.stacked_customer_feeds(spark, raw_dir).select(*dim.member_columns)
    members = materialize(scd.one_per_key(stacked, dim.natural_key, "feed", precedence))
    store = TableStore(spark, warehouse_dir or scratch_path(spark, "warehouse"))
    store.write(dim.name, scd.upsert_dimension(store.read(dim.name), members, dim))
    return store.read(dim.name)
