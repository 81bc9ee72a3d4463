"""Silver-to-gold: numbered dimensions, the keyed fact, calendar and export.

The gold layer replaces natural keys with surrogate keys.  A first load
numbers every member 1..N per dimension by natural key (NULL last); later
loads upsert (see :mod:`starforge.operators.scd`).  The fact is keyed by
lookup joins, stamped with the run's load time, and stored by order date.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starforge.model import ORDER_STAR, REJECT_ORDER, DimensionSpec, StarModel
from starforge.operators import calendar, facts, shaping
from starforge.operators.joins import hot_key_buckets, lookup_join
from starforge.operators.scd import upsert_dimension
from starforge.plans.silver import wide_orders
from starforge.session import scratch_path, materialize
from starforge.sinks.ledger import Ledger
from starforge.sinks.store import FactStore, TableStore
from starforge.sources import files
from starforge.sources.raw import RawLayer

# Load time stamped on the fact by the registered example runs.
DEFAULT_RUN_TS = dt.datetime(2025, 12, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
# Fact rows whose keys no dimension holds, beside the fact.
REJECTS = "fact_rejects"
# Cutoff splitting the landed history into a stored part and a later batch.
DEFAULT_CUTOFF = dt.datetime(2024, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


class SilverStar(NamedTuple):
    """Current order rows, what follows from their carriers and products (once per value), and the members named by either."""

    rows: DataFrame
    following: dict[str, DataFrame]
    members: dict[str, DataFrame]


def silver_star(raw: RawLayer, model: StarModel = ORDER_STAR) -> SilverStar:
    """The raw layer's order rows, checkpointed once, and their members; rows aren't moved to look products up."""
    current = shaping.current_tables(raw)
    rows = materialize(shaping.order_rows(current))
    following = {key: materialize(v) for key, v in shaping.following_values(rows, current, model.fact).items()}
    return SilverStar(rows, following, shaping.member_tables(rows, following, current, model))


def number_dimensions(
    members: dict[str, DataFrame],
    stored: dict[str, DataFrame] | None = None,
    model: StarModel = ORDER_STAR,
) -> dict[str, DataFrame]:
    """Upsert each dimension's members (a first load when nothing is stored)."""
    out = {}
    for dim in model.dimensions:
        prior = None if stored is None else stored.get(dim.name)
        out[dim.name] = upsert_dimension(prior, members[dim.name], dim)
    return out


def key_map(dims: dict[str, DataFrame], model: StarModel = ORDER_STAR) -> DataFrame:
    """``dimension, natural_key (text), surrogate_key`` over all dimensions."""
    parts = [
        dims[d.name].select(
            F.lit(d.name).alias("dimension"),
            F.col(d.natural_key).cast("string").alias("natural_key"),
            F.col(d.surrogate_key).cast("bigint").alias("surrogate_key"),
        )
        for d in model.dimensions
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_star(raw: RawLayer, run_ts: dt.datetime = DEFAULT_RUN_TS) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Keyed fact (with load time and its members' attributes) and numbered dimensions for the raw layer."""
    silver = silver_star(raw)
    dims = number_dimensions(silver.members)
    fact = facts.resolve_keys(silver.rows, dims, attributes=True, following=silver.following)
    return facts.stamp_load_time(fact, run_ts), dims


def resolve_fact_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver fact rows with surrogate keys in place of natural keys."""
    silver = silver_star(RawLayer(spark, raw_dir))
    return facts.resolve_keys(silver.rows, number_dimensions(silver.members), following=silver.following)


def rejected_fact_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver fact rows with a NULL key or a key absent from the current snapshots."""
    raw = RawLayer(spark, raw_dir)
    wide, current = wide_orders(raw)
    # Computed once: hot keys are counted on these rows before the lookups.
    fact = materialize(shaping.silver_fact(wide))
    known = {}
    for dim in ORDER_STAR.dimensions:
        known[dim.name] = current[dim.source].select(F.col(dim.source_key).alias(dim.natural_key))
    return facts.rejected_rows(fact, known)


def flatten_star(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The gold fact joined to all six dimensions: the export's rows."""
    fact, dims = gold_star(RawLayer(spark, raw_dir))
    return facts.flatten_star(fact, dims)


def exported_row_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Number of rows of the flattened export."""
    return flatten_star(spark, raw_dir).agg(F.count(F.lit(1)).alias("rows"))


def export_preview(spark: SparkSession, raw_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` export rows sorted by all columns (NULL first): a repeatable preview."""
    flat = flatten_star(spark, raw_dir)
    return flat.orderBy(*[F.col(c).asc_nulls_first() for c in flat.columns]).limit(n)


def export_partition_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows per employee-key partition of the export (NULL is its own group)."""
    flat = flatten_star(spark, raw_dir)
    return flat.groupBy("id_dim_funcionarios").agg(F.count(F.lit(1)).alias("rows"))


def unknown_member_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per dimension, the number of silver fact rows whose key is NULL."""
    fact = shaping.silver_fact(wide_orders(RawLayer(spark, raw_dir))[0])
    dims = [ORDER_STAR.dimension(n) for n in REJECT_ORDER]
    counts = fact.agg(
        *[F.count_if(F.col(d.natural_key).isNull()).alias(d.name) for d in dims]
    )
    stack = ", ".join(f"'{d.name}', `{d.name}`" for d in dims)
    return counts.selectExpr(f"stack({len(dims)}, {stack}) AS (dimension, rows)").select(
        "dimension", F.col("rows").cast("bigint")
    )


def order_date_bounds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Earliest and latest order date of the silver fact."""
    fact = shaping.silver_fact(wide_orders(RawLayer(spark, raw_dir))[0])
    return calendar.date_bounds(fact, "order_date")


def refresh_calendar_view(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calendar rows for every day of the fact's order-date range."""
    fact = shaping.silver_fact(wide_orders(RawLayer(spark, raw_dir))[0])
    return calendar.calendar_dimension(fact, "order_date")


def late_tables(raw: RawLayer, cutoff: dt.datetime) -> dict[str, DataFrame]:
    """The current tables with only those orders whose current header landed at or after ``cutoff``."""
    current = shaping.current_tables(raw)
    return current | {"orders": current["orders"].where(F.col("landed_at") >= F.lit(cutoff))}


def cutoff_batches(raw: RawLayer, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(stored, batch) silver facts around a landing cutoff.

    Stored: the silver fact of rows landed before ``cutoff``.  Batch: the
    full-data silver fact rows of orders whose current header landed at or
    after ``cutoff``.
    """
    stored = wide_orders(raw.before(cutoff))[0].select(*ORDER_STAR.fact.source_columns)
    batch = wide_orders(raw, late_tables(raw, cutoff))[0].select(*ORDER_STAR.fact.source_columns)
    return stored, batch


def touched_order_dates(spark: SparkSession, raw_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Distinct order dates of the orders whose current header landed after the cutoff."""
    _, batch = cutoff_batches(RawLayer(spark, raw_dir), cutoff)
    return facts.touched_values(batch, "order_date")


def replace_fact_dates(
    spark: SparkSession,
    raw_dir: str,
    cutoff: dt.datetime = DEFAULT_CUTOFF,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Store the pre-cutoff fact, then replace the dates the later batch touches.

    The stored fact is written by order date; the batch is staged and then
    written with dynamic partition overwrite, so only touched dates change.
    Returns the fact read back.
    """
    raw = RawLayer(spark, raw_dir)
    stored, batch = cutoff_batches(raw, cutoff)
    store = TableStore(spark, warehouse_dir or scratch_path(spark, "warehouse"))
    columns = ORDER_STAR.fact.silver_columns + [ORDER_STAR.fact.load_time_column]
    fact_store = FactStore(store, ORDER_STAR.fact.name, "order_date", columns)
    fact_store.load(facts.stamp_load_time(stored, cutoff))
    fact_store.load(facts.stamp_load_time(batch, run_ts))
    return fact_store.read()


def record_consumed(gold: Gold, raw: RawLayer, run_ts: dt.datetime = DEFAULT_RUN_TS) -> None:
    """Note in the warehouse's ledger the silver versions that a finished load has consumed."""
    ledger = Ledger(gold.spark, f"{gold.root}/ledger", base=raw.table("load_ledger"))
    consumed = ledger.entries().where(F.col("stage") == files.RAW_TO_SILVER)
    ledger.append(consumed, files.SILVER_TO_GOLD, run_ts)


def load_gold_dimensions(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Number and write the six dimensions into an empty warehouse; the key map."""
    raw = RawLayer(spark, raw_dir)
    gold = Gold(spark, warehouse_dir or scratch_path(spark, "warehouse"))
    dims = gold.load_dimensions(silver_star(raw).members)
    record_consumed(gold, raw)
    return key_map(dims)


def load_gold_fact(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Write dimensions, then resolve, stamp and write the fact; the fact read back."""
    raw = RawLayer(spark, raw_dir)
    gold = Gold(spark, warehouse_dir or scratch_path(spark, "warehouse"))
    silver = silver_star(raw)
    gold.load_dimensions(silver.members)
    gold.load_fact(silver.rows, run_ts, following=silver.following)
    record_consumed(gold, raw, run_ts)
    return gold.fact_store.read().select(*ORDER_STAR.gold_fact_columns, ORDER_STAR.fact.load_time_column)


class Gold:
    """The gold layer of one warehouse folder: dimensions, fact, calendar."""

    def __init__(self, spark: SparkSession, root: str, model: StarModel = ORDER_STAR):
        self.spark = spark
        self.root = root.rstrip("/")
        self.model = model
        self.store = TableStore(spark, f"{self.root}/gold")
        self.fact_store = FactStore(
            self.store,
            model.fact.name,
            model.fact.incremental_column,
            model.gold_fact_columns + [model.fact.load_time_column],
            model.gold_followers,
        )

    def dimensions(self) -> dict[str, DataFrame] | None:
        dims = {d.name: self.store.read(d.name) for d in self.model.dimensions}
        return None if any(v is None for v in dims.values()) else dims

    def load_dimensions(self, members: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Create or upsert every dimension; each state goes to a new version."""
        stored = self.dimensions()
        numbered = number_dimensions(members, stored, self.model)
        out = {}
        for dim in self.model.dimensions:
            self.store.write(dim.name, numbered[dim.name])
            out[dim.name] = self.store.read(dim.name)
        return out

    def followers(self, following: dict[str, DataFrame], dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """What follows from each product and carrier, given by natural keys, as surrogate keys and measures.

        ``_known`` is false for values that are, or lead to, an unknown member: their rows are rejected.
        """
        found = {}
        for key, columns in self.model.fact.followers:
            values = following[key].select(key, *columns).distinct()
            known = F.lit(True)
            for dim in self.model.gold_key_dimensions:
                if dim.natural_key in (key, *columns):
                    keys = dims[dim.name].select(dim.natural_key, dim.surrogate_key)
                    values = lookup_join(values, keys, dim.natural_key, dim.natural_key, null_safe=True)
                    known = known & F.col(dim.surrogate_key).isNotNull()
            found[key] = materialize(values.withColumn("_known", known))
        return found

    def load_fact(
        self,
        silver_fact: DataFrame,
        run_ts: dt.datetime,
        touched: DataFrame | None = None,
        following: dict[str, DataFrame] | None = None,
    ) -> None:
        """Resolve keys against the stored dimensions and load by order date.

        Keys that follow from a product or carrier are resolved once per value
        and kept beside the fact; the others are attached with left lookups.
        Rows missing a key are counted by an observation while the fact is
        written and left out of it.  Only when that count is above zero are the
        unresolved rows taken again and kept in the table ``fact_rejects``.  With
        ``following``, ``silver_fact`` needn't have the columns that follow.

        Suppliers, categories, stock and shippers of rows already stored are
        brought up to date too: for all products and carriers in
        ``following`` (frames by these keys), or else for those in the batch.
        """
        dims = self.dimensions()
        if dims is None:
            raise RuntimeError("dimensions must be loaded before the fact")
        followers = self.followers(following or {key: silver_fact for key, _ in self.model.fact.followers}, dims)
        beside = {c for columns in self.fact_store.followers.values() for c in columns}
        looked_up = [d for d in self.model.gold_key_dimensions if d.surrogate_key not in beside]
        joined, missing = silver_fact, facts.unresolved(looked_up)
        lost = {key: values.where("not _known") for key, values in followers.items()}
        lost = {key: values for key, values in lost.items() if not values.isEmpty()}
        for key, values in lost.items():
            joined = facts.mark_values(joined, values, key, f"_lost_{key}")
            missing = missing | F.col(f"_lost_{key}").isNotNull()
        joined = facts.attach_surrogates(joined, dims, looked_up)
        if lost:  # some rows will be taken again, as rejects
            joined = materialize(joined)
        observation = Observation("fact_load")
        observed = joined.observe(observation, F.count_if(missing).alias("rejected"))
        batch = facts.stamp_load_time(observed.filter(~missing), run_ts, self.model.fact.load_time_column)
        self.fact_store.follow({key: values.where("_known") for key, values in followers.items()})
        self.fact_store.load(batch, touched)
        if observation.get["rejected"] or self.store.exists(REJECTS):
            rejected = joined.where(missing).select(*silver_fact.columns)
            self.write_rejects(shaping.with_following(rejected, following or {}), dims, run_ts)

    def write_rejects(self, silver_fact: DataFrame, dims: dict[str, DataFrame], run_ts: dt.datetime) -> None:
        """Keep the rows that did not resolve, with their failing dimensions, in place of those of the same run."""
        rejects = facts.rows_without_members(silver_fact.select(*self.model.fact.silver_columns), dims, self.model)
        rejects = facts.stamp_load_time(rejects, run_ts, self.model.fact.load_time_column)
        earlier = self.store.read(REJECTS)
        if earlier is not None:
            stamp = self.model.fact.load_time_column
            rejects = rejects.unionByName(earlier.where(F.col(stamp) != F.lit(run_ts)))
        self.store.write(REJECTS, rejects)

    def fact_with_natural_keys(self) -> DataFrame:
        """The fact mapped back to natural keys through the dimensions.

        Members that follow from a product or carrier are mapped once per value.
        """
        dims, beside, rest = self.dimensions(), {}, self.model.gold_key_dimensions

        def named(rows: DataFrame, specs: list[DimensionSpec], source: DataFrame) -> DataFrame:
            for dim in specs:
                keys = dims[dim.name].select(dim.surrogate_key, F.col(dim.natural_key).alias(f"_{dim.natural_key}"))
                key = dim.surrogate_key
                rows = lookup_join(rows, keys, key, key, "left", hot=lambda: hot_key_buckets(source.select(key), key))
            return rows

        for key, columns in self.fact_store.followers.items():
            specs = [d for d in rest if d.surrogate_key in columns]
            rest = [d for d in rest if d not in specs]
            values = self.fact_store.following(key)
            beside[key] = named(values, specs, values).select(key, *[f"_{d.natural_key}" for d in specs])
        # Hot keys are counted on the stored rows, before any lookup.
        fact = named(self.fact_store.read(beside), rest, self.fact_store.read(columns=self.fact_store.stored_columns))
        keys = self.model.fact.natural_keys
        return fact.select(*[F.col(f"_{c}").alias(c) if c in keys else c for c in self.model.fact.silver_columns])

    def calendar(self) -> DataFrame:
        fact = self.fact_store.read(columns=[self.model.fact.incremental_column])
        return calendar.calendar_dimension(fact, self.model.fact.incremental_column)

    def write_calendar(self) -> str:
        return self.store.write("dim_calendario", self.calendar())

