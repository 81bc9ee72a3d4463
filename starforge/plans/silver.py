"""Raw-to-silver: denormalize current orders and split them into a star.

The silver layer holds the order fact with natural keys and one member table
per dimension, each member referenced by at least one order.  A silver run
is gated on new order or order-line file versions and records the versions
it consumed in the ledger after all seven tables are written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starforge.model import ORDER_STAR, StarModel
from starforge.operators import shaping
from starforge.session import scratch_path, materialize
from starforge.sinks.csv import write_in_order, write_latin1_csv
from starforge.sinks.ledger import Ledger
from starforge.sinks.store import TableStore
from starforge.sources import files
from starforge.sources.raw import RawLayer


def wide_orders(
    raw: RawLayer, current: dict[str, DataFrame] | None = None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Wide order rows and the current tables they were built from: those given, or all of the raw layer."""
    current = current or shaping.current_tables(raw)

    def hot() -> DataFrame:
        # Hot products counted on the raw line table: one column, combined map-side.
        return shaping.hot_key_buckets(raw.oltp("order_details").select("product_id"), "product_id")

    return shaping.denormalize_orders(current, hot_products=hot), current


def denormalize_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current orders joined with their current lines, shipper and product."""
    return wide_orders(RawLayer(spark, raw_dir))[0].select(*shaping.WIDE_COLUMNS)


def silver_tables(raw: RawLayer, model: StarModel = ORDER_STAR) -> dict[str, DataFrame]:
    """The silver fact and member tables as lazy frames."""
    wide, current = wide_orders(raw)
    return shaping.star_split(wide, current, model)


def _member_query(dim_name: str):
    def query(spark: SparkSession, raw_dir: str) -> DataFrame:
        wide, current = wide_orders(RawLayer(spark, raw_dir))
        dim = ORDER_STAR.dimension(dim_name)
        return shaping.member_table(wide, current[dim.source], dim)

    return query


def customer_members(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver ``dim_clientes``: customers referenced by an order."""
    return _member_query("dim_clientes")(spark, raw_dir)


def shipper_members(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver ``dim_entregadores``: shippers referenced by an order."""
    return _member_query("dim_entregadores")(spark, raw_dir)


def employee_members(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver ``dim_funcionarios``: employees referenced by an order, with full name."""
    return _member_query("dim_funcionarios")(spark, raw_dir)


def supplier_members(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver ``dim_fornecedores``: suppliers of ordered products."""
    return _member_query("dim_fornecedores")(spark, raw_dir)


def product_members(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver ``dim_produtos``: ordered products with their list price."""
    return _member_query("dim_produtos")(spark, raw_dir)


def category_members(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver ``dim_categorias``: categories of ordered products."""
    return _member_query("dim_categorias")(spark, raw_dir)


def silver_order_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver ``fato_pedidos``: one row per wide order row, natural keys."""
    wide, _ = wide_orders(RawLayer(spark, raw_dir))
    return shaping.silver_fact(wide)


def write_silver(
    raw: RawLayer,
    store: TableStore,
    model: StarModel = ORDER_STAR,
    csv_dir: str | None = None,
) -> dict[str, str]:
    """Compute the wide rows once, then write the fact and every member table.

    The wide rows are checkpointed (reliable checkpoint on shared storage),
    so the seven writes share one computation.  With ``csv_dir`` the tables
    are also written as Latin-1 ``;`` CSV, refusing text Latin-1 cannot hold.
    """
    wide, current = wide_orders(raw)
    wide = materialize(wide)
    tables = shaping.star_split(wide, current, model)
    paths = {}
    for name, df in tables.items():
        if csv_dir:
            write_latin1_csv(df, f"{csv_dir.rstrip('/')}/{name}")
        paths[name] = store.write(name, df)
    return paths


# The order in which the silver layer is written as CSV; a table that fails stops those after it.
CSV_ORDER = (
    "fato_pedidos",
    "dim_produtos",
    "dim_categorias",
    "dim_entregadores",
    "dim_clientes",
    "dim_funcionarios",
    "dim_fornecedores",
)


def write_silver_csv(spark: SparkSession, raw_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Write the silver layer as Latin-1 CSV in place of the previous one; what became of each table."""
    wide, current = wide_orders(RawLayer(spark, raw_dir))
    tables = shaping.star_split(materialize(wide), current)
    tables[ORDER_STAR.fact.name] = tables[ORDER_STAR.fact.name].select(*ORDER_STAR.fact.silver_columns)
    store = TableStore(spark, csv_dir or scratch_path(spark, "silver-csv"))
    return write_in_order(store, {name: tables[name] for name in CSV_ORDER})


def split_star(spark: SparkSession, raw_dir: str, silver_dir: str | None = None) -> DataFrame:
    """Write the seven silver tables from one wide computation; row counts per table."""
    silver_dir = silver_dir or scratch_path(spark, "silver")
    store = TableStore(spark, silver_dir)
    paths = write_silver(RawLayer(spark, raw_dir), store)
    return table_counts(spark, {name: spark.read.parquet(p) for name, p in paths.items()})


def table_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each table (counts are Parquet metadata reads)."""
    rows = [(name, int(df.count())) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def build_silver(
    raw: RawLayer,
    listing: DataFrame,
    ledger: Ledger,
    store: TableStore,
    recorded_at: dt.datetime | None = None,
    csv_dir: str | None = None,
) -> DataFrame | None:
    """Run the raw-to-silver stage if a new trigger file version has landed.

    Returns the written silver fact, or None when the gate is closed.  The
    consumed trigger versions are appended to the ledger only after all
    seven tables are written; a failed write records nothing.
    """
    versions = files.file_versions(listing)
    pending = files.unprocessed_versions(versions, ledger.entries(), files.RAW_TO_SILVER)
    gate = files.trigger_gate(pending).first()
    if not gate["run"]:
        return None
    pending_triggers = files.trigger_versions(pending).select("file_id")
    # Fix the pending set before the writes so late listings are not recorded.
    pending_triggers = materialize(pending_triggers)
    paths = write_silver(raw, store, csv_dir=csv_dir)
    ledger.append(pending_triggers, files.RAW_TO_SILVER, recorded_at)
    return raw.spark.read.parquet(paths[ORDER_STAR.fact.name])


def build_silver_layer(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Gated raw-to-silver run on the landed tables; the silver fact or no rows."""
    warehouse_dir = warehouse_dir or scratch_path(spark, "warehouse")
    raw = RawLayer(spark, raw_dir)
    ledger = Ledger(spark, f"{warehouse_dir}/ledger", base=raw.table("load_ledger"))
    store = TableStore(spark, f"{warehouse_dir}/silver")
    fact = build_silver(raw, raw.table("landed_files"), ledger, store)
    if fact is None:
        return spark.createDataFrame([], shaping.silver_fact(wide_orders(raw)[0]).schema)
    return fact.select(*ORDER_STAR.fact.silver_columns)
