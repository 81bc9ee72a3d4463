"""Denormalize landed orders and split them into a fact and dimensions.

The wide table holds one row per current order line whose order is
current, plus one row per current order without lines.  It carries only
keys and measures: dimension attributes are attached afterwards to the
*distinct* keys the wide rows reference, so descriptive columns never
travel through the fact-sized shuffles.

Lookups follow the source model: shipper by ``ship_via``, product by the
line's ``product_id``, and supplier and category through the product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import full_name
from starforge.model import ORDER_STAR, DimensionSpec, FactSpec, StarModel
from starforge.operators.joins import hot_key_buckets, lookup_join
from starforge.operators.versions import latest_by_key, latest_version_rows
from starforge.sources.raw import RawLayer

SOURCE_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "suppliers": "supplier_id",
    "employees": "employee_id",
    "shippers": "shipper_id",
    "categories": "category_id",
}

# What the wide rows take from an order's header.
HEADER_COLUMNS = ("order_id", "order_date", "customer_id", "employee_id", "ship_via", "freight", "shipped_date")

WIDE_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "employee_id",
    "shipper_id",
    "product_id",
    "supplier_id",
    "category_id",
    "freight",
    "shipped_date",
    "unit_price",
    "quantity",
    "discount",
    "list_price",
    "units_in_stock",
    "units_on_order",
)


def current_orders(orders: DataFrame) -> DataFrame:
    """Current state of each order header (latest landed version)."""
    return latest_by_key(orders, ["order_id"])


def current_order_lines(lines: DataFrame) -> DataFrame:
    """Lines of each order's latest landing, duplicates kept, without ``src_file``."""
    return latest_version_rows(lines, ["order_id"]).drop("src_file")


def current_members(table: DataFrame, key: str) -> DataFrame:
    """Latest row per key of a snapshot table, without ``src_file``."""
    return latest_by_key(table, [key])


def header_columns(orders: DataFrame) -> DataFrame:
    """Landed headers up to the last column that :func:`order_rows` takes, with their landing time.

    Versions that landed together are compared column by column, so what
    follows the last column taken (the delivery address) never decides which
    values are current, and needn't be sorted and shuffled.
    """
    last = max(orders.columns.index(c) for c in HEADER_COLUMNS)
    kept = orders.columns[: last + 1]
    return orders.select(*kept, *[c for c in ("landed_at",) if c not in kept])


def current_tables(raw: RawLayer) -> dict[str, DataFrame]:
    """Current versions of the eight database tables, keyed by table name; headers without delivery address."""
    tables = {
        "orders": current_orders(header_columns(raw.oltp("orders"))),
        "order_details": current_order_lines(raw.oltp("order_details")),
    }
    for name, key in SOURCE_KEYS.items():
        tables[name] = current_members(raw.oltp(name), key)
    return tables


def current_tables_for_dates(raw, dates: DataFrame, date_col: str = "order_date") -> dict[str, DataFrame]:
    """Current tables restricted to the orders of the given order dates.

    ``raw`` is anything with ``oltp(name)`` returning landed rows: a
    :class:`RawLayer`, or the accumulated rows of a stream.
    Raw header and line rows are first cut to the orders that carried one
    of ``dates`` in any version (a semi-join on a small key set), so the
    current-state reductions run on those orders only, not on all history.
    """
    d = dates.select(F.col(date_col).alias("_d")).distinct()
    orders = raw.oltp("orders")
    affected = (
        orders.select("order_id", date_col)
        .join(d, F.col(date_col).eqNullSafe(F.col("_d")), "left_semi")
        .select("order_id")
        .distinct()
    )
    cur_orders = current_orders(header_columns(orders).join(affected, "order_id", "left_semi"))
    cur_orders = cur_orders.join(d, cur_orders[date_col].eqNullSafe(d["_d"]), "left_semi")
    tables = {
        "orders": cur_orders,
        "order_details": current_order_lines(raw.oltp("order_details").join(affected, "order_id", "left_semi")),
    }
    for name, key in SOURCE_KEYS.items():
        tables[name] = current_members(raw.oltp(name), key)
    return tables


def order_rows(current: dict[str, DataFrame]) -> DataFrame:
    """Current orders with their current lines: what an order itself says, without looked-up columns."""
    orders = current["orders"].select(*HEADER_COLUMNS)
    lines = current["order_details"].select("order_id", "product_id", "unit_price", "quantity", "discount")
    return orders.join(lines, "order_id", "left")


def denormalize_orders(current: dict[str, DataFrame], hot_products=None) -> DataFrame:
    """Wide order rows (keys and measures, then ``ship_via``) from the current tables.

    ``hot_products`` (from :func:`hot_key_buckets` on the line table, or a
    function computing it on demand) lets the product lookup salt products
    that hold a large share of all lines when products are too many to
    broadcast.
    """
    shippers = current["shippers"].select("shipper_id")
    wide = lookup_join(order_rows(current), shippers, "ship_via", "shipper_id", "left", hot=None)
    products = current["products"].select(
        "product_id",
        F.col("supplier_id"),
        F.col("category_id"),
        F.col("unit_price").alias("list_price"),
        "units_in_stock",
        "units_on_order",
    )
    wide = lookup_join(wide, products, "product_id", "product_id", "left", hot=hot_products)
    return wide.select(*WIDE_COLUMNS, "ship_via")


def member_table(wide: DataFrame, source: DataFrame, dim: DimensionSpec) -> DataFrame:
    """Distinct members of ``dim`` referenced by wide rows, with attributes.

    A NULL key yields the all-NULL unknown member.  The distinct keys are a
    partial aggregation, so the attribute join runs on member-sized data.
    """
    keys = wide.select(F.col(dim.natural_key)).distinct()
    attrs = source.select(
        F.col(dim.source_key).alias("_member_key"), *[F.col(src).alias(out) for out, src in dim.attributes]
    )
    members = keys.join(attrs, keys[dim.natural_key] == attrs["_member_key"], "left").drop("_member_key")
    for name, kind in dim.derived:
        if kind == "full_name":
            members = members.withColumn(name, full_name(F.col("first_name"), F.col("last_name")))
        else:
            raise ValueError(f"unknown derived column kind {kind!r}")
    return members.select(*dim.member_columns)


def following_values(
    rows: DataFrame, current: dict[str, DataFrame], fact: FactSpec = ORDER_STAR.fact
) -> dict[str, DataFrame]:
    """Per carrier and product (NULL included) of the order rows, what follows from it, looked up once per value."""
    shippers = current["shippers"].select("shipper_id", F.col("shipper_id").alias("ship_via"))
    tables = {"ship_via": shippers, "product_id": current["products"]}
    return {
        key: lookup_join(rows.select(key).distinct(), tables[key].select(key, *columns), key, key, hot=None)
        for key, columns in fact.followers
    }


def with_following(rows: DataFrame, following: dict[str, DataFrame]) -> DataFrame:
    """The order rows with the columns that follow from their keys, as far as they lack them."""
    for key, values in following.items():
        lacking = [c for c in values.columns if c not in rows.columns]
        if lacking:
            rows = lookup_join(rows, values.select(key, *lacking), key, key, null_safe=True)
    return rows


def member_tables(
    rows: DataFrame, following: dict[str, DataFrame], current: dict[str, DataFrame], model: StarModel = ORDER_STAR
) -> dict[str, DataFrame]:
    """The member table of each dimension; members that follow from a key of the rows are found in ``following``."""
    sources = {c: values for values in following.values() for c in values.columns}
    return {d.name: member_table(sources.get(d.natural_key, rows), current[d.source], d) for d in model.dimensions}


def silver_fact(wide: DataFrame, fact: FactSpec = ORDER_STAR.fact) -> DataFrame:
    """The silver fact: every wide row, never deduplicated."""
    return wide.select(*fact.silver_columns)


def star_split(
    wide: DataFrame, current: dict[str, DataFrame], model: StarModel = ORDER_STAR
) -> dict[str, DataFrame]:
    """Cut the wide rows into the silver fact and one member table per dimension.

    Callers that evaluate several outputs should materialize ``wide`` first
    (see :func:`starforge.plans.silver.split_star`) so it is computed once.
    """
    out = {model.fact.name: wide.select(*model.fact.source_columns)}
    for dim in model.dimensions:
        out[dim.name] = member_table(wide, current[dim.source], dim)
    return out
