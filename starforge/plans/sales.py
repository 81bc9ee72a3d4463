"""A star schema of sales lines, and the loader that builds any star from its model.

A :class:`JoinTree` says how the fact's wide rows come about: a header table, its lines
and the tables looked up from them.  A :class:`KeyedDimension` is a set of members with
one or more natural key columns.  :func:`load_star` numbers new members, keeps the
numbers of known ones and writes the fact with surrogate keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.joins import hot_key_buckets, lookup_join
from starforge.operators.surrogates import assign_surrogates, max_surrogate_value
from starforge.session import materialize, scratch_path
from starforge.sinks.store import TableStore
from starforge.sources.raw import read_table


@dataclass(frozen=True)
class Lookup:
    """A table found by its ``key`` from the column ``on`` of the rows so far; it adds ``key`` and ``columns``."""

    table: str
    key: str
    on: str
    columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class JoinTree:
    """Headers, each with its lines (or once without any), and what is looked up from them."""

    headers: str
    header_key: str
    lines: str
    line_key: str
    lookups: tuple[Lookup, ...]


@dataclass(frozen=True)
class KeyedDimension:
    name: str
    natural_keys: tuple[str, ...]
    surrogate_key: str


@dataclass(frozen=True)
class KeyedStar:
    """``columns`` are (fact column, SQL expression over the wide rows) pairs."""

    fact: str
    tree: JoinTree
    columns: tuple[tuple[str, str], ...]
    dimensions: tuple[KeyedDimension, ...]


SALES_STAR = KeyedStar(
    fact="fact_sales",
    tree=JoinTree(
        headers="orders",
        header_key="o_orderkey",
        lines="lineitem",
        line_key="l_orderkey",
        lookups=(
            Lookup("customer", "c_custkey", "o_custkey", ("c_nationkey", "c_mktsegment")),
            Lookup("part", "p_partkey", "l_partkey"),
            Lookup("supplier", "s_suppkey", "l_suppkey"),
        ),
    ),
    columns=(
        ("order_key", "o_orderkey"),
        ("order_date", "cast(o_orderdate as date)"),
        ("line_number", "cast(l_linenumber as int)"),
        ("quantity", "l_quantity"),
        ("extended_price", "l_extendedprice"),
        ("discount", "l_discount"),
    ),
    dimensions=(
        KeyedDimension("dim_customer", ("c_custkey",), "id_dim_customer"),
        KeyedDimension("dim_part", ("p_partkey",), "id_dim_part"),
        KeyedDimension("dim_supplier", ("s_suppkey",), "id_dim_supplier"),
        KeyedDimension("dim_market", ("c_nationkey", "c_mktsegment"), "id_dim_market"),
    ),
)


def packed(keys: tuple[str, ...]) -> Column:
    """Natural keys as one value; NULLs in it equal each other when compared null-safely."""
    return F.struct(*keys) if len(keys) > 1 else F.col(keys[0])


def wide_rows(tables: dict[str, DataFrame], tree: JoinTree) -> DataFrame:
    """Header rows with their lines and the looked-up tables; what isn't found is NULL.

    What a header names is looked up once per header, before the lines are joined.
    """
    rows, lines, later = tables[tree.headers], tables[tree.lines], []

    def look_up(rows: DataFrame, found: Lookup) -> DataFrame:
        # Hot keys are counted on the table that names them, not on the joined rows.
        source = next((tables[t] for t in (tree.headers, tree.lines) if found.on in tables[t].columns), rows)
        members = tables[found.table].select(found.key, *found.columns)
        return lookup_join(rows, members, found.on, found.key, hot=lambda: hot_key_buckets(source.select(found.on), found.on))

    for found in tree.lookups:
        if found.on in rows.columns:
            rows = look_up(rows, found)
        else:
            later.append(found)
    rows = rows.join(lines, rows[tree.header_key] == lines[tree.line_key], "left")
    for found in later:
        rows = look_up(rows, found)
    return rows


def load_members(store: TableStore, wide: DataFrame, dim: KeyedDimension) -> DataFrame:
    """Store the members that the rows name and the dimension lacks, numbered after those it has."""
    keys = list(dim.natural_keys)
    members, stored = wide.select(*keys).distinct(), store.read(dim.name)
    if stored is None:
        store.write(dim.name, assign_surrogates(members, keys, dim.surrogate_key))
        return store.read(dim.name)
    known = stored.select(packed(dim.natural_keys).alias("_known"))
    fresh = materialize(members.join(known, packed(dim.natural_keys).eqNullSafe(F.col("_known")), "left_anti"))
    if fresh.isEmpty():
        return stored
    numbered = assign_surrogates(fresh, keys, dim.surrogate_key, start_after=max_surrogate_value(stored, dim.surrogate_key))
    store.write(dim.name, stored.unionByName(numbered))
    return store.read(dim.name)


def load_star(store: TableStore, tables: dict[str, DataFrame], star: KeyedStar) -> DataFrame:
    """Write a star's dimensions, then its fact; the fact read back.

    Members are the distinct natural keys of the wide rows, NULLs included, so every row
    finds its surrogate keys.  Loading the same tables again changes no row or key.
    """
    needed = [c for dim in star.dimensions for c in dim.natural_keys]
    wide = materialize(wide_rows(tables, star.tree).select(*[F.expr(e).alias(c) for c, e in star.columns], *needed))
    fact = wide
    for dim in star.dimensions:
        members = load_members(store, wide, dim).select(packed(dim.natural_keys).alias("_member"), dim.surrogate_key)
        keyed = fact.withColumn("_packed", packed(dim.natural_keys))
        keys = wide.select(packed(dim.natural_keys).alias("_packed"))
        hot = partial(hot_key_buckets, keys, "_packed")
        fact = lookup_join(keyed, members, "_packed", "_member", null_safe=True, hot=hot).drop("_packed", "_member")
    store.write(star.fact, fact.select(*[c for c, _ in star.columns], *[d.surrogate_key for d in star.dimensions]))
    return store.read(star.fact)


def load_sales_star(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Sales lines with surrogate keys of customer, part, supplier and market."""
    tree = SALES_STAR.tree
    tables = {t: read_table(spark, raw_dir, t) for t in (tree.headers, tree.lines, *[x.table for x in tree.lookups])}
    return load_star(TableStore(spark, warehouse_dir or scratch_path(spark, "sales")), tables, SALES_STAR)
