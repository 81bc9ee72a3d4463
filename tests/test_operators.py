"""Operator behaviour on small hand-built inputs, including odd rows."""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.model import ORDER_STAR, DimensionSpec
from starforge.operators import  joins, scd, shaping
from starforge.operators.surrogates import assign_surrogates
from starforge.operators.versions import latest_by_key, latest_version_rows
from starforge.sinks.store import FactStore, TableStore
from starforge.sources import files

# The dimension of the upsert scenario: phone and fax tracked, city not.
SCENARIO_DIM = DimensionSpec(
    name="dim_test",
    natural_key="k",
    surrogate_key="sk",
    source="t",
    source_key="k",
    attributes=(("phone", "phone"), ("fax", "fax"), ("city", "city")),
    tracked=("phone", "fax"),
)
DIM_SCHEMA = "k string, phone string, fax string, city string"


def rows(df, *cols):
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def stored_dim(spark):
    return spark.createDataFrame(
        [
            ("A", "p1", "f1", "X", 1),
            ("B", "p2", None, "X", 2),
            ("C", "p3", None, "X", 3),
            ("D", "p4", "f4", "X", 7),
        ],
        DIM_SCHEMA + ", sk bigint",
    )


def batch_dim(spark):
    return spark.createDataFrame(
        [
            ("A", "p1", "f1", "Y"),
            ("B", "p2", "f2", "X"),
            ("C", "p9", "f3", "Y"),
            ("E", "p5", "f5", "Y"),
            (None, None, None, None),
        ],
        DIM_SCHEMA,
    )


def test_upsert_scenario_null_safe(spark):
    out = scd.upsert_dimension(stored_dim(spark), batch_dim(spark), SCENARIO_DIM)
    assert rows(out, "k", "phone", "fax", "city", "sk") == sorted(
        [
            ("A", "p1", "f1", "X", 1),  # untracked change ignored
            ("B", "p2", "f2", "X", 2),  # NULL -> value is a change
            ("C", "p9", "f3", "X", 3),  # tracked change, city kept
            ("D", "p4", "f4", "X", 7),  # absent from batch: kept
            ("E", "p5", "f5", "Y", 8),  # continues from the maximum, not the count
            (None, None, None, None, 9),  # NULL key sorts last
        ],
        key=repr,
    )


def test_upsert_replay_changes_nothing(spark):
    once = scd.upsert_dimension(stored_dim(spark), batch_dim(spark), SCENARIO_DIM).checkpoint()
    twice = scd.upsert_dimension(once, batch_dim(spark), SCENARIO_DIM)
    assert rows(once) == rows(twice)


def test_scd1_null_unsafe_keeps_null_changes(spark):
    out = scd.scd1_update(stored_dim(spark), batch_dim(spark), "k", ("phone", "fax"), null_safe=False)
    got = {r["k"]: (r["phone"], r["fax"]) for r in out.collect()}
    assert got["B"] == ("p2", None)
    assert got["C"] == ("p9", "f3")


def test_change_flags(spark):
    flags = scd.change_flags(stored_dim(spark), batch_dim(spark), "k", "sk", ("phone", "fax"))
    assert dict(rows(flags, "k", "changed")) == {"A": False, "B": True, "C": True}


@settings(max_examples=8, deadline=None)
@given(
    keys=st.lists(st.one_of(st.none(), st.text(alphabet="aAbB zé€", max_size=4)), unique=True, max_size=40),
    parts=st.integers(min_value=1, max_value=7),
)
def test_surrogates_match_sorted_rank_for_any_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
    got = dict(rows(assign_surrogates(df, "k", "sk", start_after=10, num_partitions=parts), "k", "sk"))
    ordered = sorted([k for k in keys if k is not None], key=lambda s: s.encode("utf-8")) + (
        [None] if None in keys else []
    )
    assert got == {k: 11 + i for i, k in enumerate(ordered)}


def test_latest_by_key_ties_and_repeats(spark):
    ts = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [
            (1, "a", ts, "f1"),
            (1, "a", ts, "f1"),
            (1, None, ts, "f2"),
            (2, "x", ts, "f1"),
            (2, "y", ts + dt.timedelta(seconds=1), "f1"),
        ],
        "id int, v string, landed_at timestamp, src_file string",
    )
    assert rows(latest_by_key(df, ["id"]), "id", "v") == [(1, "a"), (2, "y")]


def test_latest_version_rows_keeps_repeats(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    df = spark.createDataFrame(
        [(1, 10, t1), (1, 11, t2), (1, 11, t2), (2, 20, t1)], "order_id int, q int, landed_at timestamp"
    )
    assert rows(latest_version_rows(df, ["order_id"]), "order_id", "q") == [(1, 11), (1, 11), (2, 20)]


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([(i % 3 if i % 5 else None, i) for i in range(300)], "k int, v int")
    small = spark.createDataFrame([(0, "zero"), (1, "one")], "k int, name string")
    hot = joins.hot_key_buckets(big, "k", rows_per_task=20)
    assert {r["_hot"]: r["_buckets"] > 1 for r in hot.collect()} == {None: True, 0: True, 1: True, 2: True}
    salted = joins.lookup_join(big, small, "k", "k", "left", hot=hot, broadcast_max_rows=0)
    plain = big.join(small, "k", "left")
    assert rows(salted, "k", "v", "name") == rows(plain, "k", "v", "name")


FACT_COLS = ["id", "order_date", "v", "dtCarga"]


def _fact(spark, data):
    return spark.createDataFrame(data, "id string, order_date date, v int, dtCarga timestamp")


def test_fact_store_replaces_only_touched_dates(spark):
    d1, d2, d3 = dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 3)
    t0, t1 = dt.datetime(2021, 1, 1), dt.datetime(2022, 1, 1)
    store = TableStore(spark, tempfile.mkdtemp(prefix="fact-"))
    fs = FactStore(store, "f", "order_date", FACT_COLS)
    fs.load(_fact(spark, [("a", d1, 1, t0), ("b", d1, 2, t0), ("c", d2, 3, t0), ("d", d2, 4, t0)]))
    batch = _fact(spark, [("c2", d2, 30, t1), ("e", d3, 5, t1), ("n", None, 6, t1)])
    fs.load(batch)
    first = rows(fs.read(), "id", "order_date", "dtCarga")
    assert first == sorted(
        [("a", d1, t0), ("b", d1, t0), ("c2", d2, t1), ("e", d3, t1), ("n", None, t1)], key=repr
    )
    fs.load(batch)
    assert rows(fs.read(), "id", "order_date", "dtCarga") == first


def test_fact_store_clears_emptied_dates(spark):
    d1, d2 = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    t0 = dt.datetime(2021, 1, 1)
    store = TableStore(spark, tempfile.mkdtemp(prefix="fact-"))
    fs = FactStore(store, "f", "order_date", FACT_COLS)
    fs.load(_fact(spark, [("a", d1, 1, t0), ("b", d2, 2, t0)]))
    moved = _fact(spark, [("a", d2, 1, t0), ("b", d2, 2, t0)])
    touched = spark.createDataFrame([(d1,), (d2,)], "order_date date")
    fs.load(moved, touched)
    assert rows(fs.read(), "id", "order_date") == [("a", d2), ("b", d2)]


def test_trigger_gate(spark):
    ts = dt.datetime(2024, 1, 1, 10, 0, 0)
    listing = spark.createDataFrame(
        [
            ("raw/orders/o1.csv", ts, "orders", "database"),
            ("raw/orders/o1.csv", ts + dt.timedelta(seconds=5), "orders", "database"),
            ("raw/customers/c.csv", ts, "customers", "database"),
        ],
        "file_path string, modified_at timestamp, source_table string, feed string",
    )
    versions = files.file_versions(listing)
    ledger = spark.createDataFrame(
        [("raw/orders/o1.csv_20240101100000", "rawdata_to_silver", ts)], files.LEDGER_SCHEMA
    )
    gate = files.trigger_gate(files.unprocessed_versions(versions, ledger)).first()
    assert (gate["new_trigger_versions"], gate["run"]) == (1, True)
    only_customers = files.unprocessed_versions(versions.filter(F.col("source_table") == "customers"), ledger)
    assert files.trigger_gate(only_customers).first()["run"] is False


def test_gold_load_keeps_unresolved_rows_aside(spark):
    from starforge.model import ORDER_STAR
    from starforge.plans.gold import Gold

    gold = Gold(spark, tempfile.mkdtemp(prefix="gold-"))
    members = {}
    for d in ORDER_STAR.dimensions:
        dtype = "string" if d.natural_key == "customer_id" else "long"
        cols = ", ".join(f"{c} string" if c != "discontinued" and c != "list_price" else (
            f"{c} int" if c == "discontinued" else f"{c} decimal(18,2)") for c in d.attribute_names)
        val = "C1" if dtype == "string" else 1
        members[d.name] = spark.createDataFrame([(val,) + (None,) * len(d.attribute_names)], f"{d.natural_key} {dtype}, {cols}")
    gold.load_dimensions(members)
    fact = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1), "C1", 1, 1, 1, 1, 1, None, None, None, 1, 0.0, 1, 1, 1),
         (2, dt.date(2020, 1, 1), "C9", 1, 1, 1, 1, 1, None, None, None, 1, 0.0, 1, 1, 1)],
        "order_id long, order_date date, customer_id string, employee_id long, shipper_id long, product_id long, "
        "supplier_id long, category_id long, shipped_date date, freight decimal(18,2), unit_price decimal(18,2), "
        "quantity int, discount float, units_in_stock int, units_on_order int, ship_via long",
    )
    gold.load_fact(fact, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    assert [r["order_id"] for r in gold.fact_store.read().collect()] == [1]
    rejects = gold.store.read("fact_rejects").collect()
    assert [(r["order_id"], r["failed_dimensions"]) for r in rejects] == [(2, ["dim_clientes"])]
    # What follows from a product, its surrogate key included, is kept once per product; rows are moved for none of it
    # unless it is wanted.
    assert "id_dim_produto" not in gold.fact_store.stored_columns
    for columns, joins in ((["order_date"], 0), (["order_id", "id_dim_clientes"], 0), (["id_dim_produto"], 1)):
        rows = gold.fact_store.read(columns=columns)
        assert rows.columns == columns and rows._jdf.queryExecution().optimizedPlan().toString().count("Join") == joins
    # An unknown product is rejected with its supplier known.
    other = fact.withColumn("product_id", F.lit(7).cast("long")).withColumn("customer_id", F.lit("C1"))
    gold.load_fact(fact.where("order_id = 1").unionByName(other), dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc))
    assert [(r["order_id"], r["product_id"]) for r in gold.fact_with_natural_keys().collect()] == [(1, 1)]
    failed = gold.store.read("fact_rejects").where("product_id = 7").collect()
    assert sorted((r["order_id"], r["failed_dimensions"]) for r in failed) == [(1, ["dim_produtos"]), (2, ["dim_produtos"])]


def shuffles(df) -> int:
    """Shuffles by key in the plan of ``df``."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_salted_join_shuffles_each_side_once(spark):
    big = spark.range(200).selectExpr("if(id < 100, 1, id) AS k", "id AS v")
    small = spark.range(200).selectExpr("id AS k", "id AS name")
    hot = joins.hot_key_buckets(big, "k", rows_per_task=20)
    with_hot = joins.lookup_join(big, small, "k", "k", hot=hot, broadcast_max_rows=0)
    assert shuffles(with_hot.hint("merge")) <= 2
    without = joins.lookup_join(big, small, "k", "k", hot=hot.limit(0), broadcast_max_rows=0)
    assert "_salt" not in without._jdf.queryExecution().analyzed().toString()


def test_latest_header_values_do_not_need_the_address(spark):
    columns = "order_id long, order_date date, customer_id string, employee_id long, ship_via long, shipped_date date, freight double, ship_name string, landed_at timestamp"
    at = dt.datetime(2024, 1, 1)
    landed = [(1, None, "A", 1, 1, None, f, name, at) for f, name in ((1.0, "z"), (2.0, "a"), (2.0, None), (None, "z"))]
    orders = spark.createDataFrame(landed, columns)
    cut = shaping.header_columns(orders)
    assert "ship_name" not in cut.columns
    taken = shaping.HEADER_COLUMNS
    assert shaping.current_orders(cut).select(*taken).collect() == shaping.current_orders(orders).select(*taken).collect()


def test_rejected_rows_get_what_follows_from_their_product(spark, tmp_path):
    from starforge.plans.gold import Gold

    gold, members = Gold(spark, str(tmp_path)), {}
    for dim in ORDER_STAR.dimensions:
        members[dim.name] = spark.range(1).selectExpr(f"id AS {dim.natural_key}", *[f"string(null) AS {c}" for c in dim.attribute_names])
    gold.load_dimensions(members)
    following = {
        "ship_via": spark.sql("SELECT 0L AS ship_via, 0L AS shipper_id"),
        "product_id": spark.sql("SELECT id AS product_id, id * 5 AS supplier_id, 0L AS category_id, 7 AS units_in_stock, 8 AS units_on_order FROM range(2)"),
    }
    rows = spark.range(4).selectExpr(
        "id AS order_id", "date'2020-01-01' AS order_date", "id DIV 3 AS customer_id", "0L AS employee_id", "0L AS ship_via", "id % 2 AS product_id",
        "date(null) AS shipped_date", "1.5 AS freight", "2.5 AS unit_price", "1 AS quantity", "float(0) AS discount",
    )
    gold.load_fact(rows, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), following=following)
    assert sorted(r["order_id"] for r in gold.fact_store.read().collect()) == [0, 2]
    kept = gold.store.read("fact_rejects").select("order_id", "supplier_id", "units_in_stock", "failed_dimensions").collect()
    assert sorted(map(tuple, kept)) == [(1, 5, 7, ["dim_produtos", "dim_fornecedores"]), (3, 5, 7, ["dim_clientes", "dim_produtos", "dim_fornecedores"])]
