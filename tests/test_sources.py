"""Sources: feed parsing, the paged API, JDBC, raw-layer cutoffs."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from starforge.model import SOURCE_TABLE_ALLOWLIST
from starforge.plans.landing import land_snapshots
from starforge.sources import api, feed, jdbc

HEADER = "product_id;product_name;supplier_id;category_id;quantity_per_unit;unit_price;units_in_stock;units_on_order;reorder_level;discontinued"
SWAPPED = "product_name;product_id;supplier_id;category_id;quantity_per_unit;unit_price;units_in_stock;units_on_order;reorder_level;discontinued"


def feed_lines(spark):
    # Made-up feed files covering the parser's cases.
    lines = [
        ("a.csv", 1, HEADER),
        ("a.csv", 2, '1;"Big ""Red""; box";3;4;10 boxes;12.5;7;0;5;0'),
        ("a.csv", 3, "2;Plain;3;4;;1,5;7;0;5;0"),
        ("a.csv", 4, "3;Int float;3;4;x;2.00;12.0;0;5;0"),
        ("a.csv", 5, "4;Missing price;3;4;x;n/a;7;0;5;0"),
        ("a.csv", 6, "5;Truncated;3"),
        ("a.csv", 7, ""),
        ("a.csv", 8, "6;Café;+3;-4;x;3.456;7;0;5;1"),
        ("a.csv", 9, "7;Trailing;3;4;x;3.;7;0;5;1"),
        ("b.csv", 1, SWAPPED),
        ("b.csv", 2, "Swapped name;8;1;2;x;9.99;1;2;3;0"),
        ("b.csv", 3, ""),
        ("empty.csv", 1, HEADER),
    ]
    return spark.createDataFrame(lines, "file_path string, line_no int, line string")


def test_feed_parses_quotes_and_swapped_headers(spark):
    good = {(r["file_path"], r["line_no"]): r for r in feed.good_rows(feed_lines(spark)).collect()}
    assert good[("a.csv", 2)]["product_name"] == 'Big "Red"; box'
    assert good[("b.csv", 2)]["product_id"] == 8
    assert good[("b.csv", 2)]["product_name"] == "Swapped name"
    assert good[("a.csv", 9)]["unit_price"] is not None
    assert set(good) == {("a.csv", 2), ("a.csv", 9), ("b.csv", 2)}


def test_feed_rejects_with_reasons(spark):
    bad = {(r["file_path"], r["line_no"]): r["reason"] for r in feed.rejected_lines(feed_lines(spark)).collect()}
    assert bad == {
        ("a.csv", 3): "bad_value",  # decimal comma
        ("a.csv", 4): "bad_value",  # 12.0 in an integer column
        ("a.csv", 5): "bad_value",  # n/a
        ("a.csv", 6): "field_count",
        ("a.csv", 8): "bad_value",  # three decimals
    }


def test_feed_write_decisions(spark):
    got = {r["file_path"]: (r["data_rows"], r["written"]) for r in feed.data_rows_per_file(feed_lines(spark)).collect()}
    assert got == {"a.csv": (2, True), "b.csv": (1, True), "empty.csv": (0, False)}


def _page(records, total, page):
    return json.dumps({"data": records, "admpages": {"total_pages": total, "page": page}})


def test_paged_json_source_reads_all_pages(spark):
    folder = tempfile.mkdtemp(prefix="api-")
    # Made-up customer records.
    pages = {
        1: _page([{"customer_id": "A1", "company_name": "Ä Co"}], "3", 1),
        2: _page([{"customer_id": "B2", "fax": None}, {"customer_id": "C3"}], 3, 2),
        3: _page([], 3, 3),
    }
    for n, body in pages.items():
        with open(os.path.join(folder, f"page_{n}.json"), "w", encoding="utf-8") as fh:
            fh.write(body)
    api.register(spark)
    responses = (
        spark.read.format("paged_json")
        .option("url", f"file://{folder}/page_{{page}}.json")
        .option("pages_per_partition", "1")
        .option("retries", "0")
        .load()
    )
    assert responses.rdd.getNumPartitions() == 3
    recs = api.page_records(responses)
    assert sorted(r["customer_id"] for r in recs.collect()) == ["A1", "B2", "C3"]
    status = api.run_completeness(responses).first()
    assert (status["total_pages"], status["fetched_pages"], status["complete"]) == (3, 3, True)


def test_paged_json_source_marks_missing_page_failed(spark):
    folder = tempfile.mkdtemp(prefix="api-")
    with open(os.path.join(folder, "page_1.json"), "w") as fh:
        fh.write(_page([{"customer_id": "A1"}], 2, 1))
    api.register(spark)
    responses = (
        spark.read.format("paged_json")
        .option("url", f"file://{folder}/page_{{page}}.json")
        .option("retries", "1")
        .load()
    )
    status = api.run_completeness(responses).first()
    assert (status["failed_fetches"], status["complete"]) == (1, False)
    assert api.latest_customer_records(responses).count() == 0


def test_api_latest_record_over_complete_runs(spark):
    t = dt.datetime(2025, 1, 1)
    # Made-up API responses: run 1 complete, run 2 missing page 2.
    rows = [
        (1, 1, t, 200, _page([{"customer_id": "A", "city": "old"}], 1, 1)),
        (2, 1, t + dt.timedelta(days=1), 200, _page([{"customer_id": "A", "city": "new"}], 2, 1)),
        (2, 2, t + dt.timedelta(days=1), 503, None),
        (3, 1, t + dt.timedelta(days=2), 200, "not json"),
    ]
    df = spark.createDataFrame(rows, api.RESPONSE_SCHEMA)
    got = {r["customer_id"]: r["city"] for r in api.latest_customer_records(df).collect()}
    assert got == {"A": "old"}


def test_jdbc_snapshot_and_discovery_on_embedded_derby(spark):
    url = "jdbc:derby:memory:starforge_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.range(1, 101).select(F.col("id").alias("ID"), (F.col("id") % 7).alias("V"))
    df.write.jdbc(url, "ORDERS", mode="overwrite", properties=props)
    tables = jdbc.read_tables(spark, url, [("APP", "ORDERS")], props, partition_columns={"ORDERS": "ID"})
    orders = tables["ORDERS"]
    assert orders.rdd.getNumPartitions() > 1
    assert orders.count() == 100 and orders.agg(F.sum("ID")).first()[0] == 5050
    catalog = spark.createDataFrame(
        [("APP", "ORDERS", "r", "etl_owner"), ("APP", "ORDERS_V", "v", "etl_owner"), ("APP", "OTHER", "r", "someone")],
        "table_schema string, table_name string, kind string, owner string",
    )
    assert [r["table_name"] for r in jdbc.catalog_tables(catalog, "etl_owner").collect()] == ["ORDERS"]


def test_land_snapshots_skips_empty_and_unlisted(spark):
    out = tempfile.mkdtemp(prefix="raw-")
    tables = {
        "orders": spark.range(3).toDF("order_id"),
        "region": spark.range(0).toDF("region_id"),
        "audit_log": spark.range(2).toDF("x"),
    }
    assert "region" in SOURCE_TABLE_ALLOWLIST and "audit_log" not in SOURCE_TABLE_ALLOWLIST
    landed = {r["table_name"]: r["rows"] for r in land_snapshots(tables, out).collect()}
    assert landed == {"orders": 3}
