"""Token-protected API ingest, CSV output that replaces itself, and stars with composite keys."""

from __future__ import annotations

import json
import logging

import pytest
from pyspark.sql import functions as F

from starforge.operators.scd import one_per_key, upsert_dimension
from starforge.model import CATEGORIES
from starforge.plans import sales
from starforge.session import scratch_path
from starforge.sinks.store import TableStore
from starforge.sources import api

HEADERS = {"Authorization": "Bearer made-up-token"}


def page(ids, total=None):
    return json.dumps({"data": [{"customer_id": i} for i in ids], "admpages": {"total_pages": total}})


# Made-up answers to the n-th request for a page: (run, page) to (status, body) pairs.
ANSWERS = {
    (1, 1): [(503, None), (200, "broken {"), (200, page(["A", "A"], "2"))],
    (1, 2): [(200, '{"data": {}}'), (200, page(["B"]))],
    (2, 1): [(200, page(["C"], 2))],
    (2, 2): [(503, None), (503, None)],
    (3, 1): [(200, page(["D"], "many"))],
    (4, 1): [(200, page(["E"], 1))],
    (4, 2): [(200, page(["never asked for"]))],
}


def transport(spark, asked):
    rows = [(r, p, n, s, b) for (r, p), answers in ANSWERS.items() for n, (s, b) in enumerate(answers, 1)]
    stored = spark.createDataFrame(rows, "run_id long, page_no int, attempt int, http_status int, body string")

    def send(requests, headers):
        asked.extend(map(tuple, requests.collect()))
        if headers != HEADERS:
            return requests.select("run_id", "page_no", F.lit(401).alias("http_status"), F.lit(None).cast("string").alias("body"))
        return requests.join(stored, ["run_id", "page_no", "attempt"]).drop("attempt")

    return send


def test_runs_count_whole_or_not_at_all(spark, caplog):
    runs, asked = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "run_id long"), []
    with caplog.at_level(logging.ERROR):
        records, failed = api.fetch_runs(runs, transport(spark, asked), HEADERS, most_attempts=None)
    assert sorted((r.run_id, r.page_no, r.customer_id) for r in records.collect()) == [(1, 1, "A"), (1, 1, "A"), (1, 2, "B"), (4, 1, "E")]
    assert sorted((r.run_id, r.page_no) for r in failed.collect()) == [(2, 2), (3, 1)]
    assert (4, 2, 1) not in asked and "run 2 isn't taken: page 2" in caplog.text and "made-up-token" not in caplog.text


def test_rejected_token_is_not_retried(spark):
    asked = []
    records, failed = api.fetch_runs(spark.createDataFrame([(1,)], "run_id long"), transport(spark, asked), {}, most_attempts=5)
    assert records.isEmpty() and [tuple(r) for r in failed.collect()] == [(1, 1, 401)] and asked == [(1, 1, 1)]


def test_second_load_keeps_numbers_and_adds_new_members_after_them(spark, sf001):
    store, star = TableStore(spark, scratch_path(spark, "star")), sales.SALES_STAR
    tables = {t: spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("orders", "lineitem", "customer", "part", "supplier")}
    part = tables | {"orders": tables["orders"].where("o_orderkey % 2 = 0")}
    sales.load_star(store, part, star)
    before = {tuple(r) for r in store.read("dim_market").collect()}
    whole = sales.load_star(store, tables, star)
    after = [tuple(r) for r in store.read("dim_market").collect()]
    assert before <= set(after) and sorted(r[-1] for r in after) == list(range(1, len(after) + 1))
    rows = sorted(map(tuple, whole.collect()), key=repr)
    assert sorted(map(tuple, sales.load_star(store, tables, star).collect()), key=repr) == rows


def test_repeated_keys_and_unnamed_origins(spark):
    twice = spark.createDataFrame([(1, "a"), (1, "b")], "category_id long, category_name string")
    with pytest.raises(Exception, match="dim_categorias: category_id 1 occurs more than once"):
        upsert_dimension(None, twice, CATEGORIES).collect()
    rows = spark.createDataFrame([(1, "api"), (1, "database")], "id int, origin string")
    assert one_per_key(rows, "id", "origin", ("database",)).first().origin == "database"
