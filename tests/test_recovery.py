"""Writes and refreshes that fail midway and are run again; inputs that once broke parsing."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from starforge.operators import joins
from starforge.plans.sql import load
from starforge.sinks.store import FactStore, TableStore
from starforge.sources import api, feed

DAY = dt.date(2020, 1, 1)


def test_failed_write_can_be_repeated(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    broken = spark.range(5).select(F.when(F.col("id") < 5, F.raise_error(F.lit("made up"))).cast("long").alias("id"))
    for _ in range(2):
        with pytest.raises(Exception, match="made up"):
            store.write("t", broken)
        assert not store.exists("t")
    store.write("t", spark.range(3))
    with pytest.raises(Exception, match="made up"):
        store.write("t", broken)
    store.write("t", spark.range(4))
    assert TableStore(spark, str(tmp_path)).read("t").count() == 4


def test_emptied_date_leaves_other_files_alone(spark, tmp_path):
    days = [DAY + dt.timedelta(days=i) for i in range(3)]
    fact = FactStore(TableStore(spark, str(tmp_path)), "f", "d", ["d", "v"])
    fact.load(spark.createDataFrame([(d, 1) for d in days], "d date, v int"))
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("f/*/d=*/*.parquet")}
    touched = spark.createDataFrame([(days[0],), (days[1],)], "d date")
    fact.replace_dates(spark.createDataFrame([(days[1], 2)], "d date, v int"), touched)
    assert sorted(map(tuple, fact.read().collect())) == [(days[1], 2), (days[2], 1)]
    kept = {p: t for p, t in files.items() if f"d={days[1]}" not in str(p)}
    assert len(kept) == 2 and all(p.stat().st_mtime_ns == t for p, t in kept.items())
    fact.replace_dates(spark.createDataFrame([(days[0], 3)], "d date, v int"))
    assert sorted(map(tuple, fact.read().collect())) == [(days[0], 3), (days[1], 2), (days[2], 1)]


def test_many_hot_keys_and_a_hot_null(spark):
    big = spark.range(60_000).select(F.when(F.col("id") >= 20_000, None).otherwise(F.col("id")).alias("k"), "id")
    big = big.unionByName(big.where("k is not null"))
    small = spark.range(20_000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v")).unionByName(
        spark.createDataFrame([(None, -1)], "k long, v long")
    )
    hot = joins.hot_key_buckets(big, "k", rows_per_task=1)
    assert hot.count() == 20_001
    joined = joins.lookup_join(big, small, "k", "k", "left", null_safe=True, hot=hot, broadcast_max_rows=0)
    assert joined.count() == 80_000 and joined.where("v is null or (k is not null and v != 2 * k) or (k is null and v != -1)").isEmpty()


def test_very_long_quoted_field(spark):
    line = '"' + 'a""b;' * 20_000 + '";2;'
    row = spark.createDataFrame([(line,)], "line string").select(F.regexp_extract_all("line", F.lit(feed.FIELD_PATTERN), 1).alias("f")).first()
    assert [len(x) for x in row["f"]] == [100_002, 1]


def test_page_count_that_is_no_number(spark):
    body = json.dumps({"data": [], "admpages": {"total_pages": "n/a", "page": 1}})
    pages = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1), 200, body)], api.RESPONSE_SCHEMA)
    assert api.run_completeness(pages).select("total_pages", "complete").first() == (None, False)


def test_paged_source_needs_its_first_page(spark, tmp_path):
    reader = api.PagedJsonReader(api.RESPONSE_SCHEMA, {"url": f"file://{tmp_path}/{{page}}.json", "retries": "0"})
    with pytest.raises(RuntimeError, match="page 1"):
        reader.partitions()
    (tmp_path / "1.json").write_text(json.dumps({"admpages": {"total_pages": "9"}}))
    assert len(reader.partitions()) == 2


def test_headers_come_from_the_callers_function():
    reader = api.PagedJsonReader(api.RESPONSE_SCHEMA, {"url": "file:///none", "headers_from": "os:getcwd"})
    assert reader.headers() == os.getcwd()


def test_more_columns_come_with_what_follows_from_a_key(spark, tmp_path):
    fact = FactStore(TableStore(spark, str(tmp_path)), "f", "d", ["d", "k", "v"], {"k": ["v"]})
    fact.follow({"k": spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")})
    fact.load(spark.createDataFrame([(DAY, 1), (DAY, 2), (DAY, 3), (DAY, None), (DAY, None)], "d date, k int"))
    names = spark.createDataFrame([(1, "one"), (3, "three"), (None, "unknown"), (4, "four")], "k int, name string")
    found = fact.read({"k": names})
    assert found.columns == ["d", "k", "v", "name"]
    expected = [(1, "a", "one"), (2, "b", None), (3, None, "three"), (None, None, "unknown"), (None, None, "unknown")]
    assert sorted((tuple(r)[1:] for r in found.collect()), key=str) == sorted(expected, key=str)
    values = fact.combinations("k")
    assert sorted(map(tuple, values.collect()), key=str) == sorted([(1, "a"), (2, "b"), (3, None), (None, None)], key=str)
    # Rows are reduced to single values below the lookup.
    plan = values._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert [i for i, line in enumerate(plan) if "Aggregate" in line] > [i for i, line in enumerate(plan) if "Join" in line]
