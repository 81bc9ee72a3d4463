"""Shared fixtures: a local Spark session, the test tables and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import SparkSession

from starforge.session import RECOMMENDED_CONF

TABLES = (
    "oltp_orders",
    "oltp_order_redates",
    "oltp_order_details",
    "oltp_customers",
    "oltp_products",
    "oltp_suppliers",
    "oltp_employees",
    "oltp_shippers",
    "oltp_categories",
    "api_customer_pages",
    "product_feed_lines",
    "landed_files",
    "load_ledger",
    "orders",
    "lineitem",
    "customer",
    "part",
    "supplier",
)


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("starforge-tests")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = "8"
    conf["spark.driver.memory"] = "4g"
    for k, v in conf.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def canon(v):
    """A comparable, hashable form of one value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return "nan"
        return float(f"{float(np.float32(v)):.6g}")
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, np.integer):
        return int(v)
    return v


def canon_rows(rows) -> list[tuple]:
    out = [tuple(canon(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, con, sql: str, check_columns: bool = True):
    expected_rel = con.execute(sql)
    exp_cols = [d[0] for d in expected_rel.description]
    expected = canon_rows(expected_rel.fetchall())
    if check_columns:
        assert spark_df.columns == exp_cols, (spark_df.columns, exp_cols)
    got = canon_rows(spark_df.collect())
    assert len(got) == len(expected), (len(got), len(expected))
    if got != expected:
        diff_got = [r for r in got if r not in set(expected)][:5]
        diff_exp = [r for r in expected if r not in set(got)][:5]
        raise AssertionError(f"rows differ\nonly in spark: {diff_got}\nonly in oracle: {diff_exp}")
