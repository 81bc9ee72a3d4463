"""Whole jobs: brute-force checks of the closed forms and physical-plan checks."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from starforge.model import CUSTOMERS, ORDER_STAR
from starforge.operators import scd
from starforge.operators.surrogates import assign_surrogates
from starforge.operators.versions import snapshot_numbers
from starforge.plans import customers, gold, history, silver
from starforge.plans.sql import load
from starforge.sources.raw import RawLayer

from .conftest import duck


def test_snapshot_replay_equals_successive_upserts(spark, sf001):
    raw = RawLayer(spark, sf001)
    numbered = snapshot_numbers(raw.oltp("customers")).checkpoint()
    last = numbered.agg(F.max("snapshot_no")).first()[0]
    dim = None
    for n in range(1, last + 1):
        batch = numbered.filter(F.col("snapshot_no") == n).select(*CUSTOMERS.member_columns).distinct()
        dim = scd.upsert_dimension(dim, batch, CUSTOMERS).checkpoint()
    closed = customers.replay_snapshot_upserts(spark, sf001)
    assert sorted(map(tuple, dim.select(*closed.columns).collect()), key=repr) == sorted(
        map(tuple, closed.collect()), key=repr
    )


def _brute_force_landing_days(root: str) -> set[tuple]:
    """Run the daily refresh literally, one landing day at a time, in DuckDB."""
    con = duck(root)
    days = [r[0] for r in con.execute(
        "SELECT DISTINCT CAST(landed_at AS DATE) d FROM oltp_orders "
        "UNION SELECT DISTINCT CAST(landed_at AS DATE) FROM oltp_order_details ORDER BY 1"
    ).fetchall()]
    wide_sql = load("wide_orders")
    keys = {d.name: {} for d in ORDER_STAR.dimensions}
    for day in days:
        cut = f"DATE '{day.isoformat()}'"
        con.execute(
            f"CREATE OR REPLACE TEMP VIEW seen_o AS SELECT * FROM read_parquet('{root}/oltp_orders.parquet') "
            f"WHERE CAST(landed_at AS DATE) <= {cut}"
        )
        con.execute(
            f"CREATE OR REPLACE TEMP VIEW seen_l AS SELECT * FROM read_parquet('{root}/oltp_order_details.parquet') "
            f"WHERE CAST(landed_at AS DATE) <= {cut}"
        )
        sql = wide_sql.replace("FROM oltp_orders", "FROM seen_o").replace("FROM oltp_order_details", "FROM seen_l")
        touched = (
            f"SELECT order_id FROM seen_o WHERE CAST(landed_at AS DATE) = {cut} "
            f"UNION SELECT order_id FROM seen_l WHERE CAST(landed_at AS DATE) = {cut}"
        )
        cur = con.execute(f"SELECT * FROM ({sql}) w WHERE order_id IN ({touched})")
        names = [d[0] for d in cur.description]
        batch = cur.fetchall()
        for dim in ORDER_STAR.dimensions:
            known = keys[dim.name]
            idx = names.index(dim.natural_key)
            vals = {r[idx] for r in batch}
            fresh = [v for v in vals if v not in known]
            fresh.sort(key=lambda v: (v is None, v if v is None or isinstance(v, str) else int(v)))
            start = len(known)
            for i, v in enumerate(fresh):
                known[v] = start + i + 1
    out = set()
    for name, known in keys.items():
        for v, k in known.items():
            out.add((name, None if v is None else str(int(v)) if not isinstance(v, str) else v, k))
    return out


def test_landing_day_replay_equals_brute_force(spark, sf001):
    got = {(r["dimension"], r["natural_key"], r["surrogate_key"]) for r in history.replay_landing_days(spark, sf001).collect()}
    assert got == _brute_force_landing_days(sf001)


BANNED = re.compile(r"BatchEvalPython|ArrowEvalPython|CartesianProduct|BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_plans_stay_in_the_jvm(spark, sf001):
    for df in (
        silver.denormalize_orders(spark, sf001),
        gold.flatten_star(spark, sf001),
        gold.rejected_fact_rows(spark, sf001),
    ):
        assert not BANNED.search(_plan(df))


def test_wide_plan_prunes_and_aggregates(spark, sf001):
    plan = _plan(silver.denormalize_orders(spark, sf001))
    # Current state is an aggregation, and unused line columns never leave the scan.
    assert "Aggregate" in plan
    line_scans = [ln for ln in plan.splitlines() if "FileScan" in ln and "oltp_order_details" in ln]
    assert line_scans and all("src_file" not in ln.split("Batched")[0] for ln in line_scans)


def test_surrogate_numbering_windows_only_over_partition_counts(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).cast("string").alias("k")).repartition(5)
    numbered = assign_surrogates(df, "k", "sk", num_partitions=4)
    windows = [ln for ln in _plan(numbered).splitlines() if "Window" in ln]
    assert windows and all("_part" in ln for ln in windows)
    got = sorted((r["k"], r["sk"]) for r in numbered.collect())
    assert got == [(k, i + 1) for i, k in enumerate(sorted(str(i) for i in range(1000)))]


def test_small_dimension_numbering_matches_distributed(spark):
    df = spark.range(500).select((F.col("id") * 31 % 500).cast("string").alias("k")).repartition(3)
    small = sorted((r["k"], r["sk"]) for r in assign_surrogates(df, "k", "sk", start_after=5).collect())
    spread = sorted((r["k"], r["sk"]) for r in assign_surrogates(df, "k", "sk", start_after=5, num_partitions=4).collect())
    assert small == spread
