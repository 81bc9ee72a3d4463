"""Replaying the landed order history day by day.

A daily refresh sees, on landing day *d*, every order and line row landed
on or before *d*, and loads the wide rows of the orders that had a row
landed that day.  Surrogate keys then depend only on the first day each
member appears in such a batch: members new on a day are numbered after the
running maximum in natural-key order, so the final key of a member is its
rank by (first day, natural key).  That lets the whole replay run as one
distributed job instead of one job per landing day:

1. events: distinct (order, landing day) over headers and lines;
2. as-of state: per event, the latest header version and the latest line
   landing on or before that day (an equi-join on the order followed by a
   filter and ``max`` - bounded by the versions of one order);
3. members per event, then the first day of each member, then numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.model import ORDER_STAR
from starforge.operators import shaping
from starforge.operators.joins import lookup_join
from starforge.operators.surrogates import assign_surrogates
from starforge.plans.gold import key_map
from starforge.session import materialize
from starforge.sources.raw import RawLayer


def as_of_wide_keys(raw: RawLayer) -> DataFrame:
    """Dimension keys of the wide rows each landing day's batch contains.

    Output: ``run_day`` plus the six natural keys, one row per wide row.
    """
    orders = raw.oltp("orders").withColumn("_day", F.to_date("landed_at"))
    lines = raw.oltp("order_details").withColumn("_day", F.to_date("landed_at"))
    events = (
        orders.select("order_id", F.col("_day").alias("run_day"))
        .unionByName(lines.select("order_id", F.col("_day").alias("run_day")))
        .distinct()
    )
    content = [c for c in orders.columns if c not in ("order_id", "src_file", "landed_at", "_day")]
    versions = orders.select("order_id", "_day", F.struct("landed_at", *content).alias("_v"))
    headers = (
        events.join(versions, "order_id")
        .filter(F.col("_day") <= F.col("run_day"))
        .groupBy("order_id", "run_day")
        .agg(F.max("_v").alias("_h"))
        .select("order_id", "run_day", "_h.customer_id", "_h.employee_id", "_h.ship_via")
    )
    landings = lines.select("order_id", "landed_at", "_day").distinct()
    line_version = (
        events.join(landings, "order_id")
        .filter(F.col("_day") <= F.col("run_day"))
        .groupBy("order_id", "run_day")
        .agg(F.max("landed_at").alias("landed_at"))
    )
    line_rows = line_version.join(lines.select("order_id", "landed_at", "product_id"), ["order_id", "landed_at"])
    wide = headers.join(line_rows.drop("landed_at"), ["order_id", "run_day"], "left")
    shippers = shaping.current_members(raw.oltp("shippers"), "shipper_id").select("shipper_id")
    wide = lookup_join(wide, shippers, "ship_via", "shipper_id", "left")
    products = shaping.current_members(raw.oltp("products"), "product_id").select(
        "product_id", "supplier_id", "category_id"
    )
    wide = lookup_join(wide, products, "product_id", "product_id", "left")
    return wide.select("run_day", *ORDER_STAR.fact.natural_keys)


def replay_landing_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Final surrogate-key map after refreshing once per landing day."""
    keys = materialize(as_of_wide_keys(RawLayer(spark, raw_dir)))
    dims = {}
    for dim in ORDER_STAR.dimensions:
        first = keys.groupBy(dim.natural_key).agg(F.min("run_day").alias("_first_day"))
        dims[dim.name] = assign_surrogates(first, ["_first_day", dim.natural_key], dim.surrogate_key)
    return key_map(dims)
