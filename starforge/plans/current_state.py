"""Current state of the landed database tables.

Each function takes the session and the raw-layer folder and returns a lazy
DataFrame.  They are the inputs of every warehouse job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators import shaping
from starforge.sources.raw import RawLayer


def current_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order, the header row of its latest landing (late corrections win)."""
    return shaping.current_orders(RawLayer(spark, raw_dir).oltp("orders"))


def current_order_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order, all lines of its latest line landing; repeats kept."""
    lines = shaping.current_order_lines(RawLayer(spark, raw_dir).oltp("order_details"))
    return lines.select("order_id", "product_id", "unit_price", "quantity", "discount", "landed_at")


def current_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest landed row of every customer ever seen."""
    return shaping.current_members(RawLayer(spark, raw_dir).oltp("customers"), "customer_id")


def current_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest landed row of every product ever seen."""
    return shaping.current_members(RawLayer(spark, raw_dir).oltp("products"), "product_id")


def current_suppliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest landed row of every supplier ever seen."""
    return shaping.current_members(RawLayer(spark, raw_dir).oltp("suppliers"), "supplier_id")
