"""Reports on the order fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.text import full_name
from starforge.operators import shaping
from starforge.operators.joins import lookup_join
from starforge.sources.raw import RawLayer


def employee_monthly_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, units, net sales and freight per month and employee.

    The fact repeats an order's freight on each of its lines, so lines are
    added up per order first and freight is counted once for each.
    """
    current = shaping.current_tables(RawLayer(spark, raw_dir))
    price, share = F.col("unit_price").cast("double"), 1 - F.coalesce(F.col("discount").cast("double"), F.lit(0.0))
    orders = (
        shaping.order_rows(current)
        .groupBy("order_id", F.trunc("order_date", "month").alias("first_day_of_month"), "employee_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(price * F.col("quantity") * share).alias("net_sales"),
            F.max("freight").alias("freight"),
        )
    )
    sales = orders.groupBy("first_day_of_month", "employee_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("net_sales"), F.lit(0.0)).alias("net_sales"),
        F.coalesce(F.sum("freight"), F.lit(0)).cast("decimal(28,2)").alias("freight"),
    )
    names = current["employees"].select("employee_id", full_name(F.col("first_name"), F.col("last_name")).alias("full_name"))
    return lookup_join(sales, names, "employee_id", "employee_id").select(
        "first_day_of_month", "employee_id", "full_name", "orders", "units", "net_sales", "freight"
    )
