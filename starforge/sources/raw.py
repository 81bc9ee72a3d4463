"""The raw layer: landed snapshot tables stored as Parquet.

Each landed table lives at ``<root>/<name>.parquet``.  Tables named
``oltp_<t>`` hold every landed version of a database table, one row per CSV
row, with ``src_file`` and ``landed_at`` identifying the file version.

:class:`RawLayer` reads them lazily; a cutoff restricts every versioned
table to rows landed before a moment, which Catalyst pushes into the
Parquet scan as a row-group filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import checkpoint_dir

DATABASE_TABLES = (
    "orders",
    "order_details",
    "customers",
    "products",
    "suppliers",
    "employees",
    "shippers",
    "categories",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class RawLayer:
    """Lazy access to the landed tables under ``root``.

    ``landed_before`` (exclusive) and ``landed_until`` (inclusive) limit the
    versioned ``oltp_*`` tables to what had landed by then.  Opening a raw
    layer pins the session time zone to UTC, the zone of all landing times,
    and makes sure a checkpoint directory is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        landed_before: dt.datetime | None = None,
        landed_until: dt.datetime | None = None,
    ):
        self.spark = spark
        self.root = root
        self.landed_before = landed_before
        self.landed_until = landed_until
        # Landing times, file-version ids and landing days are UTC.
        if spark.conf.get("spark.sql.session.timeZone") != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        checkpoint_dir(spark)

    def before(self, moment: dt.datetime) -> "RawLayer":
        return RawLayer(self.spark, self.root, landed_before=moment)

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.root, name)
        if "landed_at" in df.columns:
            if self.landed_before is not None:
                df = df.filter(F.col("landed_at") < F.lit(self.landed_before))
            if self.landed_until is not None:
                df = df.filter(F.col("landed_at") <= F.lit(self.landed_until))
        return df

    def oltp(self, name: str) -> DataFrame:
        """A versioned database table, e.g. ``oltp("orders")``."""
        return self.table(f"oltp_{name}")

    def database_tables(self) -> dict[str, DataFrame]:
        return {name: self.oltp(name) for name in DATABASE_TABLES}
