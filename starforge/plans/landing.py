"""Landing jobs: database snapshots, the customer API and the product file feed.

Landing turns what arrived into typed raw tables: ``customers_x`` from the
API and ``products_x`` from the file feed, next to the database snapshots.
Bad feed lines go to a quarantine with their reason; empty inputs write
nothing so the previous output stays in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.compare import differing_fields
from starforge.model import SOURCE_TABLE_ALLOWLIST
from starforge.operators import shaping
from starforge.plans.ledger import allowed_tables
from starforge.session import scratch_path, materialize
from starforge.sinks.csv import read_csv_by_header
from starforge.sources import api, feed
from starforge.sources.raw import RawLayer

CUSTOMER_COLUMNS = list(api.CUSTOMER_FIELDS)
PRODUCT_COLUMNS = [n for n, _ in feed.PRODUCT_COLUMNS]


def write_if_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` to ``path`` unless it is empty; True when written."""
    if df.isEmpty():
        return False
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


# --- raw CSV folders ---------------------------------------------------------


def read_customer_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All files of the raw folder ``customers``, aligned by their headers, as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in CUSTOMER_COLUMNS])
    return read_csv_by_header(spark, f"{raw_dir.rstrip('/')}/customers", schema, encoding="UTF-8")


# --- customer API -----------------------------------------------------------


def api_page_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer records of the successful API responses, one row per record."""
    recs = api.page_records(RawLayer(spark, raw_dir).table("api_customer_pages"))
    return recs.select("run_id", "page_no", *CUSTOMER_COLUMNS)


def api_page_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per API run: announced pages, fetched pages, failures and completeness."""
    return api.run_completeness(RawLayer(spark, raw_dir).table("api_customer_pages"))


def land_customers_x(responses: DataFrame, path: str) -> DataFrame | None:
    """Land the latest complete-run record per customer at ``path``.

    Returns the landed rows read back, or None when there was no record
    (nothing is written).
    """
    rows = api.latest_customer_records(responses).select(*CUSTOMER_COLUMNS)
    if not write_if_rows(rows, path):
        return None
    return responses.sparkSession.read.parquet(path)


def land_api_customers(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed ``customers_x`` rows from the API responses (empty when none)."""
    responses = RawLayer(spark, raw_dir).table("api_customer_pages")
    path = f"{out_dir or scratch_path(spark, 'raw')}/customers_x"
    landed = land_customers_x(responses, path)
    if landed is None:
        schema = api.latest_customer_records(responses).select(*CUSTOMER_COLUMNS).schema
        return spark.createDataFrame([], schema)
    return landed.select(*CUSTOMER_COLUMNS)


def current_customer_rows(raw: RawLayer) -> DataFrame:
    return shaping.current_members(raw.oltp("customers"), "customer_id").select(*CUSTOMER_COLUMNS)


def stacked_customer_feeds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Database and API customers stacked by column name, marked by feed."""
    raw = RawLayer(spark, raw_dir)
    db = current_customer_rows(raw).withColumn("feed", F.lit("database"))
    web = api.latest_customer_records(raw.table("api_customer_pages")).withColumn("feed", F.lit("api"))
    return db.unionByName(web, allowMissingColumns=True).select(*CUSTOMER_COLUMNS, "feed")


def customer_feed_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers whose API record differs from the database's latest row, per field."""
    raw = RawLayer(spark, raw_dir)
    db = current_customer_rows(raw)
    web = api.latest_customer_records(raw.table("api_customer_pages"))
    others = CUSTOMER_COLUMNS[1:]
    w = web.select("customer_id", *[F.col(c).alias(f"_api_{c}") for c in others])
    joined = db.join(w, "customer_id", "inner")
    diff = differing_fields([(c, F.col(c), F.col(f"_api_{c}")) for c in others])
    return joined.select("customer_id", diff.alias("differing")).filter(F.size("differing") > 0)


# --- product file feed ---------------------------------------------------------


def parse_feed_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed product rows of the feed lines that parse."""
    return feed.good_rows(RawLayer(spark, raw_dir).table("product_feed_lines"))


def feed_line_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Feed lines that fail parsing, with ``field_count`` or ``bad_value``."""
    return feed.rejected_lines(RawLayer(spark, raw_dir).table("product_feed_lines"))


def skip_empty_writes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per feed file: good data rows and whether landing writes anything."""
    return feed.data_rows_per_file(RawLayer(spark, raw_dir).table("product_feed_lines"))


def land_products_x(lines: DataFrame, raw_out: str) -> tuple[DataFrame | None, DataFrame | None]:
    """Land good rows at ``<raw_out>/products_x`` and bad lines at ``<raw_out>/products_x_quarantine``.

    Parsing happens once (checkpointed); files without good rows add
    nothing, and an empty result writes nothing at all.
    """
    parsed = materialize(feed.parse_lines(lines))
    good = parsed.filter("values_ok").select("file_path", "line_no", *PRODUCT_COLUMNS)
    bad = parsed.filter(~F.col("values_ok")).select(
        "file_path",
        "line_no",
        "line",
        F.when(F.col("field_count_ok"), F.lit("bad_value")).otherwise(F.lit("field_count")).alias("reason"),
    )
    spark = lines.sparkSession
    good_path, bad_path = f"{raw_out}/products_x", f"{raw_out}/products_x_quarantine"
    landed = spark.read.parquet(good_path) if write_if_rows(good, good_path) else None
    quarantined = spark.read.parquet(bad_path) if write_if_rows(bad, bad_path) else None
    return landed, quarantined


def land_product_feed(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed ``products_x`` rows (bad lines are quarantined beside them)."""
    lines = RawLayer(spark, raw_dir).table("product_feed_lines")
    landed, _ = land_products_x(lines, out_dir or scratch_path(spark, "raw"))
    if landed is None:
        return spark.createDataFrame([], feed.good_rows(lines).schema)
    return landed.select("file_path", "line_no", *PRODUCT_COLUMNS)


def _feed_products(raw: RawLayer) -> DataFrame:
    return feed.good_rows(raw.table("product_feed_lines"))


def duplicate_product_lookup_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product ids occurring more than once across database and feed products."""
    raw = RawLayer(spark, raw_dir)
    attrs = PRODUCT_COLUMNS[1:]
    db = shaping.current_members(raw.oltp("products"), "product_id").select(*PRODUCT_COLUMNS)
    stacked = db.unionByName(_feed_products(raw).select(*PRODUCT_COLUMNS))
    # Distinct versions count NULL as a value: compare on a struct.
    return (
        stacked.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct(F.struct(*attrs)).alias("distinct_versions"),
        )
        .filter(F.col("occurrences") >= 2)
    )


def product_feed_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Feed rows whose fields differ from the database's latest product row."""
    raw = RawLayer(spark, raw_dir)
    attrs = PRODUCT_COLUMNS[1:]
    db = shaping.current_members(raw.oltp("products"), "product_id").select(
        "product_id", *[F.col(c).alias(f"_db_{c}") for c in attrs]
    )
    fr = _feed_products(raw)
    joined = fr.join(db, "product_id", "inner")
    diff = differing_fields([(c, F.col(f"_db_{c}"), F.col(c)) for c in attrs])
    return joined.select("product_id", "file_path", "line_no", diff.alias("differing")).filter(F.size("differing") > 0)


# --- database snapshots ------------------------------------------------------------


def land_snapshots(tables: dict[str, DataFrame], raw_out: str, allowlist=SOURCE_TABLE_ALLOWLIST) -> DataFrame:
    """Write every allow-listed, non-empty table as a snapshot under ``raw_out``.

    ``tables`` maps source table names to frames (from
    :func:`starforge.sources.jdbc.read_tables` or any reader).  Returns
    ``table_name, rows, path`` for the tables written.
    """
    spark = next(iter(tables.values())).sparkSession
    names = spark.createDataFrame([(n,) for n in tables], "table_name string")
    chosen = [r["table_name"] for r in allowed_tables(names, allowlist).collect()]
    out = []
    for name in sorted(chosen):
        path = f"{raw_out}/{name}"
        if write_if_rows(tables[name], path):
            out.append((name, int(spark.read.parquet(path).count()), path))
    return spark.createDataFrame(out, "table_name string, rows bigint, path string")


def land_database_tables(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot the current state of every landed database table into a raw folder.

    The landed ``oltp_*`` versions stand in for the source database: each
    table's current rows (latest version per key) are copied as one
    snapshot per table.
    """
    raw = RawLayer(spark, raw_dir)
    current = shaping.current_tables(raw) | {"orders": shaping.current_orders(raw.oltp("orders"))}
    return land_snapshots(current, out_dir or scratch_path(spark, "raw"))
