"""File-version tracking jobs: which landed files a stage still has to read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.model import SOURCE_TABLE_ALLOWLIST
from starforge.session import scratch_path
from starforge.sinks.ledger import Ledger
from starforge.sources import files
from starforge.sources.raw import RawLayer


def file_version_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every landed file version with its ``<path>_<yyyyMMddHHmmss>`` id."""
    return files.file_versions(RawLayer(spark, raw_dir).table("landed_files"))


def ledger_entries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct (stage, file_id) ledger entries with their first record time."""
    return files.ledger_entries(RawLayer(spark, raw_dir).table("load_ledger")).select(
        "stage", "file_id", "first_recorded_at"
    )


def pending_versions(raw: RawLayer, stage: str = files.RAW_TO_SILVER) -> DataFrame:
    versions = files.file_versions(raw.table("landed_files"))
    return files.unprocessed_versions(versions, raw.table("load_ledger"), stage)


def unprocessed_file_versions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Landed database file versions the raw-to-silver stage has not consumed."""
    return pending_versions(RawLayer(spark, raw_dir)).select("file_id", "file_path", "modified_at", "source_table")


def trigger_file_gate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether a raw-to-silver run must start: count of new order/line versions."""
    return files.trigger_gate(pending_versions(RawLayer(spark, raw_dir)))


def append_ledger_entries(
    spark: SparkSession, raw_dir: str, ledger_dir: str | None = None, recorded_at: dt.datetime | None = None
) -> DataFrame:
    """Record every unprocessed version for raw-to-silver; the resulting ledger set.

    The landed ledger is the read-only base; new entries are appended to a
    ledger folder of this run, skipping versions already recorded.
    """
    raw = RawLayer(spark, raw_dir)
    ledger = Ledger(spark, ledger_dir or scratch_path(spark, "ledger"), base=raw.table("load_ledger"))
    ledger.append(pending_versions(raw).select("file_id"), files.RAW_TO_SILVER, recorded_at)
    return ledger.entries().select("stage", "file_id").distinct()


def allowed_tables(candidates: DataFrame, allowlist=SOURCE_TABLE_ALLOWLIST) -> DataFrame:
    """Candidate ``table_name`` values on the allow-list (exact match)."""
    allowed = candidates.sparkSession.createDataFrame([(t,) for t in allowlist], "table_name string")
    return candidates.select("table_name").distinct().join(F.broadcast(allowed), "table_name", "left_semi")


def allowlist_source_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Database tables seen in the landing log that are on the ten-name allow-list."""
    landed = RawLayer(spark, raw_dir).table("landed_files")
    candidates = landed.filter(F.col("feed") == "database").select(F.col("source_table").alias("table_name"))
    return allowed_tables(candidates)
