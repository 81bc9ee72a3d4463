"""Landed file versions and the consumed-file ledger.

The warehouse only reruns a stage when new input has landed.  A file version
is identified by its path and modification second; the ledger records which
versions each stage has consumed.  Both are small tables (one row per file
drop), and every step here is a join or aggregation on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.ids import file_version_id

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

RAW_TO_SILVER = "rawdata_to_silver"
SILVER_TO_GOLD = "silver_to_gold"
# Only new order or order-line files start a raw-to-silver run.
TRIGGER_PATTERNS = ("orders", "order_details")


def file_versions(listing: DataFrame) -> DataFrame:
    """One row per distinct (file_path, modified_at) with its ``file_id``.

    ``listing`` has ``file_path, modified_at, source_table, feed``, like a
    landing log or :func:`list_file_versions`.
    """
    return (
        listing.select("file_path", "modified_at", "source_table", "feed")
        .dropDuplicates(["file_path", "modified_at"])
        .select(
            file_version_id(F.col("file_path"), F.col("modified_at")).alias("file_id"),
            "file_path",
            "modified_at",
            "source_table",
            "feed",
        )
    )


def list_file_versions(spark: SparkSession, folder: str, source_table: str, feed: str) -> DataFrame:
    """File versions of every file under ``folder`` from the file system.

    Only path and modification time are selected, so file contents are
    never read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(
        F.col("path").alias("file_path"),
        F.date_trunc("second", F.col("modificationTime")).alias("modified_at"),
        F.lit(source_table).alias("source_table"),
        F.lit(feed).alias("feed"),
    )


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Parquet data at ``path``, or None where nothing was written yet; any other failure is raised."""
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; an absent ledger is an empty one."""
    found = read_if_exists(spark, path, LEDGER_SCHEMA)
    return spark.createDataFrame([], LEDGER_SCHEMA) if found is None else found


def ledger_entries(ledger: DataFrame) -> DataFrame:
    """Distinct (stage, file_id) with the first time each was recorded."""
    return ledger.groupBy("stage", "file_id").agg(F.min("recorded_at").alias("first_recorded_at"))


def unprocessed_versions(versions: DataFrame, ledger: DataFrame, stage: str = RAW_TO_SILVER, feed: str | None = "database") -> DataFrame:
    """File versions not yet recorded in ``ledger`` for ``stage``."""
    if feed is not None:
        versions = versions.filter(F.col("feed") == feed)
    seen = ledger.filter(F.col("stage") == stage).select("file_id")
    return versions.join(seen, "file_id", "left_anti")


def trigger_versions(versions: DataFrame, patterns: Sequence[str] = TRIGGER_PATTERNS) -> DataFrame:
    """Versions whose path names an order or order-line file."""
    cond = F.lit(False)
    for p in patterns:
        cond = cond | F.col("file_path").contains(p)
    return versions.filter(cond)


def trigger_gate(unprocessed: DataFrame, patterns: Sequence[str] = TRIGGER_PATTERNS) -> DataFrame:
    """One row: how many trigger versions are new, and whether to run."""
    n = trigger_versions(unprocessed, patterns).agg(F.count(F.lit(1)).alias("new_trigger_versions"))
    return n.select("new_trigger_versions", (F.col("new_trigger_versions") > 0).alias("run"))


def ledger_rows(file_ids: DataFrame, stage: str, recorded_at) -> DataFrame:
    """Ledger rows for ``file_ids`` (a frame with ``file_id``) at one stage."""
    return file_ids.select(
        F.col("file_id"), F.lit(stage).alias("stage"), F.lit(recorded_at).cast("timestamp").alias("recorded_at")
    )
