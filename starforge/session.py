"""Spark session settings and shared scratch locations.

The warehouse jobs rely on a few settings: UTC session time (file versions
and load times are UTC), adaptive execution with skew-join splitting (one
product and one customer carry a large share of all rows), and a reliable
checkpoint directory on shared storage for cutting lineage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of this library expects.  They are applied on top of
# whatever the cluster already sets, never replacing a checkpoint directory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The fact is partitioned by order date (thousands of folders); list
    # them with a bounded number of tasks instead of one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Let adaptive coalescing keep several writer tasks for small date
    # partitions; large partitions are far above this floor anyway.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "starforge", **conf: str) -> SparkSession:
    """Create (or get) a session with the library's recommended settings.

    ``conf`` entries override the defaults.  On a cluster leave ``master``
    unset so the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the runtime-settable recommended options to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.ui.enabled":
            continue
        spark.conf.set(key, value)
    checkpoint_dir(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint directory.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is used
    as is.  Only a local-mode session without one gets a fresh private folder,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and scratch data"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-ckpt-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with an eager reliable checkpoint on the shared folder.

    The checkpoint files are written by the same job that computes ``df``,
    and the result reads them back, so later stages neither recompute the
    plan nor depend on executors that may be lost.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint directory for this run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/starforge-{name}-{uuid.uuid4().hex[:12]}"
