"""Reading corpus tables, and the fixed split of documents into folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Documents are dealt into this many folds by a checksum of their id.
FOLDS = 4
#: The fold that models never learn from.
HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of a corpus folder, by any path Spark can read."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that models never learn from; a null id does not."""
    fold = F.crc32(F.col(doc_id).cast("string")) % FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, the same ones each time, as if drawn at random by ``key``."""
    return rows.orderBy(F.xxhash64(F.lit("sample"), F.col(key)), F.col(key)).limit(most)


def limit_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in batches of a few MB, however long they are; a worker holds several copies of one."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
