"""Warehouse storage on plain Parquet.

Parquet has no MERGE or DELETE, and overwriting a path that the same plan
reads destroys the input before it is read.  Two layouts avoid both:

* :class:`TableStore` keeps each table as immutable versions
  ``<root>/<table>/v<n>-<attempt>/`` and an append-only manifest
  ``<root>/_manifest``.  Every attempt writes to a folder of its own and is
  published by appending one manifest row afterwards, so readers see either
  the old or the new state, and a failed write neither publishes anything
  nor stands in the way of the next one.
* :class:`FactStore` keeps the fact partitioned by its incremental column
  (one folder per order date).  Replacing the dates a batch touches is a
  dynamic partition overwrite of exactly those folders, fed from rows staged
  under a scratch folder first, never from the table being overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.joins import lookup_join
from starforge.session import materialize, scratch_path
from starforge.sources.files import read_if_exists

# Facts are large and written more than once on their way: smaller files for a little more CPU time.
COMPRESSION = "zstd"

_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"
        # Published versions are immutable, so a version's frame (and its
        # file listing) can be reused; the manifest view is refreshed on
        # every publish from this store.
        self._frames: dict[str, DataFrame] = {}
        self._current: dict[str, tuple[int, str] | None] | None = None

    def _manifest(self) -> DataFrame | None:
        return read_if_exists(self.spark, self.manifest_path, _MANIFEST_SCHEMA)

    def new_path(self, table: str, version: int) -> str:
        """A folder that no earlier attempt at this version has used."""
        return f"{self.root}/{table}/v{version}-{uuid.uuid4().hex[:12]}"

    def current(self, table: str) -> tuple[int, str] | None:
        """(version, path) of the latest published version, or None."""
        if self._current is None:
            manifest = self._manifest()
            latest = {}
            if manifest is not None:
                # One row per table: the manifest grows with publishes, not data.
                rows = manifest.groupBy("table_name").agg(F.max(F.struct("version", "path")).alias("v")).collect()
                latest = {r["table_name"]: (int(r["v"]["version"]), r["v"]["path"]) for r in rows}
            self._current = latest
        return self._current.get(table)

    def exists(self, table: str) -> bool:
        return self.current(table) is not None

    def read(self, table: str) -> DataFrame | None:
        cur = self.current(table)
        if cur is None:
            return None
        if cur[1] not in self._frames:
            self._frames[cur[1]] = self.spark.read.parquet(cur[1])
        return self._frames[cur[1]]

    def forget(self, path: str) -> None:
        """Drop the cached frame of ``path`` after it was rewritten in place."""
        self._frames.pop(path, None)

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        compression: str | None = None,
    ) -> str:
        """Write ``df`` as the next version of ``table`` and publish it."""
        cur = self.current(table)
        version = 1 if cur is None else cur[0] + 1
        path = self.new_path(table, version)
        writer = df.write.mode("errorifexists")
        if compression:
            writer = writer.option("compression", compression)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.publish(table, path, version)
        return path

    def publish(self, table: str, path: str, version: int | None = None) -> int:
        """Append a manifest row making ``path`` the current state of ``table``."""
        if version is None:
            cur = self.current(table)
            version = 1 if cur is None else cur[0] + 1
        entry = self.spark.createDataFrame(
            [(table, version, path, dt.datetime.now(dt.timezone.utc))], _MANIFEST_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path)
        if self._current is not None:
            self._current[table] = (version, path)
        return version


class FactStore:
    """A fact table partitioned by one date column, replaced date by date.

    The table lives in one version folder that is registered in the store's
    manifest, so existence checks never list the (large) table folder.
    Replacing dates overwrites the touched date folders in place.  That can't
    empty a date, so dates that lose all their rows (their orders moved to
    another date) are listed in the small table ``<table>_emptied_dates``, and
    readers leave them out until the date is written again.

    ``followers`` maps a column to the columns that follow from it.  Those can
    change for rows of any date, so they aren't stored with the rows but once
    per value in the small tables ``<table>_by_<column>``, which :meth:`follow`
    updates and :meth:`read` joins.
    """

    def __init__(
        self,
        store: TableStore,
        table: str,
        date_column: str,
        columns: list[str],
        followers: dict[str, list[str]] | None = None,
    ):
        self.store = store
        self.spark = store.spark
        self.table = table
        self.date_column = date_column
        self.columns = columns
        self.followers = followers or {}
        following = {c for names in self.followers.values() for c in names}
        own = [c for c in columns if c not in following]
        self.stored_columns = own + [c for c in self.followers if c not in own]
        self.emptied_table = f"{table}_emptied_dates"

    def exists(self) -> bool:
        return self.store.exists(self.table)

    def _stored_rows(self) -> DataFrame | None:
        df = self.store.read(self.table)
        if df is None:
            return None
        df = df.withColumn(self.date_column, F.col(self.date_column).cast("date"))
        emptied = self.store.read(self.emptied_table)
        if emptied is not None:
            gone = emptied.select(F.col(self.date_column).alias("_gone"))
            df = df.join(gone, F.col(self.date_column).eqNullSafe(F.col("_gone")), "left_anti")
        return df

    def combinations(self, key: str) -> DataFrame:
        """Each value of ``key`` in the table's rows with its followers, looked up once per value, not per row."""
        values = self._stored_rows().select(key).distinct()
        return lookup_join(values, self.following(key), key, key, null_safe=True, hot=None)

    def following(self, key: str) -> DataFrame | None:
        """Each value of ``key`` ever given to :meth:`follow`, with its followers."""
        return self.store.read(f"{self.table}_by_{key}")

    def read(self, beside: dict[str, DataFrame] | None = None, columns: list[str] | None = None) -> DataFrame | None:
        """The table's rows, or None before the first load.

        ``beside`` gives more columns that follow from a key in ``followers``,
        one row per value.  They come in the same lookup as those stored for it.
        ``columns`` names the columns wanted, stored ones included; what none of
        them needs isn't looked up, so that the rows aren't moved for it.
        """
        df = self._stored_rows()
        if df is None:
            return None
        beside, columns = beside or {}, columns or self.columns
        for key in [k for k, names in self.followers.items() if k in beside or set(names) & set(columns)]:
            values = self.following(key)
            if key in beside:
                # Either side may know values that the other lacks.
                more = beside[key].withColumnRenamed(key, "_more")
                values = values.join(more, values[key].eqNullSafe(more["_more"]), "full")
                values = values.withColumn(key, F.coalesce(key, "_more")).drop("_more")
            df = lookup_join(df, values, key, key, null_safe=True)
        return df.select(*columns, *[c for key, more in beside.items() for c in more.columns if c != key])

    def follow(self, values: dict[str, DataFrame]) -> None:
        """Store the current followers of each value; values not given keep theirs.

        Call it before loading rows, so that readers find the followers of every row.
        """
        for key, columns in self.followers.items():
            table = f"{self.table}_by_{key}"
            current, stored = values[key].select(key, *columns), self.store.read(table)
            if stored is not None:
                current = materialize(current)
                given = current.select(F.col(key).alias("_given"))
                current = current.unionByName(
                    stored.join(given, stored[key].eqNullSafe(given["_given"]), "left_anti")
                )
            self.store.write(table, current)

    def stage(self, batch: DataFrame) -> DataFrame:
        """Write ``batch`` to a fresh scratch folder and return it read back."""
        staged = scratch_path(self.spark, "fact-stage")
        batch.select(*self.stored_columns).write.mode("errorifexists").option("compression", COMPRESSION).parquet(staged)
        return self.spark.read.parquet(staged)

    def _partitioned(self, df: DataFrame):
        # Rebalance by date: adaptive execution groups each date into few
        # files and splits dates too large for one task.
        return df.hint("rebalance", self.date_column).write.option("compression", COMPRESSION).partitionBy(self.date_column)

    def _record_emptied(self, written: DataFrame, touched: DataFrame | None) -> None:
        """List the touched dates without rows in ``written``; dates that have rows again leave the list."""
        c = self.date_column
        listed = self.store.read(self.emptied_table)
        if touched is None and listed is None:
            return
        dates = [d.select(F.col(c).cast("date").alias(c)) for d in (touched, listed) if d is not None]
        candidates = (dates[0] if len(dates) == 1 else dates[0].unionByName(dates[1])).distinct()
        present = written.select(F.col(c).alias("_d")).distinct()
        emptied = materialize(candidates.join(present, candidates[c].eqNullSafe(present["_d"]), "left_anti"))
        if listed is not None or not emptied.isEmpty():
            self.store.write(self.emptied_table, emptied)

    def replace_dates(self, batch: DataFrame, touched: DataFrame | None = None) -> None:
        """Make each touched date hold exactly the batch's rows for it.

        ``touched`` (a frame with the date column) defaults to the batch's
        own dates.  Other dates keep their files.  The batch is staged
        first, so the write never reads the table it overwrites.
        """
        if not self.exists():
            path = self.store.new_path(self.table, 1)
            self._partitioned(batch.select(*self.stored_columns)).mode("errorifexists").parquet(path)
            self.store.publish(self.table, path, 1)
            return
        staged = self.stage(batch)
        path = self.store.current(self.table)[1]
        (
            self._partitioned(staged)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(path)
        )
        # The date folders changed in place: list them again on next read.
        self.store.forget(path)
        self._record_emptied(staged, touched)

    def load(self, batch: DataFrame, touched: DataFrame | None = None) -> str:
        """Full load when the fact is absent, otherwise replace touched dates.

        A first load writes to a folder of its own, so nothing that an
        interrupted one left behind is ever read.
        """
        created = not self.exists()
        self.replace_dates(batch, touched)
        return "created" if created else "replaced"
