"""Database ingest over JDBC: table discovery and parallel snapshot reads.

Discovery asks the database catalog for the ordinary and partitioned tables
of one owner (PostgreSQL's ``pg_class`` / ``pg_namespace``); the ingest then
copies each allow-listed table as a full snapshot.  Reads are split into
parallel range partitions on a numeric key so a large table is not pulled
through one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# PostgreSQL catalog: relations with their schema, kind and owner.
POSTGRES_CATALOG_SQL = """
SELECT n.nspname AS table_schema, c.relname AS table_name, c.relkind AS kind, r.rolname AS owner
FROM pg_catalog.pg_class c
JOIN pg_catalog.pg_namespace n ON n.oid = c.relnamespace
JOIN pg_catalog.pg_roles r ON r.oid = c.relowner
"""

# Relation kinds that hold rows of their own: ordinary and partitioned tables.
TABLE_KINDS = ("r", "p")


def catalog_tables(catalog: DataFrame, owner: str, kinds=TABLE_KINDS) -> DataFrame:
    """Tables of ``owner`` among catalog rows ``table_schema, table_name, kind, owner``."""
    return catalog.filter(F.col("kind").isin(*kinds) & (F.col("owner") == owner)).select(
        "table_schema", "table_name", "kind", "owner"
    )


def read_catalog(spark: SparkSession, url: str, properties: dict, catalog_sql: str = POSTGRES_CATALOG_SQL) -> DataFrame:
    """The catalog query pushed to the database."""
    return spark.read.format("jdbc").options(url=url, query=catalog_sql, **properties).load()


def discover_tables(spark: SparkSession, url: str, owner: str, properties: dict) -> DataFrame:
    """Ordinary and partitioned tables of ``owner`` in the source database."""
    return catalog_tables(read_catalog(spark, url, properties), owner)


def quoted_name(schema: str | None, table: str) -> str:
    """A schema-qualified, quoted table name safe for ``dbtable``."""
    q = lambda s: '"' + s.replace('"', '""') + '"'
    return f"{q(schema)}.{q(table)}" if schema else q(table)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Snapshot of one table; range-partitioned reads when a key is given.

    The bounds are read from the table first (one aggregate query) so the
    partitions cover the key range evenly.
    """
    options = dict(properties)
    options["fetchsize"] = str(fetch_size)
    if partition_column:
        bounds = (
            spark.read.format("jdbc")
            .options(
                url=url,
                query=f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}",
                **properties,
            )
            .load()
            .first()
        )
        if bounds is not None and bounds[0] is not None:
            return spark.read.jdbc(
                url,
                table,
                column=partition_column,
                lowerBound=int(bounds[0]),
                upperBound=int(bounds[1]) + 1,
                numPartitions=num_partitions,
                properties=options,
            )
    return spark.read.jdbc(url, table, properties=options)


def read_tables(
    spark: SparkSession,
    url: str,
    tables: list[tuple[str | None, str]],
    properties: dict,
    partition_columns: dict[str, str] | None = None,
    quote: bool = True,
) -> dict[str, DataFrame]:
    """Snapshots of ``(schema, table)`` pairs, keyed by table name."""
    partition_columns = partition_columns or {}
    out = {}
    for schema, name in tables:
        ref = quoted_name(schema, name) if quote else (f"{schema}.{name}" if schema else name)
        out[name] = read_table(spark, url, ref, properties, partition_columns.get(name))
    return out
