"""starforge: build and incrementally refresh star-schema warehouses on Spark.

The library turns landed snapshots of an order-processing database (plus a
paged customer API and a delimited product feed) into a star schema: one
order fact and six dimensions with stable surrogate keys, type-1 dimension
updates, replace-by-date fact loads, a calendar dimension and a flattened,
partitioned Parquet export.  Everything is expressed with the public
DataFrame API so Catalyst plans it and the work scales with the cluster.

Packages:

* ``starforge.sources``   readers: raw snapshot tables, JDBC, paged JSON, CSV
  feeds, file versions and the load ledger.
* ``starforge.functions`` column expressions: calendar parts, file ids,
  null-safe comparisons, Latin-1 checks, feed field parsing.
* ``starforge.operators`` DataFrame -> DataFrame building blocks: latest row
  per key, denormalize, star split, surrogate keys, SCD type 1, key lookup,
  date replacement, flattening, calendar.
* ``starforge.sinks``     writers: versioned Parquet tables, Latin-1 CSV,
  partitioned export, ledger append.
* ``starforge.plans``     end-to-end jobs (silver, gold, refresh, audits).
* ``starforge.streaming`` Structured Streaming variants of the landing and
  refresh jobs.
"""

__version__ = "0.1.0"
