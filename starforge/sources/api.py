"""The paged customer API: fetching, parsing and completeness.

Responses are JSON objects ``{"data": [records], "admpages": {"total_pages":
N, "page": P}}``.  A run fetches pages 1..N; failed fetches are retried
later under the same run and page.  Landed responses are a table
(``run_id, page_no, fetched_at, http_status, body``) and everything here is
column expressions, joins and aggregations over it.

:class:`PagedJsonDataSource` is the fetching side: a Python data source
(``spark.read.format("paged_json")``) that asks page 1 for the page count
and then reads the remaining pages in parallel partitions, each fetch
retried a bounded number of times, producing the same response table.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import logging
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from starforge.operators.joins import bounded_broadcast
from starforge.session import materialize

LOG = logging.getLogger(__name__)
CUSTOMER_FIELDS = (
    "customer_id",
    "company_name",
    "contact_name",
    "contact_title",
    "address",
    "city",
    "region",
    "postal_code",
    "country",
    "phone",
    "fax",
)

_RECORD = T.StructType([T.StructField(f, T.StringType()) for f in CUSTOMER_FIELDS])
BODY_SCHEMA = T.StructType(
    [
        T.StructField("data", T.ArrayType(_RECORD)),
        T.StructField("admpages", T.StructType([T.StructField("total_pages", T.StringType())])),
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def is_json_object(body: Column) -> Column:
    """True when the text parses as a JSON object (not an array, not garbage)."""
    return F.from_json(body, "map<string,string>").isNotNull()


def successful(responses: DataFrame) -> DataFrame:
    """HTTP 200 responses whose body is a JSON object, latest per (run, page)."""
    ok = responses.filter((F.col("http_status") == 200) & is_json_object(F.col("body")))
    w = Window.partitionBy("run_id", "page_no")
    return (
        ok.withColumn("_latest", F.max("fetched_at").over(w))
        .filter(F.col("fetched_at") == F.col("_latest"))
        .drop("_latest")
        .withColumn("_body", F.from_json("body", BODY_SCHEMA))
    )


def page_records(responses: DataFrame) -> DataFrame:
    """One row per record of every successful page: run, page, fetch time, fields.

    Pages with empty ``data`` contribute nothing; record multiplicity is kept.
    """
    pages = successful(responses)
    return pages.select("run_id", "page_no", "fetched_at", F.explode(F.col("_body.data")).alias("_r")).select(
        "run_id", "page_no", "fetched_at", *[F.col(f"_r.{c}").alias(c) for c in CUSTOMER_FIELDS]
    )


def run_completeness(responses: DataFrame) -> DataFrame:
    """Per run: announced pages, pages fetched successfully, failures, complete."""
    ok = successful(responses)
    total = (
        ok.filter(F.col("page_no") == 1)
        .select("run_id", F.col("_body.admpages.total_pages").try_cast("int").alias("total_pages"))
    )
    failed = responses.groupBy("run_id").agg(
        F.count_if(F.col("http_status") != 200).cast("bigint").alias("failed_fetches")
    )
    fetched = (
        ok.select("run_id", "page_no")
        .join(total, "run_id", "left")
        .filter(F.col("page_no").between(F.lit(1), F.col("total_pages")))
        .groupBy("run_id")
        .agg(F.countDistinct("page_no").alias("fetched_pages"))
    )
    runs = responses.select("run_id").distinct()
    out = (
        runs.join(total, "run_id", "left")
        .join(fetched, "run_id", "left")
        .join(failed, "run_id", "left")
        .select(
            "run_id",
            "total_pages",
            F.coalesce(F.col("fetched_pages"), F.lit(0)).cast("bigint").alias("fetched_pages"),
            F.coalesce(F.col("failed_fetches"), F.lit(0)).cast("bigint").alias("failed_fetches"),
        )
    )
    return out.withColumn(
        "complete", F.coalesce(F.col("fetched_pages") == F.col("total_pages"), F.lit(False))
    )


def complete_run_records(responses: DataFrame) -> DataFrame:
    """Records of runs whose every announced page was fetched."""
    complete = bounded_broadcast(run_completeness(responses).filter("complete").select("run_id"))
    return page_records(responses).join(complete, "run_id", "left_semi")


def latest_customer_records(responses: DataFrame) -> DataFrame:
    """One row per exact customer id over complete runs, from its latest response."""
    recs = complete_run_records(responses)
    others = list(CUSTOMER_FIELDS[1:])
    latest = recs.groupBy("customer_id").agg(F.max(F.struct("fetched_at", *others)).alias("_r"))
    return latest.select("customer_id", *[F.col(f"_r.{c}").alias(c) for c in others])


# --- fetching -------------------------------------------------------------

#: Answers to a missing or wrong token, which another request won't change.
REJECTED = (401, 403)
#: Sends requests (``run_id, page_no, attempt``) with the given headers; returns ``run_id, page_no, http_status, body``.
Transport = Callable[[DataFrame, dict[str, str]], DataFrame]
FAILED = "run_id bigint, page_no int, http_status int"


def over_http(url_template: str) -> Transport:
    """Requests each page at ``url_template``, which holds ``{run}`` and ``{page}``, from the executors."""

    def send(requests: DataFrame, headers: dict[str, str]) -> DataFrame:
        def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                urls = [url_template.replace("{run}", str(run)) for run in batch["run_id"]]
                answers = [fetch_page(url, page, retries=0, headers=headers)[:2] for url, page in zip(urls, batch["page_no"])]
                yield batch[["run_id", "page_no"]].assign(http_status=[a[0] for a in answers], body=[a[1] for a in answers])

        return requests.mapInPandas(fetch, "run_id bigint, page_no int, http_status int, body string")

    return send


def fetch_pages(pages: DataFrame, send: Transport, headers: dict[str, str], most_attempts: int | None = 5) -> tuple[DataFrame, DataFrame]:
    """Request ``pages`` (``run_id, page_no``) until each succeeds; the good responses and the pages that failed.

    A response is good if its status is 200 and its body an object with a ``data`` list;
    page 1 must also tell the number of pages.  Each round requests the pages still
    missing at once.  A page fails when its token is rejected, after ``most_attempts``
    requests, or when nothing answers any more.
    """
    spark, pending, attempt = pages.sparkSession, materialize(pages), 0
    good, failed = [], []
    while not pending.isEmpty():
        attempt += 1
        answers = materialize(send(pending.withColumn("attempt", F.lit(attempt)), headers))
        parsed = answers.withColumn("_body", F.from_json("body", BODY_SCHEMA))
        counted = (F.col("page_no") > 1) | F.coalesce(F.trim("_body.admpages.total_pages").rlike("^[0-9]+$"), F.lit(False))
        well = F.coalesce((F.col("http_status") == 200) & is_json_object(F.col("body")) & F.col("_body.data").isNotNull() & counted, F.lit(False))
        good.append(parsed.where(well).select("run_id", "page_no", "_body"))
        bad = parsed.where(~well).select("run_id", "page_no", "http_status")
        silent = pending.join(answers, ["run_id", "page_no"], "left_anti").select("run_id", "page_no", F.lit(None).cast("int").alias("http_status"))
        final = F.coalesce(F.col("http_status").isin(*REJECTED), F.lit(False)) | F.lit(attempt == most_attempts)
        failed += [bad.where(final), silent]
        pending = materialize(bad.where(~final).select("run_id", "page_no"))
    none = spark.createDataFrame([], T.StructType([*RESPONSE_SCHEMA.fields[:2], T.StructField("_body", BODY_SCHEMA)]))
    return union(none, good), union(spark.createDataFrame([], FAILED), failed)


def union(first: DataFrame, others: list[DataFrame]) -> DataFrame:
    for other in others:
        first = first.unionByName(other)
    return first


def fetch_runs(runs: DataFrame, send: Transport, headers: dict[str, str], most_attempts: int | None = 5) -> tuple[DataFrame, DataFrame]:
    """Customer records of the runs (``run_id``) whose every page was fetched, and the pages that failed.

    Page 1 tells how many pages a run has; the others are then requested in parallel.  A
    run with a failed page gives no records.  The log names failed runs, never the headers.
    """
    first, no_first = fetch_pages(runs.select("run_id", F.lit(1).alias("page_no")).distinct(), send, headers, most_attempts)
    total = F.trim("_body.admpages.total_pages").cast("int")
    pages = first.where(total > 1).select("run_id", F.explode(F.sequence(F.lit(2), total)).alias("page_no"))
    later, no_later = fetch_pages(pages, send, headers, most_attempts)
    failed = materialize(no_first.unionByName(no_later))
    for run, page, status in failed.orderBy("run_id", "page_no").toLocalIterator():
        LOG.error("run %s isn't taken: page %s failed, last status %s", run, page, status)
    whole = first.unionByName(later).join(failed.select("run_id").distinct(), "run_id", "left_anti")
    records = whole.select("run_id", "page_no", F.explode("_body.data").alias("_r"))
    return records.select("run_id", "page_no", *[F.col(f"_r.{c}").alias(c) for c in CUSTOMER_FIELDS]), failed


def fetch_page(url_template: str, page: int, retries: int = 3, backoff: float = 0.5, headers: dict | None = None):
    """Fetch one page; returns (status, body, fetched_at) after bounded retries.

    ``url_template`` holds ``{page}``.  ``file://`` URLs read local files, so
    a recorded API can be replayed offline.  Credentials go in ``headers``
    and are never logged.
    """
    url = url_template.format(page=page)
    status, body = None, None
    for attempt in range(retries + 1):
        try:
            req = urllib.request.Request(url, headers=headers or {})
            with urllib.request.urlopen(req, timeout=30) as resp:
                status = getattr(resp, "status", 200) or 200
                body = resp.read().decode("utf-8")
            if status == 200:
                break
        except urllib.error.HTTPError as refused:
            status, body = refused.code, None
            if status in REJECTED:
                break
        except Exception:
            status, body = 503, None
        if attempt < retries:
            time.sleep(backoff * (2**attempt))
    return status, body, dt.datetime.now(dt.timezone.utc)


class _PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        self.first = first
        self.last = last


class PagedJsonReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict):
        self.schema = schema
        self.url = options["url"]
        self.run_id = int(options.get("run_id", "1"))
        self.retries = int(options.get("retries", "3"))
        self.pages_per_partition = int(options.get("pages_per_partition", "8"))
        self.headers_from = options.get("headers_from")

    def headers(self) -> dict:
        """Request headers from the caller's function, asked for anew by each task and never part of a plan or log."""
        if not self.headers_from:
            return {}
        module, _, function = self.headers_from.partition(":")
        return getattr(importlib.import_module(module), function)()

    def partitions(self):
        # Page 1 announces the page count; it is fetched once on the driver.
        status, body, _ = fetch_page(self.url, 1, self.retries, headers=self.headers())
        try:
            total = int(str(json.loads(body)["admpages"]["total_pages"]))
        except (ValueError, TypeError, KeyError) as exc:
            raise RuntimeError(f"page 1 (status {status}) doesn't tell how many pages there are") from exc
        step = max(1, self.pages_per_partition)
        return [_PageRange(p, min(p + step - 1, total)) for p in range(1, total + 1, step)]

    def read(self, partition: _PageRange) -> Iterator[tuple]:
        headers = self.headers()
        for page in range(partition.first, partition.last + 1):
            status, body, fetched_at = fetch_page(self.url, page, self.retries, headers=headers)
            yield (self.run_id, page, fetched_at, status, body)


class PagedJsonDataSource(DataSource):
    """``spark.read.format("paged_json").option("url", ".../{page}").load()``.

    ``headers_from`` names a function, as ``package.module:function``, that
    returns the request headers, such as a token.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self):
        return RESPONSE_SCHEMA

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return PagedJsonReader(schema, self.options)


def register(spark) -> None:
    """Make ``format("paged_json")`` available on ``spark``."""
    spark.dataSource.register(PagedJsonDataSource)
