"""A Spark data source that pages through a portal dataset by offset.

The portal serves a dataset as JSON arrays of at most ``page_size`` records,
addressed by ``$limit``/``$offset``.  Partition ``i`` of ``n`` fetches pages
``i``, ``i + n``, ``i + 2n`` ... on the executors and stops at its first
page holding an empty array, so the fetch is spread over the cluster and
never passes through the driver.  Every fetched page becomes one row in the
shape of the stored page table (page id, run, dataset, offset, limit, time,
status, body), so the same ingest job lands either.  Error responses are kept as
rows and retried; a page still failing after the retries fails the job.

Usage::

    pages = fetch_pages(spark, folder, token=app_token, dataset="sentencing", fetch_run=7, page_size=100000, partitions=64,
                        url="https://host/resource/abcd.json?$order=:id&$limit={limit}&$offset={offset}")

The URL must name a sort order so that pages do not overlap.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import time
import urllib.error
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = ("page_id bigint, fetch_run bigint, dataset string, page_offset bigint, page_limit int, "
               "fetched_at timestamp, http_status int, body string")


def page_id(run: int, dataset: str | None, offset: int, attempt: int) -> int:
    """A stable 63-bit id of one fetch attempt of one page."""
    digest = hashlib.blake2b(f"{run}/{dataset}/{offset}/{attempt}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 1


def _fetch(url: str, token: str | None, timeout: float) -> tuple[int, str]:
    request = urllib.request.Request(url, headers={"X-App-Token": token} if token else {})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return getattr(response, "status", None) or 200, response.read().decode("utf-8")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", errors="replace")


def _is_empty_array(body: str) -> bool:
    try:
        return json.loads(body) == []
    except ValueError:
        return False


class PortalPagesReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.token = options.get("token")
        self.dataset = options.get("dataset")
        self.run = int(options.get("fetch_run", 0))
        self.limit = int(options.get("page_size", 100000))
        self.n = int(options.get("partitions", 8))
        self.retries = int(options.get("retries", 3))
        self.timeout = float(options.get("timeout", 60))

    def partitions(self):
        return [InputPartition(i) for i in range(self.n)]

    def read(self, partition):
        k = 0
        while True:
            offset = (partition.value + k * self.n) * self.limit
            url = self.url.format(offset=offset, limit=self.limit)
            for attempt in range(self.retries + 1):
                status, body = _fetch(url, self.token, self.timeout)
                yield (page_id(self.run, self.dataset, offset, attempt), self.run, self.dataset, offset, self.limit,
                       dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, body)
                if status == 200:
                    break
                if attempt == self.retries:
                    raise RuntimeError(f"page at offset {offset} still fails with status {status}")
                time.sleep(min(2 ** attempt, 30))
            if _is_empty_array(body):
                return
            k += 1


class PortalPagesSource(DataSource):
    """Pages of one portal dataset, fetched in parallel by offset."""

    @classmethod
    def name(cls) -> str:
        return "portal_pages"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> PortalPagesReader:
        return PortalPagesReader(self.options)


def fetch_pages(spark: SparkSession, folder: str, **options: str | int) -> DataFrame:
    """Fetch all pages of a dataset once into a table in a new folder, and read them from there.

    Jobs read pages several times; from the table they neither fetch a page
    again nor see other pages than before.
    """
    spark.dataSource.register(PortalPagesSource)
    spark.read.format("portal_pages").options(**options).load().write.parquet(folder)
    return spark.read.parquet(folder)


def _ship_with_source() -> None:
    """Send this module's code with the source, so Python workers need no installed package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_source()
