"""Fetching the live paged feed with the Python Data Source API.

``spark.read.format("casework_feed")`` returns feed *pages* in the same shape
as a landed pages table (page id, run, month window, offset, limit, cap, fetch
time, HTTP status, body), so the page walk in :mod:`casework.sources.feed`
turns them into records. One input partition is one month window of a year;
executors fetch their windows in parallel, each walking its pages with offset
and limit, a stable sort order and a pause between pages, so the total request
rate stays bounded by the number of windows in flight.

* The access token travels only in the ``X-App-Token`` header. It never
  appears in a URL, a page row or an error message; Spark redacts options
  named like ``token`` in plans.
* A failed fetch is retried a bounded number of times with a growing pause;
  every attempt is kept as a page row with its status, as in a landed pages
  table. When all attempts fail the read fails.
* Filters on ``window_start`` prune the windows that are fetched; they are
  also handed back to Spark, which re-checks them. The ``start`` and ``end``
  options (feed date text, half-open) restrict creation dates on the server
  side and skip windows outside the range.
* Pages starting at or after the row cap are not requested; the last page
  may run past the cap and the walk trims it. A short or empty page ends a
  window.

Offsets into a changing feed are not a snapshot: land the pages once (write
them) before reading them more than once.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from casework.schema import FEED_PAGE_SCHEMA

log = logging.getLogger(__name__)

FORMAT = "casework_feed"
TIME_TEXT = "%Y-%m-%dT%H:%M:%S.000"


def month_windows(year: int) -> list[tuple[str, str]]:
    """Half-open month windows ``[start, next start)`` of a year as feed date text."""
    starts = [dt.datetime(year, m, 1) for m in range(1, 13)] + [dt.datetime(year + 1, 1, 1)]
    return [(a.strftime(TIME_TEXT), b.strftime(TIME_TEXT)) for a, b in zip(starts, starts[1:])]


def month_window_table(spark: SparkSession, year: int) -> DataFrame:
    """The year's month windows as a table: (month, start, end), half-open timestamps."""
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    start = F.make_date(F.lit(year), F.col("month"), F.lit(1))
    return months.select("month", start.cast("timestamp").alias("start"),
                         F.add_months(start, 1).cast("timestamp").alias("end"))


@dataclass(frozen=True)
class PageRequest:
    """One page of one window: records with ``low <= created_date < high`` at an offset; without bounds, of all."""

    window_start: str
    low: str | None
    high: str | None
    offset: int
    limit: int
    order: str

    def where(self) -> dict[str, str]:
        """The filter parameter, none when there are no bounds."""
        return {"$where": f"created_date >= '{self.low}' AND created_date < '{self.high}'"} if self.low else {}


@dataclass(frozen=True)
class WindowPartition(InputPartition):
    """One month window of the year: the unit of work of one task."""

    index: int
    start: str
    end: str


class HttpTransport:
    """GET requests against a JSON endpoint; the token is sent as a header only."""

    def __init__(self, endpoint: str, token: str | None, timeout_seconds: float):
        self.endpoint = endpoint
        self._token = token
        self.timeout_seconds = timeout_seconds

    def fetch(self, page: PageRequest) -> tuple[int, str]:
        """One GET; returns (status, body). Network errors become status 599."""
        params = {"$limit": page.limit, "$offset": page.offset, "$order": page.order, **page.where()}
        url = f"{self.endpoint}?{urllib.parse.urlencode(params)}"
        request = urllib.request.Request(url, headers={"X-App-Token": self._token} if self._token else {})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, json.dumps({"error": True, "message": f"HTTP {err.code}"})
        except (urllib.error.URLError, TimeoutError, OSError) as err:
            return 599, json.dumps({"error": True, "message": type(err).__name__})


class FileTransport:
    """Serves pages from JSON files, for offline runs and tests.

    ``<root>/<window start>.json`` holds the array of all records of a window;
    a request keeps the records whose creation text lies in the requested range
    (as the server's filter would) and returns the slice at its offset.
    ``fail`` maps "<window>@<offset>" to the number of attempts that fail
    (HTTP 503) before one succeeds. ``most`` is the largest number of records
    in an answer, however many are asked for.
    """

    def __init__(self, root: str, fail: dict[str, int] | None = None, most: int | None = None):
        self.root = root
        self.most = most
        self.fail = dict(fail or {})
        self._attempts: dict[str, int] = {}

    def fetch(self, page: PageRequest) -> tuple[int, str]:
        """The slice of the window's records at the requested offset, or an injected failure."""
        start, offset = page.window_start, page.offset
        limit = page.limit if self.most is None else min(page.limit, self.most)
        slot = f"{start}@{offset}"
        seen = self._attempts.get(slot, 0)
        self._attempts[slot] = seen + 1
        if seen < self.fail.get(slot, 0):
            return 503, json.dumps({"error": True, "message": "Request throttled or failed, code 503"})
        path = os.path.join(self.root, f"{start}.json")
        records = []
        if os.path.exists(path):
            with open(path, encoding="utf-8") as fh:
                records = json.load(fh)
        records = [r for r in records if page.low <= (r.get("created_date") or "") < page.high]
        return 200, json.dumps(records[offset:offset + limit])


def fetch_attempts(transport, page: PageRequest, attempts: int, delay: float):
    """Yield (attempt, status, body) of each try until one succeeds; raise when none of ``attempts`` does."""
    for attempt in range(1, attempts + 1):
        status, text = transport.fetch(page)
        yield attempt, status, text
        if status == 200:
            return
        log.warning("window %s offset %d: attempt %d of %d failed with status %d",
                    page.window_start, page.offset, attempt, attempts, status)
        time.sleep(delay * attempt)
    raise RuntimeError(f"window {page.window_start} offset {page.offset}: all {attempts} attempts failed")


def http_transport(options: dict[str, str]) -> HttpTransport:
    """The live feed; the token comes from the ``token`` option or the environment variable named by ``token_env``."""
    token = options.get("token") or os.environ.get(options.get("token_env", ""), None)
    return HttpTransport(options["endpoint"], token, float(options.get("timeout_seconds", "60")))


#: Rows per window when no ``row_cap`` is asked for: all of them.
NO_CAP = 1 << 62


class FeedReader(DataSourceReader):
    """Walks the pages of each month window on an executor."""

    def __init__(self, options: dict[str, str]):
        self.options = dict(options)
        self.windows = month_windows(int(self.options["year"]))
        self.low = self.options.get("start")
        self.high = self.options.get("end")
        self.keep = {i for i, (s, e) in enumerate(self.windows)
                     if (self.low is None or e > self.low) and (self.high is None or s < self.high)}

    def pushFilters(self, filters):
        """Prune windows by filters on window_start; every filter is still re-checked by Spark."""
        for f in filters:
            if f.attribute != ("window_start",):
                continue
            starts = {i: s for i, (s, _) in enumerate(self.windows)}
            if isinstance(f, EqualTo):
                ok = {i for i, s in starts.items() if s == f.value}
            elif isinstance(f, In):
                ok = {i for i, s in starts.items() if s in f.value}
            elif isinstance(f, GreaterThan):
                ok = {i for i, s in starts.items() if s > f.value}
            elif isinstance(f, GreaterThanOrEqual):
                ok = {i for i, s in starts.items() if s >= f.value}
            elif isinstance(f, LessThan):
                ok = {i for i, s in starts.items() if s < f.value}
            elif isinstance(f, LessThanOrEqual):
                ok = {i for i, s in starts.items() if s <= f.value}
            else:
                continue
            self.keep &= ok
        return filters

    def partitions(self):
        """The month windows left after pruning."""
        return [WindowPartition(i, s, e) for i, (s, e) in enumerate(self.windows) if i in self.keep]

    def _transport(self):
        o = self.options
        if o.get("transport", "http") == "files":
            return FileTransport(o["files_root"], json.loads(o.get("fail", "{}")),
                                 int(o["most"]) if "most" in o else None)
        return http_transport(o)

    def read(self, partition: WindowPartition):
        """Fetch one window page by page; every attempt is yielded as a page row."""
        o = self.options
        transport = self._transport()
        run_id = int(o.get("run_id", "0"))
        page_size, row_cap = int(o.get("page_size", "50000")), int(o.get("row_cap", NO_CAP))
        attempts, delay = int(o.get("max_attempts", "3")), float(o.get("delay_seconds", "0"))
        order = o.get("order", "unique_key")
        window_end_text = (dt.datetime.strptime(partition.end, TIME_TEXT)
                           - dt.timedelta(milliseconds=1)).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3]
        offset, page_no = 0, 0
        low = max(partition.start, self.low) if self.low else partition.start
        high = min(partition.end, self.high) if self.high else partition.end
        while offset < row_cap:
            page = PageRequest(partition.start, low, high, offset, page_size, order)
            for attempt, status, text in fetch_attempts(transport, page, attempts, delay):
                page_id = (run_id << 32) | (partition.index << 24) | (page_no << 8) | attempt
                yield (page_id, run_id, partition.start, window_end_text, offset, page_size, row_cap,
                       dt.datetime.now(dt.timezone.utc), status, text)
            # A server may return fewer records than asked for; only an empty page ends the window.
            received = len(json.loads(text))
            if not received:
                break
            offset += received
            page_no += 1
            time.sleep(delay)


class FeedDataSource(DataSource):
    """Pages of the paged JSON feed for one year (``option("year", ...)``)."""

    @classmethod
    def name(cls) -> str:
        """Format name for ``spark.read.format``."""
        return FORMAT

    def schema(self):
        """Pages have the landed pages table's schema."""
        return FEED_PAGE_SCHEMA

    def reader(self, schema):
        """A reader over the configured year."""
        return FeedReader(self.options)


def read_feed_pages(spark: SparkSession, year: int, **options) -> DataFrame:
    """Feed pages of ``year`` as a DataFrame (lazy; land them before reusing)."""
    spark.dataSource.register(FeedDataSource)
    reader = spark.read.format(FORMAT).option("year", str(year))
    for key, value in options.items():
        reader = reader.option(key, json.dumps(value) if isinstance(value, dict) else str(value))
    return reader.load()


def land_feed_pages(spark: SparkSession, year: int, folder: str, windows_in_flight: int | None = None,
                    **options) -> DataFrame:
    """Fetch the year's pages once, append them to ``folder`` and return the landed pages.

    ``windows_in_flight`` bounds how many month windows are fetched at the
    same time (the read's partitions are coalesced into that many tasks, each
    walking its windows one after another), which bounds the request rate.
    """
    pages = read_feed_pages(spark, year, **options)
    if windows_in_flight:
        pages = pages.coalesce(windows_in_flight)
    pages.write.mode("append").parquet(folder)
    return spark.read.schema(FEED_PAGE_SCHEMA).parquet(folder)
