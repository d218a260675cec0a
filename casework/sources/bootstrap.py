"""First load of the whole live feed, which doesn't tell how many records it has.

The feed is read in spans of a fixed number of records, many at a time. A span
is walked page by page; a short page only moves the next request up, and an
empty one is the feed's end. As long as no span met the end, the next wave reads
twice as many. Spans beyond the end cost one empty answer each.

Pages land in the shape of any fetched page, each with the records of its own
span only, so no record is in two pages. A page of many records lands as several
rows, each with its own offset and the records asked for from there on: whoever
reads them holds about a megabyte at a time, not a page. The feed must keep its
order while it is read, hence the sort order in every request.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import time
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from casework.schema import FEED_PAGE_SCHEMA
from casework.sources.http import NO_CAP, PageRequest, fetch_attempts, http_transport

FORMAT = "casework_whole_feed"
PAGE_SIZE = 100_000
PAGES_PER_SPAN = 10
FIRST_SPANS = 8
NO_RECORDS = "[]"
#: Characters of records in a landed row, and rows that a reader of the landed files takes at once.
ROW_SIZE = 1 << 20
ROWS_AT_ONCE = 32

_OPENING = re.compile(r"\s*\[\s*")
_BETWEEN = re.compile(r"\s*(?:,\s*|(?=\]))")


def split_records(text: str, most: int, size: int) -> Iterator[tuple[int, str]]:
    """The first ``most`` records of a JSON array as shorter arrays of about ``size`` characters, each with its number of records.

    Records stay as they were sent, and only one at a time is parsed.
    """
    def after(pattern: re.Pattern, at: int) -> int:
        if not (found := pattern.match(text, at)):
            raise ValueError(f"the feed's answer is not an array of records at character {at}")
        return found.end()

    parse = json.JSONDecoder().raw_decode
    start = at = after(_OPENING, 0)
    n = 0
    while most > 0 and not text.startswith("]", at):
        end = parse(text, at)[1]
        at, n, most = after(_BETWEEN, end), n + 1, most - 1
        if end - start >= size or not most or text.startswith("]", at):
            yield n, f"[{text[start:end]}]"
            start, n = at, 0


class RecordFiles:
    """Serves a feed from files with one JSON record per line, for runs without a network.

    ``files`` lists (path, number of records) in the feed's order. ``most`` is
    the largest number of records in an answer; ``fail`` maps an offset to the
    number of attempts that fail before one succeeds.
    """

    def __init__(self, files: list[tuple[str, int]], most: int | None = None, fail: dict[str, int] | None = None):
        self.files = files
        self.most = most
        self.fail = dict(fail or {})

    def fetch(self, page: PageRequest) -> tuple[int, str]:
        """The records at the requested offset, or an injected failure."""
        if self.fail.get(str(page.offset), 0) > 0:
            self.fail[str(page.offset)] -= 1
            return 503, json.dumps({"error": True, "message": "Request throttled or failed, code 503"})
        skip, room, records = page.offset, min(page.limit, self.most or page.limit), []
        for path, n in self.files:
            if skip < n and room > 0:
                with open(path, encoding="utf-8", newline="\n") as lines:
                    found = list(islice(lines, skip, skip + room))
                records += found
                room -= len(found)
            skip = max(0, skip - n)
        return 200, f"[{','.join(records)}]"


@dataclass(frozen=True)
class Span(InputPartition):
    """Records from ``start`` up to, but without, ``end``."""

    start: int
    end: int


class WholeFeedReader(DataSourceReader):
    """Walks spans of the feed on the executors."""

    def __init__(self, options: dict[str, str]):
        self.options = dict(options)

    def partitions(self):
        """One per span of this wave."""
        size = int(self.options["span_size"])
        first, spans = int(self.options["first_span"]), int(self.options["spans"])
        return [Span(k * size, (k + 1) * size) for k in range(first, first + spans)]

    def _transport(self):
        o = self.options
        if o.get("transport", "http") == "files":
            return RecordFiles(json.loads(o["files"]), int(o["most"]) if "most" in o else None, json.loads(o.get("fail", "{}")))
        return http_transport(o)

    def read(self, partition: Span):
        """Fetch one span; every failed attempt is yielded as a row, every page as one or more."""
        o = self.options
        transport = self._transport()
        run_id, limit, size = int(o.get("run_id", "0")), int(o["page_size"]), int(o.get("row_size", ROW_SIZE))
        attempts, delay = int(o.get("max_attempts", "3")), float(o.get("delay_seconds", "0"))
        schema = to_arrow_schema(FEED_PAGE_SCHEMA)

        def row(at: int, asked: int, attempt: int, status: int, body: str) -> pa.RecordBatch:
            """A batch of its own, as Spark would gather thousands of rows before it passes them on."""
            values = ((at << 8) | attempt, run_id, "", "", at, asked, NO_CAP, dt.datetime.now(dt.timezone.utc), status, body)
            return pa.RecordBatch.from_arrays([pa.array([v], field.type) for v, field in zip(values, schema)], schema=schema)

        offset = partition.start
        while offset < partition.end:
            page = PageRequest("", None, None, offset, limit, o.get("order", "unique_key"))
            received = 0
            for attempt, status, text in fetch_attempts(transport, page, attempts, delay):
                if status != 200:
                    yield row(offset, limit, attempt, status, text)
                    continue
                # What lies beyond the span belongs to the next one.
                for n, body in split_records(text, partition.end - offset, size):
                    yield row(offset + received, limit - received, attempt, status, body)
                    received += n
                if not received:
                    yield row(offset, limit, attempt, status, NO_RECORDS)
            if not received:
                break
            offset += received
            time.sleep(delay)


class WholeFeedDataSource(DataSource):
    """Pages of one wave of spans."""

    @classmethod
    def name(cls) -> str:
        """Format name for ``spark.read.format``."""
        return FORMAT

    def schema(self):
        """Pages have the landed pages table's schema."""
        return FEED_PAGE_SCHEMA

    def reader(self, schema):
        """A reader over the wave named by the options."""
        return WholeFeedReader(self.options)


def land_whole_feed(spark: SparkSession, folder: str, page_size: int = PAGE_SIZE, pages_per_span: int = PAGES_PER_SPAN,
                    first_spans: int = FIRST_SPANS, **options) -> DataFrame:
    """Fetch every record of the feed into ``folder``, which must not exist yet, and return the landed pages.

    ``options`` are those of the yearly reader: endpoint, token or token_env,
    order, max_attempts, delay_seconds and timeout_seconds.
    """
    spark.dataSource.register(WholeFeedDataSource)
    size, first, spans, ended = page_size * pages_per_span, 0, first_spans, False
    while not ended:
        reader = spark.read.format(FORMAT).options(page_size=page_size, span_size=size, first_span=first, spans=spans)
        for key, value in options.items():
            reader = reader.option(key, value if isinstance(value, str) else json.dumps(value))
        (reader.load().write.mode("append" if first else "error")
         .option("parquet.block.row.count.limit", ROWS_AT_ONCE).parquet(folder))
        landed = spark.read.schema(FEED_PAGE_SCHEMA).parquet(folder)
        ended = not landed.where((F.col("body") == NO_RECORDS) & (F.col("page_offset") >= first * size)).isEmpty()
        first, spans = first + spans, 2 * spans
    return landed
