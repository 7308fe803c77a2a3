"""The portal's paged API as a Spark data source: one partition per series, paged on the executors.

A series is one dataset and period.  Its records are asked for from offset 0 on;
each request starts where the records received so far end, and the first empty
page ends the series.  A short page does not.  A request that fails is repeated,
and one that never succeeds fails the read, so that a fault of the portal is
never taken for the end of the data.

Where the answers come from is up to the transport: :class:`HttpTransport` asks
the portal, :class:`ArchivedResponses` replays responses kept from earlier reads.
A partition that is read again, after a lost executor or by a second action,
asks again; stage the records before they are used more than once.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from reconspark.session import shared_files, work_path
from reconspark.sources.portal import RECORD_FIELDS, SERIES

API_RECORDS = ("resource_id string, period_start date, period_end date, record_no long, "
               + ", ".join(f"{f} string" for f in RECORD_FIELDS))


class Series(NamedTuple):
    """One dataset and period (both ends inclusive)."""

    resource_id: str
    period_start: dt.date
    period_end: dt.date


class Transport(Protocol):
    def fetch(self, series: Series, offset: int) -> tuple[int, str | None]:
        """Status and body of one request for the records from ``offset`` on.

        Raises ``LookupError`` when asking again is of no use.
        """


@dataclass
class HttpTransport:
    """Requests to an open-data portal that takes ``$where``, ``$order``, ``$limit`` and ``$offset``."""

    base_url: str
    date_field: str = "cutoff_date"
    page_limit: int = 50_000
    timeout_seconds: float = 60

    def url(self, series: Series, offset: int) -> str:
        # A fixed order keeps pages from overlapping; the upper bound takes in the whole last day.
        until = series.period_end + dt.timedelta(days=1)
        query = urllib.parse.urlencode({
            "$where": f"{self.date_field} >= '{series.period_start}T00:00:00' and {self.date_field} < '{until}T00:00:00'",
            "$order": ":id", "$limit": self.page_limit, "$offset": offset,
        })
        return f"{self.base_url.rstrip('/')}/{urllib.parse.quote(series.resource_id)}.json?{query}"

    def fetch(self, series: Series, offset: int) -> tuple[int, str | None]:
        try:
            with urllib.request.urlopen(self.url(series, offset), timeout=self.timeout_seconds) as answer:
                return answer.status, answer.read().decode("utf-8")
        except urllib.error.HTTPError as error:
            return error.code, None
        except OSError:
            return 0, None


class ArchivedResponses:
    """Replays stored responses: each request gets the next response kept for its offset.

    The archive holds one file per series in the order of offsets and fetch
    times, so a series is read once from front to back, some pages at a time.
    """

    def __init__(self, folders: dict[Series, str]):
        self.folders = folders
        self._reading: Series | None = None

    @classmethod
    def store(cls, responses: DataFrame) -> ArchivedResponses:
        """Archive ``responses`` in the shared work folder."""
        path = work_path(responses.sparkSession, "portal-archive")
        folder = F.sha2(F.concat_ws("\n", *(F.col(c).cast("string") for c in SERIES)), 256)
        (responses.withColumn("series", folder).repartition("series")
         .sortWithinPartitions("series", "page_offset", "fetched_at", "page_id")
         .select("series", "page_offset", "http_status", "body").write.partitionBy("series").parquet(path))
        found = responses.select(*SERIES, folder.alias("folder")).distinct().collect()
        return cls({Series(*row[:3]): f"{path}/series={row.folder}" for row in found})

    def _responses(self, series: Series) -> Iterator[dict]:
        files, path = shared_files(self.folders[series])
        for file in sorted(f.path for f in files.get_file_info(pyarrow.fs.FileSelector(path)) if f.path.endswith(".parquet")):
            with files.open_input_file(file) as opened:
                for batch in pq.ParquetFile(opened).iter_batches(batch_size=16):
                    yield from batch.to_pylist()

    def fetch(self, series: Series, offset: int) -> tuple[int, str | None]:
        if series != self._reading:
            self._reading, self._rest = series, self._responses(series)
            self._next = next(self._rest, None)
        while self._next and self._next["page_offset"] < offset:
            self._next = next(self._rest, None)
        if not self._next or self._next["page_offset"] != offset:
            raise LookupError("the archive has no further response")
        answer, self._next = self._next, next(self._rest, None)
        return answer["http_status"], answer["body"]


def received(status: int, body: str | None) -> list | None:
    """The records of a successful response; null for any other, one without a JSON array included."""
    if status != 200 or body is None:
        return None
    try:
        records = json.loads(body, parse_int=str, parse_float=str)
    except ValueError:
        return None
    return records if isinstance(records, list) else None


def _text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value, ensure_ascii=False)


@dataclass
class SeriesPartition(InputPartition):
    series: Series


@dataclass
class PortalReader(DataSourceReader):
    """Reads series through a transport; ``attempts`` without limit go on until the transport gives up."""

    series: list[Series]
    transport: Transport
    attempts: int | None
    wait_seconds: float

    def partitions(self) -> list[SeriesPartition]:
        return [SeriesPartition(s) for s in self.series]

    def page(self, series: Series, offset: int) -> list:
        attempt, reason = 0, "no answer"
        while self.attempts is None or attempt < self.attempts:
            if attempt:
                time.sleep(self.wait_seconds * 2 ** min(attempt - 1, 6))
            attempt += 1
            try:
                status, body = self.transport.fetch(series, offset)
            except LookupError as error:
                reason = str(error)
                break
            records = received(status, body)
            if records is not None:
                return records
            reason = f"status {status}"
        raise RuntimeError(f"portal request never succeeded: {series.resource_id}, {series.period_start} to "
                           f"{series.period_end}, offset {offset}, {attempt} attempts, {reason}")

    def read(self, partition: SeriesPartition) -> Iterator[pa.RecordBatch]:
        series, offset = partition.series, 0
        while records := self.page(series, offset):
            n = len(records)
            fields = [[_text(r.get(f)) if isinstance(r, dict) else None for r in records] for f in RECORD_FIELDS]
            yield pa.RecordBatch.from_arrays(
                [pa.array([series.resource_id] * n, pa.string()), pa.array([series.period_start] * n, pa.date32()),
                 pa.array([series.period_end] * n, pa.date32()), pa.array(range(offset, offset + n), pa.int64()),
                 *(pa.array(f, pa.string()) for f in fields)],
                names=["resource_id", "period_start", "period_end", "record_no", *RECORD_FIELDS])
            offset += n


def read_portal(spark: SparkSession, series: Iterable[Series], transport: Transport, attempts: int | None = 5,
                wait_seconds: float = 1) -> DataFrame:
    """Records of the given series: their place in the series and every field as text.

    Fields that a record lacks are null.  ``record_no`` counts from 0 without
    holes.  A failed request is repeated up to ``attempts`` times in all, each
    time after twice the wait; then the read fails.
    """
    reader = PortalReader(sorted(set(series)), transport, attempts, wait_seconds)
    if not reader.series:
        return spark.createDataFrame([], API_RECORDS)

    class PortalApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return "portal_api"

        def schema(self) -> str:
            return API_RECORDS

        def reader(self, schema) -> DataSourceReader:
            return reader

    spark.dataSource.register(PortalApi)
    return spark.read.format("portal_api").load()
