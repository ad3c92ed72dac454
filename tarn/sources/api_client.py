"""Fetch paginated API datasets on the executors, either from the live API or by replaying recorded responses."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from http.client import HTTPException
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tarn.operators.columns import rebind_to_session, union_by_name
from tarn.operators.lookup import join_lookup
from tarn.operators.sizes import repartition_small_input
from tarn.session import clone_session
from tarn.sources.api_pages import FETCH_KEY
from tarn.storage.work import materialize

PAGE_SIZE = 10_000
TIMEOUT_SECONDS = 60
BATCH_CHARACTERS = 8 << 20

# By default Spark sends Python up to 64 MiB of bodies per Arrow batch, and each worker holds several copies in memory.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": 1 << 20}

_REQUESTS = pa.schema(
    {
        "dataset_id": pa.int64(),
        "year": pa.int32(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "page_no": pa.int32(),
        "request_offset": pa.int64(),
        "page_size": pa.int32(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "outcome": pa.string(),
        "record_count": pa.int64(),
    }
)
_REPLAYED = _REQUESTS.append(pa.field("page_key", pa.int64()))


class Response(NamedTuple):
    """An HTTP response. `http_status` is None after a timeout or connection error."""

    http_status: int | None
    body: str | None


class ClassifiedResponse(NamedTuple):
    """A recorded response that is already classified. Its body stays in storage, keyed by `page_key`."""

    http_status: int | None
    outcome: str
    record_count: int
    page_key: int


class Endpoint(Protocol):
    """A paginated source for one dataset."""

    def page_size(self) -> int:
        """Return the number of records to request next."""

    def get(self, offset: int, size: int) -> Response | ClassifiedResponse | None:
        """Return the requested page, or None if it doesn't exist."""


@dataclass(frozen=True)
class HttpEndpoint:
    """An HTTP endpoint paginated by the `offset` and `size` query parameters."""

    url: str
    size: int = PAGE_SIZE

    def page_size(self) -> int:
        return self.size

    def get(self, offset: int, size: int) -> Response:
        page_url = f"{self.url}{'&' if '?' in self.url else '?'}{urlencode({'offset': offset, 'size': size})}"
        try:
            with urlopen(page_url, timeout=TIMEOUT_SECONDS) as response:
                return Response(
                    response.status, response.read().decode(errors="replace")
                )
        except HTTPError as error:
            return Response(error.code, None)
        except (OSError, HTTPException):
            return Response(None, None)


class RecordedEndpoint:
    """An endpoint that replays an earlier fetch's classified pages, which must be sorted and are read lazily."""

    def __init__(self, pages: Iterator[dict]):
        self._pages = pages
        self._page_no = 0
        self._offset = 0
        self._next = self._seek()

    def page_size(self) -> int:
        return self._next["page_size"] if self._next else PAGE_SIZE

    def get(self, offset: int, size: int) -> ClassifiedResponse | None:
        page = self._next
        if not page or (offset, size) != (self._offset, page["page_size"]):
            return None
        self._page_no, self._offset = self._page_no + 1, offset + size
        self._next = self._seek()
        return ClassifiedResponse(*(page[name] for name in ClassifiedResponse._fields))

    def _seek(self) -> dict | None:
        page = next(
            (page for page in self._pages if page["page_no"] >= self._page_no), None
        )
        return page if page and page["page_no"] == self._page_no else None


def request_pages(endpoint: Endpoint) -> Iterator[dict]:
    """Paginate until a response isn't a full page, yielding one row per request. Requests are not retried."""
    offset = 0
    for page_no in count():
        size = endpoint.page_size()
        response = endpoint.get(offset, size)
        outcome, record_count = _classify_response(response, size)
        request = {"page_no": page_no, "request_offset": offset, "page_size": size}
        yield request | (response._asdict() if response else {}) | {
            "outcome": outcome,
            "record_count": record_count,
        }
        if outcome != "full_page":
            return
        offset += size


def fetch_pages(
    datasets: DataFrame,
    at: datetime,
    endpoint_at: Callable[[str], Endpoint] = HttpEndpoint,
    connections: int = 32,
) -> DataFrame:
    """Fetch `datasets` (dataset_id, year, url) using at most `connections` tasks and return one row per request.

    The result is materialized so that downstream actions don't call the API again.
    """

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _fetch_request_batches(
            (dataset, endpoint_at(dataset["url"])) for dataset in _rows(batches)
        )

    typed_df = datasets.selectExpr(
        "bigint(dataset_id) AS dataset_id", "int(year) AS year", "url"
    )
    repartitioned_df = typed_df.withColumn("fetched_at", F.lit(at)).repartition(
        connections
    )
    return materialize(
        repartitioned_df.mapInArrow(fetch_partition, from_arrow_schema(_REQUESTS)),
        "requests",
    )


def replay_pages(recorded_df: DataFrame) -> DataFrame:
    """Like `fetch_pages`, but replay the pages in `recorded_df` instead of calling the API.

    Pages are classified in parallel, regardless of their fetch. The pagination loop then sees only one metadata row
    per page, and the requested pages' bodies are joined back, so no task processes all bodies of a large fetch.
    """

    def classify_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _to_record_batches(
                map(_classify_page, _rows([batch])), _REQUESTS
            )

    def replay_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetches = groupby(_rows(batches), itemgetter(*FETCH_KEY))
        return _fetch_request_batches(
            (
                (dict(zip(FETCH_KEY, key)), RecordedEndpoint(pages))
                for key, pages in fetches
            ),
            _REPLAYED,
        )

    spark = recorded_df.sparkSession
    pages_df = rebind_to_session(
        clone_session(spark, _SMALL_BATCHES), repartition_small_input(recorded_df)
    )
    classified_df = pages_df.mapInArrow(
        classify_partition, from_arrow_schema(_REQUESTS)
    )
    keyed_df = classified_df.withColumn("page_key", F.monotonically_increasing_id())
    classified_df = rebind_to_session(spark, materialize(keyed_df, "judged-pages"))
    canonical_page = F.min(F.struct("page_size", *ClassifiedResponse._fields))
    deduplicated_df = classified_df.groupBy(*FETCH_KEY, "page_no").agg(
        canonical_page.alias("page")
    )
    sorted_df = (
        deduplicated_df.select(*FETCH_KEY, "page_no", "page.*")
        .repartition(*FETCH_KEY)
        .sortWithinPartitions(*FETCH_KEY, "page_no")
    )
    requests_df = materialize(
        sorted_df.mapInArrow(replay_partition, from_arrow_schema(_REPLAYED)).drop(
            "body"
        ),
        "requests",
    )
    matched_df = join_lookup(
        classified_df.select("page_key", "body"), requests_df, ["page_key"], "inner"
    )
    return union_by_name([matched_df, requests_df.where("page_key IS NULL")]).select(
        _REQUESTS.names
    )


def _classify_page(page: dict) -> dict:
    outcome, record_count = _classify_response(
        Response(page["http_status"], page["body"]), page["page_size"] or 0
    )
    return page | {"outcome": outcome, "record_count": record_count}


def _classify_response(
    response: Response | ClassifiedResponse | None, size: int
) -> tuple[str, int]:
    """Return the outcome and record count of a response."""
    if response is None:
        return "missing_page", 0
    if isinstance(response, ClassifiedResponse):
        return response.outcome, response.record_count
    if response.http_status != 200:
        return "http_error", 0
    try:
        # NaN and Infinity aren't valid JSON; `parse_constant=int` rejects them with a ValueError.
        records = json.loads(response.body or "", parse_int=str, parse_constant=int)
    except (ValueError, RecursionError):
        return "bad_body", 0
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        return "bad_body", 0
    return "last_page" if len(records) < max(size, 1) else "full_page", len(records)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _fetch_request_batches(
    fetches: Iterable[tuple[dict, Endpoint]], schema: pa.Schema = _REQUESTS
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (
            fetch | request
            for fetch, endpoint in fetches
            for request in request_pages(endpoint)
        ),
        schema,
    )


def _to_record_batches(
    pages: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_chars = [], 0
    for page in pages:
        rows.append(page)
        buffered_chars += 1000 + len(page.get("body") or "")
        if buffered_chars > BATCH_CHARACTERS:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
