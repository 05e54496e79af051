"""Fetch pages from the live HTTP API, distributing requests across the executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote_plus
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from quotelake.functions import named_columns
from quotelake.ingest.responses import plan_pages
from quotelake.schemas import PAGE_KEY, RESPONSE, RUN_KEY, to_ddl
from quotelake.storage.scratch import materialize

# API operation for daily quotes and its socket timeout.
OPERATION = "getStockPriceInfo"
TIMEOUT_SECONDS = 10

CONNECTIONS = 8

_PAGES_PER_BATCH = 64

HttpResponse = tuple[int | None, str | None, str | None]
Transport = Callable[[str, float], HttpResponse]


def http_get(url: str, timeout: float) -> HttpResponse:
    """Send a GET request and return the status, content type and body, even for HTTP error statuses."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error_response:
        response = error_response
    with response:
        return (
            response.status,
            response.headers.get("Content-Type"),
            response.read().decode("utf-8-sig", "replace"),
        )


@dataclass(frozen=True)
class LiveSource:
    """Page source for the API at ``base_url``, where ``{feed_id}`` is a placeholder for the feed ID.

    At most ``connections`` requests run concurrently. Responses are materialized before they are read,
    so a page is refetched only if its task is lost. The service key never appears in a column,
    query plan or error message, and is redacted from response bodies that echo it.

    Each connection requests a contiguous range of pages in order, so a transport can reuse data it
    loaded for earlier pages. Ranges are roughly equal in size and may split a run.
    """

    base_url: str
    service_key: str = field(repr=False)
    connections: int = CONNECTIONS
    transport: Transport = http_get

    def __post_init__(self) -> None:
        if (
            not self.base_url.startswith(("http://", "https://"))
            or not self.service_key
        ):
            raise ValueError(
                "the live source needs an http(s) address and a service key"
            )

    def start_runs(self, days: DataFrame) -> DataFrame:
        return days.select("*", *named_columns(run_id=f"'{uuid.uuid4()}'"))

    def first_pages(self, runs: DataFrame) -> DataFrame:
        return self._fetch(
            runs.select(
                *RUN_KEY, *named_columns(page_no="1", requested_num_of_rows="page_size")
            )
        )

    def later_pages(self, first_responses: DataFrame) -> DataFrame:
        return self._fetch(plan_pages(first_responses).filter("page_no > 1"))

    def _fetch(self, pages: DataFrame) -> DataFrame:
        requests = pages.selectExpr(
            f"xxhash64({', '.join(PAGE_KEY)}) AS fetch_id",
            *PAGE_KEY,
            "requested_num_of_rows",
        )
        aligned_requests = requests.select(
            *(column for column in RESPONSE if column in requests.columns)
        )
        fetch_partition = partial(
            _fetch_batches,
            partial(_fetch_page, self.base_url, self.service_key, self.transport),
        )
        partitioned_requests = aligned_requests.repartitionByRange(
            self.connections, *PAGE_KEY
        ).sortWithinPartitions(*PAGE_KEY)
        return materialize(
            partitioned_requests.mapInArrow(fetch_partition, to_ddl(RESPONSE)),
            "responses",
        )


def _fetch_batches(
    call: Callable[[dict], HttpResponse], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch each page and yield the responses in small batches, since bodies are far larger than requests."""
    response_columns = {
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int16(),
        "content_type": pa.string(),
        "body": pa.string(),
    }
    for batch in batches:
        for offset in range(0, batch.num_rows, _PAGES_PER_BATCH):
            pages = batch.slice(offset, _PAGES_PER_BATCH)
            responses = [
                (datetime.now(timezone.utc), *call(page)) for page in pages.to_pylist()
            ]
            for (name, dtype), values in zip(response_columns.items(), zip(*responses)):
                pages = pages.append_column(name, pa.array(values, dtype))
            yield pages


def _fetch_page(
    base_url: str, service_key: str, transport: Transport, page: dict
) -> HttpResponse:
    """Fetch one page, returning a null status, content type and body if there is no response.

    Original error messages are discarded because they may include the URL, which contains the service key.
    """
    encoded_key = quote_plus(service_key)
    base_date = page["requested_base_date"].isoformat().replace("-", "")
    query_string = f"numOfRows={page['requested_num_of_rows']}&pageNo={page['page_no']}&resultType=json&basDt={base_date}"
    feed_url = base_url.replace("{feed_id}", str(page["feed_id"])).rstrip("/")
    url = f"{feed_url}/{OPERATION}?serviceKey={encoded_key}&{query_string}"
    try:
        status, content_type, body = transport(url, TIMEOUT_SECONDS)
    except (OSError, HTTPException):
        return None, None, None
    except Exception as error:
        raise RuntimeError(f"{type(error).__name__} while fetching {page}") from None
    return (
        status,
        content_type,
        body and body.replace(encoded_key, "***").replace(service_key, "***"),
    )
