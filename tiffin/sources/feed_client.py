"""Executor-side client for paginated feeds: requests, retries and pagination."""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with each task, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SCHEMA = pa.schema(
    {
        "page_offset": pa.int64(),
        "item_count": pa.int32(),
        "request_id": pa.string(),
        "request_date": pa.string(),
        "response": pa.string(),
    }
)


class FeedError(Exception):
    """Raised when a feed response is not a valid page."""


class Response(NamedTuple):
    """A response body with its request id and date headers."""

    body: str
    request_id: str = ""
    request_date: str | None = None


# ``fetch(offset, limit)`` requests at most ``limit`` items, starting at ``offset``.
Fetch = Callable[[int, int], Response]


@dataclass(frozen=True)
class HttpFeed:
    """An HTTP implementation of :data:`Fetch`.

    Timeouts, connection errors, rate limits and server errors are retried with exponential backoff.
    Any other error status fails immediately. ``headers`` hold the credentials and are not forwarded
    on redirects.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    parameters: Mapping[str, str] = field(default_factory=dict)
    timeout_seconds: float = 30
    retries: int = 4
    first_pause_seconds: float = 1
    open_url: Callable[..., Any] = urlopen

    def __call__(self, offset: int, limit: int) -> Response:
        for attempt in range(self.retries):
            try:
                return self._request(offset, limit)
            except (OSError, HTTPException) as error:
                if not _is_transient(error):
                    raise
                time.sleep(self.first_pause_seconds * 2**attempt)
        return self._request(offset, limit)

    def _request(self, offset: int, limit: int) -> Response:
        query = urlencode({**self.parameters, "limit": limit, "offset": offset})
        request = Request(f"{self.url}?{query}")
        for name, value in self.headers.items():
            request.add_unredirected_header(name, value)
        with self.open_url(request, timeout=self.timeout_seconds) as response:
            body = response.read().decode()
            return Response(
                body,
                response.headers.get("x-request-id", ""),
                response.headers.get("date"),
            )


def fetch_ranges(
    fetch: Fetch,
    page_size: int,
    range_size: int,
    offset_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fetch the pages for ranges of ``range_size`` items, given their ascending start offsets.

    The task stops at the first empty page, which is also emitted as an end-of-feed marker.
    """
    for batch in offset_batches:
        for start in batch.column(0).to_pylist():
            pages = list(_fetch_pages(fetch, page_size, start, start + range_size))
            yield pa.RecordBatch.from_pylist(pages, PAGE_SCHEMA)
            if not pages[-1]["item_count"]:
                return


def _fetch_pages(
    fetch: Fetch, page_size: int, offset: int, end: int
) -> Iterator[dict[str, Any]]:
    while offset < end:
        limit = min(page_size, end - offset)
        response = fetch(offset, limit)
        item_count = _count_items(response.body, offset, limit)
        yield {
            "page_offset": offset,
            "item_count": item_count,
            "request_id": response.request_id,
            "request_date": response.request_date,
            "response": response.body,
        }
        if not item_count:
            return
        # A partial page does not mean end of feed: the server may enforce a smaller page size.
        offset += item_count


def _count_items(body: str, offset: int, limit: int) -> int:
    try:
        items = json.loads(body)
    except (TypeError, ValueError) as error:
        raise FeedError(f"the response for offset {offset} is not JSON") from error
    if not isinstance(items, list) or len(items) > limit:
        raise FeedError(
            f"the response for offset {offset} is not an array of up to {limit} items"
        )
    return len(items)


def _is_transient(error: Exception) -> bool:
    if not isinstance(error, HTTPError):
        return True
    retryable_statuses = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
    return (
        error.code in retryable_statuses
        or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
    )
