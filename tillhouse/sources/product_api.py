"""Source for the paginated product API.

A transport maps a DataFrame of page requests to a DataFrame of responses. Failed requests are
recorded as regular response rows, with their HTTP status or null after a timeout, so that a bad
page does not fail the job and can be inspected later.
"""

import http.client
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Any, Protocol
from urllib.parse import urlencode

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse import schemas
from tillhouse.session import get_shuffle_partitions

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Request settings: the product fields to fetch, the page size and the timeout per page.
PRODUCT_FIELDS = "sku,name,regularPrice,salePrice,categoryPath.name"
PAGE_SIZE = 100
TIMEOUT_SECONDS = 30


class Transport(Protocol):
    def fetch(self, requests: DataFrame, max_concurrent: int | None) -> DataFrame:
        """Return one ``CATALOG_RESPONSES_SCHEMA`` row per answered ``PAGE_REQUESTS_SCHEMA`` row."""


@dataclass(frozen=True)
class LoggedTransport:
    """Transport that replays logged responses, to reprocess pulls without using API quota."""

    log: DataFrame

    def requests(self) -> DataFrame:
        """Return the distinct page requests that have a logged response."""
        return self.log.select(*schemas.PAGE_REQUESTS_SCHEMA.names).dropDuplicates(
            schemas.PAGE_KEYS
        )

    def fetch(self, requests: DataFrame, max_concurrent: int | None) -> DataFrame:
        responses = self.log.dropDuplicates(schemas.PAGE_KEYS).join(
            requests, schemas.PAGE_KEYS, "left_semi"
        )
        return responses.coalesce(max_concurrent) if max_concurrent else responses


@dataclass(frozen=True)
class HttpTransport:
    """Transport that calls the live API from the executors, one request at a time per task.

    ``url`` may contain a ``{feed_id}`` placeholder. ``open_url`` has the signature of
    ``urllib.request.urlopen``.
    """

    url: str
    api_key: str = field(repr=False)
    open_url: Callable[..., Any] = urllib.request.urlopen

    def fetch(self, requests: DataFrame, max_concurrent: int | None) -> DataFrame:
        arrow_schema = to_arrow_schema(schemas.CATALOG_RESPONSES_SCHEMA)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for request in batch.to_pylist():
                    status, body = self._get(request)
                    now = datetime.now(timezone.utc)
                    response = {
                        **request,
                        "http_status": status,
                        "fetched_at": now,
                        "body": body,
                    }
                    yield pa.RecordBatch.from_pylist([response], arrow_schema)

        num_partitions = max_concurrent or get_shuffle_partitions(requests.sparkSession)
        partitioned_requests = requests.repartition(num_partitions, *schemas.PAGE_KEYS)
        return partitioned_requests.mapInArrow(
            fetch_partition, schemas.CATALOG_RESPONSES_SCHEMA
        )

    def _get(self, request: dict[str, Any]) -> tuple[int | None, str | None]:
        # These query parameter names are defined by the API.
        params = {
            "format": "json",
            "show": PRODUCT_FIELDS,
            "pageSize": request["page_size"],
            "page": request["page"],
            "apiKey": self.api_key,
        }
        request_url = self.url.format(feed_id=request["feed_id"])
        request_url += ("&" if "?" in request_url else "?") + urlencode(params)
        try:
            try:
                response = self.open_url(request_url, timeout=TIMEOUT_SECONDS)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode("utf-8", "replace")
        except (OSError, http.client.HTTPException):
            return None, None
