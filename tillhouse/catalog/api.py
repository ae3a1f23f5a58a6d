"""Read the paginated product API as a table and pull complete feeds from it."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse import schemas
from tillhouse.catalog.pulls import MAX_PAGES, audit_pulls
from tillhouse.catalog.records import product_columns
from tillhouse.functions import json_values
from tillhouse.schemas import BIGINT, DATE, DOUBLE, INT, PAGE_KEYS, PULL_KEYS, STRING
from tillhouse.scratch import materialize
from tillhouse.sinks.table import Table
from tillhouse.sources.product_api import PAGE_SIZE, Transport


@dataclass(frozen=True)
class ProductSource:
    """Data source that reads the product API through a transport.

    At most ``max_concurrent_requests`` requests run at once; the default is one per cluster core.
    """

    transport: Transport
    max_concurrent_requests: int | None = None

    schema = schemas.schema(
        feed_id=BIGINT,
        dt=DATE,
        attempt=INT,
        page=INT,
        item_no=INT,
        http_status=INT,
        sku=BIGINT,
        name=STRING,
        regular_price=DOUBLE,
        sale_price=DOUBLE,
        category_path=ArrayType(STRING),
    )

    def responses(self, requests: DataFrame) -> DataFrame:
        """Return the raw response to each request."""
        return self.transport.fetch(requests, self.max_concurrent_requests)

    def read(self, requests: DataFrame) -> DataFrame:
        """Return one row per product on the requested pages, with a 1-based ``item_no``.

        A failed or empty page produces one row with ``item_no`` 0, to distinguish it from a
        page that was never requested.
        """
        responses = self.responses(requests)
        if self.max_concurrent_requests:
            # Materialize the responses so the request limit does not also cap parsing parallelism.
            responses = materialize(responses)
        pages = json_values.parse_objects(responses, "body")
        items = json_values.explode_objects(
            pages, "products", F.col("http_status") < 400, "place"
        )
        item_no = F.coalesce(F.col("place") + 1, F.lit(0))
        return items.withColumns({"item_no": item_no, **product_columns()}).to(
            self.schema
        )

    def pull(
        self,
        feeds: DataFrame,
        day: date,
        attempt: int,
        response_log: Table,
        page_cap: int = MAX_PAGES,
    ) -> DataFrame:
        """Paginate each ``feed_id`` in ``feeds`` until its pull stops, and return the responses.

        Pages are requested in batches that double in size, which keeps the batch count low and
        wasted requests fewer than necessary ones. Each batch is appended to ``response_log``
        before the next is planned, so a restart requests only the missing pages.
        """
        pulls = feeds.select(
            "feed_id", F.lit(day).alias("dt"), F.lit(attempt).alias("attempt")
        )
        pulls = pulls.distinct()
        while True:
            logged_responses = response_log.read([day]).join(
                pulls, PULL_KEYS, "left_semi"
            )
            batch = _next_page_requests(pulls, logged_responses, page_cap)
            if response_log.append(materialize(self.responses(batch))).rows == 0:
                return logged_responses


def _next_page_requests(
    pulls: DataFrame, logged_responses: DataFrame, page_cap: int
) -> DataFrame:
    """Build the next request batch for pulls that are new or stopped at a missing page."""
    progress = pulls.join(audit_pulls(logged_responses, page_cap), PULL_KEYS, "left")
    pending_pulls = progress.filter(
        "stop_reason IS NULL OR stop_reason = 'missing_page'"
    )
    first_page = F.coalesce("stop_page", F.lit(1))
    pages = F.explode(
        F.sequence(first_page, F.least(2 * first_page - 1, F.lit(page_cap)))
    )
    requests = pending_pulls.select(
        *PULL_KEYS, pages.alias("page"), F.lit(PAGE_SIZE).alias("page_size")
    )
    return requests.join(logged_responses, PAGE_KEYS, "left_anti")
