"""Mock product API responses."""

import json

from tests.rows import at, day, create_df
from tillhouse.schemas import CATALOG_RESPONSES_SCHEMA

ERROR = "error"
EMPTY = "empty"
TIMEOUT = "timeout"
LOST = "lost"


def pull(*pages, feed_id=1, on=1, attempt=1, total=None):
    """Yield response rows for one pull. Each page is a product list, a product count or a failure mode."""
    for page_number, page in enumerate(pages, 1):
        products = [{"sku": attempt}] * page if isinstance(page, int) else page
        payload = {"totalPages": total, "products": [] if page == EMPTY else products}
        body = json.dumps(payload, indent=1)
        status = 403 if page == ERROR else None if page == TIMEOUT else 200
        if page != LOST:
            yield feed_id, day(on), attempt, page_number, 2, status, at(on), body


def create_responses_df(spark, *pulls):
    return create_df(
        spark, CATALOG_RESPONSES_SCHEMA, [row for rows in pulls for row in rows]
    )
