"""Determine where each paginated API pull stops and which of its pages are accepted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import json_values
from tillhouse.schemas import PAGE_KEYS, PULL_KEYS

# Maximum number of pages per pull, to stay within the daily request quota.
MAX_PAGES = 50


class PullFailed(RuntimeError):
    """Raised when a pull fails on a missing page, a timeout or a malformed response body."""


def audit_pulls(responses: DataFrame, page_cap: int = MAX_PAGES) -> DataFrame:
    """Return each pull's stop page, stop reason, and counts of accepted pages and products.

    A pull stops at the first page that is missing, unusable or final.

    ================================================ =========================================
    ``total_reached``, ``page_cap``                  keep the pages up to and including it
    ``http_error``, ``empty_page``                   keep the pages before it
    ``missing_page``, ``timeout``, ``bad_body``      fail the pull and keep no pages
    ================================================ =========================================

    Response bodies are reduced to a page status before any shuffle, and at most ``page_cap``
    statuses are collected per pull, regardless of how many pages were logged.
    """
    page_status = F.when(
        F.col("page").between(1, page_cap), F.struct("page", "stop", "products")
    )
    pulls = (
        _classify_pages(responses, page_cap)
        .groupBy(*PULL_KEYS)
        .agg(
            F.sort_array(F.collect_list(page_status)).alias("pages"),
            F.count("*").alias("logged"),
        )
    )
    pull_outcomes = (
        pulls.withColumn(
            "reached", F.expr("filter(pages, (p, index) -> p.page = index + 1)")
        )
        .withColumn(
            "ending", F.expr("get(filter(reached, p -> p.stop IS NOT NULL), 0)")
        )
        .withColumn("stop_page", F.coalesce("ending.page", F.size("reached") + 1))
        .withColumn("stop_reason", F.coalesce("ending.stop", F.lit("missing_page")))
    )
    stop_reason = F.col("stop_reason")
    pages_kept = (
        F.when(stop_reason.isin("total_reached", "page_cap"), F.col("stop_page"))
        .when(stop_reason.isin("http_error", "empty_page"), F.col("stop_page") - 1)
        .otherwise(0)
    )
    return pull_outcomes.withColumn("pages_kept", pages_kept).selectExpr(
        *PULL_KEYS,
        "stop_page",
        "stop_reason",
        "pages_kept",
        "aggregate(slice(reached, 1, pages_kept), 0L, (n, p) -> n + p.products) AS products_kept",
        "logged AS pages_logged",
    )


def require_no_failures(responses: DataFrame, page_cap: int = MAX_PAGES) -> None:
    """Raise :class:`PullFailed` if any pull failed, so that a scheduler can retry."""
    is_failed = F.col("stop_reason").isin("missing_page", "timeout", "bad_body")
    failure_counts = (
        audit_pulls(responses, page_cap)
        .filter(is_failed)
        .groupBy("stop_reason")
        .count()
    )
    if messages := [
        f"{count} by {reason}" for reason, count in sorted(failure_counts.collect())
    ]:
        raise PullFailed(f"pulls failed: {', '.join(messages)}")


def _classify_pages(responses: DataFrame, page_cap: int) -> DataFrame:
    """Return the product count and stop reason, if any, for each distinct page."""
    pages = json_values.parse_objects(responses, "body").withColumn(
        "products", json_values.array_length("products")
    )
    stop_reason = (
        F.when(F.col("http_status").isNull(), "timeout")
        .when(F.col("http_status") >= 400, "http_error")
        .when(~json_values.is_object(), "bad_body")
        .when(F.col("products") == 0, "empty_page")
        .when(F.col("page") >= json_values.number("totalPages"), "total_reached")
        .when(F.col("page") == page_cap, "page_cap")
    )
    return pages.select(*PAGE_KEYS, "products", stop_reason.alias("stop")).distinct()
