"""Write API pulls to the landing zone as one JSON Lines file per feed and day."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.catalog.pulls import MAX_PAGES, audit_pulls
from tillhouse.catalog.records import parse_raw_products
from tillhouse.functions.json_text import element_lines
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.days import collect_dates
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.upsert import upsert
from tillhouse.schemas import BIGINT, BOOLEAN, DATE, INT, PULL_KEYS, STRING, schema
from tillhouse.scratch import materialize
from tillhouse.sinks.named_files import write_text_files
from tillhouse.sinks.table import Table
from tillhouse.sources.landed import get_landing_log, read_numbered_lines

log = logging.getLogger(__name__)

FEED_DAY_KEYS = ["feed_id", "dt"]

MANIFEST_SCHEMA = schema(
    feed_id=BIGINT,
    dt=DATE,
    landed_attempt=INT,
    products=BIGINT,
    is_partial=BOOLEAN,
    refused_attempts=BIGINT,
    last_stop_reason=STRING,
    path=STRING,
)


def get_manifest_table(spark: SparkSession, root: str) -> Table:
    """Return the table of landed files, partial flags and last stop reasons per feed and day."""
    return Table(spark, f"{root}/_manifest", MANIFEST_SCHEMA)


def land_pulls(
    responses: DataFrame, root: str, page_cap: int = MAX_PAGES, *, guard: bool = False
) -> int:
    """Land the latest non-empty attempt per feed and day; return the number of products written.

    Files are named ``feed_<id>/dt=<date>/products_<date>.jsonl``, so a later run overwrites only
    its own feeds and days. A failed or empty pull leaves the existing file in place. With
    ``guard``, so does a pull truncated by an HTTP error to fewer products than are already landed.
    The outcome for each feed and day is recorded in the manifest (see :func:`get_manifest_table`).
    Products keep their original JSON representation from the response.
    """
    manifest = get_manifest_table(responses.sparkSession, root)
    manifest.prepare()
    days = collect_dates(responses)
    manifest_rows = materialize(
        _build_manifest_rows(
            audit_pulls(responses, page_cap), manifest.read(days), guard
        )
    )
    file_count, product_count, missing_count = manifest_rows.agg(
        F.count_if("is_new"),
        sum_or_zero(F.when(F.col("is_new"), F.col("products"))),
        F.count_if(F.isnull("path")),
    ).first()
    selected_pulls = manifest_rows.filter("is_new")
    pages = _get_accepted_pages(
        responses, broadcast_if_small(selected_pulls, file_count), page_cap
    )
    write_text_files(pages, root, partial(element_lines, field="products"))
    get_landing_log(responses.sparkSession, root).append(selected_pulls)
    manifest.rewrite(
        days, lambda existing: upsert(existing, manifest_rows, FEED_DAY_KEYS)
    )
    log.info("landed %d products under %s", product_count, root)
    if missing_count:
        log.warning(
            "%d feed-days have nothing landed; see %s", missing_count, manifest.location
        )
    return product_count


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Read landed products with their feed, day, line number, typed fields and raw ``record``."""
    feed_id = F.regexp_extract("file_path", r"^feed_(-?[0-9]+)/", 1).try_cast("bigint")
    return parse_raw_products(read_numbered_lines(spark, root)).select(
        feed_id.alias("feed_id"),
        "dt",
        "line_no",
        "sku",
        "name",
        F.col("raw_line").alias("record"),
    )


def _build_manifest_rows(
    pulls: DataFrame, existing_manifest: DataFrame, guard: bool
) -> DataFrame:
    """Build manifest rows for the feeds and days in ``pulls``; ``is_new`` flags files to write.

    An existing manifest entry is treated as an additional attempt, ordered just before any new
    attempt with the same number.
    """
    attempts = pulls.selectExpr(
        *PULL_KEYS,
        "true AS is_new",
        "products_kept AS products",
        "stop_reason = 'http_error' AS is_partial",
        "pages_kept",
        "stop_reason",
    ).unionByName(
        existing_manifest.selectExpr(
            *FEED_DAY_KEYS,
            "landed_attempt AS attempt",
            "false AS is_new",
            "products",
            "is_partial",
        ),
        allowMissingColumns=True,
    )
    has_products = F.col("products") > 0
    guard_applies = F.col("is_new") & F.col("is_partial") & F.lit(guard)
    running_window = (
        Window.partitionBy(*FEED_DAY_KEYS)
        .orderBy("attempt", "is_new")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Each unconditionally accepted attempt starts a new group ("stretch"). Within a group, the
    # landed product count never decreases, so attempts below the running maximum are rejected.
    flagged_attempts = (
        attempts.withColumn(
            "stretch", F.count_if(has_products & ~guard_applies).over(running_window)
        )
        .withColumn(
            "fullest", F.max(F.struct("stretch", "products")).over(running_window)
        )
        .withColumn(
            "refused", has_products & (F.col("products") < F.col("fullest.products"))
        )
    )
    candidate = F.struct("attempt", "is_new", "products", "is_partial", "pages_kept")
    feed_days = flagged_attempts.groupBy(*FEED_DAY_KEYS).agg(
        F.max(F.when(has_products & ~F.col("refused"), candidate)).alias("winner"),
        F.count_if("refused").alias("refused_attempts"),
        F.max_by("stop_reason", F.struct("is_new", "attempt")).alias(
            "last_stop_reason"
        ),
    )
    path_expr = (
        "format_string('feed_%d/dt=%2$s/products_%2$s.jsonl', feed_id, string(dt))"
    )
    return feed_days.filter("last_stop_reason IS NOT NULL").selectExpr(
        *FEED_DAY_KEYS,
        "winner.attempt AS landed_attempt",
        "coalesce(winner.products, 0) AS products",
        "coalesce(winner.is_partial, false) AS is_partial",
        "refused_attempts",
        "last_stop_reason",
        f"if(winner IS NULL, NULL, {path_expr}) AS path",
        "winner.is_new",
        "winner.pages_kept",
    )


def _get_accepted_pages(
    responses: DataFrame, selected_pulls: DataFrame, page_cap: int
) -> DataFrame:
    """Return the path, number and body of the selected pulls' accepted pages, keeping duplicates."""
    successful_responses = responses.filter(
        F.col("page").between(1, page_cap) & (F.col("http_status") < 400)
    )
    pages = successful_responses.join(
        selected_pulls.withColumnRenamed("landed_attempt", "attempt"), PULL_KEYS
    )
    return pages.filter("page <= pages_kept").select("path", "page", "body")
