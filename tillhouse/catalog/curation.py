"""Transform landed JSON lines into the typed product table."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.catalog.records import extract_dated_lines, parse_raw_products
from tillhouse.functions import prices
from tillhouse.functions.calendar import ingestion_timestamp
from tillhouse.scratch import materialize
from tillhouse.sinks.quarantine import PublishReport, publish
from tillhouse.sinks.table import Table
from tillhouse.sources.landed import read_lines

log = logging.getLogger(__name__)

REJECTED_LINES_SCHEMA = schemas.schema(
    schemas.CATALOG_LINES_SCHEMA, reason=schemas.STRING, dt=schemas.DATE
)

# Product table columns that the API does not provide.
_PLACEHOLDER_COLUMNS = ("brand", "review_average", "online_availability")


@dataclass(frozen=True)
class UpdateReport:
    written: int
    left_out: int


def curate(lines: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Return one product row per non-blank line, keeping unparseable values as nulls."""
    return _add_derived_columns(parse_raw_products(lines), ingested_at).select(
        *schemas.PRODUCTS_SCHEMA.names
    )


def curate_folder(
    folder: str,
    target: Table,
    ingested_at: datetime | None = None,
    since: date | None = None,
) -> int:
    """Curate the files under ``folder`` and overwrite their date partitions in ``target``.

    Without ``since``, all files are read, and those without a valid date get a null ``dt``.
    Return the number of rows written.
    """
    row_count = target.replace(
        curate(read_lines(target.spark, folder, since), ingested_at)
    ).rows
    log.info("curated %d rows into %s", row_count, target.location)
    return row_count


def update_products(
    lines: DataFrame, target: Table, ingested_at: datetime | None = None
) -> UpdateReport:
    """Overwrite the partition of each pull date in ``lines``, skipping undated lines."""
    write_result = target.replace(curate(lines, ingested_at).filter("dt IS NOT NULL"))
    report = UpdateReport(
        write_result.rows, extract_dated_lines(lines).filter("dt IS NULL").count()
    )
    log.info("updated %s: %s", target.location, report)
    return report


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return the raw products with their first failed check as ``reason``, or null if valid.

    If otherwise valid lines in a file share a SKU, only the first is valid. It is found with an
    aggregation and joined back on line number, so a heavily duplicated SKU does not cause skew.
    """
    has_valid_prices = (F.col("regular_price") >= 0) & (F.col("sale_price") >= 0)
    validation_error = (
        F.when(F.isnull("dt"), "bad_date")
        .when(~F.col("is_object"), "bad_json")
        .when(F.isnull("sku"), "bad_sku")
        .when(~has_valid_prices.eqNullSafe(True), "bad_price")
        .when(F.col("sale_price") > F.col("regular_price"), "sale_above_regular")
    )
    validated = materialize(
        parse_raw_products(lines)
        .withColumn("reason", validation_error)
        .drop("category_path")
    )
    first_occurrences = (
        validated.filter("reason IS NULL")
        .groupBy("file_path", "sku")
        .agg(F.min("line_no").alias("line_no"))
        .select("file_path", "line_no", F.lit(True).alias("is_first"))
    )
    reason = F.coalesce("reason", F.when(F.isnull("is_first"), "repeated_sku"))
    flagged = validated.join(first_occurrences, ["file_path", "line_no"], "left")
    return flagged.withColumn("reason", reason).drop("is_first")


def curate_screened(
    lines: DataFrame,
    target: Table,
    quarantine: Table,
    ingested_at: datetime | None = None,
) -> PublishReport:
    """Curate the lines that pass :func:`validate_lines` and quarantine the rest with a reason."""
    validated = _add_derived_columns(validate_lines(lines), ingested_at)
    return publish(extract_dated_lines(lines), validated, "reason", target, quarantine)


def _add_derived_columns(
    products: DataFrame, ingested_at: datetime | None
) -> DataFrame:
    return products.withColumns(
        {
            **{
                name: F.lit(None).cast(schemas.PRODUCTS_SCHEMA[name].dataType)
                for name in _PLACEHOLDER_COLUMNS
            },
            "on_sale": prices.on_sale(),
            "discount_pct": prices.discount_pct(),
            "ingested_at": ingestion_timestamp(ingested_at),
        }
    )
