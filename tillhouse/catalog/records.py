"""Parse raw JSON product records into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import json_values
from tillhouse.functions.file_names import parse_partition_date

# A SKU's latest line is the one that sorts last by these columns.
LINE_RECENCY_COLUMNS = ["dt", "file_path", "line_no"]


def product_columns() -> dict[str, Column]:
    """Return the typed columns of a parsed product; missing or invalid values become null."""
    return {
        "sku": json_values.get_integer("sku"),
        "name": json_values.field("name"),
        "regular_price": json_values.number("regularPrice"),
        "sale_price": json_values.number("salePrice"),
        "category_path": json_values.field(
            "categoryPath", "array<struct<name: string>>"
        )["name"],
        # The first level is the root that all products share.
        "category": json_values.field("categoryPath[1].name"),
    }


def is_committed_file() -> Column:
    """Check whether a line comes from a committed ``.jsonl`` file rather than a leftover file."""
    return F.col("file_path").endswith(".jsonl")


def has_content() -> Column:
    return F.trim("raw_line") != ""


def extract_dated_lines(lines: DataFrame) -> DataFrame:
    """Return non-blank lines of committed files, with the pull date from the path as ``dt``."""
    return lines.filter(is_committed_file() & has_content()).withColumn(
        "dt", parse_partition_date("file_path")
    )


def parse_raw_products(lines: DataFrame) -> DataFrame:
    """Add ``is_object`` and :func:`product_columns` to the rows of :func:`extract_dated_lines`."""
    typed_columns = {"is_object": json_values.is_object(), **product_columns()}
    parsed = json_values.parse_objects(extract_dated_lines(lines), "raw_line")
    return parsed.withColumns(typed_columns).select(
        *lines.columns, "dt", *typed_columns
    )


def get_identified_products(lines: DataFrame) -> DataFrame:
    """Return the raw products with a non-null SKU and pull date."""
    return parse_raw_products(lines).filter("sku IS NOT NULL AND dt IS NOT NULL")
