"""Detect schema drift: API fields or types that curation does not expect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.catalog.records import extract_dated_lines
from tillhouse.functions import json_values
from tillhouse.functions.constants import typed_literal
from tillhouse.operators.joins import join_null_safe
from tillhouse.scratch import materialize

DECLARED_TYPES = {
    "sku": "number",
    "name": "string",
    "regularPrice": "number",
    "salePrice": "number",
    "categoryPath": "array",
}


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Count records per pull date, top-level field and JSON type, with the date first seen."""
    objects = json_values.parse_objects(extract_dated_lines(lines), "raw_line").filter(
        json_values.is_object()
    )
    fields = objects.select(
        "dt",
        F.posexplode_outer(json_values.top_level_fields()).alias(
            "place", "field", "value"
        ),
    )
    # Also count each object once, at its first field, to avoid parsing the lines again.
    counts = materialize(
        fields.groupBy(
            "dt", "field", json_values.json_type("value").alias("json_type")
        ).agg(
            F.count("*").alias("records"),
            F.expr("count_if(nvl(place, 0) = 0) AS objects"),
        )
    )
    # At most one row per calendar day, so it is safe to broadcast.
    daily_totals = counts.groupBy("dt").agg(F.sum("objects").alias("all_objects"))
    declared_types = typed_literal(DECLARED_TYPES, "map<string, string>")
    return join_null_safe(
        counts.filter("field IS NOT NULL"), F.broadcast(daily_totals), ["dt"]
    ).select(
        "dt",
        "field",
        "json_type",
        "records",
        (F.col("records") / F.col("all_objects")).alias("share"),
        F.try_element_at(declared_types, "field")
        .eqNullSafe(F.col("json_type"))
        .alias("expected"),
        F.min("dt").over(Window.partitionBy("field", "json_type")).alias("first_seen"),
    )
