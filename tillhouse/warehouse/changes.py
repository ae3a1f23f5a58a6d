"""Change detection and load reconciliation between the stage and the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import cents, from_cents
from tillhouse.schemas import GRAIN_KEYS, KPIS_SCHEMA


def get_latest_exports(staged_df: DataFrame) -> DataFrame:
    """Return the latest ``ingested_at`` per ``dt``. One row per day, so it is safe to broadcast."""
    return staged_df.groupBy("dt").agg(F.max("ingested_at").alias("ingested_at"))


def build_change_feed(staged_df: DataFrame, warehouse_df: DataFrame) -> DataFrame:
    """Return the keys that the latest export of each staged day would insert, update or delete.

    Both sides are unioned and aggregated together, which matches null keys and deduplicates rows.
    """
    latest_exports_df = F.broadcast(get_latest_exports(staged_df))
    columns = [
        *GRAIN_KEYS,
        F.col("units_sold").cast("bigint"),
        cents("revenue").alias("cents"),
    ]
    new_df = staged_df.join(latest_exports_df, ["dt", "ingested_at"], "left_semi")
    old_df = warehouse_df.join(latest_exports_df, "dt", "left_semi")
    combined_df = new_df.select(*columns, F.lit("new").alias("side")).union(
        old_df.select(*columns, F.lit("old"))
    )

    def max_for_side(side: str, column: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(column)))

    comparison_df = combined_df.groupBy(*GRAIN_KEYS).agg(
        F.bool_or(F.col("side") == "old").alias("in_old"),
        F.bool_or(F.col("side") == "new").alias("in_new"),
        max_for_side("old", "units_sold").alias("old_units"),
        max_for_side("new", "units_sold").alias("new_units"),
        from_cents(max_for_side("old", "cents")).alias("old_revenue"),
        from_cents(max_for_side("new", "cents")).alias("new_revenue"),
    )
    change_type = (
        F.when(~F.col("in_old"), "insert")
        .when(~F.col("in_new"), "delete")
        .when(
            F.expr("NOT (old_units <=> new_units AND old_revenue <=> new_revenue)"),
            "update",
        )
    )
    changes_df = comparison_df.withColumn("change_type", change_type).filter(
        "change_type IS NOT NULL"
    )
    return changes_df.select(
        *GRAIN_KEYS,
        "change_type",
        "old_units",
        "new_units",
        "old_revenue",
        "new_revenue",
    )


def audit_loads(staged_df: DataFrame, warehouse_df: DataFrame) -> DataFrame:
    """Return each file's load status: ``loaded``, ``pending``, ``left_stage`` or ``differs``.

    A copy load tracks files by name, so it never reloads one whose contents differ. Contents are
    compared by a sum of row hashes, so only one row per file is shuffled.
    """
    # xxhash64 skips nulls, so include a null indicator for each column in the hash.
    columns = [F.col(field.name).cast(field.dataType) for field in KPIS_SCHEMA]
    row_hash = F.xxhash64(*columns, *(column.isNull() for column in columns)).cast(
        "decimal(28)"
    )

    def compute_file_checksums(
        df: DataFrame, file_column: str, prefix: str
    ) -> DataFrame:
        return df.groupBy(F.col(file_column).alias("file_name")).agg(
            F.count("*").alias(f"{prefix}_rows"), F.sum(row_hash).alias(f"{prefix}_sum")
        )

    status = (
        F.when(F.isnull("loaded_sum"), "pending")
        .when(F.isnull("staged_sum"), "left_stage")
        .when(F.col("staged_sum") != F.col("loaded_sum"), "differs")
        .otherwise("loaded")
    )
    checksums_df = compute_file_checksums(staged_df, "file_name", "staged").join(
        compute_file_checksums(warehouse_df, "source_file", "loaded"),
        "file_name",
        "full",
    )
    return checksums_df.select(
        "file_name", "staged_rows", "loaded_rows", status.alias("status")
    ).fillna(0)
