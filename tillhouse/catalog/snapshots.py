"""Per-SKU summaries and change detection over the curated snapshots.

Snapshots may contain duplicate or conflicting rows for a SKU and date. They are first deduplicated
to one row per SKU and date, so the size of each SKU's window is bounded by the number of dates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.days import distinct_dates, with_adjacent_dates
from tillhouse.operators.latest import get_max_rows
from tillhouse.operators.ranking import number_rows

# Columns that define a product's state, in tie-breaking order for conflicting rows.
TRACKED_COLUMNS = ["sale_price", "regular_price", "name", "category"]


def drop_null_skus(products: DataFrame) -> DataFrame:
    """Drop snapshot rows with a null SKU."""
    return products.filter("sku IS NOT NULL")


def get_daily_values(products: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate to one row per SKU and date, keeping the maximum by ``columns``."""
    return get_max_rows(
        drop_null_skus(products).select("sku", "dt", *columns), ["sku", "dt"], columns
    )


def get_latest_values(products: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per SKU, breaking ties by the highest values of ``columns``."""
    rows = drop_null_skus(products).select("sku", "dt", *columns)
    return get_max_rows(rows, ["sku"], ["dt", *columns]).drop("dt")


def _listing_period_aggs() -> list[Column]:
    return [
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count("*").alias("snapshots"),
    ]


def build_sku_register(products: DataFrame) -> DataFrame:
    """Return each SKU's listing period, missed snapshot count and whether it is still listed."""
    skus = (
        drop_null_skus(products)
        .select("sku", "dt")
        .distinct()
        .groupBy("sku")
        .agg(*_listing_period_aggs())
    )
    expected_snapshots = (
        "array_position(days, last_dt) - array_position(days, first_dt) + 1"
    )
    return skus.withColumn("days", distinct_dates(products)).selectExpr(
        *skus.columns,
        f"{expected_snapshots} - snapshots AS missed_snapshots",
        "last_dt = element_at(days, -1) AS is_current",
    )


def get_price_points(products: DataFrame) -> DataFrame:
    """Return distinct (SKU, sale price) pairs with date ranges, numbered from 0 in sort order."""
    pair_keys = ["sku", "sale_price"]
    pairs = (
        drop_null_skus(products)
        .select(*pair_keys, "dt")
        .distinct()
        .groupBy(*pair_keys)
        .agg(*_listing_period_aggs())
    )
    return number_rows(pairs, pair_keys).rows.selectExpr(
        "row_no - 1 AS pair_no", *pairs.columns
    )


def diff_snapshots(products: DataFrame) -> DataFrame:
    """Return products added, removed, repriced, moved or renamed between consecutive snapshots."""
    sku_window = Window.partitionBy("sku").orderBy("dt")
    in_previous_snapshot = F.lag("dt").over(sku_window) == F.col("previous_dt")
    daily_states = with_adjacent_dates(
        get_daily_values(products, *TRACKED_COLUMNS), products
    ).withColumns(
        {
            "old": F.when(
                in_previous_snapshot, F.lag(F.struct(*TRACKED_COLUMNS)).over(sku_window)
            ),
            "stays": F.lead("dt").over(sku_window).eqNullSafe(F.col("next_dt")),
        }
    )

    def has_changed(column: str) -> Column:
        return ~F.col(column).eqNullSafe(F.col(f"old.{column}"))

    change_type = (
        F.when(F.isnull("previous_dt"), None)
        .when(F.isnull("old"), "added")
        .when(has_changed("sale_price") | has_changed("regular_price"), "repriced")
        .when(has_changed("category"), "moved")
        .when(has_changed("name"), "renamed")
    )
    # Each row emits its own change, plus a removal on the next snapshot date if the SKU is absent.
    changes = daily_states.withColumn("change", change_type).selectExpr("""stack(2,
            dt, sku, previous_dt, change, old.sale_price, sale_price,
            next_dt, sku, dt, if(stays, NULL, 'removed'), sale_price, NULL
        ) AS (dt, sku, previous_dt, change_type, old_sale_price, new_sale_price)""")
    return changes.filter("change_type IS NOT NULL")
