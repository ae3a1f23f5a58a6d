"""Sales report queries on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import utc_date
from tillhouse.operators.days import repartition_by_date
from tillhouse.sales import categories, products, revisions, sketches, stores
from tillhouse.sinks.compaction import compact
from tillhouse.sinks.table import create_scratch_table
from tillhouse.sources.dataset import Dataset


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by week, store and category with all subtotals."""
    dataset = Dataset(spark, folder)
    return categories.build_sales_cube(dataset.transactions, dataset.products)


def category_tree_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales to every node of the category tree."""
    dataset = Dataset(spark, folder)
    return categories.roll_up_category_revenue(dataset.lines, dataset.transactions)


def top_products_per_store_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three SKUs by revenue per store and category."""
    dataset = Dataset(spark, folder)
    return categories.get_best_sellers(dataset.transactions, dataset.products)


def store_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each store's sales by weekday and hour."""
    return stores.build_hourly_profile(Dataset(spark, folder).transactions)


def store_revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect store-days whose revenue is anomalous for that weekday."""
    return stores.detect_revenue_anomalies(Dataset(spark, folder).transactions)


def weekly_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each store's week-over-week revenue change by driver."""
    return stores.build_weekly_revenue_bridge(Dataset(spark, folder).transactions)


def abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products by cumulative revenue share."""
    return products.abc_classes(Dataset(spark, folder).transactions)


def rolling_sku_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily and rolling 7- and 28-day demand per SKU."""
    return products.compute_rolling_demand(Dataset(spark, folder).transactions)


def approx_distinct_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Write a sketch per store and day, then use them to estimate distinct SKUs at every level."""
    sketch_table = create_scratch_table(
        spark, "range_summaries", sketches.SKU_SKETCHES_SCHEMA, ()
    )
    sketch_table.replace(sketches.range_summaries(Dataset(spark, folder).transactions))
    return sketches.estimate_distinct_skus(sketch_table.read())


def approx_ticket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median and upper percentiles of transaction value per category and week."""
    dataset = Dataset(spark, folder)
    return categories.compute_ticket_quantiles(dataset.transactions, dataset.products)


def approx_frequent_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent SKUs (heavy hitters) in each store's transactions."""
    return sketches.find_frequent_skus(Dataset(spark, folder).transactions)


def approx_store_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of stores with similar product assortments."""
    return sketches.compute_store_overlap(Dataset(spark, folder).transactions)


def sales_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the revision history of daily store sales and read it back."""
    history = create_scratch_table(spark, "revisions", revisions.REVISIONS_SCHEMA)
    history.replace(
        revisions.build_revision_history(Dataset(spark, folder).transactions)
    )
    return history.read()


def sales_table_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate daily appends to a sales table, compact it and return per-partition statistics."""
    transactions = Dataset(spark, folder).transactions
    ingestion_date = utc_date("ingested_at")
    sales = create_scratch_table(spark, "sales", transactions.schema)
    sales.append(repartition_by_date(transactions, ingestion_date), clustered=True)
    file_stats = compact(sales)
    row_stats = (
        sales.read()
        .groupBy("dt")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("transaction_id").alias("transaction_ids"),
            F.count_distinct(ingestion_date).alias("arrival_days"),
            F.sum("quantity").alias("units_sold"),
        )
    )
    partition_stats = file_stats.join(row_stats, "dt")
    return partition_stats.select(
        "dt", "settled", *row_stats.columns[1:], *file_stats.columns[2:]
    )
