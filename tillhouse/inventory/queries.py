"""Inventory report queries that run on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.inventory import movements, planning, positions, stock_outs
from tillhouse.sinks.table import create_scratch_table
from tillhouse.sources.dataset import Dataset


def low_stock_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day, SKU and store with low available stock."""
    return positions.find_low_stock(Dataset(spark, data_dir).inventory)


def inventory_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of SKUs with low stock per store and day."""
    return positions.inventory_health(Dataset(spark, data_dir).inventory)


def inventory_daily_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dense 30-day grid of forward-filled stock counts and read it back."""
    grid_table = create_scratch_table(spark, "inventory_grid", positions.GRID_SCHEMA)
    grid_table.replace(positions.build_daily_grid(Dataset(spark, data_dir).inventory))
    return grid_table.read()


def inventory_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock value per day, store and category."""
    dataset = Dataset(spark, data_dir)
    return positions.compute_valuation(dataset.inventory, dataset.products)


def stock_out_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a product was out of stock in a store."""
    return stock_outs.stock_out_episodes(Dataset(spark, data_dir).inventory)


def lost_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate units and revenue lost on days with no opening stock."""
    dataset = Dataset(spark, data_dir)
    return stock_outs.estimate_lost_sales(dataset.inventory, dataset.transactions)


def intraday_sellout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the timestamps at which sales depleted the opening stock."""
    dataset = Dataset(spark, data_dir)
    return stock_outs.find_sellouts(dataset.inventory, dataset.transactions)


def stock_movement_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer deliveries and losses from stock counts and sales."""
    dataset = Dataset(spark, data_dir)
    return movements.compute_movement_balance(dataset.inventory, dataset.transactions)


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split current stock into FIFO lots by receipt date."""
    return movements.stock_ageing(Dataset(spark, data_dir).inventory)


def dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock that has not sold in its store for four weeks."""
    dataset = Dataset(spark, data_dir)
    return movements.dead_stock(
        dataset.inventory, dataset.transactions, dataset.products
    )


def replenishment_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of supply and units to order per SKU and store."""
    dataset = Dataset(spark, data_dir)
    return planning.replenishment_needs(dataset.inventory, dataset.transactions)


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers from stores with surplus stock to stores with low stock."""
    return planning.plan_transfers(Dataset(spark, data_dir).inventory)
