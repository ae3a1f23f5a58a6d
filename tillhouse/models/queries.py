"""Entry points that run the models on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    assortment,
    categories,
    dayparts,
    demand,
    factors,
    stock_outs,
)
from tillhouse.scratch import materialize
from tillhouse.sources.dataset import Dataset


def store_demand_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Fit product and store demand factors, and compare actual with expected sales."""
    return factors.fit_demand_factors(Dataset(spark, folder).transactions)


def intermittent_demand_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily demand rate per SKU and store using Croston's method."""
    return demand.estimate_croston_rates(Dataset(spark, folder).transactions)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the latest week from the weeks before it, and log the errors."""
    forecast = materialize(demand.forecast_week(Dataset(spark, folder).transactions))
    demand.evaluate_forecast(forecast)
    return forecast


def sku_daypart_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group products into four clusters by hourly sales profile."""
    return dayparts.cluster_by_daypart(Dataset(spark, folder).transactions)


def stock_out_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted stock-out probability three days ahead, with the actual outcome."""
    dataset = Dataset(spark, folder)
    return stock_outs.predict_stock_out_risk(dataset.inventory, dataset.transactions)


def category_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category for every product from its name."""
    return categories.impute_categories(Dataset(spark, folder).products)


def assortment_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten products per store, flagging those held out from its actual assortment."""
    return assortment.backtest(Dataset(spark, folder).transactions)
