"""Demand rate estimation and week-ahead forecasting per SKU and store."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta
from math import ceil
from statistics import fmean, median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.days import min_date
from tillhouse.sales.facts import filter_purchases, aggregate_sales
from tillhouse.schemas import GRAIN_KEYS, SKU_STORE_KEYS

log = logging.getLogger(__name__)

DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class ForecastErrors:
    """Root mean squared errors in units per SKU, store and day; None for an empty forecast."""

    forecast: float | None
    naive: float | None


def estimate_croston_rates(
    transactions: DataFrame, smoothing: float = 0.1
) -> DataFrame:
    """Estimate Croston's daily demand rate per SKU and store: smoothed size / smoothed interval.

    Exponential smoothing is computed as a sum weighted by each day's recency rank, which avoids
    iterating over each series row by row.
    """
    recency_window = Window.partitionBy(*SKU_STORE_KEYS).orderBy(F.desc("dt"))
    previous_date = F.lead("dt").over(recency_window)
    decay = F.pow(1 - smoothing, F.row_number().over(recency_window) - 1)
    daily_sales = aggregate_sales(
        filter_purchases(transactions), *GRAIN_KEYS
    ).withColumns(
        {
            "gap": F.datediff(
                "dt", F.coalesce(previous_date, F.date_sub(min_date(transactions), 1))
            ),
            "weight": decay * F.when(previous_date.isNull(), 1.0).otherwise(smoothing),
        }
    )
    smoothed = daily_sales.groupBy(*SKU_STORE_KEYS).agg(
        F.count("*").alias("demand_days"),
        F.sum(F.col("weight") * F.col("units_sold")).alias("smoothed_size"),
        F.sum(F.col("weight") * F.col("gap")).alias("smoothed_interval"),
    )
    return smoothed.withColumn(
        "daily_rate", F.col("smoothed_size") / F.col("smoothed_interval")
    )


def forecast_week(
    transactions: DataFrame,
    start_date: date | None = None,
    half_life_days: float = 10,
    cap_multiplier: float = 4,
) -> DataFrame:
    """Forecast a week of daily units per SKU and store from ``start_date``, using only prior data.

    Defaults to the last week of the input, so the forecast can be compared with ``actual_units``
    and ``naive_units`` (a seven-day lag). The forecast is the SKU-store pair's exponentially
    smoothed level times the chain-wide weekday seasonality. Quantities are capped at
    ``cap_multiplier`` times the mean quantity, since a bulk order rarely predicts another.
    """
    purchase_quantity = F.when(F.col("quantity") > 0, F.col("quantity"))
    daily_totals = transactions.groupBy("dt").agg(
        F.count(purchase_quantity).alias("n"), F.sum(purchase_quantity).alias("units")
    )
    daily_rows = daily_totals.collect()
    if start_date is None:
        start_date = max(
            (row.dt for row in daily_rows), default=date.today()
        ) - timedelta(DAYS_PER_WEEK - 1)
    history = [row for row in daily_rows if row.dt < start_date and row.n]
    mean_quantity = sum(row.units for row in history) / max(
        sum(row.n for row in history), 1
    )
    sales_by_lag = {(start_date - row.dt).days: row.n for row in history}
    seasonality = _compute_weekday_seasonality(sales_by_lag)
    decay = 0.5 ** (1 / half_life_days)
    # Normalise each pair's weighted units by the exposure: the weighted units at a level of 1.
    lags = range(1, max(sales_by_lag, default=1) + 1)
    exposure = sum(decay**lag * seasonality[-lag % DAYS_PER_WEEK] for lag in lags)

    offset = F.col("offset")
    capped_quantity = F.least("quantity", F.lit(cap_multiplier * mean_quantity))

    def sum_daily_units(start_offset: int) -> Column:
        days = range(start_offset, start_offset + DAYS_PER_WEEK)
        return F.array(
            *(F.expr(f"sum(if(offset = {day}, quantity, 0))") for day in days)
        )

    levels = (
        filter_purchases(transactions)
        .withColumn("offset", F.datediff("dt", F.lit(start_date)))
        .groupBy(*SKU_STORE_KEYS)
        .agg(
            (
                F.sum(F.when(offset < 0, capped_quantity * F.pow(decay, -offset)))
                / exposure
            ).alias("level"),
            sum_daily_units(0).alias("actual"),
            sum_daily_units(-DAYS_PER_WEEK).alias("naive"),
        )
        .filter("level IS NOT NULL")
    )
    return levels.select(
        "*", F.posexplode(F.lit(seasonality)).alias("offset", "factor")
    ).select(
        *SKU_STORE_KEYS,
        F.date_add(F.lit(start_date), offset).alias("dt"),
        F.get("actual", offset).alias("actual_units"),
        F.get("naive", offset).alias("naive_units"),
        F.round(F.col("level") * F.col("factor"), 6).alias("forecast_units"),
    )


def evaluate_forecast(forecast: DataFrame) -> ForecastErrors:
    """Compute and log the RMSE of a :func:`forecast_week` result and of the naive baseline."""

    def rmse(column: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(column) - F.col("actual_units"), 2)))

    errors = ForecastErrors(
        *forecast.agg(rmse("forecast_units"), rmse("naive_units")).first()
    )
    log.info("%s", errors)
    return errors


def _compute_weekday_seasonality(sales_by_lag: dict[int, int]) -> list[float]:
    """Return seasonal indices (mean 1) for the next seven days, from sale counts by lag in days.

    Each weekday uses its median share over past weeks, which is robust to holiday outliers.
    """
    if max(sales_by_lag, default=0) < DAYS_PER_WEEK:
        return [1.0] * DAYS_PER_WEEK
    weeks = [
        [
            sales_by_lag.get(DAYS_PER_WEEK * weeks_back - day, 0) + 1
            for day in range(DAYS_PER_WEEK)
        ]
        for weeks_back in {ceil(lag / DAYS_PER_WEEK) for lag in sales_by_lag}
    ]
    shares = [
        median(week[day] / sum(week) for week in weeks) for day in range(DAYS_PER_WEEK)
    ]
    return [share / fmean(shares) for share in shares]
