"""Deterministic sampling of catalog prices.

Each draw is a hash of the seed, date and draw number, so the same seed returns the same rows
regardless of how the catalog is ordered or partitioned.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.draws import uniform_int
from tillhouse.operators.days import max_date
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.ranking import number_rows

SAMPLE_DAYS = 30
SAMPLES_PER_DAY = 500


def sample_prices(
    products: DataFrame,
    end_date: date | None = None,
    days: int = SAMPLE_DAYS,
    samples_per_day: int = SAMPLES_PER_DAY,
    seed: int = 0,
) -> DataFrame:
    """Sample distinct (SKU, sale price) pairs uniformly with replacement.

    Draw ``samples_per_day`` pairs for each of the ``days`` days ending on ``end_date``, which
    defaults to the latest pull date. The pairs are numbered, and each draw selects a row number.
    """
    pair_keys = ["sku", "sale_price"]
    population = number_rows(products.select(*pair_keys).dropna().distinct(), pair_keys)
    sample_size = days * samples_per_day
    end_date_col = max_date(products) if end_date is None else F.lit(end_date)
    draws = products.sparkSession.range(sample_size).select(
        F.date_sub(end_date_col, F.expr(f"int(id div {samples_per_day})")).alias("dt"),
        F.expr(f"int(id % {samples_per_day}) AS draw_no"),
    )
    random_row_no = uniform_int(
        1, max(population.count, 1), f"{seed} pair", "dt", "draw_no"
    )
    sample_indices = broadcast_if_small(
        draws.withColumn("row_no", random_row_no), sample_size
    )
    return population.rows.join(sample_indices, "row_no").select(
        "dt", "draw_no", *pair_keys
    )
