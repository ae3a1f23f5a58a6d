"""Short-term stock-out risk prediction for in-stock products."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.inventory.positions import positions
from tillhouse.operators.days import max_date
from tillhouse.sales.facts import filter_purchases, aggregate_sales
from tillhouse.schemas import GRAIN_KEYS, SKU_STORE_KEYS
from tillhouse.scratch import materialize

LOOKBACK_DAYS = 28


def predict_stock_out_risk(
    inventory: DataFrame,
    transactions: DataFrame,
    horizon_days: int = 3,
    test_days: int = 10,
) -> DataFrame:
    """Score the in-stock positions from the last ``test_days`` that have a known outcome.

    ``ran_out`` is true if the SKU-store pair had no stock ``horizon_days`` later, and ``risk`` is
    the probability predicted by logistic regression. To avoid leakage, the model is trained only
    on positions whose outcome was known before the test period began.
    """
    age = F.datediff(max_date(inventory), "dt")
    examples = materialize(
        _build_labelled_examples(inventory, transactions, horizon_days).withColumn(
            "age", age
        )
    )
    train = examples.filter(F.col("age") >= test_days + horizon_days).select(
        array_to_vector("features").alias("features"),
        F.expr("double(ran_out) AS label"),
    )
    (base_rate,) = train.agg(F.avg("label")).first()
    if base_rate in (None, 0, 1):
        # Fitting needs both classes; fall back to ranking by expected demand relative to stock.
        risk = F.expr("demand / (demand + stock_on_hand)")
    else:
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(train)
        weights = enumerate(model.coefficients.toArray().tolist())
        log_odds = (
            sum(F.col("features")[i] * weight for i, weight in weights)
            + model.intercept
        )
        risk = 1 / (1 + F.exp(-log_odds))
    test = examples.filter(F.col("age") < test_days)
    return test.select(*GRAIN_KEYS, "stock_on_hand", "ran_out", risk.alias("risk"))


def _build_labelled_examples(
    inventory: DataFrame, transactions: DataFrame, horizon_days: int
) -> DataFrame:
    """Label in-stock positions and build features from stock counts to date and earlier sales."""
    date_window = Window.partitionBy(*SKU_STORE_KEYS).orderBy("day_no")
    lookback_exclusive = date_window.rangeBetween(-LOOKBACK_DAYS, -1)
    lookback_inclusive = date_window.rangeBetween(-LOOKBACK_DAYS, 0)
    stock = F.col("stock_on_hand")
    history_days = F.col("day_no") - F.min("day_no").over(lookback_inclusive)
    daily_units = (
        F.coalesce(F.sum("units_sold").over(lookback_exclusive), F.lit(0)) + 1
    ) / (history_days + 2)
    daily_positions = (
        positions(inventory)
        .join(
            aggregate_sales(filter_purchases(transactions), *GRAIN_KEYS),
            GRAIN_KEYS,
            "full",
        )
        .withColumn("day_no", F.unix_date("dt"))
        .withColumns(
            {
                "ran_out": F.max(stock).over(
                    date_window.rangeBetween(horizon_days, horizon_days)
                )
                <= 0,
                "demand": daily_units * horizon_days,
                "peak": F.max(stock).over(lookback_inclusive),
                "empty_share": F.avg((stock <= 0).cast("int")).over(lookback_inclusive),
            }
        )
    )
    features = F.array(
        F.log(stock),
        F.log("demand"),
        F.col("demand") / (F.col("demand") + stock),
        stock / F.col("peak"),
        "empty_share",
    )
    return daily_positions.filter("stock_on_hand > 0 AND ran_out IS NOT NULL").select(
        *GRAIN_KEYS, stock, "ran_out", "demand", features.alias("features")
    )
