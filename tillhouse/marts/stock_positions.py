"""Sales joined to stock positions, including the unsold stock that the KPI table excludes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.inventory.positions import available, positions
from tillhouse.sales.facts import revenue, aggregate_sales
from tillhouse.schemas import BIGINT, DATE, DOUBLE, GRAIN_KEYS, INT, STRING, schema

STOCK_POSITIONS_SCHEMA = schema(
    dt=DATE,
    sku=BIGINT,
    store_id=INT,
    presence=STRING,
    units_sold=BIGINT,
    revenue=DOUBLE,
    stock_on_hand=INT,
    available=BIGINT,
    sell_through=DOUBLE,
)


def stock_positions(transactions: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one row per date, SKU and store; ``presence`` indicates stock, sales or both."""
    joined = aggregate_sales(transactions, *GRAIN_KEYS).join(
        positions(inventory), GRAIN_KEYS, "full"
    )
    presence = (
        F.when(F.isnull("transaction_rows"), "stock_only")
        .when(F.isnull("ingested_at"), "sales_only")
        .otherwise("both")
    )
    on_hand = F.col("stock_on_hand")
    return joined.fillna(0, ["units_sold", "revenue_cents"]).select(
        *GRAIN_KEYS,
        presence.alias("presence"),
        "units_sold",
        revenue(),
        on_hand,
        available().alias("available"),
        F.when(on_hand > 0, F.col("units_sold") / on_hand).alias("sell_through"),
    )
