"""Daily sales as a star schema for dashboard tools."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.catalog.snapshots import get_latest_values
from tillhouse.functions.calendar import week_start
from tillhouse.operators.ranking import number_rows
from tillhouse.quality.rules import ValidationError
from tillhouse.sales.facts import revenue, aggregate_sales
from tillhouse.schemas import BIGINT, DATE, DOUBLE, GRAIN_KEYS, INT, STRING, schema
from tillhouse.sinks.table import Table

# Surrogate key of the unknown member, used for all SKUs missing from the catalog.
UNKNOWN_PRODUCT_KEY = 0

_DIM_PRODUCT_SCHEMA = schema(
    product_key=BIGINT, sku=BIGINT, category=STRING, name=STRING
)
_DIM_STORE_SCHEMA = schema(store_id=INT, first_date_key=INT, last_date_key=INT)
_DIM_DATE_SCHEMA = schema(
    date_key=INT, dt=DATE, week_start=DATE, day_of_week=INT, month=INT, year=INT
)
_FACT_SALES_SCHEMA = schema(
    date_key=INT,
    sku=BIGINT,
    store_id=INT,
    product_key=BIGINT,
    units_sold=BIGINT,
    revenue=DOUBLE,
)


class StarSchema:
    """A sales fact table and its product, store and date dimensions in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.products = Table(spark, f"{root}/dim_product", _DIM_PRODUCT_SCHEMA, ())
        self.stores = Table(spark, f"{root}/dim_store", _DIM_STORE_SCHEMA, ())
        self.dates = Table(spark, f"{root}/dim_date", _DIM_DATE_SCHEMA, ())
        self.sales = Table(
            spark, f"{root}/fact_sales", _FACT_SALES_SCHEMA, ["date_key"]
        )

    def publish(self, transactions: DataFrame, products: DataFrame) -> int:
        """Rebuild all four tables, validate their keys and return the number of fact rows.

        Product surrogate keys are assigned in SKU order and shift when a SKU is added, so the
        fact table is always fully overwritten.
        """
        self.products.replace(_build_product_dimension(products))
        date_key = F.expr("year(dt) * 10000 + month(dt) * 100 + day(dt) AS date_key")
        facts = (
            aggregate_sales(transactions, *GRAIN_KEYS)
            .join(self.products.read(), "sku", "left")
            .fillna({"product_key": UNKNOWN_PRODUCT_KEY})
            .select("*", date_key, revenue())
        )
        result = self.sales.replace(facts, self.sales.partitions())
        store_dates = (
            transactions.select("store_id", "dt").distinct().select("*", date_key)
        )
        self.stores.replace(
            store_dates.groupBy("store_id").agg(
                F.min("date_key").alias("first_date_key"),
                F.max("date_key").alias("last_date_key"),
            )
        )
        date_attributes = {
            "week_start": week_start(),
            "day_of_week": F.weekday("dt") + 1,
            "month": F.month("dt"),
            "year": F.year("dt"),
        }
        self.dates.replace(
            store_dates.drop("store_id").distinct().withColumns(date_attributes)
        )
        self.check_keys()
        return result.rows

    def check_keys(self) -> None:
        """Raise :class:`ValidationError` unless each fact key matches exactly one dimension row."""
        facts = self.sales.read()
        dimensions = {
            "product_key": self.products,
            "store_id": self.stores,
            "date_key": self.dates,
        }
        violations = [
            facts.select(key)
            .distinct()
            .join(
                table.read().groupBy(key).count().filter("count = 1"), key, "left_anti"
            )
            .select(F.lit(key).alias("key"))
            for key, table in dimensions.items()
        ]
        invalid_keys = [
            row.key for row in reduce(DataFrame.union, violations).distinct().collect()
        ]
        if invalid_keys:
            raise ValidationError(invalid_keys)

    def read(self) -> DataFrame:
        """Return the fact table joined to its dimensions."""
        return (
            self.sales.read()
            .join(self.products.read().drop("sku"), "product_key")
            .join(self.stores.read(), "store_id")
            .join(self.dates.read(), "date_key")
        )


def _build_product_dimension(products: DataFrame) -> DataFrame:
    known_members = number_rows(
        get_latest_values(products, "category", "name"), ["sku"]
    ).rows
    unknown_member = products.sparkSession.range(1).select(
        F.lit(UNKNOWN_PRODUCT_KEY).alias("row_no")
    )
    members = known_members.unionByName(unknown_member, allowMissingColumns=True)
    return members.withColumnRenamed("row_no", "product_key")
