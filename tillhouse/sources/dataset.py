"""Read input tables by path or by catalog name."""

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas

TABLE_SCHEMAS = {
    "catalog_responses": schemas.CATALOG_RESPONSES_SCHEMA,
    "catalog_lines": schemas.CATALOG_LINES_SCHEMA,
    "product_snapshots": schemas.PRODUCTS_SCHEMA,
    "store_inventory": schemas.INVENTORY_SCHEMA,
    "store_transactions": schemas.TRANSACTIONS_SCHEMA,
    "staged_kpis": schemas.STAGED_KPIS_SCHEMA,
    "warehouse_kpis": schemas.WAREHOUSE_KPIS_SCHEMA,
    "quality_rules": schemas.QUALITY_RULES_SCHEMA,
}


class InputError(ValueError):
    """An input table is missing or does not have the expected schema or format."""


def read_table(
    spark: SparkSession, source: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet path or the catalog table ``table:NAME``, conformed to ``schema`` if given.

    Missing columns raise an error. Spark would otherwise fill them with nulls, and a job given the
    wrong table would overwrite valid output with bad data.
    """
    name = source.removeprefix("table:")
    try:
        df = spark.read.parquet(source) if name == source else spark.read.table(name)
    except AnalysisException as error:
        raise InputError(f"cannot read {source}: {error.getCondition()}") from error
    if schema is None:
        return df
    actual_columns = {column.lower() for column in df.columns}
    if missing := [column for column in schema.names if column not in actual_columns]:
        raise InputError(f"{source} lacks the columns {', '.join(missing)}")
    return df.to(schema)


class Dataset:
    """A folder of input tables stored as ``<table>.parquet`` and loaded lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def table(self, name: str) -> DataFrame:
        return self._spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    @cached_property
    def responses(self) -> DataFrame:
        """Logged product API responses."""
        return self.table("catalog_responses")

    @cached_property
    def lines(self) -> DataFrame:
        """Lines of landed catalog files."""
        return self.table("catalog_lines")

    @cached_property
    def products(self) -> DataFrame:
        """The curated catalog, with one row per product and pull date."""
        return self.table("product_snapshots")

    @cached_property
    def inventory(self) -> DataFrame:
        """Raw inventory counts, including recounts."""
        return self.table("store_inventory")

    @cached_property
    def transactions(self) -> DataFrame:
        """Raw sales transactions, including duplicates and corrections."""
        return self.table("store_transactions")

    @cached_property
    def staged(self) -> DataFrame:
        """Rows of exported KPI files."""
        return self.table("staged_kpis")

    @cached_property
    def warehouse(self) -> DataFrame:
        """The warehouse's KPI fact table."""
        return self.table("warehouse_kpis")

    @cached_property
    def rules(self) -> DataFrame:
        """The configured validation rules."""
        return self.table("quality_rules")
