"""Group the SKUs of relisted or renamed products into product families."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.catalog.snapshots import drop_null_skus
from tillhouse.functions.money import from_cents, sum_or_zero
from tillhouse.functions.text import normalize_name
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import join_null_safe
from tillhouse.sales.facts import aggregate_sales
from tillhouse.scratch import materialize

# Normalized names that unrelated products share.
PLACEHOLDER_NAMES = ["", "coming soon"]


def product_families(products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each SKU's family with its size and revenue.

    A family is a connected component of SKUs linked by shared names. Each SKU is linked to the
    minimum SKU with the same name rather than pairwise, so a common name adds one edge per SKU.
    """
    sku_names = drop_null_skus(products).select("sku", "name").distinct()
    normalized_names = materialize(sku_names.withColumn("name", normalize_name("name")))
    valid_names = normalized_names.filter(~F.col("name").isin(PLACEHOLDER_NAMES))
    min_sku_by_name = valid_names.groupBy("name").agg(F.min("sku").alias("target"))
    edges = join_null_safe(
        valid_names.withColumnRenamed("sku", "source"), min_sku_by_name, ["name"]
    )
    components = connected_components(edges).toDF("sku", "component")
    members = (
        normalized_names.select("sku")
        .distinct()
        .join(components, "sku", "left")
        .selectExpr("sku", "coalesce(component, sku) AS family_id")
    )
    families = (
        members.join(aggregate_sales(transactions, "sku"), "sku", "left")
        .groupBy("family_id")
        .agg(
            F.count("*").alias("family_size"),
            from_cents(sum_or_zero("revenue_cents")).alias("family_revenue"),
        )
    )
    return join_null_safe(members, families, ["family_id"])
