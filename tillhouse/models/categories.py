"""Category imputation from product names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.catalog.snapshots import get_latest_values
from tillhouse.functions.text import normalize_name
from tillhouse.operators.joins import salted_join
from tillhouse.scratch import materialize

# Labelled SKUs divisible by this value are held out to evaluate the predictions.
HOLDOUT_MODULUS = 5


def impute_categories(products: DataFrame) -> DataFrame:
    """Return each SKU's latest name and category, its split (``role``) and a predicted category.

    The model maps each token to its most frequent category among ``train`` products. The token's
    vote is the square of that category's share, so a token like "kettle" outweighs colours and
    brands common to all categories. Scoring takes one row per token regardless of the number of
    categories. Names with no known tokens fall back to the most frequent category.
    """
    role = (
        F.when(F.isnull("known_category"), "missing")
        .when(F.col("sku") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    latest_products = get_latest_values(products, "category", "name")
    skus = materialize(
        latest_products.select(
            "sku", "name", F.col("category").alias("known_category")
        ).withColumn("role", role)
    )
    tokens = F.array_remove(
        F.array_distinct(F.split(normalize_name("name"), "[ ,;:()]+")), ""
    )
    sku_tokens = skus.withColumn("word", F.explode(tokens))
    is_train = F.col("role") == "train"

    token_counts = sku_tokens.filter(is_train).groupBy("word", "known_category").count()
    top_category = F.max(
        F.struct("count", F.col("known_category").alias("category"))
    ).alias("best")
    model = token_counts.groupBy("word").agg(
        top_category, F.sum("count").alias("total")
    )
    # Integer sums do not depend on row order. The + 1 down-weights tokens seen only once.
    token_votes = model.selectExpr(
        "word",
        "best.category",
        "bigint(1e9 * pow(best.count / (total + 1), 2)) AS vote",
    )
    sku_votes = salted_join(
        sku_tokens.select("sku", "word"), token_votes, ["word"], spread_by=F.hash("sku")
    )
    predictions = (
        sku_votes.groupBy("sku", "category")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("sku")
        .agg(F.max(F.struct("votes", "category"))["category"].alias("winner"))
    )
    category_counts = skus.filter(is_train).groupBy("known_category").count()
    fallback_category = category_counts.agg(
        F.max(F.struct("count", "known_category"))["known_category"]
    ).scalar()
    return skus.join(predictions, "sku", "left").select(
        *skus.columns,
        F.coalesce("winner", fallback_category).alias("predicted_category")
    )
