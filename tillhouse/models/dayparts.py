"""Product clustering by hourly sales profile."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.calendar import utc_hour
from tillhouse.functions.constants import typed_literal
from tillhouse.functions.draws import uniform_fraction
from tillhouse.scratch import materialize

Centroids = Sequence[Sequence[float]]


def cluster_by_daypart(
    transactions: DataFrame,
    k: int = 4,
    min_rows: int = 20,
    seed: int = 0,
    tolerance: float = 0.005,
) -> DataFrame:
    """Cluster SKUs with at least ``min_rows`` timestamped sales by their sales share per UTC hour.

    Uses k-means with k-means++ initialisation. Sampling hashes SKUs, whereas MLlib samples per
    partition, so the same seed gives the same clusters regardless of partitioning. A cluster's ID
    is its smallest SKU. Fitting converges when the fraction of SKUs that would be reassigned is at
    most ``tolerance``.
    """
    profiles = materialize(_build_hourly_profiles(transactions, min_rows))
    centroids = _seed_centroids(profiles, [], k, seed)
    clusters = _summarise_clusters(profiles, centroids, centroids)
    while True:
        means = [cluster.mean for cluster in clusters]
        new_centroids = _seed_centroids(profiles, means, len(centroids), seed)
        new_clusters = _summarise_clusters(profiles, new_centroids, centroids)
        exceeds_tolerance = (
            sum(c.newcomers - tolerance * c.skus for c in new_clusters) > 0
        )
        if len(means) == len(new_centroids) and not exceeds_tolerance:
            break
        centroids, clusters = new_centroids, new_clusters

    cluster_index = _nearest_centroid(centroids)
    cluster_ids = typed_literal(
        [cluster.least_sku for cluster in clusters], "array<bigint>"
    )
    return profiles.select(
        "sku",
        "transaction_rows",
        F.get(cluster_ids, cluster_index).alias("cluster_id"),
        F.get(_squared_distances(means), cluster_index).alias("squared_distance"),
    )


def _build_hourly_array(template: str) -> Column:
    return F.expr(
        f"array({', '.join(template.format(hour=hour) for hour in range(24))})"
    )


def _build_hourly_profiles(transactions: DataFrame, min_rows: int) -> DataFrame:
    shares = _build_hourly_array("count_if(hour = {hour}) / count(*)")
    with_hour = transactions.filter("ts IS NOT NULL").withColumn("hour", utc_hour("ts"))
    profiles = with_hour.groupBy("sku").agg(
        F.count("*").alias("transaction_rows"), shares.alias("shares")
    )
    return profiles.filter(F.col("transaction_rows") >= min_rows)


def _squared_distances(centroids: Centroids) -> Column:
    """Return a profile's squared Euclidean distance to each centroid."""

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("shares", centroid, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(
        typed_literal(centroids, "array<array<double>>"), squared_distance
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    indexed_distances = F.transform(
        _squared_distances(centroids), lambda d, i: F.struct(d.alias("d"), i.alias("n"))
    )
    return F.array_min(indexed_distances)["n"]


def _seed_centroids(
    profiles: DataFrame, centroids: Centroids, k: int, seed: int
) -> Centroids:
    """Add centroids by k-means++ sampling until there are ``k`` or no distinct profile remains."""
    centroids = list(centroids)
    while len(centroids) < k:
        weight = F.array_min(_squared_distances(centroids)) if centroids else F.lit(1.0)
        # Taking the minimum exponential variate samples a profile in proportion to its weight.
        variate = (
            -F.log(uniform_fraction(f"{seed} centre {len(centroids)}", "sku")) / weight
        )
        sampled = (
            profiles.filter(weight > 0).orderBy(variate, "sku").select("shares").first()
        )
        if sampled is None:
            break
        centroids.append(sampled.shares)
    return centroids


def _summarise_clusters(
    profiles: DataFrame, centroids: Centroids, previous_centroids: Centroids
) -> list[Row]:
    """Return one summary row per non-empty cluster, in centroid order."""
    assigned = profiles.withColumns(
        {
            "cluster": _nearest_centroid(centroids),
            "before": _nearest_centroid(previous_centroids),
        }
    )
    # Decimal sums are exact, so the means do not depend on row order.
    mean = _build_hourly_array("double(avg(CAST(shares[{hour}] AS DECIMAL(18, 17))))")
    clusters = assigned.groupBy("cluster").agg(
        F.count("*").alias("skus"),
        F.count_if(F.col("cluster") != F.col("before")).alias("newcomers"),
        F.min("sku").alias("least_sku"),
        mean.alias("mean"),
    )
    return sorted(clusters.collect())
