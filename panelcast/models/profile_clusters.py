"""Cluster outlets by their monthly sales profile over the base year."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from panelcast.functions.numeric import TOTAL_TOLERANCE, sum_or_zero
from panelcast.functions.text import lookup_value
from panelcast.settings import Settings

# k-means runs until no centroid moves farther than this. The iteration limit is set to the largest allowed value.
CONVERGENCE_TOLERANCE = 1e-6
MAX_ITERATIONS = 2**31 - 1
OUTLETS_PER_PARTITION = 10_000


def build_sales_profiles(base_sales: DataFrame, settings: Settings) -> DataFrame:
    """Return ``year_sales`` and ``shape``, the twelve monthly shares of that total, for each outlet with sales."""
    monthly_sums = [
        sum_or_zero("sales", where=col("ym") == ym) for ym in settings.base_year_months
    ]
    monthly_sales = array(
        *[when(total < TOTAL_TOLERANCE, 0.0).otherwise(total) for total in monthly_sums]
    )
    outlets = base_sales.groupBy("pchc").agg(monthly_sales.alias("months"))
    outlets = outlets.withColumn(
        "year_sales", aggregate("months", lit(0.0), lambda acc, x: acc + x)
    )
    monthly_shares = transform("months", lambda sales: sales / col("year_sales"))
    return outlets.filter(col("year_sales") > 0).select(
        "pchc", "year_sales", monthly_shares.alias("shape")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Add a 1-based ``cluster_no`` using k-means. ``profiles`` should be cheap to scan.

    k-means initialization samples per partition, so rows are first repartitioned and sorted deterministically.
    """
    num_outlets = profiles.count()
    if num_outlets < 2 or num_clusters < 2:
        return profiles.withColumn("cluster_no", lit(1))
    points = profiles.withColumn("features", array_to_vector("shape"))
    repartitioned = points.repartition(
        math.ceil(num_outlets / OUTLETS_PER_PARTITION), "pchc"
    ).sortWithinPartitions("pchc")
    model = KMeans(
        k=num_clusters, seed=seed, tol=CONVERGENCE_TOLERANCE, maxIter=MAX_ITERATIONS
    ).fit(repartitioned)
    return model.transform(points).select(
        *profiles.columns, (col("prediction") + 1).alias("cluster_no")
    )


def compute_cluster_means(clustered: DataFrame) -> DataFrame:
    """Return the centroid and outlet count of each cluster."""
    centroid = array(*[avg(col("shape")[month]) for month in range(12)])
    return clustered.groupBy("cluster_no").agg(
        centroid.alias("mean_shape"), count("*").alias("outlets")
    )


def with_distances(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each outlet's distance to its cluster centroid."""
    distance = lookup_value("cluster_no", _centroid_distances(centroids)).cast("double")
    return clustered.select(
        "pchc", "year_sales", "cluster_no", distance.alias("distance")
    )


def assign_clusters(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each new outlet to the cluster with the nearest saved centroid."""
    candidates = [
        struct(distance.alias("distance"), lit(cluster_no).alias("cluster_no"))
        for cluster_no, distance in _centroid_distances(centroids).items()
    ]
    nearest = profiles.withColumn("nearest", array_min(array(*candidates)))
    return nearest.select(
        "pchc", "year_sales", "nearest.cluster_no", "nearest.distance"
    )


def _centroid_distances(centroids: DataFrame) -> dict[int, Column]:
    """Map each cluster to the Euclidean distance from ``shape`` to its centroid. Clusters are few enough to collect."""

    def distance_to(centroid: list[float]) -> Column:
        squared_diffs = zip_with("shape", lit(centroid), lambda x, y: (x - y) ** 2)
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    return {row.cluster_no: distance_to(row.mean_shape) for row in centroids.collect()}
