"""K-means customer clustering, as an alternative to the rule-based segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import materialize
from tillhouse.operators.kmeans import fit_centroids, nearest_centroid
from tillhouse.plans.scoring import SCORE_COLUMNS

CENTROID_COLUMNS = ("centre_engagement", "centre_loyalty", "centre_promo")


def cluster_customers(scored: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Assign each scored customer a k-means cluster number and its centroid coordinates."""
    points = materialize(scored.select("customer_id", *SCORE_COLUMNS))
    centroids = fit_centroids(points, SCORE_COLUMNS, num_clusters)
    coordinates = (F.lit(axis).cast("array<double>") for axis in centroids.T.tolist())
    return points.withColumn(
        "cluster_no", nearest_centroid(SCORE_COLUMNS, centroids)
    ).withColumns(
        {
            name: F.element_at(axis, F.col("cluster_no"))
            for name, axis in zip(CENTROID_COLUMNS, coordinates, strict=True)
        }
    )
