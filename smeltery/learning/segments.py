"""Usage-based customer segmentation with k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.customers import billed_cents, distinct_events
from smeltery.sources.scratch import materialize

_FEATURE_COLUMNS = ("events", "active_days", "total_cents")


def segment_customers_by_usage(
    events: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Return each customer's event count, active days, billed cents and assigned ``segment``.

    Features are log-scaled so that a few very active accounts do not dominate the clustering.
    Segments are numbered from the lightest usage to the heaviest.
    """
    usage = materialize(
        distinct_events(events, "customer_id", "occurred_at", "amount_cents")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct(F.col("occurred_at").cast("date")).alias("active_days"),
            F.sum(billed_cents()).alias("total_cents"),
        )
    )
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in _FEATURE_COLUMNS]
    centroids = _fit_centroids(
        usage.select(F.array(*log_features).alias("point")), num_segments, seed
    )
    squared_distances = F.array(
        *(
            sum((x - float(c)) * (x - float(c)) for x, c in zip(log_features, centroid))
            for centroid in sorted(centroids, key=sum)
        )
    )
    nearest_index = (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    )
    return usage.withColumn("segment", nearest_index.cast("int"))


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[Sequence[float]]:
    """Return the k-means centroids, or the distinct points if there are at most ``k``."""
    distinct_points = [row.point for row in points.distinct().take(k + 1)]
    if len(distinct_points) <= k:
        return distinct_points or [[0.0] * len(_FEATURE_COLUMNS)]
    features = points.select(array_to_vector("point").alias("features"))
    return KMeans(k=k, seed=seed, maxIter=40, tol=1e-2).fit(features).clusterCenters()
