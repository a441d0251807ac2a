"""User segmentation by view, wishlist, cart and purchase activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import is_event_type
from tillflow.functions.time import truncate_to_date
from tillflow.schemas import ADD_TO_CART, PURCHASE, VIEW, WISHLIST
from tillflow.workspace import materialize

_EVENT_TYPE_BY_FEATURE = {
    "views": VIEW,
    "wishes": WISHLIST,
    "cart_adds": ADD_TO_CART,
    "purchases": PURCHASE,
}
_FEATURES = (*_EVENT_TYPE_BY_FEATURE, "active_days")

_KMEANS_RESTARTS = 10


def segment_users(events: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each user's activity counts and ``segment``, using k-means on the log-transformed counts.

    Many users have identical counts, so each distinct point is clustered once, weighted by its
    number of users.
    """
    users = materialize(
        events.groupBy("user_id").agg(
            *(
                F.count_if(is_event_type(event_type)).alias(name)
                for name, event_type in _EVENT_TYPE_BY_FEATURE.items()
            ),
            F.count_distinct(truncate_to_date("timestamp")).alias("active_days"),
        )
    )
    points = materialize(
        users.groupBy(*_FEATURES).count().sortWithinPartitions(*_FEATURES)
    )
    num_clusters = min(num_segments, points.count())
    if num_clusters < 2:
        return users.withColumn("segment", F.lit(0))

    features = array_to_vector(F.array(*map(F.log1p, _FEATURES)))
    estimator = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        tol=0.01,
    )
    # Poor initialization can leave a cluster empty. Each retry samples more candidate centroids.
    for attempt in range(_KMEANS_RESTARTS):
        estimator.setSeed(seed + attempt).setInitSteps(2 + attempt)
        model = estimator.fit(points.withColumn("features", features))
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(users.withColumn("features", features)).drop(
                "features"
            )
    raise RuntimeError(
        f"k-means found no {num_clusters} non-empty segments in {_KMEANS_RESTARTS} attempts"
    )
