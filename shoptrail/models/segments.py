"""User segmentation by session, search, click, order and payment counts."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_distinct, lit, log1p

from shoptrail.functions.behaviors import behavior_counts
from shoptrail.operators.users import ACTIVITY_COUNTS, signed_in
from shoptrail.sources.workspace import materialize

FEATURE_COLUMNS = ("session_count", *ACTIVITY_COUNTS)
_MAX_STARTS = 20


def _count_non_empty_clusters(model: KMeansModel) -> int:
    return sum(size > 0 for size in model.summary.clusterSizes)


def _fit_best_kmeans(
    points: DataFrame, num_segments: int, min_starts: int
) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the fewest empty clusters, then lowest cost.

    Retries beyond `min_starts`, up to `_MAX_STARTS`, while every run so far has an empty cluster.
    """
    # One initialisation step per cluster yields enough distinct centres, even with very few points.
    k_means = KMeans(
        k=num_segments,
        initSteps=num_segments,
        weightCol="users",
        predictionCol="segment",
        maxIter=100,
        tol=0.01,
    )
    runs = []
    for seed in range(_MAX_STARTS):
        model = k_means.setSeed(seed).fit(points)
        runs.append(
            (
                num_segments - _count_non_empty_clusters(model),
                model.summary.trainingCost,
                seed,
                model,
            )
        )
        if len(runs) >= min_starts and min(runs)[0] == 0:
            break
    return min(runs)[-1]


def segment_users(
    actions: DataFrame, num_segments: int = 5, min_starts: int = 3
) -> DataFrame:
    """Return each user's `FEATURE_COLUMNS` and k-means `segment`.

    Counts are log-transformed and standardised, so outliers such as crawlers do not dominate the scale.
    Users with identical counts are fitted as one weighted point, which keeps each iteration cheap.
    """
    activity_aggs = [
        count_distinct("session_id").alias("session_count"),
        *behavior_counts(),
    ]
    users = materialize(
        signed_in(actions).groupBy("user_id").agg(*activity_aggs), "user-activity"
    )
    weighted_points = materialize(
        users.groupBy(*FEATURE_COLUMNS).agg(count("*").alias("users")),
        "distinct-activity",
    )
    num_segments = min(num_segments, weighted_points.count())
    if num_segments < 2:
        return users.withColumn("segment", lit(0))
    log_features = array_to_vector(array(*map(log1p, FEATURE_COLUMNS)))
    users = users.withColumn("logs", log_features)
    weighted_points = weighted_points.withColumn("logs", log_features)
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True).fit(
        users
    )
    model = _fit_best_kmeans(
        scaler.transform(weighted_points), num_segments, min_starts
    )
    return model.transform(scaler.transform(users)).select(
        "user_id", *FEATURE_COLUMNS, "segment"
    )
