"""K-means clustering of spoofed rows into attack signatures."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigwatch.functions.expressions import derive, to_aliased_columns
from sigwatch.functions.numbers import is_finite
from sigwatch.model.layout import concurrently, fixed_layout
from sigwatch.operators.sampling import SEED
from sigwatch.sources.scratch import materialize

# Log-transform the heavy-tailed features so that outliers do not dominate the clustering.
CLUSTERING_FEATURES = {
    "x_residual": "log1p(abs(residual_pd))",
    "x_doppler": "log1p(abs(doppler_delta))",
    "x_correlator": "log1p(abs(correlator_diff))",
    "x_power": "cn0_zscore",
}
NUM_CLUSTERS = 3
NUM_RESTARTS = 4


def cluster_attack_signatures(
    features: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    num_restarts: int = NUM_RESTARTS,
) -> DataFrame:
    """Assign a ``cluster_no`` to each spoofed row with finite features, using the best of several k-means runs."""
    points = features.where("spoofed = 1").select(
        "row_id", *to_aliased_columns(**CLUSTERING_FEATURES)
    )
    points = materialize(
        points.where(" AND ".join(map(is_finite, CLUSTERING_FEATURES)))
    )
    num_points = points.count()
    if num_points == 0:
        return derive(points, cluster_no="0")
    vectors = fixed_layout(
        points.withColumn("point", array_to_vector(F.array(*CLUSTERING_FEATURES))),
        num_points,
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=100,
            featuresCol="point",
            predictionCol="cluster_no",
        )
        return kmeans.fit(vectors)

    models = concurrently(
        features.sparkSession, num_points, fit_kmeans, range(SEED, SEED + num_restarts)
    )
    # Round the cost so that floating-point noise cannot decide between runs that only number their clusters differently.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    return best_model.transform(vectors).drop("point")
