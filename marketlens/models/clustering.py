"""K-means clustering on standardised feature columns."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

from marketlens.workspace import materialise


class ClusteringError(RuntimeError):
    """Raised when no k-means run converges with every cluster non-empty."""


def with_clusters(
    df: DataFrame,
    features: Sequence[str],
    num_clusters: int,
    attempts: int = 8,
    max_iterations: int = 500,
) -> DataFrame:
    """Append a zero-based ``cluster_no``. Features have equal weight; constant ones have no effect.

    All clusters are non-empty if there are enough distinct points. A run that leaves a cluster
    empty or does not converge within ``max_iterations`` is retried with a new seed. Raises
    ClusteringError after ``attempts`` failed runs.
    """
    points = materialise(df)
    distinct_count = points.select(*features).distinct().count()
    if distinct_count < 2:
        return points.selectExpr("*", "0 AS cluster_no")
    vectors = VectorAssembler(
        inputCols=list(features), outputCol="raw_point"
    ).transform(points)
    scaler = StandardScaler(inputCol="raw_point", outputCol="point", withMean=True)
    scaled = scaler.fit(vectors).transform(vectors)

    k = min(num_clusters, distinct_count)
    k_means = KMeans(
        k=k, featuresCol="point", predictionCol="cluster_no", maxIter=max_iterations
    )
    for seed in range(attempts):
        model = k_means.setSeed(seed).fit(scaled)
        has_converged = model.summary.numIter < max_iterations
        if has_converged and sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(scaled).drop("raw_point", "point")
    raise ClusteringError(f"none of {attempts} runs settled on {k} clusters")
