"""K-means clustering on a column of coordinates."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstitch.session import run_concurrently


def assign_clusters(
    df: DataFrame,
    coordinates: Column,
    num_clusters: int,
    cluster_column: str,
    tries: int = 1,
) -> DataFrame:
    """Add each row's cluster id as `cluster_column`, using the lowest-cost model out of `tries` runs.

    `df` is scanned several times, so it should be cheap to read.
    """
    if df.isEmpty():
        return df.withColumn(cluster_column, F.lit(0))
    points = df.withColumn("features", array_to_vector(coordinates))
    # The default solver fails when there are fewer distinct points than clusters.
    make_estimator = partial(
        KMeans,
        k=num_clusters,
        initSteps=4,
        maxIter=40,
        solver="row",
        predictionCol=cluster_column,
    )
    models = run_concurrently(
        df.sparkSession,
        *[partial(make_estimator(seed=seed).fit, points) for seed in range(tries)]
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )
