"""Cluster charts by shape with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.sources.workspace import materialize


def chart_clusters(
    charts: DataFrame,
    n_clusters: int = 8,
    tolerance: float = 1e-4,
    max_iterations: int = 300,
    seed: int = 1,
) -> DataFrame:
    """Return each code's k-means `cluster` and the squared `distance` from its chart to the cluster centroid.

    Training stops when no centroid moves by more than `tolerance`, or after `max_iterations` iterations.
    """
    features_df = materialize(charts).withColumn(
        "features", array_to_vector(F.col("chart"))
    )
    if features_df.isEmpty():
        return features_df.selectExpr("code", "0 AS cluster", "0d AS distance")
    model = KMeans(
        k=n_clusters,
        seed=seed,
        maxIter=max_iterations,
        tol=tolerance,
        predictionCol="cluster",
    ).fit(features_df)
    clustered_df = model.transform(features_df)
    # Recompute centroids, since the model's predate the final assignment. One row per cluster is safe to broadcast.
    centroids_df = clustered_df.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    distance_expr = "aggregate(zip_with(chart, mean, (x, m) -> (x - m) * (x - m)), 0d, (total, square) -> total + square)"
    return clustered_df.join(F.broadcast(centroids_df), "cluster").selectExpr(
        "code", "cluster", f"{distance_expr} AS distance"
    )
