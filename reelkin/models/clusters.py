"""Cluster similar movies with k-means on L2-normalised genre vectors.

Training runs on the distinct vectors, each weighted by its movie count.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.text import signature_terms
from reelkin.models.hashing import slot, build_slot_vectorizer
from reelkin.operators.skew import LookupTable
from reelkin.sources.scratch import materialize

# On average, each distinct vector is split into this many points for training.
_POINTS_PER_VECTOR = 4


def assign_clusters(groups: DataFrame, num_clusters: int, seed: int = 0) -> DataFrame:
    """Add a ``cluster_no`` to each group, dropping groups that have no terms."""
    groups = groups.filter(F.col("norm2") > 0)
    mean_size = groups.agg(F.avg("size")).collect()[0][0]
    if num_clusters == 1 or mean_size is None:
        return materialize(groups.withColumn("cluster_no", F.lit(0)))
    hashed = groups.withColumn("slots", F.transform(signature_terms("signature"), slot))
    count_vectors = build_slot_vectorizer("counts").fit(hashed).transform(hashed)
    points = Normalizer(inputCol="counts", outputCol="features").transform(
        count_vectors
    )

    # MLlib ignores weights when initialising centroids, so high-weight vectors are split into several points.
    num_replicas = F.ceil(F.col("size") * _POINTS_PER_VECTOR / mean_size)
    training = points.select(
        "features",
        (F.col("size") / num_replicas).alias("weight"),
        F.explode(F.sequence(F.lit(1), num_replicas)),
    )
    kmeans = KMeans(
        k=num_clusters,
        weightCol="weight",
        predictionCol="cluster_no",
        maxIter=100,
        seed=seed,
    )
    return materialize(
        kmeans.fit(training).transform(points).select(*groups.columns, "cluster_no")
    )


def _normalized_entries(assignments: DataFrame) -> DataFrame:
    entries = assignments.select(
        "signature", "cluster_no", "size", "norm2", F.inline("vector")
    )
    return entries.withColumn("unit", F.col("weight") / F.sqrt("norm2")).drop(
        "weight", "norm2"
    )


def compute_centroids(assignments: DataFrame) -> DataFrame:
    """Return each cluster's centroid as ``(cluster_no, term, mean)`` rows, with its ``movie_count`` and ``norm2``."""
    sizes = materialize(
        assignments.groupBy("cluster_no").agg(F.sum("size").alias("movie_count"))
    )
    entries = LookupTable(sizes, "cluster_no").join(_normalized_entries(assignments))
    mean = F.sum(F.col("unit") * F.col("size")) / F.col("movie_count")
    centroids = materialize(
        entries.groupBy("cluster_no", "movie_count", "term").agg(mean.alias("mean"))
    )
    norms = materialize(
        centroids.groupBy("cluster_no").agg(F.sum(F.pow("mean", 2)).alias("norm2"))
    )
    return LookupTable(norms, "cluster_no").join(centroids)


def centroid_distances(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each vector's squared distance to its centroid as ``(signature, cluster_no, distance)``."""
    squared_distance = 1 - 2 * F.sum(F.col("unit") * F.col("mean")) + F.max("norm2")
    return (
        LookupTable(centroids, "cluster_no", "term")
        .join(_normalized_entries(assignments))
        .groupBy("signature", "cluster_no")
        .agg(F.greatest(squared_distance, F.lit(0.0)).alias("distance"))
    )
