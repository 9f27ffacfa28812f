"""K-means clustering of latent vectors for analysis."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteloom.functions.hashing import DEFAULT_SEED
from tasteloom.functions.vectors import array_literal, collect_vector, squared_distance

N_CLUSTERS = 10
CLUSTER_ITERATIONS = 30


def _nearest_centroid(centres: np.ndarray) -> Column:
    distances = F.transform(
        array_literal(centres), lambda centre: squared_distance("features", centre)
    )
    indexed = F.transform(
        distances, lambda distance, idx: F.struct(distance, idx.alias("place"))
    )
    return F.array_min(indexed)["place"]


def _assign_clusters(
    vectors: DataFrame, centres: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Return the vectors labelled by nearest centroid, and the means of the non-empty clusters."""
    labelled = vectors.withColumn("nearest", _nearest_centroid(centres))
    non_empty_clusters = (
        labelled.select("nearest", F.posexplode("features").alias("dim", "entry"))
        .groupBy("nearest", "dim")
        .agg(F.avg("entry").alias("entry"))
        .groupBy("nearest")
        .agg(collect_vector("dim", "entry").alias("mean"))
        .toArrow()
        .sort_by("nearest")
    )
    means = np.array(non_empty_clusters["mean"].to_pylist())
    cluster_id = (
        F.array_position(
            F.lit(non_empty_clusters["nearest"].to_pylist()), F.col("nearest")
        )
        - 1
    )
    assigned_centre = F.get(array_literal(means), F.col("cluster_id"))
    assignments = labelled.withColumn("cluster_id", cluster_id.cast("int")).drop(
        "nearest"
    )
    distance = F.sqrt(squared_distance("features", assigned_centre))
    return assignments.withColumn("centre_dist", distance), means


def cluster_vectors(
    vectors: DataFrame, k: int = N_CLUSTERS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``cluster_id`` and ``centre_dist``, the distance to the cluster's mean ``features``.

    Produces ``k`` non-empty clusters unless there are fewer than ``k`` distinct vectors.
    """
    distinct_sample = [
        row.features for row in vectors.select("features").distinct().take(k + 1)
    ]
    if not distinct_sample:
        return vectors.withColumns({"cluster_id": F.lit(0), "centre_dist": F.lit(0.0)})
    if len(distinct_sample) <= k:
        return _assign_clusters(vectors, np.array(sorted(distinct_sample)))[0]

    points = vectors.select(array_to_vector(F.col("features")).alias("features"))
    model = KMeans(k=k, maxIter=CLUSTER_ITERATIONS, seed=seed).fit(points)
    assignments, centres = _assign_clusters(vectors, np.array(model.clusterCenters()))
    while len(centres) < k:
        # K-means can produce empty clusters; reseed with the vector farthest from its centroid.
        outlier = (
            assignments.orderBy(F.desc("centre_dist"), "features").first().features
        )
        assignments, centres = _assign_clusters(vectors, np.vstack([centres, outlier]))
    return assignments
