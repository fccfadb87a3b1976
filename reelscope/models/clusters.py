"""Engagement segments learned by k-means, as an alternative to fixed like-rate bands."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, hypot, lit, log, struct

from reelscope.operators.lineage import materialize

MAX_ITERATIONS = 100

Point = tuple[float, float]

_FEATURE_COLUMNS = ["like_level", "comment_level"]


def _assign_clusters(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    candidates = [
        struct(
            hypot(col("like_level") - like, col("comment_level") - comment).alias(
                "distance"
            ),
            lit(cluster_no).alias("cluster_no"),
            lit(like).alias("centre_like"),
            lit(comment).alias("centre_comment"),
        )
        for cluster_no, (like, comment) in enumerate(centroids)
    ]
    assigned = points.withColumn("nearest", array_min(array(*candidates)))
    return assigned.select(*points.columns, "nearest.*")


def _refine_centroids(
    points: DataFrame, centroids: list[Point], k: int, tolerance: float
) -> list[Point]:
    """Run Lloyd's algorithm until every centroid is the mean of a non-empty cluster.

    MLlib does not guarantee this. A missing cluster is reinitialized at the point farthest from its
    assigned centroid.
    """
    for _ in range(MAX_ITERATIONS):
        centroids = sorted(centroids)
        clusters = (
            _assign_clusters(points, centroids)
            .groupBy("cluster_no")
            .agg(
                struct(*map(avg, _FEATURE_COLUMNS)).alias("mean"),
                F.max(struct("distance", *_FEATURE_COLUMNS)).alias("farthest"),
                (
                    F.min(struct(*_FEATURE_COLUMNS)) < F.max(struct(*_FEATURE_COLUMNS))
                ).alias("divisible"),
            )
            .collect()
        )
        new_centroids = [tuple(cluster.mean) for cluster in clusters]
        farthest_points = [
            cluster.farthest for cluster in clusters if cluster.divisible
        ]
        max_shift = max(
            math.dist(centroids[cluster.cluster_no], cluster.mean)
            for cluster in clusters
        )
        if len(clusters) < k and farthest_points:
            new_centroids.append(tuple(max(farthest_points)[1:]))
        elif len(clusters) == len(centroids) and max_shift <= tolerance:
            return centroids
        centroids = new_centroids
    raise ArithmeticError(f"the clusters did not settle in {MAX_ITERATIONS} steps")


def cluster_by_engagement(
    videos: DataFrame, k: int = 3, tolerance: float = 0.005, seed: int = 42
) -> DataFrame:
    """Return each video's log like and comment rates with its assigned cluster and centroid.

    Clusters are numbered in centroid sort order. There are fewer than ``k`` clusters only if there
    are fewer than ``k`` distinct points.
    """
    points = materialize(
        videos.select(
            "video_id",
            log((col("likes") + 1.0) / col("views")).alias("like_level"),
            log(col("comments_count") / col("views")).alias("comment_level"),
        )
    )
    centroids = [(0.0, 0.0)]
    if not points.isEmpty():
        vectors = VectorAssembler(
            inputCols=_FEATURE_COLUMNS, outputCol="features"
        ).transform(points)
        # The default block solver fails when there are fewer points than clusters.
        k_means = KMeans(
            k=k, tol=tolerance, maxIter=MAX_ITERATIONS, seed=seed, solver="row"
        )
        initial_centroids = [
            tuple(centroid.tolist())
            for centroid in k_means.fit(vectors).clusterCenters()
        ]
        centroids = _refine_centroids(points, initial_centroids, k, tolerance)
    return _assign_clusters(points, centroids).drop("distance")
