"""K-means clustering of windows by RMS voltage, noise level and SNR, to find the fleet's typical operating states."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavegrade.functions.grading import stddev_or_zero
from wavegrade.models.training import build_assembler, repartition_deterministically
from wavegrade.schemas import WINDOW_KEY
from wavegrade.session import cached, materialize
from wavegrade.sources import files

FEATURES = ("rms_voltage", "noise_level", "snr_db")

_MAX_ITERATIONS = 100
_CONVERGENCE_FRACTION = 0.002
_DISTANCE_TOLERANCE = 1e-9

Point = tuple[float, ...]


class Cluster(NamedTuple):
    """A cluster's centroid, in standardised feature space, and its window count."""

    centre: Point
    size: int


def cluster_windows(
    metrics: DataFrame, location: str, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each window's ``cluster_id`` and its ``distance`` to that centroid in standardised feature space.

    Produces ``num_clusters`` non-empty clusters, unless there are fewer distinct points. The centroids, in both
    standardised and original units, and the cluster sizes are written to ``clusters.json`` under ``location``.
    """
    windows = materialize(metrics.select(*WINDOW_KEY, *FEATURES))
    feature_stats = dict(
        zip(FEATURES, windows.agg(*map(_mean_and_stddev, FEATURES)).first())
    )
    standardised = windows.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in feature_stats.items()
        }
    )
    assignment_centroids, clusters = (
        ([], [])
        if windows.isEmpty()
        else _refine_centroids(
            standardised, _fit_kmeans(standardised, num_clusters, seed), num_clusters
        )
    )
    cluster_summaries = [
        {
            "cluster_id": cluster_id,
            "size": size,
            "centre": dict(zip(FEATURES, centroid)),
            "centre_in_units": {
                name: mean + value * stddev
                for value, (name, (mean, stddev)) in zip(
                    centroid, feature_stats.items()
                )
            },
        }
        for cluster_id, (centroid, size) in enumerate(clusters)
    ]
    files.write_note(
        metrics.sparkSession, f"{location}/clusters.json", cluster_summaries
    )
    distances = _centroid_distances([cluster.centre for cluster in clusters])
    labelled = standardised.withColumn(
        "cluster_id", _nearest_centroid(assignment_centroids)
    )
    return labelled.select(
        *WINDOW_KEY, "cluster_id", F.get(distances, "cluster_id").alias("distance")
    )


def _mean_and_stddev(name: str) -> Column:
    return F.struct(
        F.avg(name), stddev_or_zero(F.stddev_pop(name), F.min(name), F.max(name))
    )


def _centroid_distances(centroids: Sequence[Point]) -> Column:
    def euclidean_distance(centroid: Point) -> Column:
        deltas = [F.col(name) - value for name, value in zip(FEATURES, centroid)]
        return F.sqrt(sum(delta * delta for delta in deltas))

    return F.array(*map(euclidean_distance, centroids)).cast("array<double>")


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    distances = _centroid_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _fit_kmeans(standardised: DataFrame, num_clusters: int, seed: int) -> list[Point]:
    vectors = (
        build_assembler(FEATURES)
        .transform(repartition_deterministically(standardised, FEATURES))
        .select("features")
    )
    with cached(vectors):
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=3, maxIter=_MAX_ITERATIONS, tol=1e-3
        ).fit(vectors)
    return sorted(tuple(centroid.tolist()) for centroid in model.clusterCenters())


def _refine_centroids(
    standardised: DataFrame, centroids: list[Point], num_clusters: int
) -> tuple[list[Point], list[Cluster]]:
    """Iterate until assignments converge; return the centroids used for assignment and the resulting clusters.

    Spark's k-means stops when the centroids barely move, and may leave a cluster empty. Here an empty cluster is
    reinitialised from the window farthest from its centroid.
    """
    previous: tuple[list[Point], list[Cluster]] | None = None
    for _ in range(_MAX_ITERATIONS):
        distance = F.array_min(_centroid_distances(centroids))
        is_reassigned = (
            F.col("cluster") != _nearest_centroid(previous[0])
            if previous
            else F.lit(True)
        )
        cluster_stats = sorted(
            standardised.withColumn("cluster", _nearest_centroid(centroids))
            .groupBy("cluster")
            .agg(
                F.array(*map(F.avg, FEATURES)).alias("mean"),
                F.count("*").alias("size"),
                F.count_if(is_reassigned).alias("moved"),
                F.max(F.array(distance, *FEATURES)).alias("farthest"),
            )
            .collect()
        )
        if previous and sum(
            row.moved for row in cluster_stats
        ) <= _CONVERGENCE_FRACTION * sum(row.size for row in cluster_stats):
            return previous
        previous = [centroids[row.cluster] for row in cluster_stats], [
            Cluster(tuple(row.mean), row.size) for row in cluster_stats
        ]
        centroids = [cluster.centre for cluster in previous[1]]
        max_distance, *farthest_point = max(row.farthest for row in cluster_stats)
        if len(centroids) < num_clusters and max_distance > _DISTANCE_TOLERANCE:
            previous, centroids = None, [*centroids, tuple(farthest_point)]
    if previous is None:
        raise RuntimeError(
            f"could not fill {num_clusters} clusters in {_MAX_ITERATIONS} steps"
        )
    return previous
