"""Cluster rows with k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from traitlens.functions.sql import literal, quote, quote_all
from traitlens.operators.reshape import aggregate
from traitlens.runtime.literals import create_small_dataframe
from traitlens.runtime.storage import materialize
from traitlens.schema import ID

# Centroid distances below this are treated as zero to allow for floating-point error.
_ZERO_DISTANCE_TOLERANCE = 1e-12


def cluster_rows(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    key: str = ID,
    iterations: int = 20,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Cluster rows by their unscaled, non-null features.

    Returns each row's ``cluster`` and ``distance`` to its centroid, and the centroids with their
    cluster sizes. Each centroid is the exact mean of its cluster. All ``k`` clusters are non-empty
    if there are at least ``k`` distinct points.
    """
    spark = df.sparkSession
    points = materialize(
        df.selectExpr(quote(key), f"array({quote_all(features)}) AS point")
    )
    if points.isEmpty():
        assignments = points.selectExpr("*", "0 AS cluster")
    else:
        vectors = points.withColumn("features", array_to_vector("point"))
        # The block solver fails when it is given fewer than k initial centroids.
        k_means = KMeans(
            k=k, maxIter=iterations, seed=seed, solver="row", predictionCol="cluster"
        )
        assignments = k_means.fit(vectors).transform(vectors)
    centroids = _compute_centroids(assignments, len(features))
    # K-means can leave a cluster empty, especially when there are many duplicate points.
    while empty_clusters := set(range(k)) - {
        centroid.cluster for centroid in centroids
    }:
        candidates = _with_distance(assignments, centroids).filter(
            f"distance > {literal(_ZERO_DISTANCE_TOLERANCE)}"
        )
        farthest = candidates.selectExpr("max(struct(distance, point)).point").first()[
            0
        ]
        if farthest is None:
            break
        reassign_expr = (
            f"if(point = {_array_sql(farthest)}, {min(empty_clusters)}, cluster)"
        )
        assignments = assignments.withColumn("cluster", F.expr(reassign_expr))
        centroids = _compute_centroids(assignments, len(features))

    schema = ", ".join(
        ["cluster int", "size bigint", *(f"{quote(f)} double" for f in features)]
    )
    return (
        _with_distance(assignments, centroids).select(key, "cluster", "distance"),
        create_small_dataframe(
            spark, [(row.cluster, row.size, *row.centre) for row in centroids], schema
        ),
    )


def _compute_centroids(assignments: DataFrame, dimensions: int) -> list[Row]:
    """Collect cluster sizes and means, clamped to each cluster's range to limit rounding error."""
    coords = (f"point[{axis}]" for axis in range(dimensions))
    means = ", ".join(f"least(greatest(avg({x}), min({x})), max({x}))" for x in coords)
    return aggregate(
        assignments, ["cluster"], size="count(*)", centre=f"array({means})"
    ).collect()


def _with_distance(assignments: DataFrame, centroids: Sequence[Row]) -> DataFrame:
    centroid_expr = "point"
    for row in centroids:
        centroid_expr = (
            f"if(cluster = {row.cluster}, {_array_sql(row.centre)}, {centroid_expr})"
        )
    squared_diffs = f"zip_with(point, {centroid_expr}, (a, b) -> (a - b) * (a - b))"
    return assignments.selectExpr(
        "*", f"sqrt(aggregate({squared_diffs}, 0D, (a, b) -> a + b)) AS distance"
    )


def _array_sql(values: Sequence[float]) -> str:
    return f"array({', '.join(map(literal, values))})"
