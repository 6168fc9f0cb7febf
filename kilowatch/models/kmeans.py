"""Deterministic k-means with multiple k-means++ initialisations.

Spark ML's `KMeans` uses a single initialisation, which often converges to a poor local optimum
and depends on partitioning. This module runs 100 initialisations in shared passes over the full
dataset, then iterates the best one to convergence. Random draws are derived from key hashes, so
they are independent of partitioning. Only centers and aggregates are collected to the driver.
"""

import logging
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.expressions import sql_double

# Pickle this module by value so its code is shipped to executors with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

_NUM_STARTS = 100
_MAX_ITERATIONS = 100
# Iterate all starts until the relative improvement in the lowest cost falls below this value.
_MIN_IMPROVEMENT = 1e-3
_ROWS_PER_BATCH = 2048
_CANDIDATES_SCHEMA = "start bigint, speed double, point array<double>"


def _array_sql(values: np.ndarray) -> str:
    items = map(_array_sql if values.ndim > 1 else sql_double, values)
    return f"array({', '.join(items)})"


def _squared_distance_sql(vector_col: str, point_sql: str) -> str:
    squared_diffs = f"zip_with({vector_col}, {point_sql}, (a, b) -> (a - b) * (a - b))"
    return f"aggregate({squared_diffs}, 0D, (total, square) -> total + square)"


def _nearest_center(vector_col: str, centers: np.ndarray) -> Column:
    """Return the index of the nearest center, breaking ties by lowest index."""
    candidate = f"struct({_squared_distance_sql(vector_col, 'center')} AS distance, place AS place)"
    candidates = f"transform({_array_sql(centers)}, (center, place) -> {candidate})"
    return F.expr(f"array_min({candidates}).place")


def _mean_vector(vector_col: str, num_dims: int) -> Column:
    return F.expr(
        "array("
        + ", ".join(f"avg({vector_col}[{dim}])" for dim in range(num_dims))
        + ")"
    )


def _with_squared_distances(
    centers: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield chunks with their points and squared distances, indexed by (row, start, center)."""
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch.slice(offset, _ROWS_PER_BATCH)
            points = chunk["point"].flatten().to_numpy().reshape(len(chunk), -1)
            partial_dists = (centers**2).sum(axis=2) - 2 * np.tensordot(
                points, centers, (1, 2)
            )
            yield chunk, points, (
                partial_dists + (points**2).sum(axis=1)[:, None, None]
            ).clip(min=0)


def _sample_center_candidates(
    centers: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample one point per start and chunk, weighted by squared distance to the nearest center."""
    for chunk, points, sq_dists in _with_squared_distances(centers, batches):
        draws = chunk["draws"].flatten().to_numpy().reshape(len(chunk), -1)
        priorities = (sq_dists.min(axis=2) if centers.size else 1.0) / -np.log(draws)
        candidates = {
            "speed": priorities.max(axis=0),
            "point": points[priorities.argmax(axis=0)].tolist(),
        }
        yield pa.record_batch({"start": np.arange(_NUM_STARTS)} | candidates)


def _init_centers(points_df: DataFrame, num_dims: int, k: int) -> np.ndarray:
    centers = np.empty((_NUM_STARTS, 0, num_dims))
    for step in range(k):
        draw_sql = (
            f"(shiftrightunsigned(xxhash64(key, {step}, start), 24) + 0.5D) / {2**40}"
        )
        sampled_df = (
            points_df.selectExpr(
                "point",
                f"transform(sequence(1, {_NUM_STARTS}), start -> {draw_sql}) draws",
            )
            .mapInArrow(partial(_sample_center_candidates, centers), _CANDIDATES_SCHEMA)
            .groupBy("start")
            .agg(F.max(F.struct("speed", "point")).point)
        )
        new_centers = np.array([[point] for _, point in sorted(sampled_df.collect())])
        centers = np.concatenate([centers, new_centers], axis=1)
    return centers


def _partial_cluster_stats(
    centers: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's cost, point count and vector sum per start and center, flattened."""
    totals = np.zeros((*centers.shape[:2], centers.shape[2] + 2))
    for _, points, sq_dists in _with_squared_distances(centers, batches):
        membership = sq_dists.argmin(axis=2, keepdims=True) == np.arange(
            centers.shape[1]
        )
        totals[..., 0] += (sq_dists * membership).sum(axis=0)
        totals[..., 1] += membership.sum(axis=0)
        totals[..., 2:] += np.tensordot(membership, points, (0, 0))
    yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})


def _fit_best_centers(points_df: DataFrame, num_dims: int, k: int) -> np.ndarray:
    centers = _init_centers(points_df, num_dims, k)
    best_cost = np.inf
    while True:
        partials_df = points_df.mapInArrow(
            partial(_partial_cluster_stats, centers), "cell long, total double"
        )
        totals_table = (
            partials_df.groupBy("cell").sum("total").toArrow().sort_by("cell")
        )
        totals = totals_table[1].to_numpy().reshape(_NUM_STARTS, k, -1)
        costs = totals[..., 0].sum(axis=1)
        sizes = totals[..., 1:2]
        centers = np.where(sizes > 0, totals[..., 2:] / sizes.clip(min=1), centers)
        if not costs.min() < best_cost * (1 - _MIN_IMPROVEMENT):
            # Treat floating-point differences from summation order as ties; pick the first start.
            return centers[np.argmax(costs <= costs.min() * (1 + 1e-9) + 1e-12)]
        best_cost = costs.min()


def assign_clusters(
    df: DataFrame, key_col: str, vector_col: str, num_dims: int, k: int
) -> DataFrame:
    """Add `cluster_no` and the `distance` to the cluster centroid. Checkpoint `df` first.

    Clusters are numbered from 1, ordered by their minimum `key_col` value. There are fewer than
    `k` clusters if the data has fewer than `k` distinct vectors.
    """
    if df.isEmpty():
        return df.selectExpr("*", "int(NULL) AS cluster_no", "double(NULL) AS distance")
    means = _fit_best_centers(
        df.select(key_col, vector_col).toDF("key", "point"), num_dims, k
    )
    for _ in range(_MAX_ITERATIONS):
        centers = means
        assigned_df = df.withColumn("_center", _nearest_center(vector_col, centers))
        clusters = (
            assigned_df.groupBy("_center")
            .agg(F.min(key_col), _mean_vector(vector_col, num_dims))
            .collect()
        )
        means = np.array([mean for _, _, mean in sorted(clusters)])
        if means.shape == centers.shape and np.allclose(
            means, centers, rtol=0, atol=1e-6
        ):
            break
    else:
        log.warning(
            "the clusters were still moving after %d iterations", _MAX_ITERATIONS
        )

    center_indices, _, means = zip(*sorted(clusters, key=lambda cluster: cluster[1]))
    centroid_sql = f"{_array_sql(np.array(means))}[cluster_no - 1]"
    return (
        assigned_df.withColumn("_order", F.lit(list(center_indices)))
        .withColumn("cluster_no", F.expr("int(array_position(_order, _center))"))
        .withColumn(
            "distance",
            F.expr(f"sqrt({_squared_distance_sql(vector_col, centroid_sql)})"),
        )
        .drop("_order", "_center")
    )
