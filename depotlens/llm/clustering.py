"""Exact k-means on integer vectors, using pairwise bisector tests.

A vector x is nearer to centroid b than to centroid a if and only if x . 2(b - a) > |b|^2 - |a|^2.
The normal and threshold of this test are precomputed for each pair of centroids. Every vector
starts at centroid 0 and each later centroid is compared with the nearest so far, so k - 1 sign
tests find the nearest centroid, and only that distance is computed.

All arithmetic is on integers, so results do not depend on partitioning or summation order. An
iteration is one scan in which each task keeps k partial sums; only those are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.llm.batches import arrow_schema, record_batch, save

LONG_MAX = (1 << 63) - 1
# Partial sums are split into digits of this many bits so Spark can add them without overflow.
DIGIT_BITS = 62
_SUM_COLUMNS = "cluster int, component int, place int, digit long"
_ASSIGNMENT_COLUMNS = "cluster int, distance long"


def _downcast_if_safe(values: np.ndarray) -> np.ndarray:
    """Cast to int64 if no bisector test or distance can overflow, otherwise to Python integers."""
    if np.abs(values).max(initial=0) < (LONG_MAX / (8 * values.shape[1])) ** 0.5:
        return values.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(values)


def _quantize(vectors: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    components = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)
    return _downcast_if_safe(np.floor(scale * components))


def _is_valid_embedding(dimensions: int, scale: int) -> Column:
    def is_finite(component: Column) -> Column:
        return (F.abs(component.cast("double") * scale) < float("inf")).eqNullSafe(True)

    return (F.size("embedding") == dimensions) & F.forall("embedding", is_finite)


@dataclass(frozen=True)
class Centroids:
    """One row of ``points`` per cluster, with each component x quantized to floor(scale * x)."""

    points: np.ndarray
    scale: int

    @property
    def dimensions(self) -> int:
        return self.points.shape[1]

    @cached_property
    def bisectors(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The normals and thresholds of each centroid's tests against all earlier centroids."""
        squared_norms = (self.points * self.points).sum(axis=1)
        return [
            (
                2 * (point - self.points[:cluster]),
                squared_norms[cluster] - squared_norms[:cluster],
            )
            for cluster, point in enumerate(self.points)
        ]

    def quantize(self, vectors: pa.Array) -> np.ndarray:
        return _quantize(vectors, self.dimensions, self.scale)

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of each vector's nearest centroid. Ties go to the lower index."""
        clusters = np.zeros(len(vectors), np.int32)
        for candidate, (normals, thresholds) in enumerate(self.bisectors[1:], start=1):
            margins = (
                np.einsum("vd,vd->v", vectors, normals[clusters]) - thresholds[clusters]
            )
            clusters[margins > 0] = candidate
        return clusters


def _update_centroids(centroids: Centroids, vectors: DataFrame) -> Centroids:
    """Move each centroid to the floored mean of its vectors. Empty clusters are unchanged."""
    shape = (len(centroids.points), centroids.dimensions + 1)
    schema = arrow_schema(_SUM_COLUMNS)

    def sum_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's per-cluster sums, with the vector count as an extra component."""
        sums = np.zeros(shape, object)
        for batch in batches:
            points = centroids.quantize(batch["embedding"])
            clusters = centroids.nearest(points)
            order = np.argsort(clusters)
            cluster_ids, starts, sizes = np.unique(
                clusters[order], return_index=True, return_counts=True
            )
            totals = np.add.reduceat(points[order], starts)
            sums[cluster_ids] += np.column_stack((totals, sizes)).astype(object)
        signs = np.sign(sums)
        remaining = np.abs(sums)
        place = 0
        while (indices := np.nonzero(remaining))[0].size:
            digits = (signs * (remaining % (1 << DIGIT_BITS)))[indices].astype(np.int64)
            yield record_batch([*indices, np.full(len(digits), place), digits], schema)
            remaining = remaining >> DIGIT_BITS
            place = place + 1

    partial_sums = vectors.select("embedding").mapInArrow(sum_clusters, _SUM_COLUMNS)
    partial_sums = partial_sums.groupBy("cluster", "component", "place")
    sums = np.zeros(shape, object)
    for row in partial_sums.agg(
        F.expr("sum(CAST(digit AS decimal(28))) AS digit")
    ).collect():
        sums[row.cluster, row.component] += int(row.digit) << DIGIT_BITS * row.place
    totals, sizes = sums[:, :-1], sums[:, -1:]
    means = np.where(sizes > 0, totals // np.maximum(sizes, 1), centroids.points)
    return Centroids(_downcast_if_safe(means), centroids.scale)


def fit_centroids(
    vectors: DataFrame,
    dimensions: int,
    k: int = 8,
    iterations: int = 10,
    scale: int = 1024,
    seed: int = 0,
) -> Centroids:
    """Run Lloyd's algorithm over all (vec_id, embedding) rows.

    A vector is valid if it has ``dimensions`` components, all non-null and finite after scaling;
    other vectors are ignored. Rows are not deduplicated. Centroids are initialized from the ``k``
    vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order; null ids sort last, and
    ties go to the smaller vector. With fewer than ``k`` vectors there is one centroid per vector,
    so an empty table yields none.
    """
    if min(k, dimensions) < 1:
        raise ValueError("clustering needs at least one centroid and one dimension")
    valid_vectors = save(
        vectors.filter(_is_valid_embedding(dimensions, scale)).select(
            "vec_id", "embedding"
        )
    )
    id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    hashed_df = valid_vectors.rows.select(id_hash.alias("draw"), "embedding")
    initial_rows = (
        hashed_df.orderBy(F.asc_nulls_last("draw"), "embedding").limit(k).collect()
    )
    initial_vectors = pa.array(
        [row.embedding for row in initial_rows], pa.list_(pa.float64())
    )
    centroids = Centroids(_quantize(initial_vectors, dimensions, scale), scale)
    for _ in range(iterations):
        previous = centroids
        centroids = _update_centroids(centroids, valid_vectors.rows)
        if np.array_equal(previous.points, centroids.points):
            break
    valid_vectors.discard()
    return centroids


def assign_clusters(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Keep rows with a valid ``embedding``; add the nearest ``cluster`` and squared ``distance``.

    Ties go to the lower cluster id. A distance that overflows 64 bits is null, but its cluster is
    still exact. Duplicate rows and rows with a null id are kept, and existing ``cluster`` and
    ``distance`` columns are overwritten. The result is empty if there are no centroids.
    """
    schema = arrow_schema(_ASSIGNMENT_COLUMNS)

    def assign(embeddings: pa.Array) -> pa.Array:
        points = centroids.quantize(embeddings)
        clusters = centroids.nearest(points)
        residuals = points - centroids.points[clusters]
        distances = np.einsum("vd,vd->v", residuals, residuals)
        nullable_distances = pa.array(
            np.minimum(distances, LONG_MAX).astype(np.int64), mask=distances > LONG_MAX
        )
        return record_batch([clusters, nullable_distances], schema).to_struct_array()

    is_assignable = _is_valid_embedding(centroids.dimensions, centroids.scale) & F.lit(
        len(centroids.points) > 0
    )
    assignment = F.arrow_udf(assign, _ASSIGNMENT_COLUMNS)("embedding")
    return vectors.filter(is_assignable).withColumns(
        {name: assignment[name] for name in schema.names}
    )


def describe_clusters(assignments: DataFrame, centroids: Centroids) -> DataFrame:
    """Return one (cluster, centroid, size, cluster_inertia, inertia) row per centroid.

    ``centroid`` holds the components as comma-separated decimal integers. ``cluster_inertia`` sums
    the distances within the cluster and ``inertia`` across all clusters; each is null if it
    overflows 64 bits.
    """
    centroid_strings = [
        ",".join(map(str, point)) for point in centroids.points.tolist()
    ]
    centroid_table = pa.table(
        [range(len(centroid_strings)), centroid_strings],
        arrow_schema("cluster int, centroid string"),
    )
    distance_sql = f"nvl(CAST(distance AS decimal(20)), {LONG_MAX + 1})"
    totals_df = assignments.groupBy("cluster").agg(
        F.count("*").alias("n"), F.expr(f"sum({distance_sql}) AS total")
    )
    return (
        assignments.sparkSession.createDataFrame(centroid_table)
        .join(totals_df, "cluster", "left")
        .selectExpr(
            "cluster",
            "centroid",
            "nvl(n, 0) AS size",
            "try_cast(nvl(total, 0) AS long) AS cluster_inertia",
            "try_cast(sum(nvl(total, 0)) OVER () AS long) AS inertia",
        )
    )
