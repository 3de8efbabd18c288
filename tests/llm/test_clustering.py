"""Test integer k-means against a brute-force reference implementation using Python integers."""

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from depotlens.llm import clustering, queries
from tests.llm.corpora import read_rows, with_conflicting_columns
from tests.support import assert_matches_sql_definition, assert_rows_equal, rows_of


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def format_point(point):
    return ",".join(map(str, point))


def is_finite(component):
    return component is not None and math.isfinite(component)


def nearest(vector, centroids):
    distances = [
        sum((x - c) ** 2 for x, c in zip(vector, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_k_means(rows, dimensions, k, iterations, seed):
    """Return the centroids and an (id, cluster, squared distance) tuple for each valid row."""
    valid_rows = [
        (key, [math.floor(1024 * x) for x in vector])
        for key, vector in rows
        if len(vector or ()) == dimensions and all(map(is_finite, vector))
    ]
    hash_ordered = sorted(
        (sha256(f"{seed}:{key}") if key is not None else "z", v)
        for key, v in valid_rows
    )
    centroids = [vector for _, vector in hash_ordered[:k]]
    for _ in range(iterations):
        clusters = [[] for _ in centroids]
        for _, vector in valid_rows:
            clusters[nearest(vector, centroids)[0]].append(vector)
        centroids = [
            [sum(column) // len(members) for column in zip(*members)] or centroid
            for members, centroid in zip(clusters, centroids)
        ]
    return centroids, [(key, *nearest(vector, centroids)) for key, vector in valid_rows]


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.table([[row[n] for row in rows] for n in range(2)], schema)
    )


def null_on_overflow(value):
    return value if value < 2**63 else None


RNG = random.Random(5)
# A coarse grid produces many duplicate vectors and many that are equidistant from two centroids.
TIED_POINTS = [(n, [RNG.randint(-2, 2) / 1024 for _ in range(3)]) for n in range(200)]
INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [0.0] * 4,
    [0.0, None, 0.0],
    [math.nan, 0, 0],
    [0, 0, -math.inf],
]
CASES = {
    "ties": TIED_POINTS,
    "odd": [
        *TIED_POINTS[:40],
        TIED_POINTS[0],
        (1, [0.5, -0.0004, 7]),
        (None, [3, 3, 3]),
        *enumerate(INVALID_VECTORS),
    ],
    "all equal": [(n, [0.25, -0.25, 0]) for n in range(9)],
    "fewer than k": [(None, [1, 1, 1]), (None, [0, 1, 1]), TIED_POINTS[0]],
    "huge": [
        *TIED_POINTS[:20],
        *((50 + n, [(-1) ** n * 10.0 ** (3 * n), 3e38, 1]) for n in range(12)),
    ],
    "none usable": list(enumerate(INVALID_VECTORS)),
    "empty": [],
}


@pytest.mark.parametrize("case", CASES)
def test_clusters_match_reference(spark, case):
    points, expected = reference_k_means(
        CASES[case], dimensions=3, k=5, iterations=3, seed=1
    )
    df = with_conflicting_columns(
        embeddings(spark, CASES[case]), "cluster", "distance", "draw"
    )
    centroids = clustering.fit_centroids(
        df.repartition(3), 3, k=5, iterations=3, seed=1
    )
    assert centroids.points.tolist() == points

    assignments = clustering.assign_clusters(df, centroids)
    assert assignments.columns == df.columns
    actual = assignments.select("vec_id", "cluster", "distance")
    assert_rows_equal(
        actual,
        [
            (key, cluster, null_on_overflow(distance))
            for key, cluster, distance in expected
        ],
    )
    distances = [
        [d for _, cluster, d in expected if cluster == n] for n in range(len(points))
    ]
    total_inertia = null_on_overflow(sum(map(sum, distances)))
    assert_rows_equal(
        clustering.describe_clusters(assignments, centroids),
        [
            (
                n,
                format_point(points[n]),
                len(d),
                null_on_overflow(sum(d)),
                total_inertia,
            )
            for n, d in enumerate(distances)
        ],
    )


def test_nearest_breaks_ties_by_lowest_centroid_index():
    centroids = clustering.Centroids(np.array([[9, 9], [2, 0], [0, 2], [2, 0]]), 1)
    assert centroids.nearest(np.array([[1, 1], [2, 0], [0, 1], [9, 8]])).tolist() == [
        1,
        1,
        2,
        0,
    ]


def test_report_matches_reference_on_sample_data(spark, data_dir):
    folder = data_dir / "sf0.01"
    rows = read_rows(folder, "embeddings", "vec_id", "embedding")
    points, expected = reference_k_means(
        rows, dimensions=64, k=8, iterations=10, seed=3
    )
    inertias = [sum(d for _, cluster, d in expected if cluster == n) for n in range(8)]
    digests = [sha256(format_point(point)) for point in points]
    report = queries.embedding_clusters(spark, str(folder))
    assert_matches_sql_definition(report, folder, "embedding_clusters")
    assert sorted(rows_of(report)) == [
        (key, n, distance, inertias[n], sum(inertias), digests[n])
        for key, n, distance in sorted(expected)
    ]
