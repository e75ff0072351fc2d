"""Synthetic embeddings and reference implementations of the embedding operators."""

import hashlib
import math

import numpy as np

from marketlens.sources.tables import create_local_df

Vector = tuple[int | None, list[float | None] | None]


def make_vector_df(spark, rows: list[Vector]):
    return create_local_df(spark, rows, "vec_id long, embedding array<double>")


def make_edge_case_vectors(count: int, dimension: int, seed: int = 0) -> list[Vector]:
    """Build low-precision vectors with many ties, a third of them identical, plus invalid ones."""
    samples = np.random.default_rng(seed).integers(-3, 4, (count, dimension)) / 100
    samples[::3] = samples[0]
    rows: list[Vector] = [
        (7 * i - 50, vector) for i, vector in enumerate(samples.tolist())
    ]
    padding = [0.5] * (dimension - 1)
    invalid_vectors = [None, [], padding, padding * 2 + [1.0] * 2]
    invalid_vectors += [
        [invalid_value, *padding]
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    return [
        *rows,
        *rows[:2],
        (rows[1][0], rows[5][1]),
        (None, rows[4][1]),
        (2**62, [-1e5, *padding]),
        *((-100 - i, vector) for i, vector in enumerate(invalid_vectors)),
    ]


def to_integer_points(
    rows: list[Vector], dimension: int
) -> tuple[list[int | None], np.ndarray]:
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == dimension
        and None not in vector
        and np.isfinite(vector).all()
    ]
    return [vec_id for vec_id, _ in valid_rows], np.array(
        [point for _, point in valid_rows]
    )


def take_points_by_key(keys: list, points: np.ndarray, count: int) -> np.ndarray:
    ranked = sorted(
        (key is None, key, point) for key, point in zip(keys, points.tolist())
    )
    return np.array([point for *_, point in ranked[:count]])


def run_lloyd_kmeans(points: np.ndarray, centroids: np.ndarray, iterations: int):
    """Run Lloyd's algorithm with full scans.

    Return the final centroids and each point's cluster assignment and squared distance.
    """
    centroids = centroids.copy()
    for iteration in range(iterations + 1):
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = sq_distances.argmin(axis=1)
        if iteration == iterations:
            return centroids, assignments, sq_distances.min(axis=1)
        for cluster in set(assignments):
            centroids[cluster] = (
                points[assignments == cluster].sum(axis=0)
                // (assignments == cluster).sum()
            )


def reference_pq_codes(
    rows: list[Vector], dimension: int, parts: int, size: int, iterations: int
):
    """Return the product quantization codebooks and (id, code, error) for each valid row."""
    ids, points = to_integer_points(rows, dimension)
    subspaces = zip(
        np.hsplit(points, parts),
        np.hsplit(take_points_by_key(ids, points, size), parts),
    )
    codebooks, codes, errors = map(
        np.array,
        zip(*(run_lloyd_kmeans(*subspace, iterations) for subspace in subspaces)),
    )
    return codebooks, list(
        zip(ids, map(bytes, codes.T.tolist()), errors.sum(axis=0).tolist())
    )


def reference_clusters(
    rows: list[Vector], dimension: int, num_clusters: int, iterations: int, seed: int
):
    """Return the centroids and (id, cluster, squared distance) for each valid row."""
    ids, points = to_integer_points(rows, dimension)
    sample_keys = [
        (
            None
            if vec_id is None
            else hashlib.sha256(f"{seed}:{vec_id}".encode()).hexdigest()
        )
        for vec_id in ids
    ]
    centroids, assignments, sq_distances = run_lloyd_kmeans(
        points, take_points_by_key(sample_keys, points, num_clusters), iterations
    )
    return centroids, list(zip(ids, assignments.tolist(), sq_distances.tolist()))
