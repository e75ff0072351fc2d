"""Exact k-means accelerated by per-vector lower bounds, relaxed by less than the centroid drift.

A vector skips the full centroid scan while the distance to its own centroid is below its lower
bound on the distance to all others (Hamerly, SDM 2010). When a centroid moves, a cluster's bounds
decrease only by the maximum distance reduction to any point in that cluster's bounding sphere
(based on Rysavy and Hamerly, SDM 2016).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from marketlens.llm import documents
from marketlens.llm.points import (
    as_matrix,
    take_first_points,
    quantize_valid_vectors,
    squared_norms,
)
from marketlens.operators.keyed import aggregate
from marketlens.sources.scratch import Scratch, write_temp_table

# Relative slack on floating-point bounds, so that rounding errors never affect an assignment.
_SAFETY_MARGIN = 1e-6
_DISTANCES_PER_BATCH = 1 << 20


@dataclass(frozen=True, eq=False)
class KMeansResult:
    """The integer ``centroids`` and the clustered input rows.

    In ``members``, ``embedding`` is replaced by ``cluster`` and the squared ``distance``.
    ``scanned`` counts the vectors that needed a full scan in each assignment step but the last.
    """

    centroids: np.ndarray
    members: DataFrame
    scanned: list[int]


def cluster_vectors(
    vectors: DataFrame,
    dimension: int,
    clusters: int,
    iterations: int = 5,
    scale: float = 256,
    seed: int = 0,
) -> KMeansResult:
    """Run Lloyd's k-means in exact integer arithmetic on floor(scale * x) of ``embedding``.

    The initial centroids are the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``. Null IDs
    sort last and duplicate IDs are ordered by value. With fewer vectors than ``clusters``, there is
    one cluster per vector (none for an empty table). Each iteration assigns every vector, breaking
    ties by lowest cluster index, and moves each non-empty cluster's centroid to the floor of its
    mean. A final assignment step follows the last iteration.

    Vectors are dropped if they are null, do not have ``dimension`` components, or contain a null,
    NaN or infinity. Duplicate rows are each counted. Existing ``cluster`` and ``distance`` columns
    are overwritten. Vectors are never shuffled: each pass reads the table that the previous pass
    wrote to shared storage.
    """
    if clusters < 1 or dimension < 1:
        raise ValueError("clustering needs a cluster and a dimension")
    unassigned = quantize_valid_vectors(vectors, dimension, scale).select(
        col("row").dropFields("embedding").alias("row"),
        "point",
        lit(0).alias("cluster"),
        lit(0.0).alias("bound"),
    )
    with Scratch(vectors.sparkSession, "centroids") as scratch:
        points, scan_counts = scratch.save(unassigned), []
        sample_key = f"sha2('{seed}:' || row.vec_id, 256)"
        move = Move.to_start(take_first_points(points, sample_key, clusters, dimension))
        for _ in range(iterations):
            previous_points, points = points, scratch.save(
                _reassign_points(points, move)
            )
            scratch.drop(previous_points)
            means, radii, num_scanned = _summarize_clusters(points, move.centroids)
            move = Move.between(move.centroids, means, radii)
            scan_counts.append(num_scanned)
        members = documents.unwrap_rows(
            _reassign_points(points, move), cluster="cluster", distance="distance"
        )
        return KMeansResult(
            move.centroids, write_temp_table(members, "clusters"), scan_counts
        )


def with_clusters(
    vectors: DataFrame, centroids: np.ndarray, scale: float = 256
) -> DataFrame:
    """Add each vector's nearest ``cluster`` among ``centroids`` and its squared ``distance``.

    Assigns new vectors to an existing clustering with the same ``scale`` in a single pass. Invalid
    vectors, ties, duplicate rows, column name collisions and empty tables are handled as in
    :func:`cluster_vectors`.
    """
    if not centroids.size:
        raise ValueError("there is no centroid to assign the vectors to")
    points = quantize_valid_vectors(vectors, centroids.shape[1], scale)
    unassigned = points.selectExpr("*", "0 AS cluster", "0D AS bound")
    assigned = _reassign_points(unassigned, Move.to_start(centroids))
    return documents.unwrap_rows(assigned, cluster="cluster", distance="distance")


@dataclass(frozen=True, eq=False)
class Move:
    """Updated ``centroids`` and the per-cluster values needed to update the distance bounds.

    ``approach`` and ``squared_approach`` are upper bounds on the reduction in distance and squared
    distance from a cluster member to any other centroid. ``clearance`` is the distance from the
    cluster's centroid to the nearest other centroid.
    """

    centroids: np.ndarray
    approach: np.ndarray
    squared_approach: np.ndarray
    clearance: np.ndarray

    @classmethod
    def to_start(cls, centroids: np.ndarray) -> "Move":
        return cls.between(centroids, centroids, np.zeros(len(centroids)))

    @classmethod
    def between(cls, old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> "Move":
        """Build the update, given that cluster i lies within ``radii[i]`` of ``old[i]``."""
        stats = np.zeros((3, len(old)))
        for i, radius in enumerate(radii):
            is_other = np.arange(len(old)) != i
            reductions, squared_reductions = max_distance_reductions(
                old[is_other], new[is_other], old[i], radius
            )
            distances = np.sqrt(squared_norms(new[is_other] - new[i]))
            stats[:, i] = (
                reductions.max(initial=0),
                squared_reductions.max(initial=0),
                distances.min(initial=np.inf),
            )
        return cls(new, *stats)

    def assign(
        self, points: np.ndarray, cluster: np.ndarray, bound: np.ndarray
    ) -> dict:
        """Return each point's new ``cluster``, ``distance``, ``bound`` and ``is_scanned`` flag."""
        distance = squared_norms(points - self.centroids[cluster])
        upper_bound = np.sqrt(distance) * (1 + _SAFETY_MARGIN)
        bound = (1 - _SAFETY_MARGIN) * np.maximum.reduce(
            [
                bound - self.approach[cluster],
                np.sqrt(np.maximum(bound**2 - self.squared_approach[cluster], 0)),
                self.clearance[cluster] - upper_bound,
            ]
        )
        cluster = cluster.copy()
        is_scanned = upper_bound >= bound
        scan_rows = np.flatnonzero(is_scanned)
        batch_size = max(1, _DISTANCES_PER_BATCH // len(self.centroids))
        for rows in np.split(scan_rows, range(batch_size, len(scan_rows), batch_size)):
            cluster[rows], distance[rows], bound[rows] = self._scan(points[rows])
        return {
            "cluster": cluster,
            "distance": distance,
            "bound": bound,
            "is_scanned": is_scanned,
        }

    def _scan(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nearest centroid, its squared distance and a second-nearest distance bound."""
        squared_distances = (
            squared_norms(self.centroids) - 2 * points @ self.centroids.T
        )
        squared_distances += squared_norms(points)[:, None]
        rows = np.arange(len(points))
        nearest = squared_distances.argmin(axis=1)
        others = squared_distances.astype(float)
        others[rows, nearest] = np.inf
        return (
            nearest,
            squared_distances[rows, nearest],
            (1 - _SAFETY_MARGIN) * np.sqrt(others.min(axis=1)),
        )


def max_distance_reductions(
    old: np.ndarray, new: np.ndarray, centre: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Bound how much each move can reduce the distance and squared distance to a point in a ball.

    The problem reduces to the plane containing the move and the ball's centre. Taking the move's
    midpoint as the origin, let ``projection`` be a point's component along the move and ``angle``
    its angle to the move. The squared distance decreases by 2 * drift * projection. The old and new
    distances sum to at least twice the distance from the midpoint, so the distance decreases by at
    most drift * cos(angle). The minimum angle over the ball is attained at a tangent.
    """
    displacements = (new - old).astype(float)
    to_centre = centre - (old + new) / 2
    drift = np.sqrt(squared_norms(displacements))
    centre_distance = np.sqrt(squared_norms(to_centre))
    projection = np.einsum("ij,ij->i", displacements, to_centre) / np.where(
        drift > 0, drift, 1
    )
    radius = radius + _SAFETY_MARGIN * (radius + centre_distance)
    perpendicular = np.sqrt(np.maximum(centre_distance**2 - projection**2, 0))
    half_angle = np.arctan2(
        radius, np.sqrt(np.maximum(centre_distance**2 - radius**2, 0))
    )
    angle = np.where(
        radius < centre_distance, np.arctan2(perpendicular, projection) - half_angle, 0
    )
    cosine = np.maximum(np.cos(np.maximum(angle, 0)), 0)
    return drift * cosine, 2 * drift * np.maximum(projection + radius, 0)


def _reassign_points(points: DataFrame, move: Move) -> DataFrame:
    @arrow_udf("cluster int, distance long, bound double, is_scanned boolean")
    def assign(point: pa.Array, cluster: pa.Array, bound: pa.Array) -> pa.Array:
        matrix = as_matrix(point, move.centroids.shape[1])
        assignments = move.assign(matrix, cluster.to_numpy(), bound.to_numpy())
        return pa.record_batch(assignments).to_struct_array()

    assignment_col = assign.asNondeterministic()("point", "cluster", "bound")
    return points.select("row", "point", assignment_col.alias("found")).select(
        "row", "point", "found.*"
    )


def _summarize_clusters(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Compute cluster means, radii and the scanned vector count using partial aggregation."""
    components = points.selectExpr(
        "cluster", "distance", "is_scanned", "posexplode(point) AS (place, value)"
    )
    stats = aggregate(
        components,
        ["cluster", "place"],
        total="sum(value)",
        members="count(*)",
        farthest="max(distance)",
        scans="count_if(is_scanned AND place = 0)",
    ).toArrow()
    cluster, dim_idx, total, count, max_distance, scan_counts = (
        column.to_numpy() for column in stats.columns
    )
    means = centroids.copy()
    radii = np.zeros(len(centroids))
    means[cluster, dim_idx], radii[cluster] = total // count, np.sqrt(max_distance)
    return means, radii, int(scan_counts.sum())
