"""Tests for k-means clustering against full-scan Lloyd's algorithm, and for its distance bounds."""

import numpy as np
import pytest

from marketlens.llm.centroids import (
    Move,
    max_distance_reductions,
    cluster_vectors,
    with_clusters,
)
from tests.llm.corpora import check_and_collect_rows, sort_rows, add_conflicting_columns
from tests.llm.embeddings import (
    make_edge_case_vectors,
    reference_clusters,
    make_vector_df,
)
from tests.support import collect_sorted


@pytest.mark.parametrize(("count", "clusters"), [(500, 12), (6, 40), (30, 1)])
def test_clusters_match_reference_on_edge_cases(spark, count, clusters):
    rows = make_edge_case_vectors(count, 3)
    vectors = add_conflicting_columns(
        make_vector_df(spark, rows), "cluster", "distance", "point", "bound"
    )
    result = cluster_vectors(vectors.repartition(5), 3, clusters, iterations=3, seed=4)
    centroids, members = reference_clusters(rows, 3, clusters, iterations=3, seed=4)
    assert np.array_equal(result.centroids, centroids)
    assert check_and_collect_rows(
        result.members, "vec_id", "cluster", "distance"
    ) == sort_rows(members)


def test_assigns_vectors_to_given_centroids(spark):
    rows = make_edge_case_vectors(200, 3)
    centroids, members = reference_clusters(rows, 3, 12, iterations=2, seed=4)
    vectors = add_conflicting_columns(
        make_vector_df(spark, rows), "cluster", "distance", "point", "bound"
    )
    assigned_df = with_clusters(vectors, np.array(centroids))
    assert check_and_collect_rows(
        assigned_df, "vec_id", "cluster", "distance"
    ) == sort_rows(members)
    assert with_clusters(make_vector_df(spark, []), np.array(centroids)).collect() == []


def test_bounds_prune_most_scans_for_well_separated_clusters(spark):
    rng = np.random.default_rng(5)
    points = np.repeat(rng.normal(size=(30, 16)), 40, axis=0) + rng.normal(
        0, 0.03, (1200, 16)
    )
    rows = list(enumerate(points.tolist()))
    result = cluster_vectors(make_vector_df(spark, rows), 16, clusters=10, iterations=5)
    assert (
        collect_sorted(result.members)
        == reference_clusters(rows, 16, 10, iterations=5, seed=0)[1]
    )
    assert result.scanned[0] > 1100 and result.scanned[-1] < 300


@pytest.mark.parametrize("dimension", [1, 2, 3, 16])
def test_distance_reduction_bounds_hold_for_points_within_radius(dimension):
    rng = np.random.default_rng(dimension)
    for radius in (0, 1, 10, 60, 300):
        old, centre = rng.integers(-50, 50, (200, dimension)), rng.integers(
            -50, 50, dimension
        )
        new = old + rng.integers(-20, 20, old.shape)
        directions = rng.normal(size=(2000, dimension))
        lengths = radius * np.minimum(rng.uniform(0, 3, (2000, 1)), 1)
        points = centre + lengths * directions / np.linalg.norm(
            directions, axis=1, keepdims=True
        )
        before, after = (
            np.linalg.norm(points[:, None] - centroids, axis=2)
            for centroids in (old, new)
        )
        distance_bounds, sq_distance_bounds = max_distance_reductions(
            old, new, centre, radius
        )
        assert (before - after <= distance_bounds + 1e-9).all()
        assert (before**2 - after**2 <= sq_distance_bounds + 1e-9).all()
        assert (distance_bounds <= np.linalg.norm(new - old, axis=1)).all()


def test_bound_equals_full_drift_only_when_centroid_moves_towards_cluster():
    old = np.array([[100, 0]] * 3)
    new = np.array([[70, 0], [100, 30], [130, 0]])
    distance_bounds, _ = max_distance_reductions(old, new, np.array([0, 0]), radius=20)
    assert distance_bounds == pytest.approx([30, 1.5, 0], abs=0.05)


def test_skips_scan_that_full_drift_bound_would_require():
    old = np.array([[0, 0], [12, 0], [0, 500]])
    new = np.array([[0, 0], [12, 0], [0, 900]])
    move = Move.between(old, new, np.array([10.0, 1.0, 1.0]))
    result = move.assign(np.array([[-10, 0]]), np.array([0]), np.array([22.0]))
    assert not result["is_scanned"][0] and result["bound"][0] == pytest.approx(
        22, rel=1e-5
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [])]])
def test_returns_no_clusters_without_valid_vectors(spark, rows):
    result = cluster_vectors(make_vector_df(spark, rows), 4, clusters=3, iterations=1)
    assert result.centroids.shape == (0, 4) and result.members.collect() == []
