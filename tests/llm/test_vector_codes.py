"""Test product quantization against exhaustive codebook search, and grid index pruning."""

import numpy as np
import pytest

from marketlens.llm.vector_codes import (
    Codebooks,
    GridIndex,
    train_codebooks,
    with_codes,
    with_decoded_vectors,
)
from marketlens.sources.tables import create_local_df
from tests.llm.corpora import check_and_collect_rows, sort_rows, add_conflicting_columns
from tests.llm.embeddings import (
    run_lloyd_kmeans,
    make_edge_case_vectors,
    reference_pq_codes,
    make_vector_df,
)


@pytest.mark.parametrize(("count", "partitions"), [(400, 1), (400, 7), (6, 3)])
def test_codes_match_exhaustive_search_on_edge_cases(spark, count, partitions):
    rows = make_edge_case_vectors(count, 8)
    vectors = add_conflicting_columns(
        make_vector_df(spark, rows), "code", "error"
    ).repartition(partitions)
    codebooks = train_codebooks(
        vectors.selectExpr("*", "1 AS point"), parts=4, size=20, iterations=2
    )
    expected_entries, expected_codes = reference_pq_codes(
        rows, 8, parts=4, size=20, iterations=2
    )
    assert np.array_equal(codebooks.entries, expected_entries)
    assert check_and_collect_rows(
        with_codes(vectors, codebooks), "vec_id", "code", "error"
    ) == sort_rows(expected_codes)


@pytest.mark.parametrize("spread", [1, 3, 30, 10**8])
def test_grid_index_finds_first_nearest_entry_after_cache_eviction(spread):
    rng = np.random.default_rng(spread)
    entries = rng.normal(0, spread, (64, 4)).astype(np.int64)
    index = GridIndex(entries, most_cells=500)
    for points in rng.normal(0, spread, (4, 2000, 4)).astype(np.int64):
        assert np.array_equal(
            index.nearest(points), run_lloyd_kmeans(points, entries, 0)[1:]
        )
    assert index.distances_measured < 0.25 * 8000 * 64


def test_grid_index_caches_candidates_per_cell(monkeypatch):
    index = GridIndex(np.array([[0, 0], [40, 0], [0, 40], [200, 200]]))
    assert index.candidates(np.array([[1, 1], [190, 190]])).to_pylist() == [
        [0, 1, 2],
        [3],
    ]
    monkeypatch.setattr(index, "_undominated", None)
    assert index.candidates(np.array([[191, 189], [2, 3]])).to_pylist() == [
        [3],
        [0, 1, 2],
    ]


def test_decodes_within_rounding_error_with_one_entry_per_vector(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(10, 6)).tolist()))
    codebooks = train_codebooks(make_vector_df(spark, rows), parts=3, size=16)
    for row in with_codes(make_vector_df(spark, rows), codebooks).collect():
        assert row.error == 0
        assert np.abs(codebooks.decode(row.code) - row.embedding).max() <= 0.5 / 256


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [])]])
def test_no_valid_vectors(spark, rows):
    codebooks = train_codebooks(make_vector_df(spark, rows))
    assert (
        codebooks.entries.size == 0
        and with_codes(make_vector_df(spark, rows), codebooks).collect() == []
    )


def test_raises_when_distances_overflow_64_bits(spark):
    with pytest.raises(OverflowError, match="smaller scale"):
        train_codebooks(make_vector_df(spark, [(1, [1e30]), (2, [0.0])]), parts=1)


def test_decodes_valid_codes_to_entries_and_invalid_codes_to_null(spark):
    codebooks = Codebooks(np.array([[[0, 1], [8, 9]], [[-4, -3], [2, 3]]]), scale=2)
    expected_by_code = {
        b"\1\0": [4.25, 4.75, -1.75, -1.25],
        b"\0\1": [0.25, 0.75, 1.25, 1.75],
    }
    codes = [None, b"\1\0", b"", b"\0\2", b"\0\1", b"\0\0\0", b"\1\0"]
    for input_codes in (codes, codes[:1], []):
        codes_df = create_local_df(
            spark, [(code, 0) for code in input_codes], "code binary, decoded int"
        )
        actual = with_decoded_vectors(codes_df, codebooks).collect()
        assert actual == [(code, expected_by_code.get(code)) for code in input_codes]
