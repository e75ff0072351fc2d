"""Compress embeddings to one byte per subvector with product quantisation (Jégou et al., 2011).

Nearest-centroid search uses a grid index. A centroid is pruned for a cell if its minimum distance
to the cell exceeds another centroid's maximum distance. Each task caches the remaining candidates
for the cells it encounters, and computes exact distances against those candidates only.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from marketlens.llm import arrays, documents
from marketlens.llm.points import (
    IS_FINITE_EMBEDDING,
    as_matrix,
    take_first_points,
    quantize_valid_vectors,
    squared_norms,
)
from marketlens.operators.keyed import aggregate
from marketlens.sources.scratch import Scratch

_MAX_VALUES_PER_CHUNK = 1 << 20


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Centroids per subspace, at ``entries[subspace, index]``, quantised as floor(scale * x)."""

    entries: np.ndarray
    scale: float

    @property
    def dimension(self) -> int:
        parts, _, subvector_dim = self.entries.shape
        return parts * subvector_dim

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct the approximate embedding for a code."""
        centroids = self.entries[np.arange(len(self.entries)), list(code)]
        return (centroids.ravel() + 0.5) / self.scale


def train_codebooks(
    vectors: DataFrame,
    parts: int = 16,
    size: int = 64,
    iterations: int = 2,
    scale: float = 256,
    dimension: int | None = None,
) -> Codebooks:
    """Split ``embedding`` into ``parts`` equal subvectors and train ``size`` centroids for each.

    Centroids are initialised from the vectors with the lowest ``vec_id``, with null ids last and
    ties broken by value. With fewer than ``size`` vectors there is one centroid per vector, and
    none for empty input. Each k-means iteration assigns all subvectors and moves every used
    centroid to their mean, rounded down. Duplicate rows all count, and other columns are ignored.

    Vectors are dropped if they are null, contain a null, NaN or infinity, or do not have
    ``dimension`` components, which defaults to the most common length divisible by ``parts``.
    """
    if parts < 1 or not 1 <= size <= 256 or (dimension or parts) % parts:
        raise ValueError(
            "the parts must divide the dimension, and have 1 to 256 entries each"
        )
    dimension = dimension or _infer_dimension(vectors, parts)
    with Scratch(vectors.sparkSession, "codebooks") as scratch:
        points = scratch.save(
            quantize_valid_vectors(vectors, dimension, scale).select(
                "row.vec_id", "point"
            )
        )
        seeds = take_first_points(points, "vec_id", size, dimension)
        codebooks = Codebooks(_split_subvectors(seeds, parts), scale)
        for _ in range(iterations):
            codebooks = _update_centroids(codebooks, points.select("point"))
    return codebooks


def with_codes(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Append ``code``, one nearest-centroid byte per subvector, and the squared ``error``.

    Ties go to the lowest centroid index. Invalid vectors are dropped as in training; all other
    rows, including duplicates, are encoded independently. Empty input gives an empty result.
    Existing ``code`` and ``error`` columns are replaced.
    """

    @arrow_udf("code binary, error long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, indexes, distances in _assign_to_centroids(batches, codebooks):
            starts = np.arange(0, indexes.size, len(indexes))
            codes = arrays.to_binary_array(starts, indexes.T.ravel(), np.uint8)
            yield pa.record_batch(
                {"code": codes, "error": distances.sum(axis=0)}
            ).to_struct_array()

    points = quantize_valid_vectors(vectors, codebooks.dimension, codebooks.scale)
    return documents.unwrap_with_fields(points, encode.asNondeterministic()("point"))


def with_decoded_vectors(df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Append ``decoded``, the embedding reconstructed from ``code``, replacing it if it exists.

    The result is null if the code is null, has the wrong length, or has an out-of-range centroid
    index. Rows are decoded independently. Empty input gives an empty result.
    """
    parts, size, _ = codebooks.entries.shape

    @arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        data, offsets = arrays.get_text_buffers(codes)
        valid_length_rows = np.flatnonzero(np.diff(offsets) == parts)
        indexes = data[offsets[valid_length_rows, None] + np.arange(parts)].astype(int)
        is_in_range = (indexes < size).all(axis=1)
        values = (
            codebooks.entries[np.arange(parts), indexes[is_in_range]].ravel() + 0.5
        ) / codebooks.scale
        vectors = arrays.to_list_array(
            np.arange(0, len(values), codebooks.dimension), values
        )
        return vectors.take(
            pc.index_in(np.arange(len(codes)), pa.array(valid_length_rows[is_in_range]))
        )

    decoded = df.select(expr("struct(*) AS row"), decode("code").alias("decoded"))
    return documents.unwrap_rows(decoded, decoded="decoded")


class GridIndex:
    """Nearest-neighbour index over integer ``entries`` that caches about ``most_cells`` cells.

    The cell width, about half the entries' standard deviation, affects only performance.
    """

    def __init__(self, entries: np.ndarray, most_cells: int = 1 << 16):
        self._entries = entries
        self._most_cells = most_cells
        self._side = max(1, int(entries.std(axis=0).mean() / 2)) if len(entries) else 1
        self._forget()
        self.distances_measured = 0

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry index (lowest on ties) and its squared distance."""
        candidates = self.candidates(points)
        starts = candidates.offsets.to_numpy()[:-1]
        indexes = candidates.values.to_numpy()
        point_indexes = pc.list_parent_indices(candidates).to_numpy()
        distances = squared_norms(points[point_indexes] - self._entries[indexes])
        self.distances_measured += len(distances)
        min_distances = np.minimum.reduceat(distances, starts)
        min_positions = np.flatnonzero(distances == min_distances[point_indexes])
        return (
            indexes[
                min_positions[arrays.find_run_starts(point_indexes[min_positions])]
            ],
            min_distances,
        )

    def candidates(self, points: np.ndarray) -> pa.ListArray:
        """Return, for each point, the sorted indexes of the entries not pruned for its cell."""
        if len(self._cells) > self._most_cells:
            self._forget()
        starts = np.arange(0, points.size, points.shape[1])
        cells = arrays.to_binary_array(starts, (points // self._side).ravel(), np.int32)
        new_cells = pc.unique(cells.filter(pc.invert(pc.is_in(cells, self._cells))))
        data, _ = arrays.get_text_buffers(new_cells)
        corners = data.view(np.int32).reshape(-1, points.shape[1]) * np.int64(
            self._side
        )
        chunk_size = max(1, _MAX_VALUES_PER_CHUNK // self._entries.size)
        new_candidates = [
            self._undominated(corners[i : i + chunk_size])
            for i in range(0, len(corners), chunk_size)
        ]
        self._cells = pa.concat_arrays([self._cells, new_cells])
        self._candidates = pa.concat_arrays([self._candidates, *new_candidates])
        return self._candidates.take(pc.index_in(cells, self._cells))

    def _undominated(self, corners: np.ndarray) -> pa.ListArray:
        # Use floats, as integer squares could overflow. The tolerance covers any rounding error.
        half_width = (self._side - 1) / 2
        centre_offsets = np.abs((corners + half_width)[:, None] - self._entries)
        lower_bounds = squared_norms(np.maximum(centre_offsets - half_width, 0))
        upper_bounds = squared_norms(centre_offsets + half_width)
        cells, indexes = np.nonzero(
            lower_bounds <= upper_bounds.min(axis=1, keepdims=True) * (1 + 1e-9)
        )
        return arrays.to_list_array(
            arrays.find_run_starts(cells), indexes.astype(np.uint8)
        )

    def _forget(self) -> None:
        self._cells = pa.array([], pa.binary())
        self._candidates = pa.array([], pa.list_(pa.uint8()))


def _infer_dimension(vectors: DataFrame, parts: int) -> int:
    lengths = vectors.filter(IS_FINITE_EMBEDDING).selectExpr(
        "size(embedding) AS length"
    )
    counts = (
        lengths.filter(f"length > 0 AND length % {parts} = 0").groupBy("length").count()
    )
    return (
        counts.selectExpr("max_by(length, struct(count, length))").first()[0] or parts
    )


def _split_subvectors(points: np.ndarray, parts: int) -> np.ndarray:
    count, dimension = points.shape
    return np.ascontiguousarray(
        points.reshape(count, parts, dimension // parts).swapaxes(0, 1)
    )


def _assign_to_centroids(
    batches: Iterator[pa.Array], codebooks: Codebooks
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of (subvectors, nearest centroid indexes, squared distances).

    Each array is indexed by subspace, then by row.
    """
    grids = list(map(GridIndex, codebooks.entries))
    chunk_size = max(1, _MAX_VALUES_PER_CHUNK // codebooks.dimension)
    for points in batches:
        for i in range(0, len(points), chunk_size):
            subvectors = _split_subvectors(
                as_matrix(points[i : i + chunk_size], codebooks.dimension), len(grids)
            )
            indexes, distances = zip(*map(GridIndex.nearest, grids, subvectors))
            yield subvectors, np.array(indexes), np.array(distances)


def _update_centroids(codebooks: Codebooks, points: DataFrame) -> Codebooks:
    """Run one k-means iteration.

    Each task pre-aggregates by centroid, so its shuffle output is bounded by the codebook size.
    """
    shape = codebooks.entries.shape

    def sum_by_centroid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        counts = np.zeros(shape, np.int64)
        for subvectors, indexes, _ in _assign_to_centroids(
            (batch["point"] for batch in batches), codebooks
        ):
            for subspace, assignments in enumerate(indexes):
                np.add.at(totals[subspace], assignments, subvectors[subspace])
                counts[subspace] += np.bincount(assignments, minlength=shape[1])[
                    :, None
                ]
        positions = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "place": positions,
                "total": totals.flat[positions],
                "n": counts.flat[positions],
            }
        )

    partial_sums = points.mapInArrow(sum_by_centroid, "place long, total long, n long")
    sums = aggregate(partial_sums, ["place"], total="sum(total)", n="sum(n)").toArrow()
    entries = codebooks.entries.copy()
    entries.flat[sums["place"].to_numpy()] = (
        sums["total"].to_numpy() // sums["n"].to_numpy()
    )
    return replace(codebooks, entries=entries)
