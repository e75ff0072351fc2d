"""Market-wide similarity search on daily returns using locality-sensitive hashing (LSH).

Random hyperplane hashing (Charikar, STOC 2002) gives each ticker a short signature and a bucket in
each of several hash tables. Only signatures are shuffled to the buckets. Pairs with close signatures
are then joined to their returns to compute the exact cosine similarity. There are therefore no false
positives, and a pair exactly at the threshold is found with the target recall at any market size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlens.operators.keyed import join_lookup_table
from marketlens.operators.tiles import (
    Tile,
    compare_in_tiles,
    slice_batches,
    build_return_series,
    to_matrix,
)
from marketlens.sources.scratch import write_temp_table

_SIGNATURE_BITS = 512
_BUCKET_BITS = range(4, 33)
# Unrelated stocks still correlate through the market. Affects only the cost estimate, not recall.
_TYPICAL_COSINE = 0.25


@dataclass(frozen=True)
class Hashing:
    """LSH with ``tables`` independent hash tables of ``bits`` random hyperplanes each.

    Tickers in the same bucket are a candidate pair if their Hamming distance is at most ``distance``.
    """

    bits: int
    tables: int
    distance: int
    seed: int = 0

    @classmethod
    def cheapest(
        cls, num_tickers: int, threshold: float, recall: float, block_size: int
    ) -> "Hashing":
        """Choose the parameters that replicate each signature to the fewest tiles.

        The miss rate allowed by ``recall`` is split evenly between bucketing and signature filtering.
        """
        max_miss_rate = (1 - recall) / 2
        collision_prob = _collision_probability(threshold)
        distance_pmf = (
            math.comb(_SIGNATURE_BITS, k)
            * (1 - collision_prob) ** k
            * collision_prob ** (_SIGNATURE_BITS - k)
            for k in range(_SIGNATURE_BITS)
        )
        max_distance = sum(
            cumulative_prob < 1 - max_miss_rate
            for cumulative_prob in accumulate(distance_pmf)
        )

        def build_config(bits: int) -> Hashing:
            num_tables = (
                1
                if collision_prob == 1
                else math.log(max_miss_rate) / math.log1p(-(collision_prob**bits))
            )
            return cls(bits, math.ceil(num_tables), max_distance)

        def estimate_replication(config: Hashing) -> float:
            bucket_size = (
                num_tickers * _collision_probability(_TYPICAL_COSINE) ** config.bits
            )
            return config.tables * max(1.0, bucket_size / block_size)

        return min(map(build_config, _BUCKET_BITS), key=estimate_replication)

    def buckets(self, series: DataFrame) -> DataFrame:
        """Return ``ticker``, ``signature`` and ``group`` (bucket ID) per ticker and hash table."""
        schema = "ticker STRING, signature ARRAY<BIGINT>, group BIGINT"
        return series.mapInArrow(self._hash, schema)

    def candidates(self, tile: Tile) -> pa.Table:
        words = pc.list_flatten(tile.rows["signature"]).to_numpy().view(np.uint64)
        hamming_distances = np.zeros((len(tile.left), len(tile.right)), np.uint16)
        for word in words.reshape(len(tile.rows), -1).T:
            hamming_distances += np.bitwise_count(
                word[tile.left, None] ^ word[tile.right]
            )
        is_candidate = hamming_distances <= self.distance
        row_indices, column_indices = np.nonzero(
            np.triu(is_candidate, 1) if tile.is_diagonal else is_candidate
        )
        pair_indices = np.sort(
            [tile.left[row_indices], tile.right[column_indices]], axis=0
        )
        return pa.table(
            list(map(tile.tickers.take, pair_indices)), ["ticker_a", "ticker_b"]
        )

    def _hash(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            days, returns = to_matrix(batch)
            returns = np.nan_to_num(returns, copy=False)
            # Seed by day so that every task generates the same hyperplanes without the full calendar.
            rngs = [
                np.random.default_rng([self.seed, day])
                for day in days.astype(np.uint32)
            ]
            words = np.packbits(
                _compute_signature_bits(returns, rngs, _SIGNATURE_BITS), axis=1
            ).view(np.int64)
            offsets = np.arange(0, words.size + 1, words.shape[1], np.int32)
            signatures = batch.select(["ticker"]).append_column(
                "signature", pa.ListArray.from_arrays(offsets, words.ravel())
            )
            for table_index in range(self.tables):
                bucket_ids = _compute_signature_bits(returns, rngs, self.bits) @ (
                    1 << np.arange(self.bits)
                )
                yield signatures.append_column(
                    "group", pa.array(bucket_ids + (table_index << self.bits))
                )


def find_similar_tickers(
    bars: DataFrame,
    threshold: float = 0.7,
    min_returns: int = 60,
    recall: float = 0.99,
    block_size: int = 2048,
) -> DataFrame:
    """Find pairs whose daily returns have cosine similarity >= ``threshold``; missing returns are 0."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    has_nonzero_return = "exists(returns, value -> value != 0)"
    series = write_temp_table(
        build_return_series(bars, min_returns).filter(has_nonzero_return),
        "return-series",
    )
    hashing = Hashing.cheapest(series.count(), threshold, recall, block_size)
    pairs = compare_in_tiles(
        hashing.buckets(series),
        "size(signature)",
        block_size,
        hashing.candidates,
        "ticker_a STRING, ticker_b STRING",
    ).distinct()
    for suffix in "ab":
        suffixed_series = series.toDF(*(f"{name}_{suffix}" for name in series.columns))
        pairs = join_lookup_table(pairs, suffixed_series, [f"ticker_{suffix}"], "inner")
    scored_pairs = pairs.mapInArrow(
        _compute_cosine_similarities, "ticker_a STRING, ticker_b STRING, cosine DOUBLE"
    )
    return scored_pairs.filter(scored_pairs["cosine"] >= threshold)


def _collision_probability(cosine: float) -> float:
    """Return the probability that two vectors fall on the same side of a random hyperplane."""
    return 1 - math.acos(cosine) / math.pi


def _compute_signature_bits(
    returns: np.ndarray, rngs: list[np.random.Generator], num_planes: int
) -> np.ndarray:
    return returns @ np.stack([rng.standard_normal(num_planes) for rng in rngs]) > 0


def _compute_cosine_similarities(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        stacked_columns = {
            name: pa.chunked_array([batch[f"{name}_a"], batch[f"{name}_b"]])
            for name in ("days", "returns")
        }
        returns = np.nan_to_num(to_matrix(pa.table(stacked_columns))[1], copy=False)
        normalized_a, normalized_b = np.split(
            returns / np.linalg.norm(returns, axis=1, keepdims=True), 2
        )
        cosines = pa.array((normalized_a * normalized_b).sum(axis=1).clip(max=1))
        yield batch.select(["ticker_a", "ticker_b"]).append_column("cosine", cosines)
