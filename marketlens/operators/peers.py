"""Exact pairwise correlations of daily returns between stocks in the same sector."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.operators.components import find_connected_components
from marketlens.operators.keyed import aggregate, join_lookup_table
from marketlens.operators.tiles import (
    Tile,
    compare_in_tiles,
    build_return_series,
    to_matrix,
)

MIN_SHARED_DAYS = 60
BLOCK_SIZE = 1024

# Compare correlations at nine decimal places so that summation order cannot change their ranking.
_DECIMALS = 9
# A variance below this fraction of the mean square has lost precision to catastrophic cancellation.
_ILL_CONDITIONED_THRESHOLD = 1e-4
_RETURNS_PER_PASS = 1_000_000


def find_closest_peers(
    bars: DataFrame,
    members: DataFrame,
    count: int = 3,
    min_days: int = MIN_SHARED_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each ticker's top ``count`` sector peers by return correlation.

    Each correlation uses the days on which both tickers have a return, and requires at least
    ``min_days`` such days.
    """
    candidates = compare_in_tiles(
        _build_sector_return_series(bars, members, min_days),
        "size(returns)",
        block_size,
        partial(_top_peers_in_tile, count=count, min_days=min_days),
        "ticker STRING, peer STRING, sector STRING, shared_days BIGINT, correlation DOUBLE,"
        " compared DOUBLE",
    )
    rank_expr = "row_number() OVER (PARTITION BY ticker ORDER BY compared DESC, peer)"
    return candidates.selectExpr(
        "ticker",
        f"{rank_expr} AS peer_rank",
        "peer",
        "sector",
        "shared_days",
        "correlation",
    ).filter(f"peer_rank <= {count}")


def find_comovement_groups(
    bars: DataFrame,
    members: DataFrame,
    threshold: float = 0.7,
    min_days: int = MIN_SHARED_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group each sector's tickers into connected components of the correlation graph.

    Two tickers share an edge if their correlation is at least ``threshold``. Each group is
    identified by its lowest ticker, and an isolated ticker forms its own group.
    """
    edges = compare_in_tiles(
        _build_sector_return_series(bars, members, min_days),
        "size(returns)",
        block_size,
        partial(_build_tile_spanning_forest, threshold=threshold, min_days=min_days),
        "ticker STRING, root STRING",
    )
    components = find_connected_components(edges).toDF("ticker", "group_ticker")
    group_sizes = aggregate(components, ["group_ticker"], group_size="count(*) + 1")
    ticker_groups = (
        bars.select("ticker")
        .distinct()
        .join(components, "ticker", "left")
        .selectExpr("ticker", "coalesce(group_ticker, ticker) AS group_ticker")
    )
    return join_lookup_table(ticker_groups, group_sizes, ["group_ticker"]).selectExpr(
        "ticker", "group_ticker", "coalesce(group_size, 1) AS group_size"
    )


def _build_sector_return_series(
    bars: DataFrame, members: DataFrame, min_days: int
) -> DataFrame:
    sectors = members.withColumnRenamed("sector", "group")
    return build_return_series(bars, min_days).join(sectors, "ticker")


def _compute_correlations(tile: Tile, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Return left-by-right matrices of Pearson correlations (NaN if undefined) and shared days."""
    _, returns = to_matrix(tile.rows)
    has_return = ~np.isnan(returns)
    values = np.where(has_return, returns, 0.0)
    x = values[tile.left]
    has_x = has_return[tile.left].astype(float)
    y = values[tile.right].T
    has_y = has_return[tile.right].T.astype(float)
    shared_days = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    sum_sq_x = x**2 @ has_y
    sum_sq_y = has_x @ y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / shared_days
        sq_dev_y = sum_sq_y - sum_y**2 / shared_days
        correlation = (x @ y - sum_x * sum_y / shared_days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )

    is_valid = (shared_days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    is_valid &= tile.left[:, None] != tile.right
    is_unstable = (sq_dev_x < _ILL_CONDITIONED_THRESHOLD * sum_sq_x) | (
        sq_dev_y < _ILL_CONDITIONED_THRESHOLD * sum_sq_y
    )
    pairs = np.argwhere(is_valid & is_unstable)
    for batch in np.array_split(
        pairs, len(pairs) * returns.shape[1] // _RETURNS_PER_PASS + 1
    ):
        rows, columns = batch.T
        left = returns[tile.left[rows]]
        right = returns[tile.right[columns]]
        correlation[rows, columns] = _compute_centred_correlations(left, right)
    return np.where(is_valid, np.clip(correlation, -1, 1), np.nan), shared_days.astype(
        np.int64
    )


def _compute_centred_correlations(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise correlations from mean-centred values for numerical stability.

    The result is NaN where either row is constant.
    """
    overlap = ~(np.isnan(left) | np.isnan(right))

    def centre(values: np.ndarray) -> np.ndarray:
        shifted = values - np.take_along_axis(
            values, overlap.argmax(axis=1, keepdims=True), axis=1
        )
        return np.where(
            overlap, shifted - shifted.mean(axis=1, where=overlap, keepdims=True), 0
        )

    x, y = centre(left), centre(right)
    with np.errstate(invalid="ignore"):
        return np.vecdot(x, y) / np.sqrt(np.vecdot(x, x) * np.vecdot(y, y))


def _top_peers_in_tile(tile: Tile, count: int, min_days: int) -> pa.Table:
    """Return each ticker's top peers in the opposite block, breaking ties by lowest ticker."""
    correlation, shared_days = _compute_correlations(tile, min_days)
    views = [(tile.left, tile.right, correlation, shared_days)]
    if not tile.is_diagonal:
        views.append((tile.right, tile.left, correlation.T, shared_days.T))

    def select_top_peers(
        ticker_idx: np.ndarray,
        peer_idx: np.ndarray,
        values: np.ndarray,
        day_counts: np.ndarray,
    ):
        rounded = values.round(_DECIMALS)
        rows, columns = _top_k_indices_per_row(rounded, count)
        return {
            "ticker": tile.tickers.take(ticker_idx[rows]),
            "peer": tile.tickers.take(peer_idx[columns]),
            "sector": pa.repeat(tile.group, len(rows)),
            "shared_days": day_counts[rows, columns],
            "correlation": values[rows, columns],
            "compared": rounded[rows, columns],
        }

    return pa.concat_tables(pa.table(select_top_peers(*view)) for view in views)


def _top_k_indices_per_row(matrix: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """Return the indices of each row's ``count`` largest non-NaN values, leftmost first on ties."""
    remaining = np.nan_to_num(np.ascontiguousarray(matrix), nan=-np.inf)
    for _ in range(min(count, matrix.shape[1])):
        remaining[np.arange(len(matrix)), remaining.argmax(axis=1)] = -np.inf
    return np.nonzero(np.isneginf(remaining) & ~np.isnan(matrix))


def _build_tile_spanning_forest(
    tile: Tile, threshold: float, min_days: int
) -> pa.Table:
    """Return an edge from each non-root ticker to the lowest ticker in its component.

    This emits at most one edge per ticker, regardless of how many pairs meet ``threshold``.
    """
    correlation, _ = _compute_correlations(tile, min_days)
    rows, columns = np.nonzero(correlation.round(_DECIMALS) >= threshold)
    edges = np.stack([tile.left[rows], tile.right[columns]])
    roots = np.arange(len(tile.tickers))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {
            "ticker": tile.tickers.take(non_roots),
            "root": tile.tickers.take(roots[non_roots]),
        }
    )
