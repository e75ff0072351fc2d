"""Tiled all-pairs comparison of the tickers in a group, without materializing the pairs.

Each group is hash-partitioned into blocks of bounded size, each collected into one row. A tile is a
pair of blocks, which a task compares using matrix products, returning only the matches. Each block
is written to the shuffle once. Adaptive query execution splits a skewed group on both sides of the
block self-join, spreading it over many tasks that each fetch only the blocks they need.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlens.operators.indicators import daily_return, with_indicators
from marketlens.operators.keyed import aggregate, join_lookup_table, shared
from marketlens.session import changed_settings
from marketlens.sources.scratch import write_temp_table

# Caps a block at about 12 MB, so blocks of long series hold fewer tickers.
_VALUES_PER_BLOCK = 1_000_000
_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "0",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
# Limit the size of Arrow batches sent to Python, since each row holds a whole series or block.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "16m"}


def build_return_series(bars: DataFrame, min_returns: int) -> DataFrame:
    """Collect ``days`` and ``returns`` arrays for each ticker with at least ``min_returns`` returns.

    A ticker has at most one return per day, so row size is bounded by the number of trading days.
    """
    non_null_returns = with_indicators(bars, daily_return).filter(
        "daily_return IS NOT NULL"
    )
    point_struct = "struct(unix_date(trade_date) AS day, daily_return)"
    return (
        aggregate(non_null_returns, ["ticker"], points=f"collect_list({point_struct})")
        .filter(f"size(points) >= {min_returns}")
        .selectExpr("ticker", "points.day AS days", "points.daily_return AS returns")
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int = 256
) -> Iterator[pa.RecordBatch]:
    """Split batches to limit memory, as the arrays built from a batch are several times its size."""
    for batch in batches:
        yield from (
            batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
        )


def to_matrix(series: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct days and a ticker-by-day matrix of returns, NaN where missing."""
    flattened_days = pc.list_flatten(series["days"])
    days = np.sort(pc.unique(flattened_days).to_numpy())
    row_indices = np.repeat(
        np.arange(len(series)), pc.list_value_length(series["days"]).to_numpy()
    )
    column_indices = pc.index_in(flattened_days, pa.array(days)).to_numpy()
    matrix = np.full((len(series), len(days)), np.nan)
    matrix[row_indices, column_indices] = pc.list_flatten(series["returns"]).to_numpy()
    return days, matrix


@dataclass
class Tile:
    """Two blocks of one group. ``left`` and ``right`` index ``rows``, and match on a diagonal tile.

    ``rows`` is sorted by ticker, so comparing row indices is equivalent to comparing tickers.
    """

    group: pa.Scalar
    rows: pa.Table
    left: np.ndarray
    right: np.ndarray

    @property
    def tickers(self) -> pa.ChunkedArray:
        return self.rows["ticker"]

    @cached_property
    def is_diagonal(self) -> bool:
        return np.array_equal(self.left, self.right)


def compare_in_tiles(
    members: DataFrame,
    width_expr: str,
    block_size: int,
    compare: Callable[[Tile], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to tiles that cover each pair of tickers in a ``group`` exactly once.

    Each row of ``members`` has a ``ticker``, and ``width_expr`` gives the number of values in its
    other columns. ``block_size`` is the approximate maximum number of rows per block.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                compare(_build_tile(*block_pair)) for block_pair in zip(*batch.columns)
            ]
            yield from pa.concat_tables(results).combine_chunks().to_batches()

    with changed_settings(
        members.sparkSession, _SKEW_JOIN_CONF | _SMALL_ARROW_BATCH_CONF
    ):
        tiles = build_block_pairs(members, width_expr, block_size)
        return write_temp_table(tiles.mapInArrow(compare_batches, schema), "tiles")


def build_block_pairs(
    members: DataFrame, width_expr: str, block_size: int
) -> DataFrame:
    """Return each group's block pairs; ``others`` is null when a block is paired with itself."""
    members = shared(members)
    block_count_expr = f"ceil(greatest(count(*) / {block_size}, sum({width_expr}) / {_VALUES_PER_BLOCK}))"
    group_sizes = aggregate(
        members, ["group"], blocks=block_count_expr, size="count(*)"
    ).filter("size > 1")
    block_assignments = join_lookup_table(
        members, group_sizes, ["group"], "inner"
    ).selectExpr(
        "group",
        "pmod(xxhash64(ticker), blocks) AS block",
        f"struct({', '.join(members.drop('group').columns)}) AS member",
    )
    blocks = shared(
        aggregate(block_assignments, ["group", "block"], members="collect_list(member)")
    )
    right_block_expr = "IF(one.block < other.block, other.members, NULL)"
    return (
        blocks.alias("one")
        .join(blocks.alias("other").hint("merge"), "group")
        .filter("one.block <= other.block")
        .selectExpr("group", "one.members", f"{right_block_expr} AS others")
    )


def _build_tile(
    group: pa.Scalar, left_block: pa.ListScalar, right_block: pa.ListScalar
) -> Tile:
    blocks = [block.values for block in (left_block, right_block) if block.is_valid]
    rows = pa.Table.from_struct_array(pa.concat_arrays(blocks))
    sort_indices = pc.sort_indices(rows["ticker"]).to_numpy()
    left_indices = np.flatnonzero(sort_indices < len(left_block))
    right_indices = (
        np.flatnonzero(sort_indices >= len(left_block))
        if right_block.is_valid
        else left_indices
    )
    return Tile(group, rows.take(sort_indices), left_indices, right_indices)
