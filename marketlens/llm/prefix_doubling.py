"""Suffix sorting by prefix doubling with discarding (Dementiev et al., JEA 2008).

A suffix's rank by its first 2h bytes is the rank of a pair: its own rank by h bytes, and that of
the suffix starting h bytes later. Spark sorts these pairs once for each doubling of h. A suffix
with a unique pair cannot tie at any greater depth, so it is discarded.

Between sorts, the suffixes of adjacent texts are packed into a single row, called a block. A block
deduplicates its pairs before the sort, and stores each suffix's slot: its index into those pairs.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlens.llm import arrays
from marketlens.operators.keyed import aggregate, join_lookup_table
from marketlens.sources.scratch import Scratch

_BLOCK_SCHEMA = (
    "block long, ids binary, bounds binary, slots binary,"
    " heads array<long>, tails array<long>, repeats array<boolean>"
)
# Arrays that Spark never needs to inspect are serialized as raw bytes.
_PACKED_DTYPES = {"ids": np.int64, "bounds": np.int32, "slots": np.int32}
_TIES_SCHEMA = "id long, position int, rank long"
_PAIR_COLUMNS = ["head", "tail"]
_RANK_COLUMNS = ["block", "slot", "rank"]
# Sentinel for the slot and rank of a discarded suffix.
_NO_RANK = -1
_Batches = Iterator[pa.RecordBatch]
_GroupingFn = Callable[[pa.RecordBatch], np.ndarray]


def find_tied_suffixes(
    texts_df: DataFrame,
    depth: int,
    scratch: Scratch,
    packed: int = 8,
    closed_groups: _GroupingFn = lambda batch: np.zeros(len(batch), int),
) -> DataFrame:
    """Return ``id``, ``position`` and ``rank`` of suffixes sharing a ``depth``-byte prefix with another.

    ``texts_df`` is a materialized table with a unique ``id`` and a binary ``text``; clustering
    similar texts together reduces the number of pairs to sort. Equal prefixes get equal ranks, and
    ranks follow the prefixes' byte order. The first ``packed`` bytes (at most eight) serve directly
    as the initial rank.

    ``closed_groups`` assigns an id to each group of rows in a batch that cannot tie with any text
    outside the group, and 0 to all other rows. A pair that is unique within such a group is
    discarded before the sort.
    """
    steps = arrays.doubling_steps(min(packed, depth), depth) or [0]
    build_blocks = partial(_build_initial_blocks, depth, steps, closed_groups)
    current_df = scratch.save(
        texts_df.where(f"length(text) >= {depth}").mapInArrow(
            build_blocks, _BLOCK_SCHEMA
        )
    )
    while steps:
        blocks_df = current_df
        runs_df = scratch.save(_sort_and_rank_pairs(current_df))
        steps = steps[1:]
        current_df = scratch.save(
            _rerank_blocks(blocks_df, _merge_partition_ranks(runs_df), depth, steps)
        )
        scratch.drop(blocks_df, runs_df)
    return current_df


def _build_initial_blocks(
    depth: int, steps: Sequence[int], closed_groups: _GroupingFn, batches: _Batches
) -> _Batches:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in arrays.iter_text_slices(batch["text"])
    ):
        data, bounds = arrays.get_text_buffers(rows["text"])
        ranks = arrays.byte_gram_ranks(data, depth - sum(steps))
        start_mask = _min_depth_mask(bounds, depth)
        offsets = np.flatnonzero(_required_mask(start_mask, steps[1:]))
        heads = ranks[offsets]
        tails = ranks[offsets + steps[0]]
        group_ids = np.repeat(closed_groups(rows), np.diff(bounds))[offsets]
        is_retained = _retained_mask(
            start_mask, offsets[_may_repeat(heads, tails, group_ids)], steps[1:]
        )[offsets]
        yield _build_block(rows["id"].to_numpy(), bounds, heads, tails, is_retained)


def _rerank_blocks(
    blocks_df: DataFrame, ranks_df: DataFrame, depth: int, steps: Sequence[int]
) -> DataFrame:
    """Rebuild the blocks with pairs for the next step, or return their ties if ``steps`` is empty."""

    def rerank(block: pa.Table, slot_ranks: pa.Table) -> pa.Table:
        ids, bounds, slots = (
            np.frombuffer(block[name][0].as_buffer(), dtype)
            for name, dtype in _PACKED_DTYPES.items()
        )
        # Allocate one extra trailing element for the _NO_RANK (-1) slot to index.
        rank_by_slot = np.full(slots.max() + 2, _NO_RANK)
        rank_by_slot[slot_ranks["slot"].to_numpy()] = slot_ranks["rank"].to_numpy()
        start_mask = _min_depth_mask(bounds, depth)
        rank_by_offset = np.full(bounds[-1], _NO_RANK)
        rank_by_offset[_required_mask(start_mask, steps)] = rank_by_slot[slots]
        if not steps:
            return _build_ties_table(ids, bounds, rank_by_offset)
        offsets = np.flatnonzero(_required_mask(start_mask, steps[1:]))
        heads = rank_by_offset[offsets]
        tails = rank_by_offset[offsets + steps[0]]
        is_retained = _retained_mask(
            start_mask, offsets[(heads != _NO_RANK) & (tails != _NO_RANK)], steps[1:]
        )[offsets]
        return pa.table(_build_block(ids, bounds, heads, tails, is_retained))

    cogrouped = (
        blocks_df.select("block", *_PACKED_DTYPES)
        .groupBy("block")
        .cogroup(ranks_df.groupBy("block"))
    )
    return cogrouped.applyInArrow(rerank, _BLOCK_SCHEMA if steps else _TIES_SCHEMA)


def _min_depth_mask(bounds: np.ndarray, depth: int) -> np.ndarray:
    """Flag the suffixes of a block's concatenated texts that have ``depth`` bytes in their own text."""
    return np.repeat(bounds[1:] - depth, np.diff(bounds)) >= np.arange(bounds[-1])


def _required_mask(start_mask: np.ndarray, steps: Sequence[int]) -> np.ndarray:
    """Flag the suffixes whose ranks ``steps`` needs in order to rank those in ``start_mask``."""
    is_required = start_mask.copy()
    for step in steps:
        is_required[step:] = is_required[step:] | is_required[:-step]
    return is_required


def _retained_mask(
    start_mask: np.ndarray, active_offsets: np.ndarray, steps: Sequence[int]
) -> np.ndarray:
    """Apply :func:`_required_mask` to the starts that depend only on ``active_offsets``."""
    all_active = np.zeros(len(start_mask), bool)
    all_active[active_offsets] = True
    for step in steps:
        all_active[:-step] = all_active[:-step] & all_active[step:]
    return _required_mask(start_mask & all_active, steps)


def _may_repeat(
    heads: np.ndarray, tails: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    hashes = arrays.salt_by_owner(
        arrays.mix64(heads.view(np.uint64)) ^ tails.view(np.uint64), group_ids
    )
    return (group_ids == 0) | pd.Index(hashes).duplicated(keep=False)


def _build_block(
    ids: np.ndarray,
    bounds: np.ndarray,
    heads: np.ndarray,
    tails: np.ndarray,
    is_retained: np.ndarray,
) -> pa.RecordBatch:
    """Build one row with the distinct retained pairs and the slot of each input pair among them."""
    (head_codes, heads), (tail_codes, tails) = pd.factorize(
        heads[is_retained]
    ), pd.factorize(tails[is_retained])
    slots = np.full(len(is_retained), _NO_RANK)
    slots[is_retained], distinct_pairs = pd.factorize(
        head_codes * len(tails) + tail_codes
    )
    head_codes, tail_codes = np.divmod(distinct_pairs, len(tails))
    repeats = np.bincount(slots[is_retained]) > 1
    pair_columns = {
        "heads": heads[head_codes],
        "tails": tails[tail_codes],
        "repeats": repeats,
    }
    packed = zip(_PACKED_DTYPES.items(), (ids, bounds, slots))
    return pa.record_batch(
        {"block": ids[:1]}
        | {name: [values.astype(dtype).tobytes()] for (name, dtype), values in packed}
        | {
            name: arrays.to_list_array(np.zeros(1), values)
            for name, values in pair_columns.items()
        }
    )


def _build_ties_table(
    ids: np.ndarray, bounds: np.ndarray, ranks: np.ndarray
) -> pa.Table:
    offsets = np.flatnonzero(ranks != _NO_RANK)
    text_indices = np.searchsorted(bounds, offsets, "right") - 1
    positions = (offsets - bounds[text_indices]).astype(np.int32)
    return pa.table(
        {"id": ids[text_indices], "position": positions, "rank": ranks[offsets]}
    )


def _sort_and_rank_pairs(blocks_df: DataFrame) -> DataFrame:
    """Sort the pairs of all blocks, and rank each run of equal pairs by the position of its first row.

    The block is part of the sort key so that a frequent pair can span partitions, avoiding skew.
    """
    slots_df = blocks_df.selectExpr(
        "block", "heads", "tails", "posexplode(repeats) AS (slot, repeats)"
    )
    pairs_df = slots_df.selectExpr(
        "block", "slot", "repeats", "heads[slot] head", "tails[slot] tail"
    )
    sorted_df = pairs_df.orderBy(*_PAIR_COLUMNS, "block").selectExpr(
        "*", "monotonically_increasing_id() rank"
    )
    return sorted_df.mapInArrow(_rank_runs, sorted_df.schema.toNullable())


def _rank_runs(batches: _Batches) -> _Batches:
    """Rank the runs of equal pairs within a sorted partition.

    The first run and the last rows may tie with another partition's, so they keep their pair columns.
    Up to two rows of the last run carry over to the next batch, enough to preserve its rank and
    whether it is tied.
    """
    carryover = first_rank = None
    for batch in batches:
        rows = (
            batch
            if carryover is None
            else pa.concat_batches([carryover.cast(batch.schema), batch])
        )
        differs = [
            pc.not_equal(rows[name][1:], rows[name][:-1]) for name in _PAIR_COLUMNS
        ]
        is_run_start = np.append(True, pc.or_(*differs).to_numpy(zero_copy_only=False))
        run_ids = np.cumsum(is_run_start) - 1
        ranks = rows["rank"].to_numpy()[is_run_start][run_ids]
        run_lengths = np.bincount(run_ids)[run_ids]
        first_rank = ranks[0] if carryover is None else first_rank
        is_carryover = np.arange(len(rows)) >= len(rows) - min(run_lengths[-1], 2)
        is_boundary = is_carryover | (ranks == first_rank)
        pair_columns = {
            name: pc.if_else(is_boundary, rows[name], None) for name in _PAIR_COLUMNS
        }
        ranked = pa.record_batch(
            dict(zip(rows.column_names, rows.columns), **pair_columns, rank=ranks)
        )
        is_tied = (run_lengths > 1) | rows["repeats"].to_numpy(zero_copy_only=False)
        carryover = ranked.filter(is_carryover)
        yield ranked.filter(~is_carryover & (is_boundary | is_tied))
    if carryover is not None:
        yield carryover


def _merge_partition_ranks(runs_df: DataFrame) -> DataFrame:
    """Merge the runs that cross partition boundaries, and return the ranks of all tied pairs."""
    boundary_df = runs_df.where("head IS NOT NULL")
    merged_runs_df = aggregate(
        boundary_df,
        _PAIR_COLUMNS,
        rank="min(rank)",
        tied="count(*) > 1 OR any(repeats)",
    )
    reranked_df = join_lookup_table(
        boundary_df.drop("rank"), merged_runs_df.where("tied"), _PAIR_COLUMNS, "inner"
    )
    return (
        runs_df.where("head IS NULL")
        .select(_RANK_COLUMNS)
        .union(reranked_df.select(_RANK_COLUMNS))
    )
