"""Pair each document with the next one by id, without a single-partition sort."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketlens.functions.literals import identifier
from marketlens.llm.documents import ID_SORT_KEY
from marketlens.operators.keyed import aggregate

_RANGES_PER_TASK = 16


def with_next_document(
    docs: DataFrame, prepare: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Return each row as the struct ``own``, with its successor by ``doc_id`` as ``next``.

    Rows are range-partitioned by id, and the first row of each range is replicated to the previous
    range (flagged ``is_guest``), so a single shuffle finds every successor. ``prepare`` runs after
    the shuffle, so the columns it appends are not shuffled.

    The last row wraps around to the first. Null ids sort last and ties are broken by ``text``.
    Empty input produces empty output.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = _sample_range_boundaries(docs, _RANGES_PER_TASK * n_partitions)
    starts = f"array({', '.join(f'{bound}L' for bound in bounds)})"
    steps = f"array({', '.join(f'{1 << bit}' for bit in range(len(bounds).bit_length())[::-1])})"
    bisect = f"(low, step) -> IF(get({starts}, low + step) <= {ID_SORT_KEY}, low + step, low)"
    range_fields = (
        f"pmod(own - int(is_guest), {len(bounds)}) AS id_range, is_guest AS is_guest"
    )
    replica_flags = (
        f"IF({starts}[own] = {ID_SORT_KEY}, array(false, true), array(false))"
    )
    assignments = f"reduce({steps}, 0, {bisect}, own -> transform({replica_flags}, is_guest -> struct({range_fields})))"
    # Pad the name to be longer than every existing column name, so it cannot collide.
    range_col = "seat".ljust(max(map(len, docs.columns)) + 1, "_")
    assigned = docs.selectExpr("*", f"explode({assignments}) AS {range_col}")
    prepared = prepare(
        assigned.repartitionById(
            n_partitions, expr(f"{range_col}.id_range % {n_partitions}")
        )
    )
    current_row = (
        f"struct({', '.join(map(identifier, prepared.drop(range_col).columns))})"
    )
    window_spec = f"{range_col}.id_range % {n_partitions} ORDER BY {range_col}.id_range, {range_col}.is_guest, {ID_SORT_KEY}, text"
    next_row = f"lead({current_row}) OVER (PARTITION BY {window_spec})"
    paired = prepared.selectExpr(
        range_col, f"{current_row} AS own", f"{next_row} AS next"
    )
    return paired.filter(f"NOT {range_col}.is_guest").drop(range_col)


def _sample_range_boundaries(docs: DataFrame, n_ranges: int) -> list[int]:
    """Return the minimum id and up to ``n_ranges`` hash-sampled ids, exact for any 64-bit id."""
    ids = docs.selectExpr(f"{ID_SORT_KEY} AS place").selectExpr(
        "*", "xxhash64(place) AS draw"
    )
    samples = aggregate(
        ids.selectExpr("*", f"pmod(draw, {n_ranges}) AS lot"),
        ["lot"],
        first="min_by(place, draw)",
        least="min(place)",
    ).collect()
    return sorted(
        {
            min((row.least for row in samples), default=0),
            *(row.first for row in samples),
        }
    )
