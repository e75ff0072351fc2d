"""Aggregation, deduplication and join helpers that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.literals import identifier


def aggregate(df: DataFrame, keys: Sequence[str], **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute one named SQL aggregate per keyword argument."""
    columns = [
        F.expr(f"{expr} AS {identifier(name)}") for name, expr in agg_exprs.items()
    ]
    return df.groupBy(*keys).agg(*columns)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, **agg_exprs: str
) -> DataFrame:
    """Return the row with the greatest ``order_col`` per non-null key, plus any ``agg_exprs``.

    Rows that tie on ``order_col`` must be exact duplicates. Partial aggregation reduces a hot key
    to one row per task before the shuffle.
    """
    return _select_row_per_key("max", df, keys, order_col, agg_exprs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, **agg_exprs: str
) -> DataFrame:
    """Like :func:`last_per_key`, but return the row with the smallest ``order_col``."""
    return _select_row_per_key("min", df, keys, order_col, agg_exprs)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column, using a predicate that is pushed down to the scan."""
    return df.filter(" AND ".join(f"{identifier(key)} IS NOT NULL" for key in keys))


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame with skewed keys to a lookup table of unknown size with one row per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and
    otherwise splits the skewed partitions. Skew join handling only applies when two shuffles feed
    the join directly, so the lookup table must not retain the partitioning of the aggregation that
    produced it.
    """
    return df.join(add_optimiser_barrier(lookup_df), list(keys), how)


def find_changed_rows(
    incoming_df: DataFrame, stored_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Return the new or changed rows of ``incoming_df``, with their old values in a ``stored`` struct.

    With ``how="full"``, a stored key missing from ``incoming_df`` counts as changed to null values.
    """
    value_struct = f"struct({', '.join(identifier(name) for name in incoming_df.columns if name not in keys)})"
    previous_df = stored_df.selectExpr(
        *map(identifier, keys), f"{value_struct} AS stored"
    )
    return incoming_df.join(previous_df, list(keys), how).filter(
        f"stored IS DISTINCT FROM {value_struct}"
    )


def shared(df: DataFrame) -> DataFrame:
    """Let several branches of one query reuse the same shuffle of ``df``.

    Spark reuses an exchange only if every branch needs the same rows and columns from it, so this
    blocks predicate pushdown and column pruning below this point.
    """
    return add_optimiser_barrier(df)


def add_optimiser_barrier(df: DataFrame) -> DataFrame:
    """Pass the rows unchanged through a generator expression that is opaque to the optimiser."""
    return df.selectExpr("inline(array(struct(*)))")


def _select_row_per_key(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    agg_exprs: dict[str, str],
) -> DataFrame:
    row_exprs = {
        name: f"{agg_func}_by({identifier(name)}, {identifier(order_col)})"
        for name in df.columns
        if name not in keys
    }
    row_exprs[order_col] = f"{agg_func}({identifier(order_col)})"
    return aggregate(drop_null_keys(df, keys), keys, **row_exprs, **agg_exprs)
