"""Deduplicate the price load log to one bar per ticker and day, and derive basic views of the bars."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.functions.numeric import finite_or_null
from marketlens.operators.keyed import aggregate, last_per_key, drop_null_keys
from marketlens.schemas import BAR_KEY, BAR_VALUE_COLUMNS

_POOL_ROWS = 250_000


def deduplicate_bars(
    prices: DataFrame, values: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    """Return the key, ``load_id`` and ``values`` columns of the latest load per ticker and day.

    All values come from the latest load, including nulls. NaN and infinities become null, and rows
    with a null ticker or date are dropped.
    """
    latest = last_per_key(
        prices.selectExpr(*BAR_KEY, "load_id", *values), BAR_KEY, "load_id"
    )
    return _nullify_non_finite(latest, values)


def deduplicate_bars_by_ticker(
    prices: DataFrame,
    values: Sequence[str] = BAR_VALUE_COLUMNS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Like :func:`deduplicate_bars`, using one shuffle that joins and windows on ticker can reuse.

    A map-side pass first drops loads superseded by nearby rows, which reduces skew from tickers
    that are polled all day. The remaining duplicates are resolved in the sort that windows need
    anyway.
    """
    loads = drop_null_keys(prices.selectExpr(*BAR_KEY, "load_id", *values), BAR_KEY)
    # The second filter and the struct keep the shuffle identical for all consumers, so it is reused.
    prededuplicated = drop_null_keys(
        loads.mapInArrow(_deduplicate_batches, loads.schema), BAR_KEY
    )
    partitioned = prededuplicated.repartition(
        *([num_partitions] if num_partitions else []), "ticker"
    )
    bar_struct = f"struct({', '.join(['load_id', *values])})"
    latest = aggregate(partitioned, BAR_KEY, bar=f"max_by({bar_struct}, load_id)")
    return _nullify_non_finite(latest.select(*BAR_KEY, "bar.*"), values)


def _nullify_non_finite(df: DataFrame, values: Sequence[str]) -> DataFrame:
    cleaned_exprs = [f"{finite_or_null(name)} AS {name}" for name in values]
    return df.selectExpr(*BAR_KEY, "load_id", *cleaned_exprs)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= _POOL_ROWS:
            yield _keep_latest_loads(pa.concat_batches(buffer))
            buffer, row_count = [], 0
    if row_count:
        yield _keep_latest_loads(pa.concat_batches(buffer))


def _keep_latest_loads(loads: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the latest load of each bar in the batch, grouped by ticker for better compression."""
    ticker_ids = loads["ticker"].dictionary_encode().indices.to_numpy().astype(np.int64)
    keys = (ticker_ids << 32) + loads["trade_date"].cast(pa.int32()).to_numpy()
    order = np.lexsort(
        (loads["load_id"].fill_null(np.iinfo(np.int64).min).to_numpy(), keys)
    )
    return loads.take(order[np.append(np.diff(keys[order]) != 0, True)])


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return each ticker's latest bar, regardless of age, with its history length as ``bar_count``."""
    return last_per_key(bars, ["ticker"], "trade_date", bar_count="count(*)")


def get_earliest_change_dates(bars: DataFrame) -> DataFrame:
    """Return the earliest date per ``ticker`` among the given changed bars, as ``since``."""
    return aggregate(bars, ["ticker"], since="min(trade_date)")


def resample_bars(
    bars: DataFrame, grains: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Roll daily bars up to each grain: week (from Monday), month, quarter or year.

    All aggregates ignore nulls, and incomplete periods are included.
    """
    unknown = set(grains) - {"week", "month", "quarter", "year"}
    if unknown:
        raise ValueError(f"unknown grains: {sorted(unknown)}")
    stack_args = ", ".join(
        f"'{grain}', trunc(trade_date, '{grain}')" for grain in grains
    )
    return aggregate(
        bars.selectExpr(
            "*", f"stack({len(grains)}, {stack_args}) AS (grain, period_start)"
        ),
        ["ticker", "grain", "period_start"],
        last_date="max(trade_date)",
        bar_count="count(*)",
        open_price="min_by(open_price, trade_date) FILTER (WHERE open_price IS NOT NULL)",
        high_price="max(high_price)",
        low_price="min(low_price)",
        close_price="max_by(close_price, trade_date) FILTER (WHERE close_price IS NOT NULL)",
        volume="sum(volume)",
        turnover="sum(turnover)",
    )
