"""Exponential moving averages (EMAs), which Spark's window functions do not support.

Each value depends on the previous one, so they are computed by a single Arrow UDF over partitions
that Spark has already sorted. Only the columns being averaged are sent to Python, and a task holds
one chunk in memory at a time, split on key boundaries.

An average is null before the first non-null value and is forward-filled over null inputs.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

_MIN_CHUNK_ROWS = 50_000


@dataclass(frozen=True)
class Recurrence:
    """A deferred ``function(group_ids, *inputs, *settings)`` on SQL expressions or recurrences."""

    function: Callable[..., pd.Series]
    inputs: tuple["str | Recurrence", ...]
    settings: tuple = ()

    @property
    def expressions(self) -> list[str]:
        """The SQL expressions this recurrence depends on, directly or transitively."""
        nested = (
            [operand] if isinstance(operand, str) else operand.expressions
            for operand in self.inputs
        )
        return [expression for expressions in nested for expression in expressions]


Formula = str | Recurrence


def smoothing_factor(span: float) -> float:
    """Return alpha, the weight of the latest value in an EMA with the given ``span``."""
    if span < 1:
        raise ValueError(f"a span is at least 1, not {span}")
    return 2 / (span + 1)


def adjusted_ema(value: Formula, span: float) -> Recurrence:
    """Build an adjusted EMA, in which the value i rows back has weight (1 - alpha) ** i."""
    return Recurrence(_ewm_mean, (value,), (smoothing_factor(span), True))


def recursive_ema(value: Formula, span: float) -> Recurrence:
    """Build a recursive EMA: the first value, then (w * old + alpha * new) / (w + alpha).

    w is (1 - alpha) raised to the number of rows since the last non-null value.
    """
    return Recurrence(_ewm_mean, (value,), (smoothing_factor(span), False))


def resume_adjusted_ema(
    value: Formula, span: float, prior_mean: str, prior_weight: str
) -> tuple[Recurrence, Recurrence]:
    """Resume :func:`adjusted_ema` from prior state, returning the EMA and its total weight.

    ``prior_mean`` and ``prior_weight`` are constant per key, and null if it has no prior value.
    """
    alpha = smoothing_factor(span)
    total_weight = Recurrence(_ewm_weights, (value, prior_weight), (alpha,))
    batch_weight = Recurrence(_ewm_weights, (value, "0"), (alpha,))
    return (
        Recurrence(
            _blend_with_prior_mean,
            (value, adjusted_ema(value, span), batch_weight, total_weight, prior_mean),
        ),
        total_weight,
    )


def resume_recursive_ema(
    value: Formula, span: float, prior_mean: str, prior_age: str
) -> Recurrence:
    """Resume :func:`recursive_ema` from ``prior_mean``, last updated ``prior_age`` rows back."""
    return Recurrence(
        _seed_from_prior_mean, (value, prior_mean, prior_age), (smoothing_factor(span),)
    )


def wilder_mean(value: Formula, length: int) -> Recurrence:
    """Build Wilder's moving average.

    It starts at the mean of the first ``length`` values, then ((length - 1) * old + new) / length.
    """
    return Recurrence(
        _ewm_mean,
        (Recurrence(_seed_with_sma, (value,), (length,)),),
        (1 / length, False),
    )


def lag_one(value: Recurrence) -> Recurrence:
    return Recurrence(_shift, (value,))


def combine_series(
    function: Callable[..., pd.Series], one: Formula, other: Formula
) -> Recurrence:
    """Combine two series inside the UDF, for results that are smoothed again and can't use SQL."""
    return Recurrence(_apply_binary, (one, other), (function,))


def over_filtered_rows(condition: str, formula: Recurrence) -> Recurrence:
    """Evaluate ``formula`` over only the rows matching ``condition``; other rows get null."""
    inputs = (
        operand if isinstance(operand, str) else over_filtered_rows(condition, operand)
        for operand in formula.inputs
    )
    return Recurrence(
        _apply_to_selected, (condition, *inputs), (formula.function, formula.settings)
    )


def build_recurrences_column(
    recurrences: Sequence[Recurrence], row_number: str
) -> Column:
    """Build a struct column with one DOUBLE field per recurrence, named ``_0``, ``_1`` and so on.

    It must be selected directly on top of the window that computed ``row_number``. The UDF is
    marked non-deterministic to prevent Spark from pushing filters below it.
    """
    expressions = list(
        dict.fromkeys(
            sql for recurrence in recurrences for sql in recurrence.expressions
        )
    )
    fields = [f"_{i}" for i in range(len(recurrences))]

    def evaluate_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for row_numbers, *columns in _rebatch_by_key(batches):
            group_ids = _compute_key_numbers(row_numbers)
            cache = dict(zip(expressions, map(pd.Series, columns)))
            results = [
                _evaluate(recurrence, group_ids, cache) for recurrence in recurrences
            ]
            yield pa.StructArray.from_arrays(
                list(map(pa.Array.from_pandas, results)), fields
            )

    recurrences_udf = arrow_udf(
        evaluate_batches, ", ".join(f"{field} DOUBLE" for field in fields)
    )
    input_columns = [
        expr(f"double({expression})") for expression in [row_number, *expressions]
    ]
    return recurrences_udf.asNondeterministic()(*input_columns)


def _rebatch_by_key(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[np.ndarray]:
    """Regroup batches so that no key is split. The first column is the row number within a key."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        columns = np.stack([column.to_numpy(zero_copy_only=False) for column in batch])
        key_starts = np.flatnonzero(columns[0] == 1)
        if (
            len(key_starts)
            and sum(part.shape[1] for part in buffer) + key_starts[-1]
            >= _MIN_CHUNK_ROWS
        ):
            yield np.hstack([*buffer, columns[:, : key_starts[-1]]])
            buffer = [columns[:, key_starts[-1] :]]
        else:
            buffer.append(columns)
    if buffer:
        yield np.hstack(buffer)


def _compute_key_numbers(row_numbers: np.ndarray) -> np.ndarray:
    is_key_start = row_numbers == 1
    if not (is_key_start | (np.diff(row_numbers, prepend=0) == 1)).all():
        raise RuntimeError(
            "rows were dropped or reordered between their window and their average"
        )
    return np.cumsum(is_key_start)


def _evaluate(formula: Formula, group_ids: np.ndarray, cache: dict) -> pd.Series:
    if formula not in cache:
        inputs = [_evaluate(operand, group_ids, cache) for operand in formula.inputs]
        cache[formula] = formula.function(group_ids, *inputs, *formula.settings)
    return cache[formula]


def _ewm_mean(
    group_ids: np.ndarray, values: pd.Series, alpha: float, adjust: bool
) -> pd.Series:
    means = values.groupby(group_ids).ewm(alpha=alpha, adjust=adjust).mean()
    return means.reset_index(drop=True)


def _ewm_weights(
    group_ids: np.ndarray, values: pd.Series, start: pd.Series, alpha: float
) -> pd.Series:
    is_first = np.diff(group_ids, prepend=0) > 0
    increments = values.notna() + is_first * (1 - alpha) * start.fillna(0)
    return increments.groupby(group_ids).ewm(alpha=alpha).sum().reset_index(drop=True)


def _blend_with_prior_mean(
    group_ids: np.ndarray,
    values: pd.Series,
    batch_mean: pd.Series,
    batch_weight: pd.Series,
    total_weight: pd.Series,
    prior_mean: pd.Series,
) -> pd.Series:
    """Blend the batch and prior means on non-null rows only; long gaps underflow both weights."""
    blended = (
        prior_mean + (batch_mean - prior_mean) * (batch_weight / total_weight)
    ).fillna(batch_mean)
    return blended.where(values.notna()).groupby(group_ids).ffill().fillna(prior_mean)


def _seed_from_prior_mean(
    group_ids: np.ndarray,
    values: pd.Series,
    prior_mean: pd.Series,
    prior_age: pd.Series,
    alpha: float,
) -> pd.Series:
    """Update the prior mean with each key's first non-null value and use it to seed the EMA."""
    is_first = values.notna().groupby(group_ids).cumsum() == 1
    seed = prior_mean + (values - prior_mean) * alpha / (
        (1 - alpha) ** prior_age + alpha
    )
    seeded_values = values.mask(is_first & prior_mean.notna(), seed)
    return _ewm_mean(group_ids, seeded_values, alpha, False).fillna(prior_mean)


def _seed_with_sma(group_ids: np.ndarray, values: pd.Series, length: int) -> pd.Series:
    """Replace each key's first ``length`` values with their mean, placed at the last of them."""
    non_null_count = values.notna().groupby(group_ids).cumsum()
    seed = values.groupby(group_ids).cumsum().where(non_null_count == length) / length
    return values.where(non_null_count > length, seed)


def _apply_to_selected(
    group_ids: np.ndarray, is_selected: pd.Series, *args
) -> pd.Series:
    *inputs, function, settings = args
    indices = np.flatnonzero(is_selected == 1)
    results = np.full(len(is_selected), np.nan)
    if len(indices):
        selected_inputs = (pd.Series(series.to_numpy()[indices]) for series in inputs)
        results[indices] = function(group_ids[indices], *selected_inputs, *settings)
    return pd.Series(results)


def _shift(group_ids: np.ndarray, values: pd.Series) -> pd.Series:
    return values.groupby(group_ids).shift()


def _apply_binary(
    _: np.ndarray, one: pd.Series, other: pd.Series, function: Callable
) -> pd.Series:
    return function(one, other)
