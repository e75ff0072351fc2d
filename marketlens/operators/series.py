"""Rolling statistics, changes and smoothing for any column, partition key and sort order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlens.functions.literals import identifier
from marketlens.functions.smoothing import adjusted_ema, recursive_ema
from marketlens.functions.timeline import WindowBuilder

Key = str | Sequence[str]


def with_rolling_stats(
    df: DataFrame,
    column: str,
    lengths: Sequence[int],
    key: Key = "ticker",
    order: str = "trade_date",
) -> DataFrame:
    """Return the rolling mean, standard deviation, min and max per input row and window length.

    The statistics are null unless the window contains ``window_bars`` non-null values.
    """
    window = WindowBuilder(df, key, order)
    value_expr = identifier(column)
    stats_structs = [
        f"""named_struct(
            'window_bars', {length},
            'roll_mean', {window.rolling_mean(value_expr, length)},
            'roll_std', {window.rolling_std(value_expr, length)},
            'roll_min', {window.rolling_min(value_expr, length)},
            'roll_max', {window.rolling_max(value_expr, length)})"""
        for length in lengths
    ]
    nested_stats = window.with_columns(
        {"roll_windows": f"array({', '.join(stats_structs)})"}
    )
    return nested_stats.selectExpr(
        "* EXCEPT (roll_windows)", "inline_outer(roll_windows)"
    )


def with_changes(
    df: DataFrame,
    column: str,
    length: int,
    key: Key = "ticker",
    order: str = "trade_date",
) -> DataFrame:
    """Append ``length``-row lag, lead and fractional changes, a one-row diff and a running total."""
    window = WindowBuilder(df, key, order)
    value_expr = identifier(column)
    return window.with_columns(
        {
            f"back{length}": window.lag(value_expr, length),
            f"ahead{length}": window.lead(value_expr, length),
            "diff1": window.diff(value_expr),
            f"change{length}": window.change(value_expr, length, fill=False),
            f"change{length}_filled": window.change(value_expr, length),
            "running_total": window.running_total(value_expr),
        }
    )


def with_smoothing(
    df: DataFrame,
    column: str,
    span: float,
    key: Key = "ticker",
    order: str = "trade_date",
) -> DataFrame:
    """Append both exponential moving average variants: ``ewm_recursive`` and ``ewm_adjusted``."""
    value_expr = identifier(column)
    return WindowBuilder(df, key, order).with_columns(
        {
            "ewm_recursive": recursive_ema(value_expr, span),
            "ewm_adjusted": adjusted_ema(value_expr, span),
        }
    )
