"""Per-ticker risk metrics computed from price history."""

from pyspark.sql import DataFrame

from marketlens.functions.numeric import is_at_most, pct_change, safe_divide
from marketlens.functions.timeline import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    FULL_FRAME,
    WindowBuilder,
)
from marketlens.operators.keyed import aggregate


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, its peak and trough dates, and current drawdown.

    Only positive closes are used. Tied peaks or troughs resolve to the earliest date.
    """
    window = WindowBuilder(bars.filter("close_price > 0"))
    drawdown = window.let(
        pct_change("close_price", window.over("max(close_price)", CUMULATIVE_FRAME))
    )
    is_peak = (
        f"close_price > coalesce({window.over('max(close_price)', PRECEDING_FRAME)}, 0)"
    )
    daily_drawdowns = window.with_columns(
        {
            "drawdown": drawdown,
            "peak_date": window.filled(f"IF({is_peak}, trade_date, NULL)"),
            "is_trough": is_at_most(
                drawdown, window.over(f"min({drawdown})", FULL_FRAME)
            ),
        }
    )
    return aggregate(
        daily_drawdowns,
        ["ticker"],
        max_drawdown="min(drawdown)",
        peak_date="min(peak_date) FILTER (WHERE is_trough)",
        trough_date="min(trade_date) FILTER (WHERE is_trough)",
        current_drawdown="max_by(drawdown, trade_date)",
    )


def with_rolling_beta(bars: DataFrame, length: int = 60) -> DataFrame:
    """Append ``beta`` and ``correlation`` against the benchmark over the last ``length`` returns.

    Only bars where both ``close_price`` and ``bench_close`` are positive are kept.
    """
    window = WindowBuilder(bars.filter("close_price > 0 AND bench_close > 0"))
    stock_return = window.change("close_price", 1, fill=False)
    bench_return = window.change("bench_close", 1, fill=False)
    covariance = window.rolling_covariance(stock_return, bench_return, length)
    stock_variance = window.rolling_covariance(stock_return, stock_return, length)
    bench_variance = window.rolling_covariance(bench_return, bench_return, length)
    return window.with_columns(
        {
            "beta": safe_divide(covariance, bench_variance),
            "correlation": safe_divide(
                covariance, f"sqrt({stock_variance} * {bench_variance})"
            ),
        }
    )
