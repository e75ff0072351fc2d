"""Technical indicators for daily bars.

An indicator is a function that takes a :class:`WindowBuilder` over bars and returns named formulas.
Indicators computed together share one shuffle and their common subexpressions::

    with_indicators(bars, macd, partial(moving_averages, lengths=[10, 30]))

A rolling value is null if its window is incomplete or contains a null. Ratios are fractions, not
percentages.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from marketlens.functions.literals import NULL_DOUBLE, double
from marketlens.functions.numeric import price_pct_change, clip_at_zero, safe_divide
from marketlens.functions.smoothing import adjusted_ema, recursive_ema, combine_series
from marketlens.functions.timeline import Formulas, WindowBuilder

Indicator = Callable[[WindowBuilder], Formulas]

TRADING_DAYS_PER_YEAR = 252
ICHIMOKU_SHIFT = 26
MEAN_LENGTHS = EMA_SPANS = (20, 50, 200)
RANGE_BARS = 14
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9

# A bar's typical price multiplied by its volume.
TRADED_AMOUNT = "(high_price + low_price + close_price) / 3 * volume"

# Columns of the daily export that stay null unless the optional indicators are requested.
PLACEHOLDER_COLUMNS = ("adx", "di_plus", "di_minus", "obv", "cmf_20")


def moving_averages(
    line: WindowBuilder, lengths: Sequence[int] = MEAN_LENGTHS
) -> Formulas:
    """Simple moving averages of the close."""
    return {
        f"ma{length}": line.rolling_mean("close_price", length) for length in lengths
    }


def exponential_averages(
    _: WindowBuilder, spans: Sequence[int] = EMA_SPANS
) -> Formulas:
    """Recursive exponential moving averages (EMAs) of the close, seeded with the first close."""
    return {f"ema{span}": recursive_ema("close_price", span) for span in spans}


def bollinger_bands(
    line: WindowBuilder, length: int = 20, num_std: float = 2
) -> Formulas:
    """Bollinger Bands around the mean close, with their relative bandwidth and unclipped %B."""
    middle = line.rolling_centre("close_price", length)
    half_width = f"{double(num_std)} * {line.rolling_std('close_price', length)}"
    upper = line.let(f"{middle} + {half_width}")
    lower = line.let(f"{middle} - {half_width}")
    return {
        "bb_middle": middle,
        "bb_upper": upper,
        "bb_lower": lower,
        "bb_width": safe_divide(f"{upper} - {lower}", middle),
        "bb_pctb": safe_divide(f"close_price - {lower}", f"{upper} - {lower}"),
    }


def ichimoku(
    line: WindowBuilder,
    short: int = 9,
    medium: int = 26,
    long: int = 52,
    shift: int = ICHIMOKU_SHIFT,
) -> Formulas:
    """The five Ichimoku lines. Chikou is a future close, so signals must not use it (look-ahead)."""

    def midpoint(length: int) -> str:
        high = line.rolling_max("high_price", length)
        low = line.rolling_min("low_price", length)
        return line.let(f"({high} + {low}) / 2")

    return {
        "ichimoku_tenkan": midpoint(short),
        "ichimoku_kijun": midpoint(medium),
        "ichimoku_senkoua": line.lag(
            f"({midpoint(short)} + {midpoint(medium)}) / 2", shift
        ),
        "ichimoku_senkoub": line.lag(midpoint(long), shift),
        "ichimoku_chikou": line.lead("close_price", shift),
    }


def macd(
    _: WindowBuilder,
    fast: int = MACD_FAST,
    slow: int = MACD_SLOW,
    signal: int = MACD_SIGNAL,
    close: str = "close_price",
) -> Formulas:
    """MACD line, signal line and histogram, from adjusted EMAs weighted over the full history."""
    macd_line = combine_series(
        operator.sub, adjusted_ema(close, fast), adjusted_ema(close, slow)
    )
    signal_line = adjusted_ema(macd_line, signal)
    return {
        "macd_line": macd_line,
        "macd_signal": signal_line,
        "macd_hist": combine_series(operator.sub, macd_line, signal_line),
    }


def rsi(line: WindowBuilder, length: int = 14, close: str = "close_price") -> Formulas:
    """Relative strength index from simple averages. Null, not 100, if the window has no losses."""
    delta = line.diff(close)
    gain = line.rolling_sum(clip_at_zero(delta), length)
    loss = line.rolling_sum(clip_at_zero(f"-{delta}"), length)
    return {f"rsi{length}": line.let(f"100 - 100 / (1 + {safe_divide(gain, loss)})")}


def stochastic(line: WindowBuilder, length: int = 14, smoothing: int = 3) -> Formulas:
    """Stochastic oscillator: the close's position in its recent range (%K) and its average (%D)."""
    high = line.rolling_max("high_price", length)
    low = line.rolling_min("low_price", length)
    stoch_k = line.let(safe_divide(f"close_price - {low}", f"{high} - {low}"))
    return {"stoch_k": stoch_k, "stoch_d": line.rolling_mean(stoch_k, smoothing)}


def returns(line: WindowBuilder, lengths: Sequence[int] = (1, 5, 20)) -> Formulas:
    """Close-to-close returns, with missing closes forward-filled."""
    return {f"ret{length}d": line.change("close_price", length) for length in lengths}


def rate_of_change(line: WindowBuilder, length: int = 20) -> Formulas:
    """Rate of change (ROC): the return over ``length`` bars."""
    return {f"roc_{length}": line.change("close_price", length)}


def opening_gap(line: WindowBuilder) -> Formulas:
    """Relative change from the previous close, which is not forward-filled, to the open."""
    previous_close = line.lag("close_price")
    return {"gap_pct": safe_divide(f"open_price - {previous_close}", previous_close)}


def historical_volatility(line: WindowBuilder, length: int = 20) -> Formulas:
    """Annualised sample standard deviation of simple daily returns."""
    daily_std = line.rolling_std(line.change("close_price", 1), length)
    return {f"hv{length}": line.let(f"{daily_std} * sqrt({TRADING_DAYS_PER_YEAR})")}


def average_range(line: WindowBuilder, length: int = RANGE_BARS) -> Formulas:
    """Rolling mean of high minus low. Unlike true range, it ignores gaps from the previous close."""
    return {f"atr{length}": line.rolling_mean("high_price - low_price", length)}


def vwap(line: WindowBuilder) -> Formulas:
    """Cumulative volume-weighted average of the typical price since the first bar, never reset."""
    amount = line.let(TRADED_AMOUNT)
    return {
        "vwap": safe_divide(line.running_total(amount), line.running_total("volume"))
    }


def volume_ratio(
    line: WindowBuilder, length: int = 20, volume: str = "volume"
) -> Formulas:
    """Rolling mean volume, including the current bar, and the ratio of the current volume to it."""
    mean = line.rolling_mean(volume, length)
    return {
        f"avgvol{length}": mean,
        f"volumeratio{length}": line.let(safe_divide(volume, mean)),
    }


def daily_return(line: WindowBuilder) -> Formulas:
    """Return since the previous close, without forward-filling. Null unless both are positive."""
    return {"daily_return": price_pct_change("close_price", line.lag("close_price"))}


def forward_returns(line: WindowBuilder, horizons: Sequence[int] = (20,)) -> Formulas:
    """Forward returns per horizon, for backtesting signals. Null unless both closes are positive."""
    return {
        f"forward{horizon}d": price_pct_change(
            line.lead("close_price", horizon), "close_price"
        )
        for horizon in horizons
    }


def position(line: WindowBuilder) -> Formulas:
    """A bar's row number in its ticker's history, and whether it is the latest."""
    return {"bar_no": f"bigint({line.row_number()})", "is_latest": line.is_last()}


def placeholders(_: WindowBuilder) -> Formulas:
    """Null placeholders for the columns that the standard export does not compute."""
    return dict.fromkeys(PLACEHOLDER_COLUMNS, NULL_DOUBLE)


STANDARD_INDICATORS: tuple[Indicator, ...] = (
    moving_averages,
    exponential_averages,
    bollinger_bands,
    ichimoku,
    macd,
    rsi,
    stochastic,
    rate_of_change,
    average_range,
    historical_volatility,
    opening_gap,
    vwap,
    volume_ratio,
    returns,
    placeholders,
)


def select_indicator_columns(indicator: Indicator, *columns: str) -> Indicator:
    """Restrict an indicator to the given columns; the others are not computed."""
    return lambda line: {
        name: formula for name, formula in indicator(line).items() if name in columns
    }


def with_indicators(bars: DataFrame, *indicators: Indicator) -> DataFrame:
    """Append the columns of the given indicators, or of all standard indicators by default.

    ``bars`` must have one row per ticker and day. Other input columns pass through unchanged.
    """
    line = WindowBuilder(bars)
    formulas: Formulas = {}
    for indicator in indicators or STANDARD_INDICATORS:
        formulas |= indicator(line)
    return line.with_columns(formulas)
