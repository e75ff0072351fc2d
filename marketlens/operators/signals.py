"""Radar signals for each bar: 0/1 flags, a score from 0 to 100 and a BUY, WATCH or AVOID verdict."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from marketlens.functions.literals import double
from marketlens.functions.numeric import (
    is_above,
    is_at_least,
    is_at_most,
    is_below,
    clip,
    to_flag,
)
from marketlens.functions.smoothing import lag_one
from marketlens.functions.timeline import PRECEDING_FRAME, Formulas, WindowBuilder
from marketlens.layouts import SIGNAL_COLUMNS
from marketlens.operators.indicators import average_range, macd

# Traffic-light icon for each verdict, ordered from best to worst.
SIGNAL_LIGHTS = {"BUY": "🟢", "WATCH": "🟡", "AVOID": "🔴"}

PREVIOUS_HIST = "previous_macd_hist"
_BASELINE_ATR = "usual_atr14"
HISTORY_COLUMNS = (PREVIOUS_HIST, _BASELINE_ATR)


@dataclass(frozen=True)
class ScoreWeights:
    """The points that each flag adds to the radar score."""

    tech_confirm: int = 20
    macd_abovezero: int = 15
    goldencross_shortoverlong: int = 15
    rsi_bullrange: int = 10
    vol_expansion_flag: int = 10
    beats_sector: int = 10
    radar_pass: int = 20


@dataclass(frozen=True)
class RadarRules:
    """Lookback periods, thresholds and score weights for the radar signals."""

    short_bars: int = 50
    long_bars: int = 200
    rsi_bars: int = 14
    volume_bars: int = 20
    range_mean_bars: int = 20
    rsi_bull: float = 48
    rsi_bear: float = 45
    volume_expansion: float = 1.2
    range_expansion: float = 1.5
    weights: ScoreWeights = ScoreWeights()


STANDARD_RULES = RadarRules()


@dataclass(frozen=True)
class Readings:
    """SQL expressions for the signal rule inputs. Defaults apply to missing indicator columns."""

    close: str = "close_price"
    short_mean: str = "0"
    long_mean: str = "0"
    upper_band: str = double(math.inf)
    lower_band: str = "0"
    rsi: str = "50"
    volume_ratio: str = "1"
    sector_strength: str = "0"
    benchmark_strength: str = "0"
    macd_line: str | None = None
    macd_signal: str | None = None
    previous_macd_hist: str | None = None
    average_range: str | None = None
    usual_range: str | None = None

    @classmethod
    def of(
        cls, metrics: DataFrame, rules: RadarRules = STANDARD_RULES, prefix: str = ""
    ) -> "Readings":
        """Resolve each input to the ``metrics`` column named ``prefix`` plus its standard name."""
        column_by_field = {
            "close": "close_price",
            "short_mean": f"ma{rules.short_bars}",
            "long_mean": f"ma{rules.long_bars}",
            "upper_band": "bb_upper",
            "lower_band": "bb_lower",
            "rsi": f"rsi{rules.rsi_bars}",
            "volume_ratio": f"volumeratio{rules.volume_bars}",
            "sector_strength": "reltosector20d",
            "benchmark_strength": "reltobenchmark20d",
            "macd_line": "macd_line",
            "macd_signal": "macd_signal",
            "previous_macd_hist": PREVIOUS_HIST,
            "average_range": "atr14",
            "usual_range": _BASELINE_ATR,
        }
        available_columns = {name.lower() for name in metrics.columns}
        # Convert NaN to null: it marks a missing value in stored tables, but Spark sorts it highest.
        return cls(
            **{
                field: f"nanvl({prefix}{name}, NULL)"
                for field, name in column_by_field.items()
                if prefix + name in available_columns
            }
        )


def macd_history(line: WindowBuilder) -> Formulas:
    """Build the lagged MACD histogram. Compute with MACD to save :func:`with_signals` a shuffle."""
    return {PREVIOUS_HIST: lag_one(macd(line)["macd_hist"])}


def range_history(line: WindowBuilder, rules: RadarRules = STANDARD_RULES) -> Formulas:
    """Build the ATR breakout baseline. Compute with ATR to save :func:`with_signals` a shuffle."""
    return {
        _BASELINE_ATR: line.rolling_mean(
            average_range(line)["atr14"], rules.range_mean_bars
        )
    }


def with_signals(
    metrics: DataFrame,
    rules: RadarRules = STANDARD_RULES,
    columns: Sequence[str] = SIGNAL_COLUMNS,
    prefix: str = "",
) -> DataFrame:
    """Append signal columns (all 17 by default) to bars with any subset of the indicators.

    A missing column falls back to its default in :class:`Readings`. Null values do not: any
    comparison with a null is false. ``columns`` may also include ``beats_sector``, the only scored
    flag that is not exported. ``prefix`` applies to both input and output column names.
    """
    window = WindowBuilder(metrics)
    formulas = _signal_formulas(window, Readings.of(metrics, rules, prefix), rules)
    return window.with_columns({prefix + name: formulas[name] for name in columns})


def confirmation_expr(readings: Readings, rsi_bull: str, volume_expansion: str) -> str:
    """Build the trend, momentum and volume confirmation predicate from SQL threshold expressions."""
    return " AND ".join(
        [
            is_above(readings.close, readings.short_mean),
            is_above(readings.close, readings.long_mean),
            is_at_least(readings.rsi, rsi_bull),
            is_at_least(readings.volume_ratio, volume_expansion),
        ]
    )


def find_ma_crossovers(
    bars: DataFrame, short_bars: int = 50, long_bars: int = 200
) -> DataFrame:
    """Return the bars where the short moving average crosses the long one.

    ``cross_kind`` is ``golden`` (upward) or ``death`` (downward). Bars where the averages are equal
    or null are skipped, and a ticker's first remaining bar does not count as a crossover.
    """
    window = WindowBuilder(bars)
    short_ma = window.rolling_mean("close_price", short_bars)
    long_ma = window.rolling_mean("close_price", long_bars)
    trend = window.let(
        f"CASE WHEN {is_above(short_ma, long_ma)} THEN 1 WHEN {is_below(short_ma, long_ma)} THEN -1 END"
    )
    previous_trend = window.over(f"last({trend}, true)", PRECEDING_FRAME)
    return window.with_columns(
        {
            "cross_kind": f"IF({trend} != {previous_trend}, IF({trend} = 1, 'golden', 'death'), NULL)",
            f"ma{short_bars}": short_ma,
            f"ma{long_bars}": long_ma,
        }
    ).filter("cross_kind IS NOT NULL")


def _signal_formulas(
    line: WindowBuilder, readings: Readings, rules: RadarRules
) -> Formulas:
    conditions = {
        **_trend_conditions(readings),
        **_macd_conditions(line, readings),
        **_momentum_conditions(line, readings, rules),
        **_radar_conditions(readings, rules),
    }
    flags = {
        name: line.let(to_flag(condition)) for name, condition in conditions.items()
    }
    score_expr = " + ".join(
        f"{weight} * {flags[name]}" for name, weight in asdict(rules.weights).items()
    )

    def build_verdict_expr(buy: str, watch: str, avoid: str) -> str:
        return (
            f"CASE WHEN {flags['radar_pass']} = 0 THEN '{avoid}'"
            f" WHEN {flags['tech_confirm']} = 0 THEN '{watch}' ELSE '{buy}' END"
        )

    return {
        **flags,
        "buy_signal": build_verdict_expr(*SIGNAL_LIGHTS),
        "signal_light": build_verdict_expr(*SIGNAL_LIGHTS.values()),
        "radar_score": clip(line.let(score_expr), 0, 100),
    }


def _trend_conditions(readings: Readings) -> Formulas:
    """Build the trend predicates. The cross flags mark an ongoing state, not the crossover day."""
    return {
        "goldencross_shortoverlong": is_above(readings.short_mean, readings.long_mean),
        "deathcross_shortunderlong": is_below(readings.short_mean, readings.long_mean),
        "bb_breakout_upper": is_above(readings.close, readings.upper_band),
        "bb_breakdown_lower": is_below(readings.close, readings.lower_band),
    }


def _macd_conditions(line: WindowBuilder, readings: Readings) -> Formulas:
    bullish_cross = bearish_cross = "false"
    if readings.macd_line and readings.macd_signal:
        histogram = line.let(f"({readings.macd_line}) - ({readings.macd_signal})")
        previous_histogram = readings.previous_macd_hist or line.lag(histogram)
        bullish_cross = (
            f"{is_above(histogram, '0')} AND {is_at_most(previous_histogram, '0')}"
        )
        bearish_cross = (
            f"{is_below(histogram, '0')} AND {is_at_least(previous_histogram, '0')}"
        )
    return {
        "macd_abovezero": is_above(readings.macd_line or "0", "0"),
        "macd_bullcross": bullish_cross,
        "macd_bearcross": bearish_cross,
    }


def _momentum_conditions(
    line: WindowBuilder, readings: Readings, rules: RadarRules
) -> Formulas:
    atr_breakout = "false"
    if readings.average_range:
        baseline_atr = readings.usual_range or line.rolling_mean(
            readings.average_range, rules.range_mean_bars
        )
        atr_breakout = is_at_least(
            readings.average_range, f"{double(rules.range_expansion)} * {baseline_atr}"
        )
    return {
        "rsi_bullrange": is_at_least(readings.rsi, double(rules.rsi_bull)),
        "rsi_bearrange": is_at_most(readings.rsi, double(rules.rsi_bear)),
        "rsi_divergence_flag": "false",
        "atr_breakout_flag": atr_breakout,
        "vol_expansion_flag": is_at_least(
            readings.volume_ratio, double(rules.volume_expansion)
        ),
    }


def _radar_conditions(readings: Readings, rules: RadarRules) -> Formulas:
    beats_sector = is_above(readings.sector_strength, "0")
    return {
        "beats_sector": beats_sector,
        "radar_pass": f"{beats_sector} OR {is_above(readings.benchmark_strength, '0')}",
        "tech_confirm": confirmation_expr(
            readings, double(rules.rsi_bull), double(rules.volume_expansion)
        ),
    }
