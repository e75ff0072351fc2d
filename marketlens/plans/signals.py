"""Queries that compute per-bar radar flags, scores and verdicts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketlens.layouts import SIGNAL_COLUMNS
from marketlens.operators import indicators
from marketlens.operators.indicators import Indicator, with_indicators
from marketlens.operators.metrics import (
    RADAR_INPUTS,
    SIGNAL_OUTPUT_COLUMNS,
    confirmation_inputs,
    with_relative_strengths,
)
from marketlens.operators.relative import benchmark_strength, with_bench_close
from marketlens.operators.signals import (
    RadarRules,
    ScoreWeights,
    find_ma_crossovers,
    macd_history,
    range_history,
    with_signals,
)
from marketlens.plans.inputs import BENCHMARK, CLOSE_COLUMNS, RANGE_COLUMNS, MarketData
from marketlens.schemas import BAR_KEY

# Radar rules with shorter lookback windows and a score penalty for volume spikes.
SWING_RULES = RadarRules(
    short_bars=20,
    long_bars=60,
    rsi_bars=9,
    volume_bars=10,
    rsi_bull=55,
    volume_expansion=1.5,
    weights=ScoreWeights(
        tech_confirm=40,
        radar_pass=30,
        macd_abovezero=20,
        goldencross_shortoverlong=20,
        rsi_bullrange=15,
        beats_sector=15,
        vol_expansion_flag=-25,
    ),
)


def ma_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the 50-bar moving average is above or below the 200-bar moving average."""
    return _compute_signal_flags(
        MarketData(spark, data_dir).bars(CLOSE_COLUMNS),
        [indicators.moving_averages],
        ["ma50", "ma200", "goldencross_shortoverlong", "deathcross_shortunderlong"],
    )


def ma_cross_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the days on which the 50-bar moving average crosses the 200-bar moving average."""
    return find_ma_crossovers(MarketData(spark, data_dir).bars(CLOSE_COLUMNS)).drop(
        *CLOSE_COLUMNS
    )


def bollinger_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag closes outside their 20-bar Bollinger Bands."""
    return _compute_signal_flags(
        MarketData(spark, data_dir).bars(CLOSE_COLUMNS),
        [indicators.bollinger_bands],
        ["bb_breakout_upper", "bb_breakdown_lower"],
    )


def macd_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a positive MACD line and its bullish and bearish signal line crossovers."""
    return _compute_signal_flags(
        MarketData(spark, data_dir).bars(CLOSE_COLUMNS),
        [indicators.macd, macd_history],
        ["macd_abovezero", "macd_bullcross", "macd_bearcross"],
    )


def atr_breakout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar average high-low range and flag breakouts relative to its rolling mean."""
    return _compute_signal_flags(
        MarketData(spark, data_dir).bars(["high_price", "low_price"]),
        [indicators.average_range],
        ["atr14", "atr_breakout_flag"],
    )


def tech_confirm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag RSI ranges, volume expansion and confirmation across trend, momentum and volume."""
    return _compute_signal_flags(
        MarketData(spark, data_dir).bars(RADAR_INPUTS),
        [confirmation_inputs],
        ["rsi_bullrange", "rsi_bearrange", "vol_expansion_flag", "tech_confirm"],
    )


def radar_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's radar score (0 to 100) and its BUY, WATCH or AVOID verdict."""
    verdicts = MarketData(spark, data_dir).verdicts()
    return verdicts.selectExpr(
        *BAR_KEY, *CLOSE_COLUMNS, "radar_pass", "tech_confirm", *SIGNAL_OUTPUT_COLUMNS
    )


def radar_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the radar with the custom periods, thresholds and weights in ``SWING_RULES``."""
    verdicts = MarketData(spark, data_dir).verdicts(rules=SWING_RULES)
    return verdicts.selectExpr(*BAR_KEY, "tech_confirm", "radar_score", "buy_signal")


def composite_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 17 signals per bar, evaluating only the indicators they require."""
    market_data = MarketData(spark, data_dir)
    indicators_df = with_relative_strengths(
        market_data.bars((*RANGE_COLUMNS, "volume")),
        market_data.yardsticks(),
        confirmation_inputs,
        indicators.bollinger_bands,
        indicators.average_range,
        range_history,
        indicators.macd,
        macd_history,
    )
    return with_signals(indicators_df).selectExpr(*BAR_KEY, *SIGNAL_COLUMNS)


def signals_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 17 signals from only the 50-bar SMA, volume ratio and benchmark strength."""
    market_data = MarketData(spark, data_dir)
    indicators_df = with_indicators(
        with_bench_close(
            market_data.bars(RADAR_INPUTS), market_data.table("index_closes"), BENCHMARK
        ),
        partial(indicators.moving_averages, lengths=[50]),
        indicators.volume_ratio,
        benchmark_strength,
    )
    return with_signals(indicators_df).selectExpr(*BAR_KEY, *SIGNAL_COLUMNS)


def _compute_signal_flags(
    bars: DataFrame, required_indicators: list[Indicator], columns: list[str]
) -> DataFrame:
    signal_columns = [name for name in columns if name in SIGNAL_COLUMNS]
    signals_df = with_signals(
        with_indicators(bars, *required_indicators), columns=signal_columns
    )
    return signals_df.selectExpr(*BAR_KEY, *columns)
