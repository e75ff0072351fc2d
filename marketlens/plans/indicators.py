"""Queries that compute per-bar technical indicators."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs.history import republish_range
from marketlens.layouts import INDICATOR_COLUMNS
from marketlens.operators import indicators, optional_indicators, series
from marketlens.operators.bars import deduplicate_bars_by_ticker
from marketlens.operators.indicators import select_indicator_columns, with_indicators
from marketlens.operators.ingest import Period
from marketlens.plans.inputs import CLOSE_COLUMNS, RANGE_COLUMNS, MarketData
from marketlens.schemas import BAR_KEY
from marketlens.workspace import new_temp_path

REPUBLISHED_QUARTER = Period(date(2020, 7, 1), date(2020, 9, 30))


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages of the close over 20, 50 and 200 bars."""
    return MarketData(spark, data_dir).indicators(
        CLOSE_COLUMNS, indicators.moving_averages
    )


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive exponential moving averages of the close with spans 20, 50 and 200."""
    return MarketData(spark, data_dir).indicators(
        CLOSE_COLUMNS, indicators.exponential_averages
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar Bollinger Bands at two standard deviations, with bandwidth and %B."""
    return MarketData(spark, data_dir).indicators(
        CLOSE_COLUMNS, indicators.bollinger_bands
    )


def ichimoku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Ichimoku conversion line, base line, leading spans and lagging span."""
    return MarketData(spark, data_dir).indicators(RANGE_COLUMNS, indicators.ichimoku)


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI)."""
    return MarketData(spark, data_dir).indicators(CLOSE_COLUMNS, indicators.rsi)


def stochastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stochastic oscillator: 14-bar %K and its 3-bar moving average, %D."""
    return MarketData(spark, data_dir).indicators(RANGE_COLUMNS, indicators.stochastic)


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal line and histogram."""
    return MarketData(spark, data_dir).indicators(CLOSE_COLUMNS, indicators.macd)


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns over 1, 5 and 20 bars, the rate of change and the opening gap."""
    return MarketData(spark, data_dir).indicators(
        ("open_price", *CLOSE_COLUMNS),
        indicators.returns,
        indicators.rate_of_change,
        indicators.opening_gap,
    )


def historical_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualised volatility of the last 20 daily returns."""
    return MarketData(spark, data_dir).indicators(
        CLOSE_COLUMNS, indicators.historical_volatility
    )


def vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative VWAP of the typical price from each ticker's first bar."""
    return MarketData(spark, data_dir).indicators(
        (*RANGE_COLUMNS, "volume"), indicators.vwap
    )


def volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar average volume and the ratio of daily volume to that average."""
    return MarketData(spark, data_dir).indicators(["volume"], indicators.volume_ratio)


def all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated bars with all 37 indicator columns."""
    bars = deduplicate_bars_by_ticker(MarketData(spark, data_dir).table("prices"))
    return with_indicators(bars).selectExpr(*bars.columns, *INDICATOR_COLUMNS)


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, standard deviation, min and max of turnover over 60 and 250 bars."""
    bars = MarketData(spark, data_dir).bars(["turnover"])
    return series.with_rolling_stats(bars, "turnover", [60, 250]).drop("turnover")


def series_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag, lead, difference, fractional changes and running total of volume."""
    return series.with_changes(
        MarketData(spark, data_dir).bars(["volume"]), "volume", 5
    ).drop("volume")


def ewm_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recursive and adjusted exponentially weighted means of volume with span 10."""
    bars = MarketData(spark, data_dir).bars(["volume"])
    return series.with_smoothing(bars, "volume", 10).drop("volume")


def money_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume and 20-bar Chaikin money flow, dropping bars with null inputs."""
    bars = (
        MarketData(spark, data_dir).bars(optional_indicators.MONEY_FLOW_INPUTS).dropna()
    )
    money_flow_df = with_indicators(bars, optional_indicators.money_flow)
    return money_flow_df.selectExpr(*BAR_KEY, "obv", "cmf_20")


def directional_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute +DI, -DI and ADX, dropping bars with null inputs."""
    bars = (
        MarketData(spark, data_dir)
        .bars(optional_indicators.DIRECTIONAL_INPUTS)
        .dropna()
    )
    directional_df = with_indicators(bars, optional_indicators.directional_movement)
    return directional_df.selectExpr(*BAR_KEY, "di_plus", "di_minus", "adx")


def rsi_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price/RSI divergence per bar, with its direction and the prior extreme it refers to."""
    return with_indicators(
        MarketData(spark, data_dir).bars(CLOSE_COLUMNS),
        optional_indicators.rsi_divergence,
    )


def metrics_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish one quarter of the indicators with the longest lookback or lookahead."""
    return republish_range(
        MarketData(spark, data_dir).bars((*RANGE_COLUMNS, "volume")),
        new_temp_path(spark, "indicator-history"),
        REPUBLISHED_QUARTER,
        partial(indicators.moving_averages, lengths=[200]),
        partial(indicators.exponential_averages, spans=[200]),
        select_indicator_columns(indicators.macd, "macd_line"),
        indicators.vwap,
        select_indicator_columns(indicators.ichimoku, "ichimoku_chikou"),
        partial(indicators.returns, lengths=[20]),
    ).drop(*RANGE_COLUMNS, "volume")
