"""Queries for market-wide summaries and per-stock statistics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import (
    bars,
    indicators,
    market,
    peers,
    relative,
    risk,
    similarity,
)
from marketlens.operators.splits import with_split_adjustment
from marketlens.plans.inputs import BENCHMARK, CLOSE_COLUMNS, MarketData
from marketlens.plans.strength import sector_index
from marketlens.schemas import BAR_KEY


def daily_top_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily shortlist of the 20 highest-scoring stocks that pass the radar."""
    return market.build_daily_shortlist(MarketData(spark, data_dir).verdicts())


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts of advancers, decliners, closes above the 200-bar SMA and verdicts."""
    one_bar_return = partial(indicators.returns, lengths=[1])
    return market.compute_market_breadth(
        MarketData(spark, data_dir).verdicts(one_bar_return)
    )


def sector_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by monthly index return, alongside their previous month's rank."""
    return market.compute_sector_rotation(sector_index(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate return percentiles per day, for use as outlier thresholds."""
    returns = MarketData(spark, data_dir).indicators(
        CLOSE_COLUMNS, indicators.daily_return
    )
    return market.compute_return_quantiles(returns)


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of traded tickers per month, per year and overall."""
    return market.estimate_active_tickers(MarketData(spark, data_dir).table("prices"))


def latest_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest bar, even if stale, and its total bar count."""
    return bars.get_latest_bars(MarketData(spark, data_dir).bars())


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer stock splits from prices and back-adjust each close to the current share basis."""
    return with_split_adjustment(MarketData(spark, data_dir).bars(CLOSE_COLUMNS))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return bars.resample_bars(MarketData(spark, data_dir).bars())


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's maximum peak-to-trough drawdown."""
    return risk.max_drawdown(MarketData(spark, data_dir).bars(CLOSE_COLUMNS))


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's rolling beta and correlation against the benchmark."""
    market_data = MarketData(spark, data_dir)
    joined_df = relative.with_bench_close(
        market_data.bars(CLOSE_COLUMNS), market_data.table("index_closes"), BENCHMARK
    )
    return risk.with_rolling_beta(joined_df).selectExpr(*BAR_KEY, "beta", "correlation")


def sector_peer_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's top three sector peers by daily return correlation."""
    market_data = MarketData(spark, data_dir)
    return peers.find_closest_peers(
        market_data.bars(CLOSE_COLUMNS), market_data.members()
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of stocks within a sector that are connected by strongly correlated returns."""
    market_data = MarketData(spark, data_dir)
    return peers.find_comovement_groups(
        market_data.bars(CLOSE_COLUMNS), market_data.members()
    )


def similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stocks with near-identical daily returns, regardless of sector."""
    return similarity.find_similar_tickers(
        MarketData(spark, data_dir).bars(CLOSE_COLUMNS)
    )
