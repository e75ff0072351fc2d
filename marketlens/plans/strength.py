"""Queries for the relative strength of stocks against their sector and the market indexes."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.layouts import STRENGTH_COLUMNS
from marketlens.operators import relative
from marketlens.operators.every_index import compute_strength_by_index
from marketlens.operators.metrics import with_relative_strengths
from marketlens.plans.inputs import BENCHMARK, CLOSE_COLUMNS, MarketData
from marketlens.schemas import BAR_KEY


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's daily index as the unweighted mean of its members' closes."""
    market = MarketData(spark, data_dir)
    return relative.compute_sector_index(market.bars(CLOSE_COLUMNS), market.members())


def rel_to_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's 20-bar return minus the benchmark return over the same bars."""
    market = MarketData(spark, data_dir)
    bars = relative.with_benchmark_strength(
        market.bars(CLOSE_COLUMNS), market.table("index_closes"), BENCHMARK
    )
    return bars.selectExpr(*BAR_KEY, "bench_close", "reltobenchmark20d")


def rel_to_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's 20-bar return minus its sector index return over the same bars."""
    market = MarketData(spark, data_dir)
    bars = relative.with_sector_strength(market.bars(CLOSE_COLUMNS), market.members())
    return bars.selectExpr(*BAR_KEY, "sector", "sector_close", "reltosector20d")


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sector and benchmark relative strength per bar, with the underlying index levels."""
    market = MarketData(spark, data_dir)
    bars = with_relative_strengths(market.bars(CLOSE_COLUMNS), market.yardsticks())
    level_columns = ("sector", "sector_close", "bench_close")
    return bars.selectExpr(*BAR_KEY, *CLOSE_COLUMNS, *level_columns, *STRENGTH_COLUMNS)


def rel_to_every_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's latest relative strength against every stored index."""
    market = MarketData(spark, data_dir)
    return compute_strength_by_index(
        market.bars(CLOSE_COLUMNS), market.table("index_closes")
    )
