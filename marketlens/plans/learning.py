"""Queries that fit models to historical market data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlens.models import radar_weights
from marketlens.models.market_factor import fit_market_factor
from marketlens.models.outperformance import predict_outperformance
from marketlens.models.regimes import fit_regimes
from marketlens.models.styles import fit_styles
from marketlens.models.volatility import forecast_volatility
from marketlens.operators.indicators import forward_returns
from marketlens.operators.metrics import RADAR_INPUTS
from marketlens.plans.inputs import BENCHMARK, CLOSE_COLUMNS, RANGE_COLUMNS, MarketData
from marketlens.workspace import new_temp_path

# Forecast models train on labels known before this date and are evaluated from this date onward.
HOLDOUT_START = date(2020, 7, 1)


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the dominant common factor across all stocks and each stock's factor loading."""
    return fit_market_factor(
        MarketData(spark, data_dir).bars(CLOSE_COLUMNS), new_temp_path(spark, "factor")
    )


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks into five styles by return, volatility and volume."""
    return fit_styles(
        MarketData(spark, data_dir).bars(RADAR_INPUTS), new_temp_path(spark, "styles")
    )


def fit_radar_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights for the radar score's seven flags from historical data."""
    verdicts = MarketData(spark, data_dir).verdicts(forward_returns)
    return radar_weights.fit_radar_weights(
        verdicts, new_temp_path(spark, "radar-weights")
    )


def outperformance_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a stock outperforms the benchmark over its next 20 bars."""
    market_data = MarketData(spark, data_dir)
    output_path = new_temp_path(spark, "outperformance")
    bars = market_data.bars(RADAR_INPUTS)
    return predict_outperformance(
        bars, market_data.yardsticks(), HOLDOUT_START, output_path
    ).rows


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each stock's volatility over its next 20 bars."""
    bars = MarketData(spark, data_dir).bars(RANGE_COLUMNS)
    return forecast_volatility(
        bars, HOLDOUT_START, new_temp_path(spark, "volatility")
    ).rows


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each day as calm, trending or stressed, with the forward returns of its BUY signals."""
    market_data = MarketData(spark, data_dir)
    output_path = new_temp_path(spark, "regimes")
    verdicts = market_data.verdicts(forward_returns)
    return fit_regimes(
        verdicts, market_data.table("index_closes"), BENCHMARK, output_path
    )
