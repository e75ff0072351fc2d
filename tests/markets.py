"""Synthetic market data with a known structure.

Closing prices are pandas DataFrames with one column per ticker.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.inputs import BENCHMARK
from marketlens.sources.tables import table_path
from tests.support import make_bars, bar_date, make_price_row, make_price_rows, table


def returns_to_closes(returns: np.ndarray, tickers=None) -> pd.DataFrame:
    tickers = tickers or [f"s{i:03d}" for i in range(returns.shape[1])]
    return pd.DataFrame(100 * np.cumprod(1 + returns, axis=0), columns=tickers)


def make_correlated_closes(
    count: int, size: int, days: int, noise: float = 0.4
) -> pd.DataFrame:
    """Generate closes for ``count`` groups of ``size`` correlated stocks.

    Stocks in a group share a common return plus idiosyncratic noise scaled by ``noise``. Some
    closes are missing or zero.
    """
    rng = np.random.default_rng(count)
    group_factors = np.repeat(rng.standard_normal((days, count)), size, axis=1)
    tickers = [
        f"f{group:02d}s{member}" for group in range(count) for member in range(size)
    ]
    closes = returns_to_closes(
        0.01 * (group_factors + noise * rng.standard_normal(group_factors.shape)),
        tickers,
    )
    return closes.mask(rng.random(closes.shape) < 0.01).mask(
        rng.random(closes.shape) < 0.005, 0
    )


def closes_to_returns(closes: pd.DataFrame) -> pd.DataFrame:
    positive_closes = closes.where(closes > 0)
    return positive_closes / positive_closes.shift() - 1


def closes_to_bars(spark: SparkSession, closes: pd.DataFrame) -> DataFrame:
    return make_bars(
        spark, **closes.astype(object).where(closes.notna(), None).to_dict("list")
    )


def write_closes(spark: SparkSession, closes: pd.DataFrame, data_dir: str) -> None:
    prices = closes_to_bars(spark, closes).selectExpr(
        "*", "xxhash64(ticker, trade_date) AS load_id"
    )
    prices.write.parquet(table_path(data_dir, "prices"))


def write_market_data(spark: SparkSession, data_dir: str, days: int = 420) -> None:
    """Write the prices, index closes and sector map tables, including edge-case rows.

    The stocks form correlated groups. Each stock has its own persistent drift, volatility and
    volume, so models have a signal to learn.
    """
    rng = np.random.default_rng(11)
    returns = closes_to_returns(make_correlated_closes(count=8, size=4, days=days))
    scaled_returns = returns.fillna(0) * rng.uniform(0.5, 3, 32) + rng.normal(
        0, 0.001, 32
    )
    closes = (
        returns_to_closes(scaled_returns.to_numpy(), list(returns))
        .mask(returns.isna())
        .round(2)
    )
    prices = [
        row | {"volume": float(rng.integers(1, 100 * 2 ** (i % 7)))}
        for i, ticker in enumerate(closes)
        for row in make_price_rows(ticker, closes[ticker], first_load=i * days)
    ]
    edge_case_rows = [
        *prices[:50],
        *make_price_rows("flat", [4.0] * days, first_load=100_000, volume=0.0),
        make_price_row(200_001, "f00s0", 100, 0),
        make_price_row(200_002, "f01s0", 300, math.inf, volume=-1.0),
        make_price_row(-200_003, "f02s0", 100, 9999),
        make_price_row(200_004, None, 5, 1),
        make_price_row(200_005, "undated", None, 1),
        make_price_row(200_006, "once", 9, None),
    ]
    index_levels = enumerate(closes.mean(axis=1), 1)
    sectors = [(ticker, "north" if ticker < "f05" else "south") for ticker in closes]
    sectors += [("f07s3", None), (None, "north"), ("flat", "north")]
    tables = {
        "prices": prices + edge_case_rows,
        "index_closes": [
            (day, BENCHMARK, bar_date(day), level)
            for day, level in index_levels
            if day % 50
        ],
        "sector_map": [(line_no, *line) for line_no, line in enumerate(sectors)],
    }
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(table_path(data_dir, name))
