"""Jobs that publish backtest results and value at risk (VaR) for the buy signals."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketlens.functions.literals import NULL_DOUBLE
from marketlens.operators import basket_risk, portfolio
from marketlens.operators.indicators import daily_return, with_indicators
from marketlens.operators.metrics import Yardsticks, compute_buy_signals
from marketlens.operators.signals import STANDARD_RULES, RadarRules
from marketlens.schemas import BAR_KEY
from marketlens.sources.folders import write_local_rows, write_table
from marketlens.sources.scratch import Scratch

logger = logging.getLogger(__name__)

TRADES = "trades"
PORTFOLIO = "portfolio"
BUY_LIST_RISK = "buy_list_risk"
BREACHES = "breaches"


@dataclass(frozen=True)
class RiskReport:
    """Daily VaR estimates and their next-day breach rate, which is None if none can be checked."""

    days: DataFrame
    breached_share: float | None
    expected_share: float


def publish_backtest(
    bars: DataFrame,
    benchmarks: Yardsticks,
    output_dir: str,
    rules: RadarRules = STANDARD_RULES,
) -> DataFrame:
    """Overwrite the trades and daily portfolio tables, and return the portfolio series."""
    benchmark_close = benchmarks.levels.get("reltobenchmark20d", NULL_DOUBLE)
    columns = (
        *BAR_KEY,
        "close_price",
        "buy_signal",
        f"{benchmark_close} AS bench_close",
    )
    with Scratch(bars.sparkSession, "backtest") as scratch:
        signals = scratch.save(
            compute_buy_signals(bars, benchmarks, rules).selectExpr(*columns)
        )
        holdings = scratch.save(portfolio.with_holdings(signals))
        write_table(portfolio.extract_trades(holdings), f"{output_dir}/{TRADES}")
        return write_table(
            portfolio.compute_portfolio_series(holdings, signals),
            f"{output_dir}/{PORTFOLIO}",
        )


def publish_risk(
    bars: DataFrame,
    benchmarks: Yardsticks,
    output_dir: str,
    rules: RadarRules = STANDARD_RULES,
    num_scenarios: int = 250,
    tail_percent: int = 5,
) -> RiskReport:
    """Overwrite the daily VaR table for the BUY list and its breach summary.

    The trading calendar consists of the dates on which the benchmark has a row.
    """
    if "reltobenchmark20d" not in benchmarks.levels:
        raise ValueError("the risk report takes its calendar from a benchmark")
    calendar = benchmarks.index_log.filter(
        benchmarks.index_log["symbol"] == benchmarks.benchmark
    )
    signals = with_indicators(
        compute_buy_signals(bars, benchmarks, rules), daily_return
    )
    signal_returns = signals.select(*BAR_KEY, "buy_signal", "daily_return")
    with Scratch(bars.sparkSession, "risk") as scratch:
        sessions = scratch.save(
            basket_risk.join_trading_sessions(signal_returns, calendar)
        )
        var_df = basket_risk.compute_buy_list_var(sessions, num_scenarios, tail_percent)
        daily_var = write_table(var_df, f"{output_dir}/{BUY_LIST_RISK}")
    checked_days, breach_rate = daily_var.selectExpr(
        "count(breached)", "avg(int(breached))"
    ).first()
    logger.info(
        "breached share of %d days: %s, expected %d%%",
        checked_days,
        breach_rate,
        tail_percent,
    )
    write_local_rows(
        bars.sparkSession,
        [(checked_days, breach_rate, tail_percent / 100)],
        "checked_days BIGINT, breached_share DOUBLE, expected_share DOUBLE",
        f"{output_dir}/{BREACHES}",
    )
    return RiskReport(daily_var, breach_rate, tail_percent / 100)
