"""Tests for point-in-time runs against a full radar recomputation, and for BUY list value at risk."""

import math
import random
from datetime import date, time

import pytest
from marketlens.jobs.trading import publish_risk
from marketlens.operators.basket_risk import compute_buy_list_var, join_trading_sessions
from marketlens.plans.hindsight_sql import BUY_LIST_RISK
from marketlens.plans.inputs import MarketData
from marketlens.plans.signals_sql import RADAR
from marketlens.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    bar_date,
    run_sql,
    scanned,
    table,
    collect_sorted,
)


def build_run_sql(run_date: date) -> str:
    """Build SQL that computes the radar as of ``run_date`` and keeps each ticker's latest bar."""
    as_of_filter = f"WHERE loaded_at::DATE <= DATE '{run_date}'"
    return f"""
    WITH prices AS (FROM main.prices {as_of_filter}), index_closes AS (FROM main.index_closes {as_of_filter})
    SELECT DATE '{run_date}' AS run_date, ticker, trade_date,
           count(*) OVER (PARTITION BY ticker) AS bar_count, close_price, reltosector20d,
           reltobenchmark20d, radar_score, buy_signal
    FROM ({RADAR}) QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)"""


def test_buy_list_var_matches_manual_calculation(spark):
    rows = [
        *(
            ("A", bar_date(n), "AVOID", r)
            for n, r in [(1, -0.9), (2, -0.2), (3, 0.1), (5, -0.5)]
        ),
        *(
            ("A", bar_date(6), "BUY", 0.1),
            ("B", bar_date(6), "BUY", None),
            ("B", bar_date(7), "BUY", -0.06),
        ),
    ]
    schema = "ticker STRING, trade_date DATE, buy_signal STRING, daily_return DOUBLE"
    calendar = create_local_df(
        spark, [(bar_date(n),) for n in (1, 2, 3, 4, 6, 7)], "trade_date DATE"
    )
    bars = join_trading_sessions(create_local_df(spark, rows, schema), calendar)
    # The A/B basket loses 0.1, -0.05, 0 and -0.05 on days 2, 3, 4 and 6. Day 5 is not a trading day.
    assert collect_sorted(compute_buy_list_var(bars, scenarios=4, tail_percent=30)) == [
        (bar_date(6), 2, 4, 0, 0.05, 0.03, True),
        (bar_date(7), 1, 4, 0, 0.03, None, None),
    ]


def test_risk_report_includes_var_breach_rate(spark, data_dir, tmp_path):
    market = MarketData(spark, data_dir)
    report = publish_risk(market.bars(), market.yardsticks(), str(tmp_path))
    breaches = [
        row.breached for row in report.days.collect() if row.breached is not None
    ]
    assert report.breached_share == pytest.approx(sum(breaches) / len(breaches))
    assert report.expected_share == 0.05
    assert_same_rows(report.days, run_sql(BUY_LIST_RISK, data_dir))
