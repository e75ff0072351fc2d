"""Tests for the built-in queries on small synthetic tables with hand-computed expected results."""

import itertools
import math
from datetime import date

import pytest

from marketlens.jobs import archive, trading
from marketlens.operators import portfolio
from marketlens.operators.market import build_daily_shortlist
from marketlens.plans import audits, indicators, market, signals, valuation
from marketlens.plans.inputs import BENCHMARK, MarketData
from marketlens.sources.tables import create_local_df, table_path
from tests.support import (
    assert_close,
    by_ticker,
    bar_date,
    make_price_row,
    make_price_rows,
    table,
    collect_sorted,
)

SPRING = date(2020, 3, 31)
SUMMER = date(2020, 6, 30)
AUTUMN = date(2020, 9, 30)
FLAT_INDEX = [(day, BENCHMARK, bar_date(day), 100.0) for day in range(1, 231)]


@pytest.fixture(scope="module")
def folder_of(spark, tmp_path_factory):
    def write_tables(**tables) -> str:
        input_dir = str(tmp_path_factory.mktemp("worked"))
        for name, rows in tables.items():
            table(spark, name, rows).write.parquet(table_path(input_dir, name))
        return input_dir

    return write_tables


@pytest.fixture(scope="module")
def three_stocks(folder_of):
    """Write a dataset with three tickers and a flat index, and return its directory.

    "flat" and "down" are always AVOID with a score of 0. "up" starts at 50 and alternately gains 2
    and loses 1, so its RSI is 66.7 and it is WATCH from bar 21. Its only volume spike, 1.55 times
    the mean, makes bar 206 a BUY at 154. Before corrections, the spike was on bar 210 instead.
    """
    prices = [
        *make_price_rows("up", list(itertools.accumulate([50] + [2, -1] * 115))[:230]),
        *make_price_rows("flat", [10] * 230, first_load=1000),
        *make_price_rows("down", range(300, 70, -1), first_load=2000),
        make_price_row(9000, "up", 206, 154, volume=1600.0),
        make_price_row(-1, "up", 210, 156, volume=3000.0),
    ]
    return folder_of(prices=prices, index_closes=FLAT_INDEX, sector_map=[])


def assert_rows(df, columns: str, expected: list[tuple]) -> None:
    actual = collect_sorted(df.select(*columns.split()))
    assert len(actual) == len(expected), actual
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(x) if isinstance(x, float) else x for x in expected_row
        )


def make_screen_rows(*rows: dict) -> list[dict]:
    return [
        {"line_no": line_no, "report_date": SPRING} | row
        for line_no, row in enumerate(rows)
    ]


def test_money_flow(spark, folder_of):
    # Each close is at 75% of the bar's low-high range, so its money flow is half its volume.
    closes = [10, 11, 11, 9] + [9] * 16
    prices = [
        make_price_row(n, "A", n, close, low_price=close - 3.0, volume=100.0 * n)
        for n, close in enumerate(closes, 1)
    ]
    actual = by_ticker(indicators.money_flow(spark, folder_of(prices=prices)))["A"]
    assert actual["obv"] == [0, 200, 200] + [-200] * 17
    assert_close(actual["cmf_20"], [None] * 19 + [0.5])


def test_directional_movement(spark, folder_of):
    # Each bar has a range of 2 and rises by 1, except the last, which falls by 1.
    prices = make_price_rows("A", [*range(11, 39), 37])
    actual = by_ticker(
        indicators.directional_movement(spark, folder_of(prices=prices))
    )["A"]
    assert_close(actual["di_plus"], [None] * 14 + [50] * 14 + [50 * 13 / 14])
    assert_close(actual["di_minus"], [None] * 14 + [0] * 14 + [50 / 14])
    assert_close(actual["adx"], [None] * 27 + [100, (1300 + 100 * 12 / 14) / 14])


def test_ma_cross_events(spark, folder_of):
    # The moving averages are equal on bars 200 and 202. They first diverge on bar 201, which
    # does not count as a crossover.
    prices = make_price_rows("A", [10] * 200 + [12, 8, 5, 20])
    assert_rows(
        signals.ma_cross_events(spark, folder_of(prices=prices)),
        "trade_date cross_kind ma50 ma200",
        [(bar_date(203), "death", 9.9, 9.975), (bar_date(204), "golden", 10.1, 10.025)],
    )


def test_max_drawdown(spark, folder_of):
    prices = make_price_rows("A", [8, 10, 10, 0, 5, 20, 10, 15]) + make_price_rows(
        "B", [1, 2], 100
    )
    assert_rows(
        market.max_drawdown(spark, folder_of(prices=prices)),
        "ticker max_drawdown peak_date trough_date current_drawdown",
        [
            ("A", -0.5, bar_date(2), bar_date(5), -0.25),
            ("B", 0, bar_date(1), bar_date(1), 0),
        ],
    )


def test_rolling_beta(spark, folder_of):
    # The index alternates between +25% and -20%, while A alternates between -50% and +100%.
    index = [
        (n, BENCHMARK, bar_date(n), 100.0 if n % 2 else 125.0) for n in range(1, 62)
    ]
    prices = make_price_rows("A", [10, 5] * 30 + [10]) + make_price_rows(
        "B", [7] * 61, 100
    )
    actual = by_ticker(
        market.rolling_beta(spark, folder_of(prices=prices, index_closes=index))
    )
    assert_close(actual["A"]["beta"], [None] * 60 + [-1.5 / 0.45])
    assert_close(actual["A"]["correlation"], [None] * 60 + [-1])
    assert (actual["B"]["beta"][-1], actual["B"]["correlation"][-1]) == (0, None)


def test_period_bars(spark, folder_of):
    # Thursday 30 January to Monday 3 February.
    bars = [(30, None), (31, 20), (32, 10), (34, 15)]
    prices = [make_price_row(day, "A", day, close) for day, close in bars]
    assert_rows(
        market.period_bars(spark, folder_of(prices=prices)),
        "grain period_start bar_count open_price high_price low_price close_price volume",
        [
            ("month", bar_date(1), 2, 19.5, 21, 19, 20, 2000),
            ("month", bar_date(32), 2, 9.5, 16, 9, 15, 2000),
            ("week", bar_date(27), 3, 19.5, 21, 9, 10, 3000),
            ("week", bar_date(34), 1, 14.5, 16, 14, 15, 1000),
        ],
    )


def test_sector_rotation(spark, folder_of):
    month_end_closes = {"A": [10, 20, 10], "B": [5, 10, 15], "C": [8, 4, 4]}
    prices = [
        make_price_row(100 * i + day, ticker, day, close)
        for i, (ticker, closes) in enumerate(month_end_closes.items())
        for day, close in zip((31, 60, 91, 45), [*closes, 999])
    ]
    sector_map = [
        (i, ticker, ticker.lower()) for i, ticker in enumerate(month_end_closes)
    ]
    assert_rows(
        market.sector_rotation(spark, folder_of(prices=prices, sector_map=sector_map)),
        "month_start sector month_return sector_rank previous_rank",
        [
            *[(bar_date(32), "a", 1, 1, None), (bar_date(32), "b", 1, 1, None)],
            *[(bar_date(32), "c", -0.5, 3, None), (bar_date(61), "a", -0.5, 3, 1)],
            *[(bar_date(61), "b", 0.5, 1, 1), (bar_date(61), "c", 0, 2, 3)],
        ],
    )


def test_market_breadth(spark, three_stocks):
    assert_rows(
        market.market_breadth(spark, three_stocks).filter(
            f"trade_date = '{bar_date(206)}'"
        ),
        "bar_count advancers decliners above_ma200 buy_count watch_count avoid_count mean_score",
        [(3, 1, 1, 1, 1, 0, 2, 30)],
    )


def test_shortlist_orders_by_score_signal_and_ticker(spark):
    bars = [("a", "WATCH", 60), ("c", "BUY", 60), ("b", "BUY", 60), ("d", "WATCH", 70)]
    rows = [(bar_date(1), *bar) for bar in [*bars, ("e", "AVOID", 80)]]
    signals_df = create_local_df(
        spark,
        rows,
        "trade_date DATE, ticker STRING, buy_signal STRING, radar_score INT",
    )
    assert_rows(
        build_daily_shortlist(signals_df, size=3),
        "list_rank ticker candidate_count",
        [(1, "d", 4), (2, "b", 4), (3, "c", 4)],
    )


def test_backtest_enters_at_next_close_after_buy_signal(spark, tmp_path, three_stocks):
    market_data = MarketData(spark, three_stocks)
    equity_curve = trading.publish_backtest(
        market_data.bars(), market_data.yardsticks(), str(tmp_path)
    )
    assert_rows(
        equity_curve.filter(
            f"trade_date BETWEEN '{bar_date(207)}' AND '{bar_date(209)}'"
        ),
        "trade_date held_count portfolio_return equity drawdown bench_equity",
        [
            (bar_date(207), 0, 0, 1, 0, 1),
            (bar_date(208), 1, 2 / 153, 155 / 153, 0, 1),
            (bar_date(209), 1, -1 / 155, 154 / 153, -1 / 155, 1),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/{trading.TRADES}"),
        "ticker entry_date entry_price exit_date trade_return",
        [("up", bar_date(207), 153, None, 13 / 153)],
    )


def test_trades_exit_at_next_close_after_avoid_and_skip_unpriced_bars(spark):
    buy_signals = ["BUY", "WATCH", "AVOID", "AVOID", "BUY", "WATCH", "AVOID"]
    bars = [
        ("A", bar_date(n), *bar)
        for n, bar in enumerate(zip([9, 10, 0, 12, 15, 20, 10], buy_signals), 1)
    ]
    df = create_local_df(
        spark,
        bars,
        "ticker STRING, trade_date DATE, close_price DOUBLE, buy_signal STRING",
    )
    assert_rows(
        portfolio.extract_trades(portfolio.with_holdings(df)),
        "entry_date exit_date held_bars trade_return",
        [(bar_date(2), bar_date(5), 2, 0.5), (bar_date(6), None, 1, -0.5)],
    )


def test_archive_keeps_one_report_per_day_across_reruns(spark, tmp_path, three_stocks):
    market_data = MarketData(spark, three_stocks)
    reports_df = archive.archive_reports(
        market_data.bars(), market_data.yardsticks(), str(tmp_path)
    )
    assert_rows(
        reports_df.filter(
            f"trade_date IN ('{bar_date(1)}', '{bar_date(206)}', '{bar_date(207)}')"
        ),
        "trade_date buy_count watch_count avoid_count shortlist new_buys lost_buys",
        [
            (bar_date(1), 0, 0, 3, [], [], []),
            (bar_date(206), 1, 0, 2, ["up"], ["up"], []),
            (bar_date(207), 0, 1, 2, ["up"], [], ["up"]),
        ],
    )
    first_bar = market_data.bars().filter(
        f"ticker = 'up' AND trade_date = '{bar_date(1)}'"
    )
    archive.archive_reports(first_bar, market_data.yardsticks(), str(tmp_path))
    files = sorted((tmp_path / archive.REPORTS).glob("*/[!.]*"))
    assert [file.parts[-2:] for file in files] == [
        (f"day={bar_date(n)}", "report.md") for n in range(1, 231)
    ]
    assert "| 🔴 AVOID | 1 |" in files[0].read_text("utf-8")
    assert files[205].read_text("utf-8").startswith("# Radar report for 2020-07-24\n")
    assert (
        files[205]
        .read_text("utf-8")
        .endswith("## Gained BUY\n\n1. up\n\n## Lost BUY\n\nNone.\n")
    )


def test_price_jump_audit(spark, folder_of):
    prices = make_price_rows("A", [8, 10, 0, 5, None, 7])
    assert_rows(
        audits.price_jump_audit(spark, folder_of(prices=prices)),
        "trade_date previous_date previous_close close_price next_close jump",
        [
            (bar_date(4), bar_date(2), 10, 5, 7, -0.5),
            (bar_date(6), bar_date(4), 5, 7, None, 0.4),
        ],
    )


def test_duplicate_bar_keys(spark, folder_of):
    loads = [
        (1, 1, 5),
        (1, 1, 5),
        (4, 1, 7),
        (2, 1, math.nan),
        (5, 2, 9),
        (6, 3, None),
        (6, 3, None),
    ]
    prices = [make_price_row(load_id, "A", day, close) for load_id, day, close in loads]
    assert_rows(
        audits.duplicate_bar_keys(spark, folder_of(prices=prices)),
        "trade_date row_count version_count winning_load_id close_count min_close max_close",
        [(bar_date(1), 4, 3, 4, 2, 5, 7), (bar_date(3), 2, 1, 6, 0, None, None)],
    )


def test_universe_reconciliation(spark, folder_of):
    input_dir = folder_of(
        universe=[
            (1, "A", None, "bank"),
            (2, "A", None, "wine"),
            (3, "B", None, "bank"),
        ],
        sector_map=[(1, "A", "bank"), (2, "C", None)],
        prices=make_price_rows("A", [1, 1]) * 2 + [make_price_row(9, "D", 9, 1)],
    )
    assert_rows(
        audits.universe_reconciliation(spark, input_dir),
        "ticker in_universe in_map universe_sector map_sector sectors_differ bar_count days_stale",
        [
            ("A", True, True, "wine", "bank", True, 2, 7),
            ("B", True, False, "bank", None, False, 0, None),
            ("C", False, True, None, None, False, 0, None),
            ("D", False, False, None, None, False, 1, 0),
        ],
    )


def test_screen_grade_changes(spark, folder_of):
    rows = make_screen_rows(
        {"symbol": "A", "rsi": "71", "pe_ratio": "15"},
        {"symbol": "A", "rsi": "50"},
        {"symbol": "B", "rsi": "10", "report_date": SUMMER},
        {"symbol": "A", "rsi": "70", "pe_ratio": "25", "report_date": AUTUMN},
    )
    assert_rows(
        valuation.screen_grade_changes(spark, folder_of(screen_rows=rows)),
        "symbol report_date measure_name previous_date old_signal new_signal",
        [("A", AUTUMN, "rsi", SPRING, "超买", "中性")],
    )


def test_reason_frequencies(spark, folder_of):
    rows = make_screen_rows(
        {"symbol": "A", "technical_reasons": "['up', 'up', 'up', 'calm']"},
        {
            "symbol": "A",
            "technical_reasons": "[' calm ', 'Up']",
            "fundamental_reasons": "[]",
        },
        {"fundamental_reasons": "['up']"},
    )
    assert_rows(
        valuation.reason_frequencies(spark, folder_of(screen_rows=rows)),
        "side reason mention_count line_count symbol_count reason_rank",
        [
            *[("fundamental", "up", 1, 1, 0, 1), ("technical", "Up", 1, 1, 1, 2)],
            *[("technical", "calm", 2, 2, 1, 1), ("technical", "up", 3, 1, 1, 2)],
        ],
    )


def test_sector_valuation(spark, folder_of):
    valuations = [
        ("A", "10", "9"),
        ("A", "99", "0"),
        ("B", "30", "6"),
        ("C", "-4", None),
        ("D", "1", "1"),
    ]
    rows = make_screen_rows(
        *(dict(zip(("symbol", "pe_ratio", "total_score"), row)) for row in valuations)
    )
    sector_map = [(i, ticker, "bank") for i, ticker in enumerate("ABC")]
    assert_rows(
        valuation.sector_valuation(
            spark, folder_of(screen_rows=rows, sector_map=sector_map)
        ),
        "sector stock_count undervalued_count overvalued_count median_pe median_pb"
        " mean_total_score",
        [("bank", 3, 2, 1, 20, None, 5)],
    )


def test_screen_chart_data(spark, folder_of):
    row = {
        "stock_name": "𠮷野家控股",
        "current_price": "¥8",
        "rsi": " 12.5%",
        "pb_ratio": "3,25",
    }
    assert_rows(
        valuation.screen_chart_data(
            spark, folder_of(screen_rows=make_screen_rows(row, {}))
        ),
        "line_no short_name current_price rsi pb_ratio overbought_line oversold_line",
        [(0, "𠮷野家控", 0, 12.5, 3, 70, 30), (1, None, 0, 0, 0, 70, 30)],
    )
