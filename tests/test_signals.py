"""Tests for relative strength, radar signal rules and handling of optional inputs."""

import math
from dataclasses import replace

import pytest

from marketlens.layouts import SIGNAL_COLUMNS
from marketlens.operators import metrics
from marketlens.operators.every_index import compute_strength_by_index
from marketlens.operators.indicators import position, with_indicators
from marketlens.operators.metrics import Yardsticks, with_relative_strengths
from marketlens.operators.signals import RadarRules, ScoreWeights, with_signals
from marketlens.plans.inputs import MarketData
from marketlens.schemas import BAR_KEY
from marketlens.sources.tables import create_local_df
from tests.support import (
    assert_close,
    assert_same_rows,
    make_bars,
    by_ticker,
    get_data_dir,
    bar_date,
    table,
    collect_sorted,
)

RISING_CLOSES = [100.0 + day for day in range(22)]


def compute_signal_row(spark, rules=RadarRules(), **metric_values):
    schema = ", ".join(
        [
            "ticker STRING, trade_date DATE",
            *(f"{name} DOUBLE" for name in metric_values),
        ]
    )
    bar = create_local_df(spark, [("A", bar_date(1), *metric_values.values())], schema)
    return with_signals(bar, rules).first()


def test_index_closes_are_forward_filled_over_ticker_dates_only(spark):
    bars = make_bars(spark, A=RISING_CLOSES).filter(
        f"trade_date != DATE '{bar_date(21)}'"
    )
    closes = [
        (1, "IDX", bar_date(1), 100.0),
        (2, "IDX", bar_date(20), 110.0),
        (3, "IDX", bar_date(21), 999.0),
    ]
    ignored = [
        (4, "idx", bar_date(22), 5.0),
        (5, "IDX", bar_date(22), 7.0),
        (6, "IDX", bar_date(22), math.nan),
    ]
    benchmarks = Yardsticks(table(spark, "index_closes", closes + ignored), "IDX")
    actual = by_ticker(with_relative_strengths(bars, benchmarks))["A"]
    assert actual["bench_close"][-1] is None
    assert_close(actual["reltobenchmark20d"], [None] * 20 + [0.21 - 0.10])
    assert set(actual["reltosector20d"]) == {None}


def test_sector_strength_for_sole_member_unmapped_and_remapped_tickers(spark):
    mappings = [
        (1, "lone", "pair"),
        (9, "lone", "own"),
        (2, "up", "pair"),
        (3, "flat", "pair"),
    ]
    sector_map = table(
        spark, "sector_map", [*mappings, (4, "dropped", "pair"), (5, "dropped", None)]
    )
    bars = make_bars(
        spark,
        lone=RISING_CLOSES,
        up=RISING_CLOSES,
        flat=[100] * 22,
        dropped=RISING_CLOSES,
        unknown=RISING_CLOSES,
    )
    benchmarks = Yardsticks(table(spark, "index_closes", []), None, sector_map)
    actual = by_ticker(with_relative_strengths(bars, benchmarks))
    expected = {"lone": 0, "up": 0.1, "flat": -0.1, "dropped": None, "unknown": None}
    assert_close(
        [actual[ticker]["reltosector20d"][20] for ticker in expected],
        list(expected.values()),
    )


def test_strength_by_index_includes_indexes_without_overlapping_dates(spark):
    closes = [
        (1, "ENDED", bar_date(1), 50.0),
        (2, "LATER", bar_date(99), 50.0),
        (3, "it's", None, 1.0),
    ]
    index_log = table(spark, "index_closes", closes)
    assert collect_sorted(
        compute_strength_by_index(make_bars(spark, A=RISING_CLOSES), index_log)
    ) == [
        ("A", "ENDED", bar_date(22), 121 / 101 - 1, 2, 2),
        ("A", "LATER", bar_date(22), None, 0, 0),
        ("A", "it's", bar_date(22), None, 0, 0),
    ]


def test_thresholds_are_inclusive_within_tolerance(spark):
    signals = compute_signal_row(
        spark,
        close_price=10.0,
        ma50=9.0,
        ma200=9.0 - 5e-10,
        rsi14=48 - 5e-10,
        volumeratio20=1.2,
        reltosector20d=5e-10,
        reltobenchmark20d=0.01,
    )
    assert (signals.goldencross_shortoverlong, signals.tech_confirm) == (0, 1)
    assert (signals.buy_signal, signals.signal_light, signals.radar_score) == (
        "BUY",
        "🟢",
        60,
    )


def test_defaults_apply_to_missing_columns_but_not_null_or_nan_values(spark):
    default_row = compute_signal_row(spark, close_price=10.0)
    assert [name for name in SIGNAL_COLUMNS if default_row[name] == 1] == [
        "rsi_bullrange"
    ]
    null_row = compute_signal_row(
        spark, close_price=10.0, rsi14=None, reltobenchmark20d=math.nan
    )
    assert (null_row.rsi_bullrange, null_row.buy_signal, null_row.radar_score) == (
        0,
        "AVOID",
        0,
    )


@pytest.mark.parametrize(("weight", "score"), [(500, 100), (-500, 0)])
def test_score_is_clipped(spark, weight, score):
    rules = RadarRules(weights=ScoreWeights(rsi_bullrange=weight))
    assert compute_signal_row(spark, rules, close_price=1.0).radar_score == score


def test_signals_from_precomputed_indicators_match_daily_metrics(spark):
    bars = MarketData(spark, get_data_dir("sf0.001")).bars()
    columns = [*BAR_KEY, *SIGNAL_COLUMNS]
    two_step_df = with_signals(with_indicators(bars))
    assert_same_rows(
        two_step_df.select(*columns),
        metrics.compute_daily_metrics(bars).select(*columns),
    )
