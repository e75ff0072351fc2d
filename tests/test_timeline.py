"""Tests for window functions and EMAs against pure Python reference implementations."""

import random
import statistics

import pytest

from marketlens.functions.timeline import WindowBuilder
from marketlens.operators.series import with_changes, with_rolling_stats, with_smoothing
from marketlens.sources.tables import create_local_df
from tests.support import assert_close, make_bars, by_ticker, bar_date

STATISTICS = {
    "roll_mean": statistics.fmean,
    "roll_std": lambda window: statistics.stdev(window) if len(window) > 1 else None,
    "roll_min": min,
    "roll_max": max,
}


def make_random_series(length: int, gaps: tuple[int, ...] = ()) -> list[float | None]:
    rng = random.Random(length)
    return [
        None if i in gaps else round(rng.uniform(-5, 100), 2) for i in range(length)
    ]


def reference_rolling(values, length, statistic):
    windows = (values[max(0, end - length) : end] for end in range(1, len(values) + 1))
    return [
        statistic(w) if len(w) == length and None not in w else None for w in windows
    ]


def reference_ema(values, span):
    """Yield the recursive and adjusted EMA for each value, computed from their definitions."""
    alpha = 2 / (span + 1)
    mean, weight, weighted_sum, weight_sum, adjusted = None, 1.0, 0.0, 0.0, None
    for value in values:
        weight, weighted_sum, weight_sum = (
            x * (1 - alpha) for x in (weight, weighted_sum, weight_sum)
        )
        if value is not None:
            mean = (
                value
                if mean is None
                else (weight * mean + alpha * value) / (weight + alpha)
            )
            weight, weighted_sum, weight_sum = 1.0, weighted_sum + value, weight_sum + 1
            adjusted = weighted_sum / weight_sum
        yield mean, adjusted


@pytest.mark.parametrize("length", [1, 2, 20, 21, 26, 50, 51, 137, 251])
def test_rolling_stats_match_reference(spark, length):
    series = {
        "gappy": make_random_series(600, gaps=(0, 300, 590)),
        "short": make_random_series(3),
    }
    actual = by_ticker(
        with_rolling_stats(make_bars(spark, **series), "close_price", [length])
    )
    for ticker, values in series.items():
        for name, statistic in STATISTICS.items():
            assert_close(
                actual[ticker][name], reference_rolling(values, length, statistic)
            )


def test_rolling_stats_are_numerically_stable_after_outlier_leaves_window(spark):
    bars = make_bars(spark, A=[1e18] + [10.1] * 70)
    actual = by_ticker(with_rolling_stats(bars, "close_price", [63]))["A"]
    assert actual["roll_std"][63:] == [0.0] * 8
    assert_close(actual["roll_mean"][63:], [10.1] * 8)


def test_changes_handle_nulls_and_zeros(spark):
    actual = by_ticker(
        with_changes(make_bars(spark, A=[None, 2, 0, None, 3, 6]), "close_price", 2)
    )
    expected = {
        "back2": [None, None, None, 2, 0, None],
        "ahead2": [0, None, 3, 6, None, None],
        "diff1": [None, None, -2, None, None, 3],
        "change2": [None] * 6,
        "change2_filled": [None, None, None, -1, None, None],
        "running_total": [None, 2, 2, None, 5, 11],
    }
    assert {name: actual["A"][name] for name in expected} == expected


@pytest.mark.parametrize("span", [1, 3, 10.5, 200])
def test_ema_matches_reference_with_nulls(spark, span):
    series = {
        "gappy": make_random_series(80, gaps=(0, 1, 7, 30, 31, 32, 79)),
        "empty": [None] * 3,
        "one": [4],
    }
    actual = by_ticker(with_smoothing(make_bars(spark, **series), "close_price", span))
    for ticker, values in series.items():
        recursive, adjusted = zip(*reference_ema(values, span))
        assert_close(actual[ticker]["ewm_recursive"], recursive)
        assert_close(actual[ticker]["ewm_adjusted"], adjusted)


def test_ema_state_carries_across_arrow_batches(spark):
    df = spark.range(150_000).selectExpr(
        "IF(id < 70000, -1, id DIV 777) AS ticker",
        "id AS trade_date",
        "sin(id) AS value",
    )
    actual = by_ticker(with_smoothing(df.repartition(1, "ticker"), "value", 50))
    assert sum(len(series["value"]) for series in actual.values()) == 150_000
    for series in actual.values():
        assert_close(
            series["ewm_recursive"],
            [mean for mean, _ in reference_ema(series["value"], 50)],
        )


def test_ema_is_unaffected_by_downstream_filters_joins_and_sorts(spark):
    values = make_random_series(60)
    ema_df = with_smoothing(
        make_bars(spark, A=values, B=values[::-1]), "close_price", 9
    )
    keys_df = create_local_df(
        spark, [("A", bar_date(40))], "ticker STRING, trade_date DATE"
    )
    queries = [
        ema_df.filter(f"ticker = 'A' AND trade_date = DATE '{bar_date(40)}'"),
        ema_df.join(keys_df, keys_df.columns),
        ema_df.join(keys_df, keys_df.columns, "left_semi"),
        ema_df.orderBy("ticker", ema_df["trade_date"].desc()).offset(20).limit(1),
    ]
    expected, _ = list(reference_ema(values, 9))[39]
    assert_close(
        [row.ewm_recursive for df in queries for row in df.collect()], [expected] * 4
    )


def test_smoothing_supports_custom_keys_ordering_and_special_column_names(spark):
    df = create_local_df(
        spark,
        [("x", 1, 2, 30, ["b"]), ("x", 1, 1, 10, ["a"]), ("x", None, 1, 7, None)],
        "`the site` STRING, `unit.no` INT, step INT, `Level` INT, `odd``name` ARRAY<STRING>",
    )
    actual = with_smoothing(df, "level", 3, key=["the site", "unit.no"], order="step")
    assert actual.columns == [*df.columns, "ewm_recursive", "ewm_adjusted"]
    assert sorted((row.ewm_recursive, row["odd`name"]) for row in actual.collect()) == [
        (7, None),
        (10, ["a"]),
        (20, ["b"]),
    ]


def test_rejects_invalid_window_length_and_span(spark):
    bars = make_bars(spark, A=[1])
    with pytest.raises(ValueError, match="at least one row"):
        WindowBuilder(bars).rolling_mean("close_price", 0)
    with pytest.raises(ValueError, match="at least 1"):
        with_smoothing(bars, "close_price", 0.5)
