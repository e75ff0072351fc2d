"""Tests that check bucketed ranks and medians, sketches and calendar gaps against Python references."""

import math
import random
import statistics

import pandas as pd
import pytest

from marketlens.operators.quality import find_missing_days
from marketlens.operators.ranking import compute_descending_ranks, compute_exact_medians
from marketlens.plans import market
from marketlens.plans.inputs_sql import DAILY_RETURNS
from marketlens.sources.tables import create_local_df, table_path
from tests.support import bar_date, make_price_row, run_sql, table, collect_sorted


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(5)
    return {
        "spread": [rng.gauss(0, 1) * 10.0 ** rng.randint(-3, 6) for _ in range(501)],
        "crowded": [1 + rng.randint(0, 40) * 1e-9 for _ in range(300)],
        "edges": [-math.inf, -1e300, -0.0, 0.0, 1e-300, 1e300, math.inf],
        "pair": [1.0, 4.0],
    }


def make_grouped_df(spark, groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return create_local_df(spark, rows, "name STRING, value DOUBLE")


def test_descending_rank_is_one_plus_count_of_greater_values(spark, groups):
    expected = {
        (name, value, 1 + sum(other > value for other in values))
        for name, values in groups.items()
        for value in values
    }
    ranks_df = compute_descending_ranks(
        make_grouped_df(spark, groups), ["name"], "value", "rank"
    )
    assert collect_sorted(ranks_df) == sorted(expected)


def test_medians_are_exact(spark, groups):
    expected = {name: statistics.median(values) for name, values in groups.items()}
    assert (
        dict(
            compute_exact_medians(
                make_grouped_df(spark, groups), ["name"], "value"
            ).collect()
        )
        == expected
    )


def test_approx_return_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    returns_by_date = (
        run_sql(DAILY_RETURNS, data_dir)
        .to_pandas()
        .groupby("trade_date")["r"]
        .agg(sorted)
    )
    actual = market.approx_return_quantiles(spark, data_dir).collect()
    assert {row.trade_date: row.return_count for row in actual} == returns_by_date.map(
        len
    ).to_dict()
    for trade_date, count, *estimates in actual:
        for quantile, estimate in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), estimates, strict=True
        ):
            min_rank = max(1, math.floor((quantile - 0.01) * count))
            max_rank = min(count, math.ceil((quantile + 0.01) * count))
            assert (
                returns_by_date[trade_date][min_rank - 1]
                <= estimate
                <= returns_by_date[trade_date][max_rank - 1]
            )


def test_approx_active_tickers_are_within_two_percent(spark, tmp_path):
    data_dir = str(tmp_path)
    spark.range(300_000).selectExpr(
        "nullif(string(id % 70001), '5') AS ticker",
        "date_add(DATE '2019-11-20', nullif(int(id % 97), 3)) AS trade_date",
        "array(5D, 5D, 5D, 0D, -1D, double('NaN'), double('inf'), NULL)[id % 8] AS volume",
    ).write.parquet(table_path(data_dir, "prices"))
    active_sql = (
        "SELECT ticker, trade_date FROM prices WHERE isfinite(volume) AND volume > 0"
    )
    active_rows = run_sql(active_sql, data_dir).to_pandas().dropna()
    months = active_rows["trade_date"].astype(str).str[:7]
    period_rows = pd.concat(
        active_rows.assign(label=label) for label in (months, months.str[:4], "all")
    )
    exact_counts = period_rows.groupby("label")["ticker"].agg(["size", "nunique"])
    actual = market.approx_active_tickers(spark, data_dir).collect()
    assert {row.period_label: row.row_count for row in actual} == exact_counts[
        "size"
    ].to_dict()
    estimates = {row.period_label: row.ticker_estimate for row in actual}
    assert estimates == pytest.approx(exact_counts["nunique"].to_dict(), rel=0.02)


@pytest.mark.parametrize("sessions", [[], [10], [10, 11, 14, 20, 20, None]])
def test_find_missing_days_handles_gaps_beyond_calendar_range(spark, sessions):
    days_by_ticker = {
        "around": [1, 3, 30, 35],
        "inside": [10, 12, 13, 14, 20],
        "tail": [19, 21, 25],
    }
    prices = [
        make_price_row(0, ticker, day, 1)
        for ticker, days in days_by_ticker.items()
        for day in days
    ]
    calendar = create_local_df(
        spark, [(n and bar_date(n),) for n in sessions], "trade_date DATE"
    )
    expected = [
        (
            ticker,
            bar_date(prev_day),
            bar_date(next_day),
            bar_date(missing[0]),
            len(missing),
        )
        for ticker, days in days_by_ticker.items()
        for prev_day, next_day in zip(days, days[1:])
        if (
            missing := [day for day in range(prev_day + 1, next_day) if day in sessions]
        )
    ]
    assert (
        collect_sorted(find_missing_days(table(spark, "prices", prices), calendar))
        == expected
    )
