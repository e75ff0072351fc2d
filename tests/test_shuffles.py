"""Tests that the jobs minimize shuffles of bar data without changing their results."""

import re

import pyarrow as pa

from marketlens.operators import bars, metrics
from marketlens.plans import signals
from marketlens.session import changed_settings
from marketlens.sources import bucketed
from tests.support import assert_same_rows, make_price_row, table

NO_SIZE_BASED_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_bar_shuffles(df, capsys) -> int:
    """Count the shuffles between the plan's first file scan and its output."""
    with changed_settings(df.sparkSession, NO_SIZE_BASED_BROADCAST):
        df.explain()
    plan = capsys.readouterr().out
    return len(re.findall("- Exchange", plan[: plan.index("FileScan")]))


def test_deduplicate_bars_by_ticker_matches_deduplicate_bars(spark):
    loads = [
        make_price_row(n, f"T{n % 3}", n % 7, None if n > 50 else n / 3)
        for n in range(60)
    ]
    edge_cases = [
        make_price_row(70, None, 1, 5),
        make_price_row(71, "T0", None, 5),
        make_price_row(72, "", -20_000, 5),
    ]
    rows = [*loads, *loads[30:], *edge_cases, make_price_row(73, "T1", 2, float("inf"))]
    prices = table(spark, "prices", rows).repartition(3)
    assert_same_rows(
        bars.deduplicate_bars_by_ticker(prices), bars.deduplicate_bars(prices)
    )
    assert bars.deduplicate_bars_by_ticker(prices.filter("load_id < 0")).collect() == []


def test_map_side_deduplication_keeps_latest_load_per_buffer(monkeypatch):
    monkeypatch.setattr(bars, "_POOL_ROWS", 400)
    loads = pa.Table.from_pylist([make_price_row(n, "A", 1, 5.0) for n in range(1000)])
    deduplicated = pa.Table.from_batches(
        bars._deduplicate_batches(iter(loads.to_batches(100)))
    )
    assert deduplicated["load_id"].to_pylist() == [399, 799, 999]


def test_radar_shuffles_bars_once(spark, data_dir, capsys):
    assert count_bar_shuffles(signals.radar_verdict(spark, data_dir), capsys) == 1
