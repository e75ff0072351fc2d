"""Tests for relative strength against every index: shuffle keys, partition counts and edge cases."""

import math
import re

import pytest

from marketlens import session
from marketlens.operators.every_index import compute_strength_by_index
from marketlens.plans.inputs import CLOSE_COLUMNS, MarketData
from marketlens.plans.strength import rel_to_every_index
from marketlens.plans.strength_sql import REL_TO_EVERY_INDEX
from marketlens.session import changed_settings
from marketlens.sources.tables import table_path
from tests.support import (
    assert_same_rows,
    make_bars,
    bar_date,
    make_price_row,
    make_price_rows,
    run_sql,
    table,
)


def explain_with_index_count(spark, data_dir, capsys, count: int) -> str:
    index_log = table(
        spark, "index_closes", [(n, f"I{n}", bar_date(1), 9.0) for n in range(count)]
    )
    compute_strength_by_index(
        MarketData(spark, data_dir).bars(CLOSE_COLUMNS), index_log
    ).explain()
    return capsys.readouterr().out


def test_bars_are_not_shuffled_once_per_index(spark, data_dir, capsys):
    plan = explain_with_index_count(spark, data_dir, capsys, 3)
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert shuffle_keys
    assert not any("ticker" in key and "symbol" in key for key in shuffle_keys)


def test_partition_count_scales_with_index_count(spark, data_dir, capsys, monkeypatch):
    monkeypatch.setattr(session, "_STORED_BYTES_PER_TASK", 10_000)
    plans = (
        explain_with_index_count(spark, data_dir, capsys, count) for count in (2, 20)
    )
    small_count, large_count = (
        int(re.search(r"partitioning\(ticker#\d+, (\d+)\)", plan)[1]) for plan in plans
    )
    assert large_count > 5 * small_count


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_edge_cases_match_sql_with_and_without_broadcast(spark, tmp_path, threshold):
    prices = make_price_rows(
        "A", [None if n % 7 == 3 else 10 + n % 9 for n in range(50)]
    )
    prices += make_price_rows("", [0, *range(5, 45)], first_load=100)[::2] + prices[:9]
    prices += [make_price_row(200, None, 5, 1), make_price_row(201, "B", None, 1)]
    prices += [make_price_row(202, "A", 30, math.inf), make_price_row(-1, "A", 50, 999)]
    closes = [(n, "I", bar_date(n), 100.0 + n % 4) for n in range(1, 45) if n % 5]
    closes += [
        *closes[:9],
        (90, "I", bar_date(2), math.nan),
        (91, None, bar_date(3), 1.0),
    ]
    closes += [
        (92, "undated", None, 1.0),
        (93, "", bar_date(1), 0.0),
        (94, "later", bar_date(99), 1.0),
    ]
    input_dir = str(tmp_path)
    for table_name, rows in (("prices", prices), ("index_closes", closes)):
        table(spark, table_name, rows).write.parquet(table_path(input_dir, table_name))
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_same_rows(
            rel_to_every_index(spark, input_dir), run_sql(REL_TO_EVERY_INDEX, input_dir)
        )


def test_empty_bars_or_indexes_return_no_rows(spark):
    bars = make_bars(spark, A=[1, 2])
    index_log = table(spark, "index_closes", [(1, "I", bar_date(1), 9.0)])
    assert compute_strength_by_index(bars.limit(0), index_log).collect() == []
    assert compute_strength_by_index(bars, index_log.limit(0)).collect() == []
