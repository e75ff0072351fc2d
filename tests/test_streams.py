"""Tests for streaming jobs with late data, corrections, restarts and mid-batch failures."""

import itertools

import pytest
from pyspark.errors import StreamingQueryException

from marketlens import cli
from marketlens.functions.timeline import WindowBuilder
from marketlens.operators.bars import deduplicate_bars
from marketlens.operators.indicators import exponential_averages, macd, vwap
from marketlens.operators.metrics import Yardsticks, compute_daily_metrics
from marketlens.plans.streams_sql import STREAM_LOAD_MONITOR
from marketlens.sources.keyed_table import KeyedTable
from marketlens.streaming.benchmark_strength import StreamingBenchmarkStrength
from marketlens.streaming.buy_alerts import BuyAlerts
from marketlens.streaming.load_monitor import LoadMonitor
from tests.support import (
    assert_same_rows,
    by_ticker,
    bar_date,
    make_price_row,
    make_price_rows,
    run_sql,
    scanned,
    table,
)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def crash_after_commits(job, source, num_commits: int):
    """Fail a micro-batch after ``num_commits`` table commits, before Spark marks it complete."""
    original_commit = KeyedTable.commit
    commit_counter = itertools.count(1)

    def commit_then_crash(*args):
        original_commit(*args)
        if next(commit_counter) == num_commits:
            raise OSError("lost")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "commit", commit_then_crash)
        with pytest.raises(StreamingQueryException, match="lost"):
            job.catch_up(source)


@pytest.mark.parametrize(
    ("job_class", "rows_per_ticker"),
    [(BuyAlerts, 202), (StreamingBenchmarkStrength, 21)],
)
def test_incremental_batch_uses_fixed_lookback_regardless_of_history_length(
    spark, folder, monkeypatch, job_class, rows_per_ticker
):
    index_log = table(spark, "index_closes", [(1, "I", bar_date(1), 9.0)])
    sector_map = table(spark, "sector_map", [(1, "old", "s"), (2, "young", "s")])
    benchmark = (
        "I"
        if job_class is StreamingBenchmarkStrength
        else Yardsticks(index_log, "I", sector_map)
    )
    job = job_class(spark, folder, benchmark)
    history = make_price_rows("old", [5] * 500)
    history += make_price_rows("young", [7] * 500, first_load=1000)[-240:]
    job.apply(table(spark, "prices", history).selectExpr("*", "'' AS symbol"), 0)

    row_counts = set()
    original_init = WindowBuilder.__init__

    def spy_init(builder, df, *keys):
        row_counts.add(df.count())
        original_init(builder, df, *keys)

    monkeypatch.setattr(WindowBuilder, "__init__", spy_init)
    next_day_rows = [
        make_price_row(9001, "old", 501, 6),
        make_price_row(9002, "young", 501, 6),
    ]
    job.apply(table(spark, "prices", next_day_rows).selectExpr("*", "'' AS symbol"), 1)
    assert max(row_counts) == 2 * rows_per_ticker


def test_late_correction_scans_few_rows_outside_affected_sector(
    spark, folder, monkeypatch
):
    prices = spark.range(180_000).selectExpr(
        "id AS load_id",
        "'t' || (id % 2000) AS ticker",
        "date('2020') + int(id / 2000) AS trade_date",
        "10D + id % 17 AS close_price",
        "1D AS volume",
    )
    sector_map = table(
        spark, "sector_map", [(n, f"t{n}", f"s{n % 40}") for n in range(2000)]
    )
    job = BuyAlerts(
        spark, folder, Yardsticks(table(spark, "index_closes", []), None, sector_map)
    )
    job.apply(prices, 0)

    read_metrics, original_read = {}, KeyedTable.read

    def spy_read(keyed_table, *args):
        df = original_read(keyed_table, *args)
        read_metrics[keyed_table.path] = df.count(), scanned(
            df, "numOutputRows", keyed_table.path
        )
        return df

    monkeypatch.setattr(KeyedTable, "read", spy_read)
    job.apply(table(spark, "prices", [make_price_row(999_999, "t7", 10, 3)]), 1)
    for table_name, rows_per_ticker in (("bars", 81), ("states", 9)):
        rows_returned, rows_scanned = read_metrics[f"{folder}/{table_name}"]
        assert rows_returned == 50 * rows_per_ticker <= rows_scanned <= 2 * 50 * 90


def test_stream_command_reads_logs_from_data_dir(spark, tmp_path, data_dir):
    assert (
        cli.main(["stream", "monitor", "--data", data_dir, "--output", str(tmp_path)])
        == 0
    )
    published = LoadMonitor(spark, f"{tmp_path}/monitor").result()
    assert_same_rows(published, run_sql(STREAM_LOAD_MONITOR, data_dir))
