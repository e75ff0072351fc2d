"""Tests that streaming jobs minimize batch and table scans without changing their results."""

import pytest

from marketlens.operators.bars import deduplicate_bars, get_latest_bars
from marketlens.operators.indicators import (
    exponential_averages,
    macd,
    vwap,
    with_indicators,
)
from marketlens.operators.metrics import Yardsticks
from marketlens.sources.folders import estimate_size_bytes
from marketlens.sources.keyed_table import KeyedTable, RewrittenTable
from marketlens.sources.scratch import Scratch
from marketlens.sources.tables import create_local_df
from marketlens.streaming.buy_alerts import BuyAlerts
from marketlens.streaming.running_indicators import RunningIndicators
from tests.support import (
    assert_same_rows,
    make_price_row,
    make_price_rows,
    table,
    collect_sorted,
)


def make_alerts_job(spark, job_dir) -> BuyAlerts:
    sector_map = table(spark, "sector_map", [(1, "A", "s"), (2, "B", "s")])
    index_log = table(spark, "index_closes", [])
    return BuyAlerts(spark, str(job_dir), Yardsticks(index_log, None, sector_map))


def make_indicators_job(spark, job_dir) -> RunningIndicators:
    return RunningIndicators(spark, str(job_dir))


def find_file_scans(df, path_fragment: str) -> list:
    """Return the physical plan's file scans whose root paths contain ``path_fragment``."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(n) for n in range(leaves.size()))
    return [
        scan
        for scan in scans
        if scan.getClass().getSimpleName() == "FileSourceScanExec"
        and path_fragment in scan.relation().location().rootPaths().toString()
    ]


def count_file_scans(df, path_fragment: str) -> int:
    return len(find_file_scans(df, path_fragment))


@pytest.fixture
def saved_plans(monkeypatch):
    """Capture the intermediate DataFrames saved while processing a micro-batch."""
    saved_dfs, original_save = [], Scratch.save

    def spy_save(scratch, df):
        saved_dfs.append(df)
        return original_save(scratch, df)

    monkeypatch.setattr(Scratch, "save", spy_save)
    return saved_dfs


def test_size_estimate_is_none_for_non_file_source(spark):
    df = spark.createDataFrame(
        spark.sparkContext.emptyRDD(), "ticker STRING, volume DOUBLE"
    )
    assert estimate_size_bytes(df) is estimate_size_bytes(df.select("volume")) is None


def test_alerts_find_affected_ranges_without_scanning_bars_and_scan_state_once(
    spark, tmp_path, saved_plans
):
    job = make_alerts_job(spark, tmp_path)
    for batch_id in range(3):
        rows = make_price_rows(
            "A", [10 + batch_id] * (5 + batch_id), first_load=100 * batch_id
        )
        job.apply(table(spark, "prices", rows[batch_id:]), batch_id)
    ranges_df, lookback_df = saved_plans[-2:]
    assert count_file_scans(ranges_df, "/bars/") == 0
    assert count_file_scans(lookback_df, "/states/") == 1


def test_indicators_prune_month_partitions_and_merge_state_once(
    spark, tmp_path, monkeypatch
):
    job = make_indicators_job(spark, tmp_path)
    committed_dfs = []
    original_commit = KeyedTable.commit

    def spy_commit(keyed_table, df, version):
        committed_dfs.append(df)
        return original_commit(keyed_table, df, version)

    monkeypatch.setattr(KeyedTable, "commit", spy_commit)
    for batch_id in range(2):
        rows = [
            make_price_row(batch_id, "A", 1, 10),
            make_price_row(5 + batch_id, "A", 2 + 99 * batch_id, 9),
        ]
        job.apply(table(spark, "prices", rows), batch_id)
    partition_counts = [
        scan.selectedPartitions().partitionCount()
        for scan in find_file_scans(committed_dfs[-1], "/bars/")
    ]
    # The first scan reads the batch's two months; the second reads the corrected month from
    # both batches.
    assert partition_counts == [2, 2]
    assert count_file_scans(committed_dfs[-1], "/states/") == 0


def test_indicators_handle_stale_rows_duplicates_null_keys_and_empty_batches(
    spark, tmp_path
):
    # Synthetic loads as (load_id, ticker, day, close).
    batches = [
        [
            (10, "A", 1, 10),
            (11, "A", 3, 12),
            (12, "", 1, 5),
            (13, "B", 1, 7),
            (14, None, 1, 1),
        ],
        [
            (1, "A", 3, 99),
            (20, "A", 2, 11),
            (20, "A", 2, 11),
            (21, "", 2, 6),
            (13, "B", 1, 7),
        ],
        [],
        [
            (30, "A", 1, None),
            (31, "A", 4, 13),
            (32, "", 2, float("nan")),
            (33, "C", 1, 3),
        ],
    ]
    job = make_indicators_job(spark, tmp_path)
    all_rows = []
    null_date_row = make_price_row(40, "B", 1, 8) | {"trade_date": None}
    for batch_id, loads in enumerate(batches):
        rows = (
            [*(make_price_row(*load) for load in loads), null_date_row] if loads else []
        )
        job.apply(table(spark, "prices", rows), batch_id)
        all_rows += rows
        published = sorted(row.ticker for row in job.published(batch_id).collect())
        assert published == sorted({ticker for _, ticker, *_ in loads} - {None})
    bars = deduplicate_bars(table(spark, "prices", all_rows))
    actual_df = job.result()
    expected_df = get_latest_bars(
        with_indicators(bars, exponential_averages, macd, vwap)
    )
    assert_same_rows(actual_df, expected_df.select(actual_df.columns))


def test_high_churn_table_reads_match_keyed_table(spark, tmp_path):
    schema = "ticker STRING, volume DOUBLE"
    commits = [
        [("A", 1.0, False), ("B", 2.0, False), ("", None, False)],
        [("A", None, False), ("B", None, True)],
        [],
        [("B", 3.0, False), ("", 4.0, True)],
    ]
    keyed_table, high_churn_table = (
        table_class(
            spark,
            str(tmp_path / table_class.__name__),
            schema,
            ["ticker"],
            compact_every=2,
        )
        for table_class in (KeyedTable, RewrittenTable)
    )
    for rows in commits:
        for target in (keyed_table, high_churn_table):
            target.commit(create_local_df(spark, rows, f"{schema}, is_removed BOOLEAN"))
        assert collect_sorted(high_churn_table.read(versioned=True)) == collect_sorted(
            keyed_table.read(versioned=True)
        )
    assert collect_sorted(high_churn_table.read()) == [("A", None), ("B", 3)]
