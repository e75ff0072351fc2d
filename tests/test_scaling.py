"""Tests for physical plan properties that determine how the jobs scale on a large cluster."""

import re
from types import SimpleNamespace

import pytest

from marketlens import workspace
from marketlens.operators.relative import with_sector_close
from marketlens.operators.tiles import build_block_pairs
from marketlens.plans import indicators, market, signals, valuation
from marketlens.session import changed_settings
from tests.support import get_data_dir

NO_SIZE_BASED_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def get_plan(df, run: bool = False) -> str:
        if run:
            df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_plan


def test_indicator_prunes_columns_and_partially_aggregates_before_shuffle(
    spark, plan_of
):
    plan = plan_of(indicators.sma(spark, get_data_dir("sf0.001")))
    assert (
        "struct<load_id:bigint,ticker:string,trade_date:date,close_price:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(ticker), IsNotNull(trade_date)]" in plan
    assert plan.index("partial_max_by") > plan.rindex("Exchange")
    assert "Arrow" not in plan


def test_all_indicators_share_one_shuffle_and_sort_by_ticker(spark, plan_of):
    plan = plan_of(indicators.all_indicators(spark, get_data_dir("sf0.001")))
    plan_nodes = re.findall(r"- (Exchange|Sort|Window|\w*Arrow\w*|\w*Python)\b", plan)
    assert plan_nodes == [
        "ArrowEvalPython",
        *["Window"] * 3,
        "Sort",
        "Exchange",
        "MapInArrow",
    ]


def test_radar_scans_prices_once_and_forces_only_benchmark_broadcast(spark, plan_of):
    with changed_settings(spark, NO_SIZE_BASED_BROADCAST):
        plan = plan_of(signals.radar_verdict(spark, get_data_dir("sf0.001")), run=True)
    assert len(re.findall(r"FileScan parquet \[load_id#\w+,ticker", plan)) == 1
    assert re.findall(r"BroadcastHashJoin \[(\w+)", plan) == ["trade_date"]


def test_pairwise_queries_use_only_equi_joins(spark, plan_of):
    for query in (market.sector_peer_correlation, market.similar_tickers):
        assert not re.search(
            "Cartesian|NestedLoop", plan_of(query(spark, get_data_dir("sf0.001")))
        )


def test_row_wise_screen_queries_avoid_shuffles_and_python_udfs(spark, plan_of):
    for query in (
        valuation.valuation_grades,
        valuation.stock_scorecard,
        valuation.reason_report,
    ):
        assert not re.search(
            "Exchange|Python", plan_of(query(spark, get_data_dir("sf0.001")))
        )


def test_sector_join_splits_skewed_partition_when_index_is_not_broadcast(
    spark, plan_of
):
    tickers = spark.range(0, 60_000, numPartitions=4)
    bars = tickers.selectExpr(
        "id AS ticker", "date('2020') AS trade_date", "id / 7 AS close_price"
    )
    members = tickers.selectExpr("id AS ticker", "IF(id % 3 = 0, -1, id) AS sector")
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with changed_settings(spark, NO_SIZE_BASED_BROADCAST | skew_join_conf):
        assert "skew=true" in plan_of(with_sector_close(bars, members), run=True)


def test_block_pairs_reuse_exchange_and_split_large_group_across_tasks(spark, plan_of):
    members = spark.range(0, 4000, numPartitions=4).selectExpr(
        "id AS ticker", "id DIV 3999 AS group"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "0",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with changed_settings(spark, skew_join_conf):
        pairs = build_block_pairs(members, "1", block_size=200)
        tasks = pairs.selectExpr(
            "spark_partition_id()", "size(members)", "size(others)"
        )
        plan = plan_of(tasks, run=True)
    assert "skew=true" in plan
    assert re.search(r"ReusedExchange \[group#\w+, block#\w+, members", plan)
    assert (
        len(tasks.collect()) == 20 * 21 / 2
        and len({row[0] for row in tasks.collect()}) > 8
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
