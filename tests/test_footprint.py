"""Tests for the disk and memory usage of running jobs."""

import gzip
import re
import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from marketlens.models import market_factor
from marketlens.models.holdout import split_examples
from marketlens.operators import similarity
from marketlens.schemas import BAR_KEY
from marketlens.session import changed_settings
from marketlens.sources import keyed_table
from marketlens.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from tests.support import assert_same_rows, bar_date, scanned

NO_SIZE_BASED_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_versioned_bars(spark, num_columns: int, version: int = 0):
    """Create 60 days of 300 tickers in two partitions, with every value column set to ``version``."""
    return spark.range(0, 18_000, numPartitions=2).selectExpr(
        "'t' || (id DIV 60) AS ticker",
        "date('2020') + int(id % 60) AS trade_date",
        *(f"{version} AS value{i}" for i in range(num_columns)),
    )


def make_return_series(count: int = 5000, num_days: int = 400) -> dict[str, pa.Array]:
    """Build Arrow columns holding a random return series for each of ``count`` tickers."""
    offsets = np.arange(0, (count + 1) * num_days, num_days, np.int32)
    returns = np.random.default_rng(0).standard_normal(count * num_days)
    return {
        "ticker": pa.array(map(str, range(count))),
        "days": pa.ListArray.from_arrays(
            offsets, np.tile(np.arange(num_days, dtype=np.int32), count)
        ),
        "returns": pa.ListArray.from_arrays(offsets, returns),
    }


def collect_with_peak_memory(batches) -> tuple[pa.Table, int]:
    """Consume a generator of record batches and return its rows and peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return pa.Table.from_batches(list(batches)), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_wide_rows_are_written_compressed_without_shuffle(spark, tmp_path):
    df = make_versioned_bars(spark, 40).selectExpr("*", "spark_partition_id() AS maker")
    KeyedTable(spark, str(tmp_path), df.schema, BAR_KEY).commit(df)
    files = [pq.ParquetFile(path) for path in tmp_path.rglob("part-*.parquet")]
    partition_ids = [file.read()["maker"].unique().to_pylist() for file in files]
    assert sorted(partition_ids) == [[0], [0], [1], [1]]
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "ZSTD"
    }


@pytest.mark.parametrize("is_too_long_to_mark", [False, True])
def test_large_upsert_shuffles_wide_rows_only_above_marked_row_limit(
    spark, tmp_path, capsys, monkeypatch, is_too_long_to_mark
):
    if is_too_long_to_mark:
        monkeypatch.setattr(keyed_table, "MOST_MARKED_ROWS", 100)
    v0_df, v1_df, v2_df = (
        make_versioned_bars(spark, 40, version) for version in range(3)
    )
    bucket = "pmod(xxhash64(ticker, trade_date), 5)"
    table = KeyedTable(spark, str(tmp_path), v0_df.schema, BAR_KEY)
    table.commit(v0_df)
    table.commit(v1_df.filter(f"{bucket} > 0"))
    table.commit(
        v2_df.filter(f"{bucket} > 2").selectExpr(
            "*", f"{bucket} = 4 AS {TOMBSTONE_COLUMN}"
        )
    )
    expected_df = v0_df.filter(f"{bucket} = 0").union(
        v1_df.filter(f"{bucket} IN (1, 2)")
    )
    with changed_settings(spark, NO_SIZE_BASED_BROADCAST):
        actual_df = table.read()
        actual_df.explain("formatted")
        assert_same_rows(actual_df, expected_df.union(v2_df.filter(f"{bucket} = 3")))
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert any("value0" in columns for columns in shuffle_inputs) == is_too_long_to_mark


def test_wide_table_scans_only_updated_months_for_replaced_keys(spark, tmp_path):
    initial_df = make_versioned_bars(spark, 40)
    table = KeyedTable(spark, str(tmp_path), initial_df.schema, BAR_KEY)
    table.commit(initial_df)
    table.commit(
        make_versioned_bars(spark, 40, version=1).filter("trade_date = '2020-02-29'")
    )
    values_df = table.read().select("value0")
    assert dict(values_df.groupBy("value0").count().collect()) == {0: 17_700, 1: 300}
    total_row_count = 18_000 + 300
    february_key_count = 29 * 300 + 300
    assert scanned(values_df, "numOutputRows") == total_row_count + february_key_count


def test_cosine_similarity_peak_memory_is_a_fraction_of_batch_size():
    series = make_return_series()
    pairs = pa.record_batch(
        {f"{name}_{side}": series[name] for name in series for side in "ab"}
    )
    result, peak_bytes = collect_with_peak_memory(
        similarity._compute_cosine_similarities(iter([pairs]))
    )
    assert result["ticker_a"].to_pylist() == series["ticker"].to_pylist()
    assert np.allclose(result["cosine"], 1)
    assert peak_bytes < pairs.nbytes / 3


def test_split_examples_supports_column_pruning(spark, capsys):
    examples_df = make_versioned_bars(spark, 3).selectExpr(
        "*", "trade_date + 5 AS outcome_date"
    )
    train_df, holdout_df = split_examples(
        examples_df, ["value1", "value2"], "value0", bar_date(31)
    )
    assert (train_df.count(), holdout_df.count()) == (25 * 300, 30 * 300)
    train_df.select("value0").explain()
    assert "ReadSchema: struct<value0:int,outcome_date:date>" in capsys.readouterr().out


def test_factor_loadings_peak_memory_is_a_fraction_of_batch_size():
    batch = pa.record_batch(make_return_series() | {"return_count": [400] * 5000})
    mock_df = Mock()
    mock_df.selectExpr().mapInArrow = lambda func, _: func(iter([batch]))
    result, peak_bytes = collect_with_peak_memory(
        market_factor._compute_loadings(mock_df, np.arange(400), np.eye(400)[0])
    )
    returns = np.stack(batch["returns"].to_numpy(zero_copy_only=False))
    first_day_z_scores = (returns[:, 0] - returns.mean(axis=1)) / returns.std(
        axis=1, ddof=1
    )
    assert np.allclose(result["loading"], first_day_z_scores)
    assert peak_bytes < batch.nbytes / 3
