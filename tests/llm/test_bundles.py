"""Tests for counting keys across bundled records."""

import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import bundles
from marketlens.sources.scratch import Scratch


@pytest.mark.parametrize("bundles_per_pool", [1024, 4], ids=["direct", "relayed"])
def test_counts_rare_keys_and_preserves_all_hot_key_records(
    spark, monkeypatch, bundles_per_pool
):
    monkeypatch.setattr(bundles, "_BUNDLES_PER_POOL", bundles_per_pool)
    monkeypatch.setattr(bundles, "_BUCKET_RECORDS", 200)
    monkeypatch.setattr(bundles, "_POOL_RECORDS", 60)
    keys = np.where(
        np.arange(6000) % 3 == 0, 7, np.random.default_rng(0).integers(10, 3000, 6000)
    )

    def extract_records(batch):
        for owners in np.array_split(batch["id"].to_numpy(), 30):
            yield {"key": keys[owners], "owner": owners}

    def unbundle_to_table(bundled_records, _):
        return pa.table(bundles.unbundle(bundled_records))

    with Scratch(spark, "test") as scratch:
        grouped = bundles.cogroup_repeated_records(
            spark.range(6000), extract_records, {}, 6000, spark.range(6000), scratch
        )
        rows = grouped.applyInArrow(
            unbundle_to_table, "key long, owner long, count short"
        ).collect()

    counts = Counter(keys.tolist()) | Counter({7: bundles.HOT_KEY_MARKER})
    expected = [
        (key, owner, counts[key])
        for owner, key in enumerate(keys.tolist())
        if counts[key] > 1
    ]
    assert sorted(map(tuple, rows)) == sorted(expected)


def test_large_input_shuffles_by_key_once_with_far_fewer_partitions_than_buckets(
    spark, capsys
):
    noop_scratch = SimpleNamespace(save=lambda df: df)
    estimated_records = 1540 * bundles._BUCKET_RECORDS
    grouped = bundles.cogroup_repeated_records(
        spark.range(1), list, {}, estimated_records, spark.range(1), noop_scratch
    )
    grouped.applyInArrow(
        lambda bundled_records, _: bundled_records, "bucket int"
    ).explain()
    partition_counts = re.findall(r"Exchange \w+\(.*, (\d+)\)", capsys.readouterr().out)
    # Three exchanges: records by key, records by owner, and the owner side of the cogroup.
    assert len(partition_counts) == 3
    assert max(map(int, partition_counts)) < 1540 / 4
