"""Tests that check peers, co-movement groups and similar tickers against an all-pairs pandas reference."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest

from marketlens.operators.components import find_connected_components
from marketlens.operators.peers import find_closest_peers, find_comovement_groups
from marketlens.operators.similarity import Hashing, find_similar_tickers
from marketlens.plans import market as queries
from marketlens.plans.inputs import MarketData
from marketlens.sources.tables import create_local_df, table_path
from tests.markets import (
    closes_to_bars,
    make_correlated_closes,
    closes_to_returns,
    write_closes,
)
from tests.support import assert_close, table, collect_sorted


@pytest.fixture(scope="module")
def closes():
    """Return closes for groups of correlated stocks, plus series with undefined or tied correlations."""
    closes = make_correlated_closes(count=10, size=4, days=90)
    return closes.assign(
        copy1=closes["f00s0"],
        copy2=closes["f00s0"],
        flat=5.0,
        doubling=2.0 ** np.arange(90),
        short=closes["f01s0"].head(30),
        wakes_late=[5.0] * 80 + [6.0, 7.0] * 5,
        ends_early=closes["f02s0"].head(78),
        unmapped=closes["f03s0"],
    )


@pytest.fixture(scope="module")
def sectors(closes):
    return {
        ticker: "small" if ticker[:3] == "f09" else "hot"
        for ticker in closes
        if ticker != "unmapped"
    }


@pytest.fixture(scope="module")
def correlations(closes, sectors):
    returns = closes_to_returns(closes)
    pair_stats = {}
    for left, right in itertools.permutations(sectors, 2):
        overlap = returns[[left, right]].dropna().to_numpy().T
        if (
            sectors[left] == sectors[right]
            and overlap.shape[1] >= 60
            and np.ptp(overlap, axis=1).all()
        ):
            pair_stats[left, right] = (overlap.shape[1], np.corrcoef(overlap)[0, 1])
    return pair_stats


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory, closes, sectors):
    input_dir = str(tmp_path_factory.mktemp("families"))
    write_closes(spark, closes, input_dir)
    sector_rows = [(line_no, *entry) for line_no, entry in enumerate(sectors.items())]
    table(spark, "sector_map", sector_rows).write.parquet(
        table_path(input_dir, "sector_map")
    )
    return MarketData(spark, input_dir)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {
        node: (min(component), len(component)) for node, component in components.items()
    }


@pytest.mark.parametrize("block_size", [None, 2])
def test_peers_are_independent_of_block_size(
    spark, market, sectors, correlations, block_size
):
    expected = []
    for ticker in sorted(sectors):
        peers = [
            (right, *stats)
            for (left, right), stats in correlations.items()
            if left == ticker
        ]
        peers.sort(key=lambda peer: (-round(peer[2], 9), peer[0]))
        expected += [(ticker, rank, *peer) for rank, peer in enumerate(peers[:3], 1)]
    if block_size is None:
        peers_df = queries.sector_peer_correlation(spark, market.data_dir)
    else:
        peers_df = find_closest_peers(
            market.bars(), market.members(), block_size=block_size
        )
    actual = collect_sorted(peers_df.drop("sector"))
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert_close([row[-1] for row in actual], [row[-1] for row in expected])


@pytest.mark.parametrize("block_size", [None, 3])
def test_comovement_groups_are_independent_of_block_size(
    spark, market, closes, correlations, block_size
):
    edges = [
        pair for pair, (_, correlation) in correlations.items() if correlation >= 0.7
    ]
    expected = reference_connected_components(closes.columns, edges)
    assert max(size for _, size in expected.values()) >= 6
    if block_size is None:
        groups_df = queries.comovement_groups(spark, market.data_dir)
    else:
        groups_df = find_comovement_groups(
            market.bars(), market.members(), block_size=block_size
        )
    assert collect_sorted(groups_df) == sorted(
        (ticker, *group) for ticker, group in expected.items()
    )


def test_connected_components_on_long_shuffled_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300, 400)),
        (7, 7),
        (900, 900),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = find_connected_components(
        create_local_df(spark, edges, "a INT, b INT")
    )
    non_root_rows = [
        (node, root) for node, (root, _) in expected.items() if node != root
    ]
    assert collect_sorted(components_df) == sorted(non_root_rows)


@pytest.mark.parametrize("block_size", [None, 16])
def test_similar_tickers_have_high_recall_and_no_false_positives(
    spark, tmp_path, block_size
):
    closes = make_correlated_closes(count=60, size=4, days=90, noise=0.6)
    hot_bucket = pd.DataFrame({f"copy{i}": closes["f00s0"] for i in range(120)})
    closes = closes.join(hot_bucket).assign(flat=5.0)
    vectors = closes_to_returns(closes).drop(columns="flat").fillna(0)
    vectors /= np.linalg.norm(vectors, axis=0)
    cosines = (vectors.T @ vectors).stack()
    expected = {
        pair: cosine
        for pair, cosine in cosines[cosines >= 0.7].items()
        if pair[0] < pair[1]
    }

    if block_size is None:
        write_closes(spark, closes, str(tmp_path))
        actual = queries.similar_tickers(spark, str(tmp_path)).collect()
    else:
        actual = find_similar_tickers(
            closes_to_bars(spark, closes), block_size=block_size
        ).collect()
    actual_pairs = {row[:2] for row in actual}
    nontrivial_pairs = {pair for pair in expected if "copy" not in pair[0]}
    assert len(actual) == len(actual_pairs) >= 0.95 * len(expected)
    assert len(actual_pairs & nontrivial_pairs) >= 0.97 * len(nontrivial_pairs) > 100
    assert_close([row.cosine for row in actual], [expected[row[:2]] for row in actual])


def test_lsh_config_meets_recall_target_and_bucket_size_limit():
    configs = pd.Series(
        {n: Hashing.cheapest(n, 0.7, 0.99, 2048) for n in (10**3, 10**6, 10**8)}
    )
    assert configs.map(lambda config: config.bits).is_monotonic_increasing
    for num_tickers, config in configs.items():
        collision_probability = (1 - np.arccos(0.7) / np.pi) ** config.bits
        assert 1 - (1 - collision_probability) ** config.tables >= 0.99
        assert config.bits > 0 and num_tickers / 2**config.bits <= 2048
