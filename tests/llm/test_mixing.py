"""Tests for source mixing: word targets, block layout and schedule balance."""

import math
import random
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pytest

from marketlens.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    get_mixed_documents,
)
from marketlens.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import check_and_collect_rows, sort_rows, add_conflicting_columns
from tests.support import collect_sorted

SCHEMA = "doc_id long, source string, text string"
RECIPE = MixConfig(block_words=8)
# Sources are sorted by code point, with nulls last.
WEIGHTS = {"": 1, "Z": 2, "hot": 3, "mute": 1, "tiny": 2, "é": 3, None: 1}


def make_corpus() -> list[tuple]:
    rng = random.Random(8)
    sources = rng.choices(["hot", "Z", "é", "", None], [20, 8, 5, 5, 5], k=3000)
    rows = [
        (doc_id, source, "w " * rng.randrange(60))
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (None, "Z", "no id"),
        (-1, "mute", None),
        (-2, "mute", ""),
        (-3, "hot", "long " * 3000),
    ]
    return rows + edge_cases + [(-4, "tiny", "a b\tc")] * 2


@pytest.fixture(scope="module")
def docs(spark):
    return add_conflicting_columns(
        create_local_df(spark, make_corpus(), SCHEMA), "weight", "target"
    )


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3)), RECIPE)


@pytest.fixture(scope="module")
def targets():
    sizes = dict.fromkeys(WEIGHTS, 0)
    for _, source, text in make_corpus():
        sizes[source] += len(brute_force.split_words(text))
    return brute_force.compute_mix_targets(sizes, WEIGHTS, epochs=3)


def test_sources_meet_targets_and_documents_are_capped_at_three_epochs(mix, targets):
    usage = mix.usage().collect()
    assert sort_rows((row.doc_id, row.source, row.size) for row in usage) == sort_rows(
        (doc_id, source, len(brute_force.split_words(text)))
        for doc_id, source, text in make_corpus()
    )
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert targets["tiny"] == 18
    for source, target in targets.items():
        source_rows = [row for row in usage if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = target // max(source_rows[0].source_size, 1)
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
            for row in source_rows
        )


def test_blocks_are_contiguous_and_every_prefix_preserves_source_proportions(mix):
    words_by_slot, source_by_slot = Counter(), {}
    for chunk in sorted(mix.schedule.collect(), key=lambda row: (row.slot, row.offset)):
        assert (
            chunk.offset == words_by_slot[chunk.slot]
            and chunk.start + chunk.length <= chunk.size
        )
        assert source_by_slot.setdefault(chunk.slot, chunk.source_no) == chunk.source_no
        words_by_slot[chunk.slot] += chunk.length
    assert sum(
        num_words != RECIPE.block_words for num_words in words_by_slot.values()
    ) <= len(WEIGHTS)

    totals = Counter(source_by_slot.values())
    running_counts = Counter()
    for prefix_length, source_no in enumerate(source_by_slot.values(), 1):
        running_counts[source_no] += 1
        assert (
            abs(
                running_counts[source_no]
                - prefix_length * totals[source_no] / len(source_by_slot)
            )
            < 5
        )


def test_schedule_is_independent_of_row_order_and_partitioning(spark, mix):
    docs = create_local_df(spark, reversed(make_corpus()), SCHEMA).repartition(5)
    reordered_mix = mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3)), RECIPE)
    assert collect_sorted(reordered_mix.schedule) == collect_sorted(mix.schedule)


def test_drops_or_repeats_whole_documents(docs, targets):
    rows = check_and_collect_rows(
        get_mixed_documents(docs, assign_cyclic_weights(docs, (1, 2, 3))),
        "doc_id",
        "source",
        "text",
    )
    input_counts = Counter(make_corpus())
    assert all(count <= 3 * input_counts[row] for row, count in Counter(rows).items())
    for source in WEIGHTS.keys() - {"hot"}:
        num_words = sum(
            len(text.split()) for _, row_source, text in rows if row_source == source
        )
        assert abs(num_words - targets[source]) <= 30


def test_assigns_slots_to_sources_by_golden_ratio_sequence(mix):
    sources = sorted(mix.sources.collect())
    remaining_blocks = [
        math.ceil(round(source.target) / RECIPE.block_words) for source in sources
    ]
    cumulative_blocks = list(accumulate(remaining_blocks))
    expected = {}
    for slot in range(cumulative_blocks[-1]):
        source_no = bisect_right(
            cumulative_blocks, slot * (math.sqrt(5) - 1) / 2 % 1 * cumulative_blocks[-1]
        )
        if remaining_blocks[source_no]:
            expected[slot] = source_no
            remaining_blocks[source_no] -= 1
    regular_slots_df = mix.schedule.filter(f"slot < {cumulative_blocks[-1]}")
    assert dict(regular_slots_df.select("slot", "source_no").collect()) == expected


def test_mixed_documents_follow_schedule_order(docs, mix):
    scheduled_words = Counter()
    for chunk in sorted(mix.schedule.collect(), key=lambda row: (row.slot, row.offset)):
        scheduled_words[
            chunk.doc_id, chunk.twin, chunk.epoch, chunk.size
        ] += chunk.length
    rows = get_mixed_documents(
        docs, assign_cyclic_weights(docs, (1, 2, 3)), RECIPE
    ).collect()
    assert [row.doc_id for row in rows] == [
        key[0] for key in scheduled_words if 2 * scheduled_words[key] >= key[-1]
    ]


def test_source_without_weight_is_not_sampled(spark):
    docs = create_local_df(spark, [(1, "a", "x y"), (2, "b", "x y")], SCHEMA)
    weights = create_local_df(
        spark, [("a", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    assert collect_sorted(
        mix_sources(docs, weights).usage().select("doc_id", "taken")
    ) == [(1, 4), (2, 0)]


def test_handles_empty_input(spark):
    docs = create_local_df(spark, [], SCHEMA)
    assert (
        mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3))).usage().collect()
        == []
    )
