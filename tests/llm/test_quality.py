"""Test text statistics against a Python reference, and decision list learning."""

import math
import random
from itertools import pairwise

import numpy as np

from marketlens.llm.decision_list import Threshold, first_matching_rule, learn_rules
from marketlens.llm.quality import drop_low_quality, learn_quality_rules, with_quality
from marketlens.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    check_and_collect_rows,
    documents,
    sort_rows,
    make_docs_with_ids,
    make_edge_case_corpus,
    generate_words,
    add_conflicting_columns,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABEL_SCHEMA = "doc_id long, quality int"


def test_statistics_match_brute_force_on_edge_cases(spark):
    rows = [
        *make_edge_case_corpus(),
        (1, "a <b>\n \na <b>\n \na <b>\r\n#"),
        (2, "a b c d"),
        (3, "e a b c d e"),
    ]
    result = with_quality(
        add_conflicting_columns(documents(spark, rows), "kept", "n_words"), []
    )
    expected = sort_rows(
        (doc_id, *brute_force.compute_quality_counts(text)) for doc_id, text in rows
    )
    assert check_and_collect_rows(result, "doc_id", *COUNT_COLUMNS) == expected
    assert result.filter("kept = base_failed").isEmpty()


def test_learns_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(9)

    def generate_dataset():
        features = {name: rng.random(6000) for name in "abcd"}
        return features, (features["a"] > 0.7) & (features["b"] <= 0.4) | (
            features["c"] > 0.9
        )

    train_features, train_labels = generate_dataset()
    rules = learn_rules(train_features, train_labels ^ (rng.random(6000) < 0.03))
    test_features, test_labels = generate_dataset()
    predictions = np.any(
        [
            np.all([threshold.holds(test_features) for threshold in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (predictions == test_labels).mean() > 0.99
    assert len(rules) <= 4


def test_reports_first_matching_rule(spark):
    rules = [
        (Threshold("id", True, 1.5), Threshold("id", False, 2.5)),
        (Threshold("id", True, 0.5),),
    ]
    matched_rules = [
        row[0]
        for row in spark.range(4).selectExpr(first_matching_rule(rules)).collect()
    ]
    assert matched_rules == [None, "id > 0.5", "id > 1.5 and id <= 2.5", "id > 0.5"]


def test_learned_rules_drop_unlabelled_low_quality_documents(spark):
    rng = random.Random(10)
    # Every fourth text is corrupted on purpose.
    texts = [
        (" " if doc_id % 4 else "### ").join(generate_words(rng, 30))
        for doc_id in range(200)
    ]
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)]
    labels = create_local_df(
        spark,
        [*label_rows, *label_rows[:5], (None, 0), (90, None), (999, 0)],
        LABEL_SCHEMA,
    )
    docs = add_conflicting_columns(make_docs_with_ids(spark, texts), "kept")
    filtered_df = drop_low_quality(
        docs, learn_quality_rules(docs, labels, sample_size=60)
    )
    assert check_and_collect_rows(filtered_df, "doc_id", "kept") == [
        (doc_id, "kept") for doc_id in range(200) if doc_id % 4
    ]


def test_empty_tables(spark):
    docs = documents(spark, [])
    rules = learn_quality_rules(docs, create_local_df(spark, [], LABEL_SCHEMA))
    assert rules == [] and with_quality(docs, rules).collect() == []


def test_rule_includes_all_required_thresholds():
    flags = np.random.default_rng(2).random((6, 6000)) < 0.7
    features = {f"f{i}": row.astype(float) for i, row in enumerate(flags)}
    (rule,) = learn_rules(features, flags.all(axis=0))
    assert set(rule) == {Threshold(name, True, 0.5) for name in features}


def reference_rules(rows: list[dict]) -> list[tuple[Threshold, ...]]:
    """Learn rules by sequential covering, evaluating every threshold on every row."""

    def filter_covered(rule, subset: list[dict]) -> list[dict]:
        return [
            row for row in subset if all(threshold.holds(row) for threshold in rule)
        ]

    def count_positives(subset: list[dict]) -> int:
        return sum(row["is_target"] for row in subset)

    def generate_candidates(subset: list[dict]):
        for feature in "xy":
            values = [row[feature] for row in subset]
            for low, high in pairwise(sorted(set(values))):
                for threshold in (
                    Threshold(feature, side, (low + high) / 2) for side in (False, True)
                ):
                    if positives := count_positives(
                        covered := filter_covered([threshold], subset)
                    ):
                        gain = positives * math.log2(
                            positives
                            / len(covered)
                            / (count_positives(subset) / len(subset))
                        )
                        yield (gain, (high - low) / np.std(values)), threshold

    def score_on_holdout(rule) -> int:
        holdout_rows = filter_covered(rule, [row for row in rows if row["is_held"]])
        return 2 * count_positives(holdout_rows) - len(holdout_rows)

    rule, grow_set = (), [row for row in rows if not row["is_held"]]
    while 0 < count_positives(grow_set) < len(grow_set):
        rule += (
            max(generate_candidates(grow_set), key=lambda candidate: candidate[0])[1],
        )
        grow_set = filter_covered(rule, grow_set)
    coverage = {
        rule[:length]: filter_covered(rule[:length], rows)
        for length in range(len(rule), 0, -1)
    }
    valid_prefixes = [
        prefix
        for prefix, covered in coverage.items()
        if count_positives(covered) >= max(3, 0.8 * len(covered))
    ]
    if not valid_prefixes:
        return []
    rule = max(valid_prefixes, key=score_on_holdout)
    return [rule, *reference_rules([row for row in rows if row not in coverage[rule]])]


def test_learned_rules_match_exhaustive_search():
    rule_lists = []
    for seed in range(5):
        x, y, noise = np.random.default_rng(seed).random((3, 150))
        is_target = ((x > 0.6) & (y > 0.5) | (y < 0.15)) ^ (noise < 0.04)
        rows = [
            {
                "x": x[i],
                "y": y[i],
                "is_target": bool(is_target[i]),
                "is_held": i % 3 == 2,
            }
            for i in range(len(x))
        ]
        rule_lists.append(learn_rules({"x": x, "y": y}, is_target))
        assert rule_lists[-1] == reference_rules(rows)
    assert any(rule_lists)


def test_pruning_keeps_accurate_rules_with_few_labels():
    test_features = dict(zip("xy", np.random.default_rng(99).random((2, 4000))))
    test_labels = (test_features["x"] > 0.6) & (test_features["y"] > 0.5) | (
        test_features["y"] < 0.15
    )
    for seed in range(60):
        x, y, noise = np.random.default_rng(seed).random((3, 150))
        rules = learn_rules(
            {"x": x, "y": y}, ((x > 0.6) & (y > 0.5) | (y < 0.15)) ^ (noise < 0.04)
        )
        matches = [
            np.all([threshold.holds(test_features) for threshold in rule], axis=0)
            for rule in rules
        ]
        assert rules and (np.any(matches, axis=0) == test_labels).mean() > 0.75
