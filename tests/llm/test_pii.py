"""Tests for rule-based PII detection against reference regexes, and for bootstrapped detection.

All addresses, numbers and account names in these tests are synthetic.
"""

import math
import random
from collections import defaultdict
from fractions import Fraction

from marketlens.llm.pii import BootstrapConfig, redact_pii, score_graph, with_pii_spans
from marketlens.sources.scratch import Scratch
from marketlens.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    check_and_collect_rows,
    documents,
    sort_rows,
    make_docs_with_ids,
    add_conflicting_columns,
)

CARD_NUMBER = "4111 1111 1111 1111"
# "reach me at" occurs with seed values; "my handle is" is linked to the seeds only through
# values that the first pattern discovers.
CHAINED_PII_TEXTS = [
    *(f"Reach me at user{i}@example.org" for i in range(60)),
    *(f"reach  me at fox_{i}000" for i in range(10)),
    *(f"my handle is fox_{i}000" for i in range(10)),
    "my handle is owl_4242.",
    *(f"see figure 2019-{i:02}" for i in range(10)),
    "see figure 10.0.0.1",
]


def collect_detected_identifiers(df) -> set[str]:
    rows = df.collect()
    return {
        row.text[start:end]
        for row in rows
        for kind, start, end in row.spans
        if kind == "identifier"
    }


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(7)
    fragments = [
        *"@.+- ()_%😀é\n",
        "a",
        "b.c",
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        "+1",
        "5550100",
        CARD_NUMBER,
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(600)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000255.1.1.1",
        "7" * 3000,
        "1 " * 20_000,
        "",
        None,
    ]
    rows = [
        *enumerate(texts),
        (None, "x@y.z"),
        (0, "é 1.2.3.4, " * 3000),
        *[(1, f"+{CARD_NUMBER}")] * 2,
    ]
    result = with_pii_spans(
        add_conflicting_columns(documents(spark, rows), "spans", "added")
    )
    assert check_and_collect_rows(result, "doc_id", "text") == sort_rows(rows)
    for row in result.select("text", "spans").collect():
        base_spans = [tuple(span) for span in row.spans if span.kind != "identifier"]
        assert base_spans == brute_force.find_pii_spans(row.text)
        for _, start, end in row.spans[len(base_spans) :]:
            assert not any(
                start < base_end and base_start < end
                for _, base_start, base_end in base_spans
            )


def test_each_pass_propagates_one_more_hop(spark):
    docs = make_docs_with_ids(spark, CHAINED_PII_TEXTS)
    first_hop_values = {f"fox_{i}000" for i in range(10)}
    assert (
        collect_detected_identifiers(
            with_pii_spans(docs, BootstrapConfig(passes=1, value_confidence=0.7))
        )
        == first_hop_values
    )
    assert collect_detected_identifiers(
        with_pii_spans(docs, BootstrapConfig(value_confidence=0.7))
    ) == first_hop_values | {"owl_4242"}


def make_propagation_chain(hops: str, seeds: int, width: int) -> list[str]:
    """Build texts that link seed emails to new values over a chain of hops.

    Each hop has ``width`` context words. Each word surrounds every value from the previous
    hop (initially the seeds) and one new value.
    """
    texts, previous_values = [], [f"user{i}@example.org" for i in range(seeds)]
    for hop in hops:
        new_values = [f"{hop}_{i:04}" for i in range(width)]
        for i, new_value in enumerate(new_values):
            texts += [
                f"{hop}{i} {value} {hop}{i}" for value in (*previous_values, new_value)
            ]
        previous_values = new_values
    return texts


def test_redacts_values_multiple_hops_from_seed(spark):
    texts = make_propagation_chain("abcdef", seeds=12, width=12)
    redacted = redact_pii(
        make_docs_with_ids(spark, [*texts, "see figure 2019-01"])
    ).orderBy("doc_id")
    *chain_texts, unrelated_text = [row.text for row in redacted.collect()]
    assert {text.split()[1] for text in chain_texts} == {"[EMAIL]", "[IDENTIFIER]"}
    assert (chain_texts[-1], unrelated_text) == (
        "f11 [IDENTIFIER] f11",
        "see figure 2019-01",
    )


def test_continues_after_pass_that_only_raises_confidence(spark):
    # The second pass accepts no new value, but raises the confidence of the fox_* values
    # enough for a later pass to accept owl_4242.
    docs = make_docs_with_ids(spark, CHAINED_PII_TEXTS)
    assert "owl_4242" not in collect_detected_identifiers(
        with_pii_spans(docs, BootstrapConfig(passes=2))
    )
    assert "owl_4242" in collect_detected_identifiers(with_pii_spans(docs))


def test_low_confidence_patterns_combine_to_accept_value(spark):
    seed_texts = [
        f"from {value} inbox" for value in ("a@b.example", "c@d.example", "e@f.example")
    ]
    seed_texts += [f"from 10.0.0.{i} inbox" for i in range(6)]
    docs = make_docs_with_ids(
        spark,
        [*seed_texts, "from both_1 inbox", "from left_1 now", "see right_1 inbox"],
    )
    assert collect_detected_identifiers(
        with_pii_spans(docs, BootstrapConfig(passes=1))
    ) == {"both_1"}


def reference_fixed_point(
    edges: set[tuple[str, str]], seeds: set[str]
) -> dict[str, Fraction]:
    """Rescore the whole graph with exact fractions until the scores converge."""
    scores, previous_scores = dict.fromkeys(seeds, Fraction(1)), None
    while scores != previous_scores:
        previous_scores, max_confidence = dict(scores), defaultdict(Fraction)
        for pattern in {pattern for pattern, _ in edges}:
            values = [value for edge_pattern, value in edges if edge_pattern == pattern]
            confidence = Fraction(
                sum(previous_scores.get(value, 0) for value in values), len(values) + 1
            )
            for value_side in [(value, pattern[0] == "X") for value in values] * (
                10 * confidence >= 7
            ):
                max_confidence[value_side] = max(max_confidence[value_side], confidence)
        for value in {value for _, value in edges} - seeds:
            probability = 1 - (1 - max_confidence[value, True]) * (
                1 - max_confidence[value, False]
            )
            if 10 * probability >= 8:
                scores[value] = Fraction(math.floor(1000 * probability), 1000)
    return {value: score for value, score in scores.items() if value not in seeds}


def test_scores_match_reference_fixed_point(spark):
    rng = random.Random(3)
    seeds = {f"v{i}" for i in range(25)}
    edges = {
        (f"p{i} X" if i % 2 else f"X p{i}", f"v{rng.randrange(20 + i)}")
        for i in range(100)
        for _ in range(rng.randrange(1, 16))
    }
    rows = [(*edge, edge[1] in seeds) for edge in edges] * 2
    edges_df = create_local_df(
        spark, rows, "pattern string, value string, is_seed boolean"
    )
    with Scratch(spark, "test") as scratch:
        actual = dict(
            score_graph(edges_df, BootstrapConfig(), scratch).values.collect()
        )
    expected = reference_fixed_point(edges, seeds)
    assert 2 < len(expected) < len({value for _, value in edges} - seeds)
    assert actual == {value: float(score) for value, score in expected.items()}


def test_redacts_value_out_of_context_only_with_support_from_multiple_distinct_texts(
    spark,
):
    texts = [f"server at 10.0.0.{i} is down" for i in range(20)]
    texts += ["server at 2024-01-15 is down"] * 5
    texts += [f"{day}: server at node_0042 is down" for day in ("Mon", "Tue", "Wed")]
    texts += ["server at node_0077 is down, so reboot node_0077"]
    texts += ["The treaty was signed 2024-01-15 in Rome", "please reboot node_0042"]
    redacted = [
        row.text
        for row in redact_pii(make_docs_with_ids(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]
    assert redacted[-3:] == [
        "server at [IDENTIFIER] is down, so reboot [IDENTIFIER]",
        texts[-2],
        "please reboot [IDENTIFIER]",
    ]


def test_redaction_merges_overlapping_spans_and_preserves_clean_texts(spark):
    filler = "😀 clean\n" * 400
    texts = [
        f"{filler}a@example.org, {CARD_NUMBER}.{filler}",
        "x+12.3.4.55@example.org!",
        "version 2.0",
        "",
        None,
    ]
    redacted = check_and_collect_rows(
        redact_pii(add_conflicting_columns(make_docs_with_ids(spark, texts), "spans")),
        "doc_id",
        "text",
    )
    assert [text for _, text in redacted] == [
        f"{filler}[EMAIL], [CARD].{filler}",
        "[EMAIL]!",
        *texts[2:],
    ]


def test_handles_empty_input(spark):
    assert with_pii_spans(documents(spark, [])).collect() == []
