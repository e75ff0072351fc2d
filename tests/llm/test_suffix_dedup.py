"""Test prefix doubling against Python sorting, and substring deduplication against brute force."""

import random
from collections import Counter

from marketlens.llm.prefix_doubling import find_tied_suffixes
from marketlens.llm.suffix_dedup import remove_duplicate_substrings
from marketlens.session import changed_settings
from marketlens.sources.scratch import Scratch
from marketlens.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    check_and_collect_rows,
    documents,
    sort_rows,
    make_docs_with_ids,
    make_edge_case_corpus,
    add_conflicting_columns,
)


def assert_matches_brute_force(spark, rows, length):
    result = remove_duplicate_substrings(
        add_conflicting_columns(documents(spark, rows), "n_bytes", "first_id"), length
    )
    actual_df = result.selectExpr("*", "size(removed_spans) AS n_spans")
    expected = []
    for (doc_id, text), (kept_bytes, n_spans) in zip(
        rows, brute_force.remove_seen_substrings(rows, length)
    ):
        n_bytes = len((text or "").encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                n_spans,
                None if text is None else kept_bytes,
            )
        )
    columns = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes")
    assert check_and_collect_rows(actual_df, *columns) == sort_rows(expected)


def test_edge_case_rows(spark):
    assert_matches_brute_force(spark, make_edge_case_corpus(), length=50)


def test_small_alphabet_with_long_common_prefixes(spark):
    rng = random.Random(2)
    rows = [(i // 2, "".join(rng.choices("ab", k=120))) for i in range(60)]
    assert_matches_brute_force(spark, rows, length=17)


def test_phrase_groups_split_across_arrow_batches(spark):
    rng = random.Random(4)
    passages = ["".join(rng.choices("abc", k=rng.randint(5, 40))) for _ in range(25)]
    rows = [
        (rng.choice([None, *range(30)]), "".join(rng.choices(passages, k=8)))
        for _ in range(50)
    ]
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert_matches_brute_force(
            spark, [*rows, (0, "xyz" * 200), (1, "zxy" * 9)], length=16
        )


def test_ranks_sort_suffixes_when_doubling_from_single_bytes(spark):
    rng, depth = random.Random(3), 11
    texts = [bytes(rng.choices(b"\x00\xff", k=200)) for _ in range(4)]
    texts_df = create_local_df(
        spark, enumerate([*texts, b"short"]), "id long, text binary"
    )
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    with Scratch(spark, "test") as scratch, changed_settings(spark, small_batch_conf):
        ties = find_tied_suffixes(texts_df, depth, scratch, packed=1).collect()

    counts = Counter(
        ngram for text in texts for ngram in brute_force.sliding_windows(text, depth)
    )
    ranked = sorted((row.rank, texts[row.id][row.position :][:depth]) for row in ties)
    assert [ngram for _, ngram in ranked] == sorted(
        ngram for ngram in counts.elements() if counts[ngram] > 1
    )
    assert (
        len(set(ranked))
        == len(dict(ranked))
        == sum(count > 1 for count in counts.values())
    )


def test_keeps_repeats_in_first_document_and_may_split_multibyte_characters(spark):
    result = remove_duplicate_substrings(
        make_docs_with_ids(spark, ["abcé abcé", "xabcè", "bc"]), length=4
    )
    kept_bytes = [row.kept_bytes for row in result.orderBy("doc_id").collect()]
    assert kept_bytes == ["abcé abcé".encode(), b"x\xa8", b"bc"]


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
