"""Tests that winnowing fingerprints follow the definition and meet the match guarantee."""

import random
import re
from collections import Counter

import pytest
import xxhash

from marketlens.llm.fingerprints import (
    Winnowing,
    format_fingerprint,
    jaccard_similarity,
    with_fingerprints,
)
from marketlens.llm.queries import compare_edits
from marketlens.llm.successors import with_next_document
from marketlens.sources.tables import create_local_df
from tests.llm.corpora import (
    check_and_collect_rows,
    documents,
    sort_rows,
    make_docs_with_ids,
    make_edge_case_corpus,
    generate_words,
    add_conflicting_columns,
)


@pytest.mark.parametrize(
    "winnowing", [Winnowing(), Winnowing(gram=1, window=1), Winnowing(5, 11)]
)
def test_selects_rightmost_minimum_hash_in_each_window(spark, winnowing):
    result = with_fingerprints(
        add_conflicting_columns(
            documents(spark, make_edge_case_corpus()), "fingerprint", "grams"
        ),
        winnowing,
    )
    assert check_and_collect_rows(result, "doc_id", "text") == sort_rows(
        make_edge_case_corpus()
    )
    for grams, fingerprint in result.selectExpr(
        winnowing.grams("text"), "fingerprint"
    ).collect():
        width = min(winnowing.window, len(grams))
        starts = range(len(grams) - width + 1) if grams else ()
        selected_positions = {
            min(range(start, start + width), key=lambda pos: (grams[pos], -pos))
            for start in starts
        }
        assert list(map(tuple, fingerprint)) == [
            (pos, grams[pos]) for pos in sorted(selected_positions)
        ]


def test_detects_shared_eight_token_span_at_correct_position(spark):
    rng = random.Random(14)
    shared_span = generate_words(rng, 8)
    texts = [
        " ".join(generate_words(rng, offset) + shared_span + generate_words(rng, 20))
        for offset in range(40)
    ]
    rows = with_fingerprints(make_docs_with_ids(spark, texts)).collect()
    aligned = [
        {(entry.position - row.doc_id, entry.hash) for entry in row.fingerprint}
        for row in rows
    ]
    assert set.intersection(*aligned)


def test_similarity_ignores_case_and_punctuation(spark):
    pairs = [
        ("One, two; THREE four", "one two three\nfour!"),
        ("a b", "b a"),
        (None, "..."),
        ("", "a"),
        ("春眠不觉晓", "春 眠 不 觉 晓"),
    ]
    fingerprints = create_local_df(spark, pairs, "a string, b string").selectExpr(
        f"{Winnowing().fingerprint('a')} AS a", f"{Winnowing().fingerprint('b')} AS b"
    )
    rows = fingerprints.selectExpr(
        jaccard_similarity("a", "b"),
        f"{format_fingerprint('a')} = {format_fingerprint('b')}",
    ).collect()
    assert list(map(tuple, rows)) == [
        (1, True),
        (0, False),
        (1, True),
        (0, False),
        (1, True),
    ]


def reference_fingerprint(text: str) -> dict[int, int]:
    """Return the selected hashes by position, hashing each trigram from scratch."""

    def hash_and_rotate(token: str, bits: int) -> int:
        value = xxhash.xxh64_intdigest(token.encode(), seed=42)
        return (value << bits | value >> 64 - bits) % 2**64

    tokens = re.findall(r"\w+", text.lower())
    trigrams = zip(tokens, tokens[1:], tokens[2:])
    unsigned_hashes = [
        hash_and_rotate(a, 2) ^ hash_and_rotate(b, 1) ^ hash_and_rotate(c, 0)
        for a, b, c in trigrams
    ]
    hashes = [(value + 2**63) % 2**64 - 2**63 for value in unsigned_hashes]
    windows = (range(start, start + 6) for start in range(len(hashes) - 5))
    return {
        pos: hashes[pos]
        for pos in (min(window[::-1], key=hashes.__getitem__) for window in windows)
    }


def test_similarity_to_edited_and_next_documents_matches_reference(spark):
    def reference_similarity(left: str, right: str) -> float:
        left_hashes = set(reference_fingerprint(left).values())
        right_hashes = set(reference_fingerprint(right).values())
        return len(left_hashes & right_hashes) / len(left_hashes | right_hashes)

    rng = random.Random(15)
    texts = [" ".join(generate_words(rng, 60, vocabulary=6)) for _ in range(50)]
    pairs = with_next_document(make_docs_with_ids(spark, texts), with_fingerprints)
    rows = sorted(
        compare_edits(pairs.selectExpr("*", "left(own.text, 120) AS text")).collect()
    )
    for row, text, next_text in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        entries = reference_fingerprint(text).items()
        assert row.fingerprint == ",".join(
            f"{pos:X}:{value % 2**64:X}" for pos, value in entries
        )
        assert row.near_edited == reference_similarity(text, text[:120])
        assert row.near_next == reference_similarity(text, next_text)


def test_successors_of_hashed_ids_are_correct_and_balanced_across_partitions(spark):
    docs = spark.range(20_000).selectExpr(
        "xxhash64(id) AS doc_id", "'' AS text", "id AS seat"
    )
    pairs = with_next_document(docs).selectExpr(
        "own.doc_id", "next.doc_id", "spark_partition_id()"
    )
    ids, successors, partition_ids = zip(*sorted(pairs.collect()))
    assert successors == ids[1:] + ids[:1]
    assert max(Counter(partition_ids).values()) < 2 * 20_000 / 8


def test_successors_handle_null_and_duplicate_ids(spark):
    rows = [(1, "a"), (1, "b"), (2, None), (None, "c"), (None, "c")]
    pairs = with_next_document(documents(spark, rows)).collect()
    assert Counter(pairs) == Counter(zip(rows, rows[1:] + rows[:1]))
    assert with_next_document(documents(spark, [])).collect() == []


def test_handles_empty_input(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
