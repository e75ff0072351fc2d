"""Tests for sequence packing round trips, and for bitset bins against a list-based reference."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketlens.llm import token_ids
from marketlens.llm.packing import OpenBins, pack_documents, assemble_sequences
from marketlens.llm.queries import tokenizer_path
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_corpus,
    add_conflicting_columns,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(token_ids, "_PORTION_BYTES", 300)
    monkeypatch.setattr(token_ids, "_MOST_KNOWN_WORDS", 200)
    rng = random.Random(12)
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x00 ́ ΑΣİ😀漢'.1",
        "s",
        "The",
        " ",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoded = token_ids.TextEncoder(tokenizer.to_str()).encode(pa.array([*texts, None]))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoded] == [*expected, []]


def test_selects_best_fit_bin_and_evicts_fullest():
    rng, bins, free_spaces = random.Random(13), OpenBins(capacity=100, most=4), []
    for length in (rng.randrange(1, 101) for _ in range(3000)):
        best_fit = min((space for space in free_spaces if space >= length), default=100)
        if best_fit < 100:
            free_spaces.remove(best_fit)
        elif len(free_spaces) == 4 and length < 100:
            free_spaces.remove(min(free_spaces))
        free_spaces += [best_fit - length] * (best_fit > length)
        assert bins.place(length)[1] == 100 - best_fit
        assert bins.open_count == len(free_spaces) <= 4


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = make_edge_case_corpus()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    docs = add_conflicting_columns(documents(spark, rows), "ids", "offset").repartition(
        3
    )
    packed = pack_documents(
        docs, tokenizer_path(), end_id=0, capacity=256, open_bins=8
    ).cache()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed).collect()
    }

    chunks, sequence_lengths = [], defaultdict(int)
    for row in sorted(packed.collect(), key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        chunks.append(
            (
                row.doc_id,
                row.piece,
                row.start,
                sequences[row.sequence_id][row.offset :][: row.length],
            )
        )
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 256, start, ids[start : start + 256])
            for start in range(0, len(ids), 256)
        ]
    assert sort_rows(chunks) == sort_rows(expected)
    assert max(sequence_lengths.values()) == 256 and sum(
        sequence_lengths.values()
    ) > 0.98 * 256 * len(sequence_lengths)


def test_handles_empty_input(spark):
    assert (
        pack_documents(documents(spark, []), tokenizer_path(), end_id=0).collect() == []
    )
