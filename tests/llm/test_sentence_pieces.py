"""Test the prefix table against naive BPE, and encoding and decoding against sentencepiece.

All texts, including the malformed ones, are synthetic.
"""

import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from marketlens.llm.piece_model import read_piece_model
from marketlens.llm.prefix_table import PrefixTable
from marketlens.llm.queries import PIECE_MODEL_FILE, tokenizer_path
from marketlens.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    with_decoded_text,
    with_piece_ids,
    with_round_trip,
)
from marketlens.sources.tables import create_local_df
from tests.llm.corpora import (
    check_and_collect_rows,
    documents,
    sort_rows,
    make_edge_case_corpus,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return read_piece_model(tokenizer_path(name=PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(name=PIECE_MODEL_FILE))


def in_two_steps(docs, model):
    return with_decoded_text(with_piece_ids(docs, model), model)


def merged(text: str, scores: dict[str, float]) -> list[str]:
    tokens = list(text)
    while candidates := [
        (scores[left + right], -i)
        for i, (left, right) in enumerate(pairwise(tokens))
        if left + right in scores
    ]:
        i = -max(candidates)[1]
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 4), min_size=8
    ),
    st.text("ab", max_size=30),
)
def test_prefix_table_matches_naive_bpe_for_arbitrary_scores(merge_scores, text):
    scores = {"a": 0, "b": 0} | merge_scores
    table = PrefixTable(scores, remembered_pairs=5)
    assert table.tokens(text) == merged(text, scores)
    ends = range(1, len(text) + 1)
    assert table.last_tokens(text)[1:] == [
        merged(text[:end], scores)[-1] for end in ends
    ]


def test_skips_incompatible_longest_match():
    table = PrefixTable({"a": 0, "b": 0, "c": 0, "ab": 2, "bc": 1})
    assert table.are_compatible("ab", "c") and not table.are_compatible("a", "bc")
    assert table.last_tokens("abc") == ["", "a", "ab", "c"]


def test_encoding_matches_sentencepiece(model, library):
    rng = random.Random(1)
    pieces = list(model.mergeable())
    edge_cases = [
        *" ▁\n\t\r\x00�😀\U0010ffff漢é0.",
        "  ",
        "<s>",
        "<0x41>",
        "é",
        "=" * 9,
    ]
    texts = [
        *pieces,
        *(" " * count + suffix for count in range(70) for suffix in ("", "the", "\r")),
        *("".join(rng.choices(pieces, k=12)) for _ in range(3000)),
        *(
            "".join(rng.choices(pieces[:500] + edge_cases * 20, k=30))
            for _ in range(3000)
        ),
    ]
    actual = PieceEncoder(model, remembered=1000).encode(pa.array(texts))
    assert actual.to_pylist() == library.encode(texts)


def test_decoding_arbitrary_ids_matches_sentencepiece(model, library):
    rng = random.Random(2)
    special_ids = [0, 1, 2, 35, 259, 28705, *(3 + byte for byte in "é漢😀▁".encode())]
    id_lists = [
        rng.choices(id_pool, k=rng.randrange(7))
        for id_pool in (special_ids, range(259), range(32_000))
        for _ in range(3000)
    ]
    decoded = PieceDecoder(model).decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) or "" for ids in id_lists]


@pytest.mark.parametrize("round_trip", [in_two_steps, with_round_trip])
def test_round_trip_preserves_edge_cases_and_very_long_words(
    spark, model, library, round_trip
):
    rows = [
        *make_edge_case_corpus(),
        (1, "a" * 300_000),
        (2, " " * 50_001),
        (3, "ACGT" * 50_000),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "ids", "decoded")
    result = round_trip(docs, model)
    assert check_and_collect_rows(
        result, "doc_id", "text", "ids", "decoded"
    ) == sort_rows(
        (doc_id, text, library.encode(text or ""), text or "") for doc_id, text in rows
    )


def test_decodes_null_lists_and_out_of_vocabulary_ids(spark, model):
    ids_df = create_local_df(
        spark, [(None,), ([],), ([264, None, -1, 2**40],)], "ids array<long>"
    )
    decoded = [row.decoded for row in with_decoded_text(ids_df, model).collect()]
    assert decoded == ["", "", "a" + " ⁇ " * 3]


@pytest.mark.parametrize("round_trip", [in_two_steps, with_round_trip])
def test_round_trip_handles_empty_table_and_null_text(spark, model, round_trip):
    for rows in ([], [(None, None)]):
        result = round_trip(documents(spark, rows), model)
        assert result.collect() == [(*row, [], "") for row in rows]


def test_user_defined_pieces_stay_unsplit_and_match_sentencepiece(tmp_path):
    def encode_proto_field(field_number: int, content: bytes) -> bytes:
        return bytes([8 * field_number + 2, len(content)]) + content

    user_pieces = ["<turn>", "<turn>>", "n><t", "▁<mid>", "e▁t", "\n\n", "\U0010ffff"]
    # Serialize additional pieces, each with its text and the USER_DEFINED type.
    serialized_pieces = b"".join(
        encode_proto_field(1, encode_proto_field(1, text.encode()) + b"\x18\x04")
        for text in user_pieces
    )
    path = tmp_path / "defined.model"
    path.write_bytes(
        Path(tokenizer_path(name=PIECE_MODEL_FILE)).read_bytes() + serialized_pieces
    )
    model = read_piece_model(str(path))
    processor = SentencePieceProcessor(model_file=str(path))

    rng = random.Random(3)
    fragments = [*user_pieces, "<mid>", "<tur", "the", "n>", *" ▁\n<>te😀"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(5000)]
    ids = PieceEncoder(model).encode(pa.array(texts))
    assert ids.to_pylist() == processor.encode(texts)
    assert set(ids.flatten().to_pylist()) >= set(model.user_defined().values())
    decoded = PieceDecoder(model).decode(ids)
    assert decoded.to_pylist() == [
        processor.decode(row_ids) or "" for row_ids in ids.to_pylist()
    ]


def test_rejects_non_bpe_model(tmp_path):
    content = Path(tokenizer_path(name=PIECE_MODEL_FILE)).read_bytes()
    # Append a trainer spec that overrides the model type with unigram.
    (tmp_path / "other.model").write_bytes(content + b"\x12\x02\x18\x01")
    with pytest.raises(ValueError, match="not of the merge type"):
        read_piece_model(str(tmp_path / "other.model"))
