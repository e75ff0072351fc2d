"""SentencePiece encoding and decoding of whole texts, for BPE models.

A merge can only join two characters that are adjacent in some piece. Texts are split into segments
wherever no merge is possible, and each task encodes every distinct segment once using a prefix
table. No shuffle is required.
User-defined pieces, such as chat template markers, are extracted first by leftmost-longest match.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, make_valid_utf8

from marketlens.llm import arrays, documents
from marketlens.llm.piece_model import SPACE_SYMBOL, PieceKind, PieceModel
from marketlens.llm.prefix_table import PrefixTable

_ID_LIST_TYPE = pa.list_(pa.int32())
_PORTION_BYTES = 1 << 20
_IDS_PER_BATCH = 1 << 19
_PAIR_BITS = 22
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def with_piece_ids(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Append the token ``ids`` of each ``text``, without BOS or EOS tokens.

    Null and empty texts produce no ids, and encoding time is linear in the text length. Merges with
    equal scores are applied leftmost first. Rows are encoded independently, so duplicate rows and
    null document ids are preserved. Empty input produces empty output. An existing ``ids`` column
    is replaced.
    """

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        for texts in batches:
            for chunk in arrays.iter_text_slices(texts, _PORTION_BYTES):
                yield encoder.encode(texts[chunk])

    # Mark the UDF nondeterministic so it is not re-evaluated for each reference to the ids.
    ids = encode.asNondeterministic()(make_valid_utf8("text"))
    return documents.unwrap_rows(
        documents.wrap_rows(docs).select("row", ids.alias("ids")), ids="ids"
    )


def with_decoded_text(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, replacing any existing one.

    A null or empty list decodes to an empty string. Control ids are skipped, null and
    out-of-vocabulary ids decode as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    Rows are decoded independently, regardless of length. Empty input produces empty output.
    """

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceDecoder(model)
        for ids in batches:
            lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
            for chunk in arrays.iter_slices_by_size(lengths, _IDS_PER_BATCH):
                yield decoder.decode(ids[chunk])

    decoded = df.select(expr("struct(*) AS row"), decode("ids").alias("decoded"))
    return documents.unwrap_rows(decoded, decoded="decoded")


def with_round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Apply the equivalent of :func:`with_piece_ids` then :func:`with_decoded_text` in one UDF.

    Each task needs one Python worker instead of two, and the ids are not sent back for decoding.
    """

    @arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        decoder = PieceDecoder(model)
        for texts in batches:
            for chunk in arrays.iter_text_slices(texts, _PORTION_BYTES):
                ids = encoder.encode(texts[chunk])
                yield pa.StructArray.from_arrays(
                    [ids, decoder.decode(ids)], ["ids", "decoded"]
                )

    result_col = encode_and_decode.asNondeterministic()(make_valid_utf8("text"))
    return documents.unwrap_with_fields(documents.wrap_rows(docs), result_col)


class PieceEncoder:
    """Encodes batches of texts, caching ids for about ``remembered`` characters of segments."""

    def __init__(self, model: PieceModel, remembered: int = 1 << 22):
        pieces = model.mergeable()
        self._table = PrefixTable({text: score for text, (_, score) in pieces.items()})
        self._piece_ids = {
            text: _pack_uint32(piece_id) for text, (piece_id, _) in pieces.items()
        }
        self._byte_ids = {
            value: _pack_uint32(piece_id)
            for value, piece_id in model.byte_ids().items()
        }
        self._defined_ids = {
            text: _pack_uint32(piece_id)
            for text, piece_id in model.user_defined().items()
        }
        longest_first = sorted(self._defined_ids, key=len, reverse=True)
        self._defined = re.compile("|".join(map(re.escape, longest_first)))
        self._lead = " " * model.leading_space
        self._is_piece = np.zeros(0x110000, bool)
        self._is_piece[_to_code_points("".join(pieces))] = True
        self._may_join = np.zeros(1 << _PAIR_BITS, bool)
        left = (text[:-1] for text in pieces)
        right = (text[1:] for text in pieces)
        pair_hashes = _hash_pairs(
            _to_code_points("".join(left)), _to_code_points("".join(right))
        )
        self._may_join[pair_hashes] = True
        self._known: dict[str, bytes] = {}
        self._remembered = self._room = remembered

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments, bounds = self._cut(texts)
        dict_array = segments.dictionary_encode()
        get_cached = self._known.get
        packed = [
            get_cached(seg) or self._learn(seg)
            for seg in dict_array.dictionary.to_pylist()
        ]
        data, offsets = arrays.get_text_buffers(
            pa.array(packed, pa.large_binary()).take(dict_array.indices)
        )
        return arrays.to_list_array(offsets[bounds] // 4, data.view("<i4")).cast(
            _ID_LIST_TYPE
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the segments that no merge can cross and the index of each text's first segment.

        Character pairs are looked up by hash. A collision is harmless: it only lengthens a segment.
        """
        prefixed = [self._lead + text if text else "" for text in texts.to_pylist()]
        joined = "".join(prefixed).replace(SPACE_SYMBOL, " ")
        code_points = _to_code_points(joined)
        data = np.frombuffer(joined.encode(), np.uint8)
        text_starts = np.cumsum([0, *map(len, prefixed)])[:-1]
        is_piece = self._is_piece[code_points]
        is_continuation = np.zeros(len(code_points) + 1, bool)
        is_continuation[1:-1] = self._may_join[
            _hash_pairs(code_points[:-1], code_points[1:])
        ]
        is_continuation[1:-1] &= is_piece[:-1] & is_piece[1:]
        is_continuation[text_starts] = False
        for start, end in self._defined_spans(joined, text_starts):
            is_continuation[start:end] = True
            is_continuation[start] = is_continuation[end] = False
        starts = np.flatnonzero(~is_continuation[:-1])
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        segments = arrays.to_binary_array(byte_offsets[starts], data, np.uint8)
        return segments.view(pa.string()), np.searchsorted(starts, text_starts)

    def _defined_spans(
        self, joined: str, text_starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the spans of user-defined pieces. Matches never cross a text boundary."""
        if self._defined_ids:
            for start, end in pairwise([*text_starts.tolist(), len(joined)]):
                yield from map(
                    re.Match.span, self._defined.finditer(joined, start, end)
                )

    def _learn(self, segment: str) -> bytes:
        if segment in self._defined_ids:
            ids = [self._defined_ids[segment]]
        elif segment[0] in self._piece_ids:
            ids = [self._piece_ids[token] for token in self._table.tokens(segment)]
        else:
            ids = [self._byte_ids[value] for value in segment.encode()]
        if self._room <= 0:
            self._known.clear()
            self._room = self._remembered
        self._room -= len(segment)
        packed = self._known[segment] = b"".join(ids)
        return packed


class PieceDecoder:
    def __init__(self, model: PieceModel):
        kinds = np.array([piece.kind for piece in model.pieces])
        surfaces = [model.surface(piece) for piece in model.pieces]
        kinds_to_trim = (
            (PieceKind.NORMAL, PieceKind.USER_DEFINED) if model.leading_space else ()
        )
        initial_surfaces = [
            surface.removeprefix(b" ") if kind in kinds_to_trim else surface
            for surface, kind in zip(surfaces, kinds.tolist())
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self._is_control = kinds == PieceKind.CONTROL
        self._unknown = int(np.argmax(kinds == PieceKind.UNKNOWN))

    def decode(self, id_lists: pa.Array) -> pa.StringArray:
        vocab_size = len(self._is_control)
        ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown).astype(
            np.int64
        )
        lengths = pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()
        starts = np.cumsum(lengths) - lengths
        is_control = self._is_control[ids]
        non_control = np.flatnonzero(~is_control)
        ids[
            non_control[
                arrays.find_run_starts(np.searchsorted(starts, non_control, "right"))
            ]
        ] += vocab_size
        data, offsets = arrays.get_text_buffers(self._surfaces.take(ids))
        # Split at control ids so that the bytes on either side are not decoded as one character.
        split_points = np.union1d(starts, np.flatnonzero(is_control))
        parts = _decode_utf8(
            arrays.to_binary_array(offsets[split_points], data, np.uint8)
        )
        return pc.binary_join(
            arrays.to_list_array(np.searchsorted(split_points, starts), parts), ""
        )


def _decode_utf8(contents: pa.BinaryArray) -> pa.StringArray:
    try:
        return contents.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            content.decode(errors="surrogateescape") for content in contents.to_pylist()
        )
        return pa.array(
            [_ESCAPED_BYTE_PATTERN.sub("�", text) for text in escaped], pa.string()
        )


def _pack_uint32(value: int) -> bytes:
    return value.to_bytes(4, "little")


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.uint32(40_503) + right) & np.uint32((1 << _PAIR_BITS) - 1)
