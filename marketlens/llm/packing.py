"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., ICML 2024). Each task tokenizes and
packs its own partition with a bounded number of open sequences (Csirik and Johnson, 2001), so no
tokens are shuffled and memory use does not grow with the input.
"""

from collections.abc import Iterator
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from marketlens.llm.token_ids import ID_TYPE, TextEncoder
from marketlens.operators.keyed import aggregate
from marketlens.sources.scratch import write_temp_table

_PLACEMENT_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
    }
    | {"ids": pa.binary(), "sequence_id": pa.int64(), "offset": pa.int64()}
)


class _Piece(NamedTuple):
    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes


class OpenBins:
    """Track up to ``most`` open bins. Bit f of the bitset is set if a bin has free space f."""

    def __init__(self, capacity: int, most: int):
        self._capacity, self._most = capacity, most
        self._by_free: list[list[int]] = [[] for _ in range(capacity)]
        self._bitset = 0
        self.open_count = 0
        self.bin_count = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin and return the bin id and the offset within it.

        If no bin fits, open a new one, closing the fullest if the limit would be exceeded.
        """
        if fit_mask := self._bitset >> length << length:
            bin_id, free = self._take_fullest(fit_mask)
        else:
            bin_id, free = self.bin_count, self._capacity
            self.bin_count += 1
        if free > length:
            if self.open_count == self._most:
                self._take_fullest(self._bitset)
            self._by_free[free - length].append(bin_id)
            self._bitset |= 1 << free - length
            self.open_count += 1
        return bin_id, self._capacity - free

    def _take_fullest(self, mask: int) -> tuple[int, int]:
        free = (mask & -mask).bit_length() - 1
        bin_id = self._by_free[free].pop()
        if not self._by_free[free]:
            self._bitset ^= 1 << free
        self.open_count -= 1
        return bin_id, free


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    open_bins: int = 1024,
) -> DataFrame:
    """Return one row per document ``piece``, with its assigned ``sequence_id`` and ``offset``.

    Each document is tokenized, terminated with ``end_id`` and split every ``capacity`` tokens. A
    piece holds ``length`` tokens beginning at ``start``, stored in ``ids`` as little-endian 32-bit
    integers. Pieces are packed in batches of ``2 * open_bins``, longest first within each batch.
    The tokenizer definition is broadcast to the executors.

    A null or empty text yields only ``end_id``. Every row is packed once, regardless of id and
    including duplicates. Pieces of equal length keep their order, and ties between sequences go to
    the most recently used one. Other columns are dropped, and empty input produces no pieces.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("sequences need room for a token, and one must be open")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_cache = tokenizer_broadcast.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = TextEncoder(worker_cache["definition"])
        base_sequence_id = TaskContext.get().partitionId() << 32
        bins = OpenBins(capacity, open_bins)
        pieces = _pieces(batches, worker_cache["encoder"], end_id, capacity)
        for piece_batch in batched(pieces, 2 * open_bins):
            placements = []
            for piece in sorted(piece_batch, key=lambda piece: -piece.length):
                bin_id, offset = bins.place(piece.length)
                placements.append((*piece, base_sequence_id + bin_id, offset))
            yield pa.RecordBatch.from_struct_array(
                pa.array(placements, _PLACEMENT_TYPE)
            )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text")
    return texts.mapInArrow(pack_partition, from_arrow_type(_PLACEMENT_TYPE))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids``, with its pieces' ``doc_ids`` and ``lengths``.

    The pieces are materialized first because a retried task may read its rows in a different order.
    """
    sorted_pieces = "sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    return aggregate(
        write_temp_table(pieces, "pieces"), ["sequence_id"], parts=sorted_pieces
    ).selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
    )


def _pieces(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int, capacity: int
) -> Iterator[_Piece]:
    end_token = np.array([end_id], ID_TYPE)
    for batch in batches:
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            ids = np.concatenate([token_ids, end_token])
            for piece_index, start in enumerate(range(0, len(ids), capacity)):
                chunk = ids[start : start + capacity]
                yield _Piece(doc_id, piece_index, start, len(chunk), chunk.tobytes())
