"""Helpers for merging overlapping spans and removing them from a batch of texts."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlens.llm import arrays

SPAN_ARRAY_TYPE = "array<struct<start: int, end: int>>"


class Spans(NamedTuple):
    """Half-open intervals: span i covers ``[starts[i], ends[i])`` of text ``rows[i]``."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def merged(cls, span_lists: pa.ListArray) -> Self:
        """Merge the overlapping or adjacent spans in each list and return them in sorted order."""
        lengths = pc.fill_null(span_lists.value_lengths(), 0).to_numpy()
        rows = np.repeat(np.arange(len(span_lists)), lengths)
        return cls.covering(
            rows, *(field.to_numpy() for field in span_lists.flatten().flatten())
        )

    @classmethod
    def covering(cls, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Like :meth:`merged`, but for unsorted spans given as flat arrays with row indices."""
        starts, ends = (np.sort((rows << 32) + bounds) for bounds in (starts, ends))
        has_gap = np.ones(len(starts) + 1, bool)
        has_gap[1:-1] = starts[1:] > ends[:-1]
        starts, ends = starts[has_gap[:-1]], ends[has_gap[1:]]
        return cls(starts >> 32, starts.astype(np.int32), ends.astype(np.int32))

    def totals(self, n_texts: int) -> np.ndarray:
        """Return the total span length for each of the ``n_texts`` texts."""
        return np.bincount(self.rows, self.ends - self.starts, n_texts).astype(np.int64)

    def as_lists(self, n_texts: int) -> pa.ListArray:
        spans = pa.StructArray.from_arrays([self.starts, self.ends], ["start", "end"])
        return arrays.to_list_array(
            np.searchsorted(self.rows, np.arange(n_texts)), spans
        )


def remove_byte_ranges(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Remove sorted, disjoint ranges of the texts' concatenated bytes. Nulls are preserved."""
    data, offsets = arrays.get_text_buffers(texts)
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    removed_before = np.append(0, np.cumsum(ends - starts))[
        np.searchsorted(starts, offsets)
    ]
    validity_bitmap = pa.array(
        texts.is_valid().to_numpy(zero_copy_only=False)
    ).buffers()[1]
    buffers = [
        validity_bitmap,
        pa.py_buffer(offsets - removed_before),
        pa.py_buffer(kept_bytes),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
        pa.binary()
    )
