"""NumPy helpers for reading, tokenizing and hashing the texts in an Arrow batch."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordOffsets(NamedTuple):
    """Word i is ``data[starts[i]:ends[i]]``; the words of text t start at index ``bounds[t]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the text boundary offsets. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(texts: pa.Array, target_bytes: int = 1 << 20) -> Iterator[slice]:
    """Yield slices of whole texts of about ``target_bytes`` each, to bound memory usage."""
    return iter_slices_by_size(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy(), target_bytes
    )


def iter_slices_by_size(lengths: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose ``lengths`` sum to about ``target_size``."""
    starts = find_run_starts((np.cumsum(lengths) - lengths) // target_size)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(lengths)])
    )


def split_words(texts: pa.Array) -> WordOffsets:
    """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
    data, offsets = get_text_buffers(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordOffsets(data, starts, ends, np.searchsorted(starts, offsets))


def hash_words(words: WordOffsets, salt: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each word, processing it in 8-byte blocks."""
    blocks = _sliding_uint64(words.data)
    lengths = words.ends - words.starts

    def hash_block(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        value = blocks[starts] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
        return mix64(value + (remaining + salt).astype(np.uint64) * _GAMMA)

    hashes = hash_block(words.starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    long_word_idx, block_idx = expand_counts((lengths[long_words] - 1) // 8)
    word_idx = long_words[long_word_idx]
    offset = 8 * (block_idx + 1)
    np.add.at(
        hashes,
        word_idx,
        hash_block(words.starts[word_idx] + offset, lengths[word_idx] - offset),
    )
    return hashes


def gram_hashes(hashes: np.ndarray, length: int, base_length: int = 1) -> np.ndarray:
    """Hash each n-gram of ``length`` units, given the hashes of ``base_length``-unit n-grams."""
    for step in doubling_steps(base_length, length):
        mixed = hashes[:-step] * _GAMMA
        mixed ^= mixed >> np.uint64(32)
        mixed *= _MIX_MULTIPLIERS[0]
        mixed += hashes[step:]
        hashes = mixed
    return hashes * _MIX_MULTIPLIERS[1]


def byte_gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` bytes."""
    base_length = min(length, 8)
    values = (
        _sliding_uint64(data)[: len(data) - base_length + 1]
        & _BYTE_PREFIX_MASKS[base_length]
    )
    return gram_hashes(values, length, base_length)


def byte_gram_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Encode each n-gram of ``length`` bytes (at most 8) as an order-preserving signed integer."""
    unsigned = (_sliding_uint64(data) & _BYTE_PREFIX_MASKS[length]).byteswap()
    return (unsigned ^ np.uint64(1 << 63)).view(np.int64)


def doubling_steps(span: int, length: int) -> list[int]:
    """Return the offsets at which to merge pairs of windows to grow ``span`` to ``length``."""
    steps = []
    while span < length:
        steps.append(min(span, length - span))
        span += steps[-1]
    return steps


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which is bijective and so introduces no collisions."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values = (values ^ (values >> np.uint64(shift))) * multiplier
    return values ^ (values >> np.uint64(31))


def salt_by_owner(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Salt hashes with their owner ID so that they only match within the same owner."""
    return hashes + owners.astype(np.uint64) * _GAMMA


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with ``j < counts[i]``, as two arrays."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def find_run_starts(values: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Changes in ``others`` also split runs."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    for other in others:
        is_run_start[1:] |= other[1:] != other[:-1]
    return np.flatnonzero(is_run_start)


def to_list_array(starts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into lists at the ``starts`` offsets."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def to_binary_array(
    starts: np.ndarray, values: np.ndarray, dtype: type
) -> pa.BinaryArray:
    """Like :func:`to_list_array`, but pack each list as raw bytes so Spark can bulk-copy it."""
    values = np.ascontiguousarray(values, dtype)
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the 8 bytes at each offset as a little-endian uint64, zero-padded past the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), "<u8", padded, strides=1)
