"""Per-tile Jaccard similarity join, using both skipping techniques of Wang et al. (PVLDB 2017).

A set is represented by its size and its shared tokens, ordered rarest first. Its remaining tokens
occur in no other set and sort before the shared ones.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from marketlens.llm.arrays import expand_counts


class TokenSet(NamedTuple):
    size: int
    shared: np.ndarray

    def prefix(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix tokens and their positions. Similar sets share a prefix token."""
        end = self.size - min_overlap(self.size, threshold) + 1
        positions = np.arange(self.size - len(self.shared), end)
        return self.shared[: len(positions)], positions


def min_overlap(size, threshold: Fraction):
    """Return the minimum overlap between a set of ``size`` tokens and any similar set."""
    return -(-size * threshold.numerator // threshold.denominator)


def required_pair_overlap(size, other_size, threshold: Fraction):
    """Return the overlap that two sets of the given sizes need to reach ``threshold``."""
    scaled_total = (size + other_size) * threshold.numerator
    return -(-scaled_total // (threshold.numerator + threshold.denominator))


class SkipIndex:
    """Inverted index of prefix tokens, split into blocks by set size and sorted by position.

    All entries in a block require the same overlap, so once one entry's position is too late to
    reach that overlap, the rest of the block is skipped.
    """

    def __init__(self, sets: Sequence[TokenSet], threshold: Fraction):
        self._threshold = threshold
        tokens, positions = zip(*(token_set.prefix(threshold) for token_set in sets))
        set_ids = np.repeat(np.arange(len(sets)), list(map(len, tokens)))
        tokens = np.concatenate(tokens)
        positions = np.concatenate(positions)
        sizes = np.array([token_set.size for token_set in sets])[set_ids]
        order = np.lexsort((positions, sizes, tokens))
        tokens, sizes = tokens[order], sizes[order]
        is_block_start = np.append(
            True, (tokens[1:] != tokens[:-1]) | (sizes[1:] != sizes[:-1])
        )
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_tokens = tokens[is_block_start]
        self._block_sizes = sizes[is_block_start]
        self._places = ((np.cumsum(is_block_start) - 1) << 32) + positions[order]
        self._owners = set_ids[order]

    def candidates(self, probe: TokenSet) -> np.ndarray:
        """Return the indices of the sets that pass the prefix and position filters for ``probe``."""
        tokens, positions = probe.prefix(self._threshold)
        token_idx, blocks = _find_equal_pairs(self._block_tokens, tokens)
        required = required_pair_overlap(
            probe.size, self._block_sizes[blocks], self._threshold
        )
        is_feasible = probe.size - positions[token_idx] >= required
        blocks = blocks[is_feasible]
        required = required[is_feasible]
        max_keys = (blocks << 32) + self._block_sizes[blocks] - required
        starts = self._block_starts[blocks]
        block_idx, offsets = expand_counts(
            np.searchsorted(self._places, max_keys, "right") - starts
        )
        return np.unique(self._owners[starts[block_idx] + offsets])


class OverlapCounter:
    """Counts the overlap of successive probes with every indexed set.

    When a probe is similar to the previous one, the counts are updated incrementally: only the
    added and removed tokens are looked up.
    """

    def __init__(self, sets: Sequence[TokenSet]):
        tokens = np.concatenate([token_set.shared for token_set in sets])
        set_ids = np.repeat(
            np.arange(len(sets)), [len(token_set.shared) for token_set in sets]
        )
        order = np.argsort(tokens)
        self._tokens = tokens[order]
        self._owners = set_ids[order]
        self._last_probe = tokens[:0]
        self._last_answer = np.zeros(len(sets), np.int64)
        self.tokens_looked_up = 0

    def of(self, probe: TokenSet) -> np.ndarray:
        added = np.setdiff1d(probe.shared, self._last_probe, assume_unique=True)
        removed = np.setdiff1d(self._last_probe, probe.shared, assume_unique=True)
        if len(added) + len(removed) < len(probe.shared):
            overlaps = self._last_answer + self._holders(added) - self._holders(removed)
        else:
            overlaps = self._holders(probe.shared)
        self._last_probe, self._last_answer = probe.shared, overlaps
        return overlaps

    def _holders(self, tokens: np.ndarray) -> np.ndarray:
        self.tokens_looked_up += len(tokens)
        _, entries = _find_equal_pairs(self._tokens, tokens)
        return np.bincount(self._owners[entries], minlength=len(self._last_answer))


def find_similar_sets(
    sets: Sequence[TokenSet], n_indexed: int, first_probe: int, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Match each set from ``first_probe`` on to earlier similar sets in ``sets[:n_indexed]``."""
    index = SkipIndex(sets[:n_indexed], threshold)
    overlaps = OverlapCounter(sets[:n_indexed])
    sizes = np.array([token_set.size for token_set in sets])
    for probe_idx in range(first_probe, len(sets)):
        candidates = index.candidates(sets[probe_idx])
        candidates = candidates[candidates < probe_idx]
        if len(candidates):
            required = required_pair_overlap(
                sizes[probe_idx], sizes[candidates], threshold
            )
            yield probe_idx, candidates[
                overlaps.of(sets[probe_idx])[candidates] >= required
            ]


def _find_equal_pairs(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) where ``keys[i] == sorted_values[j]``."""
    starts = np.searchsorted(sorted_values, keys)
    key_idx, offsets = expand_counts(
        np.searchsorted(sorted_values, keys, "right") - starts
    )
    return key_idx, starts[key_idx] + offsets
