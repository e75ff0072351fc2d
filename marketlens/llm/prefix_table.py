"""Single-pass byte-pair encoding (BPE) using a table of the last token of every prefix.

BPE repeatedly merges the adjacent pair that forms the highest-scoring token, the leftmost on a tie.
A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*,
meaning that the pair's concatenated text encodes to those two tokens (Berglund and van der Merwe,
2023). The encoding of a prefix is therefore that of a shorter prefix plus one token, and exactly
one of the tokens ending at that position is compatible.
"""

import math
from collections import deque
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

_NO_MERGE = -math.inf


class _MergeStage(NamedTuple):
    """One stage of merging characters into a token: its first and last parts and next merge score."""

    first: str
    last: str
    next_score: float


class _State:
    """An Aho-Corasick automaton state, with the tokens that end in it ordered longest first."""

    __slots__ = ("moves", "fallback", "tokens")

    def __init__(self):
        self.moves: dict[str, _State] = {}
        self.fallback: _State | None = None
        self.tokens: tuple[str, ...] = ()


class PrefixTable:
    """BPE encoder for the tokens in ``scores``. Every character of a token must also be a token.

    Caches the results of up to ``remembered_pairs`` compatibility checks.
    """

    def __init__(self, scores: Mapping[str, float], remembered_pairs: int = 1 << 20):
        if missing := set().union(*scores) - scores.keys():
            raise ValueError(
                f"tokens hold characters that are no tokens: {sorted(missing)}"
            )
        self._scores = scores
        self._start = _build_automaton(scores)
        self._stages: dict[str, list[_MergeStage]] = {}
        self._may_follow: dict[str, dict[str, bool]] = {token: {} for token in scores}
        self._remembered_pairs = self._room = remembered_pairs

    def tokens(self, text: str) -> list[str]:
        """Encode a text by backtracking from its end. Every character must be in the vocabulary."""
        last_tokens = self.last_tokens(text)
        end = len(text)
        reversed_tokens = []
        while end:
            reversed_tokens.append(last_tokens[end])
            end -= len(last_tokens[end])
        return reversed_tokens[::-1]

    def last_tokens(self, text: str) -> list[str]:
        """Return the last token in the encoding of each prefix, starting with the empty prefix."""
        table = [""]
        state = self._start
        compatibility_cache = self._may_follow
        for character in text:
            while character not in state.moves:
                state = state.fallback
            state = state.moves[character]
            for token in state.tokens:
                previous = table[-len(token)]
                is_compatible = compatibility_cache[token].get(previous)
                if is_compatible or (
                    is_compatible is None and self._test(previous, token)
                ):
                    table.append(token)
                    break
        return table

    def are_compatible(self, left: str, right: str) -> bool:
        """Check that ``left + right`` encodes as those two tokens, or as ``right`` if left is empty.

        Replays the merges within both tokens in order. The pair is incompatible if a merge across
        the token boundary would take priority.
        """
        right_stages = self._stages_of(right)
        if not left or not right_stages:
            return bool(right_stages)
        left_stages = self._stages_of(left)
        left_index = 0
        right_index = 0
        while left_stages:
            _, left_part, left_score = left_stages[left_index]
            right_part, _, right_score = right_stages[right_index]
            boundary_score = self._scores.get(left_part + right_part, _NO_MERGE)
            if boundary_score > left_score and boundary_score >= right_score:
                break
            if left_score == right_score == _NO_MERGE:
                return True
            if left_score >= right_score:
                left_index += 1
            else:
                right_index += 1
        return False

    def _test(self, previous: str, token: str) -> bool:
        if not self._room:
            self._room = self._remembered_pairs
            for cached_results in self._may_follow.values():
                cached_results.clear()
        self._room -= 1
        is_compatible = self._may_follow[token][previous] = self.are_compatible(
            previous, token
        )
        return is_compatible

    def _stages_of(self, token: str) -> list[_MergeStage]:
        """Return the merge stages of a token's text, or an empty list if they don't yield the token."""
        if token not in self._stages:
            parts, stages = list(token), []
            while True:
                scores = [
                    self._scores.get(left + right, _NO_MERGE)
                    for left, right in pairwise(parts)
                ]
                best_score = max(scores, default=_NO_MERGE)
                stages.append(_MergeStage(parts[0], parts[-1], best_score))
                if best_score == _NO_MERGE:
                    break
                index = scores.index(best_score)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._stages[token] = stages if len(parts) == 1 else []
        return self._stages[token]


def _build_automaton(tokens: Mapping[str, float]) -> _State:
    """Build an automaton matching all tokens in a text (Aho and Corasick, 1975); return its root."""
    root = _State()
    for token in tokens:
        state = root
        for character in token:
            state = state.moves.get(character) or state.moves.setdefault(
                character, _State()
            )
        state.tokens = (token,)
    queue = deque([root])
    while queue:
        state = queue.popleft()
        for character, child in state.moves.items():
            fallback = state.fallback
            while fallback and character not in fallback.moves:
                fallback = fallback.fallback
            child.fallback = fallback.moves[character] if fallback else root
            child.tokens += child.fallback.tokens
            queue.append(child)
    return root
