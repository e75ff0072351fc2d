"""Fuzzy lexicon lookup using Levenshtein automata intersected with a trie.

Each state of the product automaton is the set of trie nodes reachable from the input so far, with
their edit counts. States and transitions are built lazily and cached (Schulz and Mihov, 2002), so
a lookup costs one transition per letter, regardless of lexicon size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

STEM_WILDCARD = "*"
# Leetspeak characters substituted for letters to evade filters.
_LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
_MAX_STATES = 50_000


class Match(NamedTuple):
    errors: int
    term: str


def max_edit_distance(term: str) -> int:
    """Return the edits allowed for a term. Short terms and stems get 0 to avoid false positives."""
    return (
        0
        if len(term) < 5 or term.endswith(STEM_WILDCARD)
        else 1 if len(term) < 9 else 2
    )


@dataclass(eq=False, slots=True)
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    word: str | None = None
    stem: str | None = None
    # Maximum edit distance allowed by any term in this subtree.
    budget: int = 0


class _NfaState(NamedTuple):
    node: _Node
    errors: int
    # The letter that must come next to complete a transposition.
    owed: str = ""


@dataclass(eq=False, slots=True)
class _State:
    places: frozenset[_NfaState]
    match: Match | None
    stem: str | None
    moves: dict[str, "_State"] = field(default_factory=dict)


class Lexicon:
    """A set of terms for fuzzy matching. A term ending in ``*`` is a stem and matches by prefix.

    An edit is a substitution, deletion, insertion or transposition after the first letter.
    Leetspeak substitutions do not count as edits.
    """

    def __init__(self, terms: Iterable[str]):
        self._root = _Node()
        for term in terms:
            node = self._root
            for letter in term.removesuffix(STEM_WILDCARD):
                node = node.children.setdefault(letter, _Node())
                node.budget = max(node.budget, max_edit_distance(term))
            if term.endswith(STEM_WILDCARD):
                node.stem = term
            else:
                node.word = term
        self._forget_states()

    def match(self, word: str) -> Match | None:
        """Return an exact match, else the longest stem, else the closest term within its limit."""
        state, stem = self._start, None
        for letter in word:
            state = state.moves.get(letter) or self._move(state, letter)
            if not state.places:
                break
            stem = state.stem or stem
        if stem and (state.match is None or state.match.errors):
            return Match(0, stem)
        return state.match

    def _forget_states(self) -> None:
        self._states: dict[frozenset[_NfaState], _State] = {}
        self._start = self._state(frozenset([_NfaState(self._root, 0)]))

    def _move(self, state: _State, letter: str) -> _State:
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        successors = (
            target
            for source in state.places
            for target in _consume_letter(source, letter)
        )
        nfa_states = frozenset(
            target for source in successors for target in _epsilon_closure(source)
        )
        state.moves[letter] = self._state(nfa_states)
        return state.moves[letter]

    def _state(self, nfa_states: frozenset[_NfaState]) -> _State:
        if nfa_states not in self._states:
            matches = (
                Match(errors, node.word)
                for node, errors, pending_letter in nfa_states
                if node.word
                and not pending_letter
                and errors <= max_edit_distance(node.word)
            )
            stems = (
                node.stem for node, errors, _ in nfa_states if node.stem and not errors
            )
            self._states[nfa_states] = _State(
                nfa_states, min(matches, default=None), min(stems, default=None)
            )
        return self._states[nfa_states]


def _consume_letter(nfa_state: _NfaState, letter: str) -> Iterator[_NfaState]:
    node, errors, pending_letter = nfa_state
    variants = letter + _LEET_SUBSTITUTIONS.get(letter, "")
    if pending_letter:
        if pending_letter in variants:
            yield _NfaState(node, errors)
        return
    for variant in variants:
        if variant in node.children:
            yield _NfaState(node.children[variant], errors)
    if errors < node.budget:
        yield _NfaState(node, errors + 1)
        for child_letter, child in node.children.items():
            yield _NfaState(child, errors + 1)
            if letter in child.children:
                yield _NfaState(child.children[letter], errors + 1, child_letter)


def _epsilon_closure(nfa_state: _NfaState) -> Iterator[_NfaState]:
    """Yield the state and those reachable by deletions, pruning any that exceed the edit budget."""
    if nfa_state.errors <= nfa_state.node.budget:
        yield nfa_state
        if not nfa_state.owed:
            for child in nfa_state.node.children.values():
                yield from _epsilon_closure(_NfaState(child, nfa_state.errors + 1))
