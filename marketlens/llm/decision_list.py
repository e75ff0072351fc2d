"""Decision lists learned by sequential covering with reduced-error pruning (Cohen, ICML 1995).

Each rule is grown one threshold at a time on two thirds of the examples not covered by earlier
rules. It is then pruned to the prefix that scores best on the held-out third, among those that meet
the minimum support and precision.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from marketlens.functions.literals import double, string

Examples = Mapping[str, np.ndarray]

_MIN_SUPPORT = 3
_MIN_PRECISION = 0.8


@dataclass(frozen=True)
class Threshold:
    feature: str
    is_lower_bound: bool
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_lower_bound else '<='} {self.value:.4g}"

    def sql(self) -> str:
        return f"{self.feature} {'>' if self.is_lower_bound else '<='} {double(self.value)}"

    def holds(self, examples: Examples) -> np.ndarray:
        return (examples[self.feature] > self.value) == self.is_lower_bound


Rule = tuple[Threshold, ...]


def first_matching_rule(rules: Sequence[Rule]) -> str:
    """Build SQL that returns the description of the first matching rule, or null if none match."""
    cases = [
        f"WHEN {' AND '.join(condition.sql() for condition in rule)}"
        f" THEN {string(' and '.join(map(str, rule)))}"
        for rule in rules
    ]
    return f"CASE {' '.join(cases)} END" if cases else "string(NULL)"


def learn_rules(examples: Examples, is_target: np.ndarray) -> list[Rule]:
    """Learn rules covering the target examples until none meets minimum support and precision."""
    rules: list[Rule] = []
    uncovered = np.ones(len(is_target), bool)
    is_holdout = np.arange(len(is_target)) % 3 == 2
    while full_rule := _grow_rule(examples, is_target, uncovered & ~is_holdout):
        prefixes = (full_rule[:length] for length in range(len(full_rule), 0, -1))
        candidates = [
            prefix
            for prefix in prefixes
            if _meets_support_and_precision(prefix, examples, is_target, uncovered)
        ]
        if not candidates:
            break
        rules.append(
            _select_best_variant(
                candidates, examples, is_target, uncovered & is_holdout
            )
        )
        uncovered &= ~_coverage_mask(rules[-1], examples)
    return rules


def _grow_rule(examples: Examples, is_target: np.ndarray, covered: np.ndarray) -> Rule:
    """Greedily add the threshold with the most information gain until only targets are covered."""
    rule: Rule = ()
    while 0 < is_target[covered].sum() < covered.sum():
        candidates = [
            candidate
            for feature, values in examples.items()
            for candidate in _find_best_thresholds(
                feature, values[covered], is_target[covered]
            )
        ]
        if not candidates:
            break
        _, best = max(candidates, key=lambda candidate: candidate[0])
        rule += (best,)
        covered = covered & best.holds(examples)
    return rule


def _find_best_thresholds(feature: str, values: np.ndarray, is_target: np.ndarray):
    """Yield the best upper and lower bound, each scored by gain with margin as the tie-breaker."""
    unique_values, value_idx = np.unique(values, return_inverse=True)
    rows_below = np.cumsum(np.bincount(value_idx))[:-1]
    targets_below = np.cumsum(np.bincount(value_idx, is_target))[:-1]
    counts_by_side = {
        False: (targets_below, rows_below),
        True: (is_target.sum() - targets_below, len(values) - rows_below),
    }
    for is_lower_bound, (target_counts, row_counts) in counts_by_side.items():
        gains = target_counts * np.log2(
            np.maximum(target_counts, 1) / row_counts / is_target.mean()
        )
        if gains.max(initial=0) > 0:
            low, high = unique_values[gains.argmax() :][:2]
            score = (gains.max(), (high - low) / values.std())
            yield score, Threshold(feature, is_lower_bound, float(low + high) / 2)


def _meets_support_and_precision(
    rule: Rule, examples: Examples, is_target: np.ndarray, mask: np.ndarray
) -> bool:
    covered = mask & _coverage_mask(rule, examples)
    return is_target[covered].sum() >= max(_MIN_SUPPORT, _MIN_PRECISION * covered.sum())


def _select_best_variant(
    candidates: Sequence[Rule],
    examples: Examples,
    is_target: np.ndarray,
    holdout_mask: np.ndarray,
) -> Rule:
    """Return the first candidate that maximizes true minus false positives on the holdout set."""

    def score_rule(rule: Rule) -> int:
        covered = holdout_mask & _coverage_mask(rule, examples)
        return 2 * is_target[covered].sum() - covered.sum()

    return max(candidates, key=score_rule)


def _coverage_mask(rule: Rule, examples: Examples) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(examples) for condition in rule])
