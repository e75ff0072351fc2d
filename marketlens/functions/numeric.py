"""Null-safe arithmetic: a missing value is always NULL, never NaN, infinity or an error."""

import math

from marketlens.functions.literals import double

# Values within this tolerance compare as equal, so that summation order cannot flip a signal.
TOLERANCE = 1e-9


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with NULL."""
    return f"CASE WHEN abs({value}) < {double(math.inf)} THEN {value} END"


def safe_divide(numerator: str, divisor: str) -> str:
    """Divide, returning NULL when the divisor is zero."""
    return f"try_divide({numerator}, {divisor})"


def pct_change(current: str, previous: str) -> str:
    """Return the fractional change from ``previous`` to ``current``."""
    return f"({safe_divide(current, previous)} - 1)"


def price_pct_change(current: str, previous: str) -> str:
    """Return the fractional change between two prices, or NULL unless both are positive."""
    return f"CASE WHEN {current} > 0 AND {previous} > 0 THEN {pct_change(current, previous)} END"


def clip_at_zero(value: str) -> str:
    """Clip negative values to 0. Unlike ``greatest``, this preserves NULL."""
    return f"IF({value} < 0, 0, {value})"


def clip(value: str, low: float, high: float) -> str:
    """Clip ``value`` to the range ``[low, high]``, preserving NULL."""
    return f"CASE WHEN {value} IS NOT NULL THEN least(greatest({value}, {low}), {high}) END"


def is_above(left: str, right: str) -> str:
    """Test whether ``left`` exceeds ``right`` by more than the tolerance; NULL if either is NULL."""
    return f"(({left}) - ({right}) > {double(TOLERANCE)})"


def is_below(left: str, right: str) -> str:
    return is_above(right, left)


def is_at_least(left: str, right: str) -> str:
    """Test whether ``left >= right`` within the tolerance; NULL if either is NULL."""
    return f"(({right}) - ({left}) <= {double(TOLERANCE)})"


def is_at_most(left: str, right: str) -> str:
    return is_at_least(right, left)


def to_flag(condition: str) -> str:
    """Return 1 where ``condition`` is true, and 0 where it is false or NULL."""
    return f"IF({condition}, 1, 0)"
