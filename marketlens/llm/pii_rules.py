"""Spark SQL rules for detecting email addresses, IP addresses, card numbers and phone numbers.

Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and the matched ``value``.
"""

from marketlens.functions.literals import string
from marketlens.llm.array_sql import let, prefix_scan

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LUHN_SUM = (
    f"aggregate(transform(regexp_extract_all(reverse({_DIGITS}), '.', 0),"
    " (digit, at) -> int(IF(at % 2 = 0, digit, translate(digit, '123456789', '246813579')))),"
    " 0, (total, term) -> total + term)"
)

# Maps each kind to its regex and the predicate that validates a matched ``value``. The possessive
# quantifiers and lookbehinds do not affect matches; they prevent stack overflows and rescanning on
# long runs of characters.
RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        f"value RLIKE '^{_OCTET_PATTERN}([.]{_OCTET_PATTERN}){{3}}$'",
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        f"length({_DIGITS}) IN (16, 17, 18, 19) AND {_LUHN_SUM} % 10 = 0",
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS}) >= 8 AND length({_DIGITS}) <= 15",
    ),
}


def may_contain_identifier(text_expr: str) -> str:
    """Return a cheap SQL prefilter that is true for every text containing a span."""
    return f"{text_expr} RLIKE '[0-9@]'"


def find_base_spans(text_expr: str) -> str:
    """Return SQL for each rule's valid leftmost, non-overlapping matches, grouped by kind."""
    valid_span_exprs = [
        f"filter({find_pattern_spans(text_expr, kind, pattern)}, span -> {let('value', 'span.value', predicate)})"
        for kind, (pattern, predicate) in RULES.items()
    ]
    return f"IF({may_contain_identifier(text_expr)}, concat({', '.join(valid_span_exprs)}), array())"


def is_base_value() -> str:
    """Return SQL that checks whether the ``value`` column, on its own, fully matches any rule."""
    return " OR ".join(
        f"(value RLIKE {string(f'^{pattern}$')} AND {predicate})"
        for pattern, predicate in RULES.values()
    )


def find_pattern_spans(text_expr: str, kind: str, pattern: str) -> str:
    """Return SQL for a regex's match spans. Offsets are prefix sums of the gap and match lengths."""
    lengths_expr = "transform(found, (value, at) -> length(gaps[at]) + length(value))"
    span_expr = f"struct('{kind}' AS kind, end - length(value) AS start, end AS end, value AS value)"
    spans_expr = f"zip_with(found, {prefix_scan(lengths_expr, '{} + {}')}, (value, end) -> {span_expr})"
    bound_spans_expr = let("gaps", f"split({text_expr}, {string(pattern)})", spans_expr)
    return let(
        "found",
        f"regexp_extract_all({text_expr}, {string(pattern)}, 0)",
        f"IF(size(found) = 0, array(), {bound_spans_expr})",
    )
