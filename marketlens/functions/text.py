"""Parse dates, numbers, tickers and lists from untrusted strings."""

import math

from marketlens.functions.literals import double, string

# Ticker suffixes of the Shanghai and Shenzhen exchanges, the only ones the vendor supports.
EXCHANGE_SUFFIXES = (".SH", ".SZ")

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_FULL_DECIMAL_PATTERN = string(rf"^ *{_DECIMAL_PATTERN} *\z")
_LEADING_DECIMAL_PATTERN = string(rf"^\p{{IsWhite_Space}}*({_DECIMAL_PATTERN})")
_FULL_DATE_PATTERN = string(r"^ *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z")
# Unicode White_Space matches str.isspace(), minus the four ASCII separator control characters.
_WHITESPACE_CHARS = string(
    "".join(
        c
        for c in map(chr, range(0x3001))
        if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
    )
)
_LIST_DELIMITERS = "[]'"


def parse_date(text: str) -> str:
    """Parse a yyyy-MM-dd date, ignoring surrounding spaces; return NULL if it is invalid."""
    return (
        f"CASE WHEN {text} RLIKE {_FULL_DATE_PATTERN} THEN try_cast({text} AS DATE) END"
    )


def parse_number(text: str) -> str:
    """Parse a finite ASCII decimal, ignoring surrounding spaces; return NULL if it is invalid.

    A plain cast would also accept ``NaN``, ``inf``, ``1d`` and hexadecimal floats.
    """
    # Modulo infinity preserves finite values and turns overflow into NaN, using only one cast.
    value = f"nanvl(try_cast({text} AS DOUBLE) % {double(math.inf)}, NULL)"
    return f"CASE WHEN {text} RLIKE {_FULL_DECIMAL_PATTERN} THEN {value} END"


def leading_number(text: str) -> str:
    """Parse the longest decimal prefix, defaulting to 0: ``12.5%`` is 12.5 and ``¥8`` is 0."""
    return f"coalesce(try_cast(regexp_extract({text}, {_LEADING_DECIMAL_PATTERN}, 1) AS DOUBLE), 0D)"


def ticker_code(ticker: str) -> str:
    """Extract the vendor code, the part of a ticker before the first dot; NULL if unsupported."""
    is_supported = " OR ".join(
        f"endswith({ticker}, {string(suffix)})" for suffix in EXCHANGE_SUFFIXES
    )
    return f"CASE WHEN {is_supported} THEN nullif(substring_index({ticker}, '.', 1), '') END"


def format_compact_date(value: str) -> str:
    """Format a date as yyyyMMdd, the format used in vendor requests."""
    return f"date_format({value}, 'yyyyMMdd')"


def list_items(text: str) -> str:
    """Split a string like ``['a', 'b']`` into trimmed items; NULL or empty gives one empty item."""
    stripped = f"coalesce({text}, '')"
    for delimiter in _LIST_DELIMITERS:
        stripped = f"replace({stripped}, {string(delimiter)})"
    return (
        f"transform(split({stripped}, ','), piece -> btrim(piece, {_WHITESPACE_CHARS}))"
    )
