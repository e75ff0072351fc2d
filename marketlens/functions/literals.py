"""Render Python values and column names as Spark SQL literals and identifiers."""

import math
from collections.abc import Collection
from datetime import date

NULL_DOUBLE = "CAST(NULL AS DOUBLE)"
NULL_STRING = "CAST(NULL AS STRING)"


def double(value: float) -> str:
    """Return a DOUBLE literal; Spark would parse a bare ``1.5`` as a DECIMAL."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def string(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def day(value: date) -> str:
    return f"DATE '{value.isoformat()}'"


def in_dates(column: str, dates: Collection[date]) -> str:
    return f"{column} IN ({', '.join(map(day, dates))})" if dates else "false"


def identifier(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    escaped = name.replace("`", "``")
    return f"`{escaped}`"
