"""Valuation screen operators: grades, display card text and reasons for each report row.

All operators are row-wise. All except :func:`with_parsed_metrics` expect numeric metric columns.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.display import shortest_decimal, two_decimals
from marketlens.functions.literals import string
from marketlens.functions.text import leading_number, list_items
from marketlens.schemas import SCREEN_METRIC_COLUMNS

OVERBOUGHT_RSI = 70
OVERSOLD_RSI = 30
SHORT_NAME_LENGTH = 4
REASON_CATEGORIES = ("technical", "fundamental")


class Grade(NamedTuple):
    """Label and colour for values that satisfy ``test``. A scale's last grade is its default."""

    test: str | None
    signal: str
    tone: str
    advice: str | None = None


@dataclass(frozen=True)
class GradingScale:
    """Ordered grades for one metric. The first matching grade applies."""

    value: str
    grades: tuple[Grade, ...]

    def pick(self, field: str) -> str:
        *conditional_grades, default_grade = self.grades
        when_clauses = " ".join(
            f"WHEN {self.value} {grade.test} THEN {string(getattr(grade, field))}"
            for grade in conditional_grades
        )
        return f"CASE {when_clauses} ELSE {string(getattr(default_grade, field))} END"

    @property
    def fields(self) -> tuple[str, ...]:
        return (
            ("signal", "tone", "advice")
            if self.grades[0].advice
            else ("signal", "tone")
        )


# Thresholds, labels and colours for the five graded metrics. Return on equity and drawdown
# are stored as fractions and graded as percentages.
GRADING_SCALES = {
    "rsi": GradingScale(
        "rsi",
        (
            Grade(f"> {OVERBOUGHT_RSI}", "超买", "red", "考虑卖出"),
            Grade(f"< {OVERSOLD_RSI}", "超卖", "green", "考虑买入"),
            Grade(None, "中性", "gray", "观望"),
        ),
    ),
    "pe": GradingScale(
        "pe_ratio",
        (
            Grade("> 25", "高估", "red"),
            Grade("< 15", "低估", "green"),
            Grade(None, "合理", "blue"),
        ),
    ),
    "pb": GradingScale(
        "pb_ratio",
        (
            Grade("> 3", "偏高", "red"),
            Grade("< 1.5", "偏低", "green"),
            Grade(None, "正常", "blue"),
        ),
    ),
    "roe": GradingScale(
        "roe * 100",
        (
            Grade("> 15", "优秀", "green"),
            Grade("> 10", "良好", "blue"),
            Grade(None, "一般", "gray"),
        ),
    ),
    "drawdown": GradingScale(
        "max_drawdown * 100",
        (
            Grade("< -50", "深度回撤", "red"),
            Grade("< -30", "中度回撤", "yellow"),
            Grade(None, "轻微回撤", "green"),
        ),
    ),
}

_GRADE_FORMULAS = {
    f"{metric}_{field}": scale.pick(field)
    for metric, scale in GRADING_SCALES.items()
    for field in scale.fields
}
_CARD_FORMULAS = {
    "stock_label": "concat(coalesce(symbol, ''), ' - ', coalesce(stock_name, ''))",
    "price_text": f"concat('¥', {two_decimals('current_price')})",
    "rsi_text": two_decimals("rsi"),
    "pe_text": two_decimals("pe_ratio"),
    "pb_text": two_decimals("pb_ratio"),
    "roe_text": f"concat({two_decimals(GRADING_SCALES['roe'].value)}, '%')",
    "drawdown_text": f"concat({two_decimals(GRADING_SCALES['drawdown'].value)}, '%')",
    "technical_text": f"concat({shortest_decimal('technical_score')}, '/10')",
    "fundamental_text": f"concat({shortest_decimal('fundamental_score')}, '/10')",
    "total_text": f"concat({shortest_decimal('total_score')}, '/20')",
}
GRADE_COLUMNS = tuple(_GRADE_FORMULAS)
CARD_COLUMNS = tuple(_CARD_FORMULAS)


def with_parsed_metrics(raw_screen: DataFrame) -> DataFrame:
    """Parse the nine metric columns from strings. Invalid or missing values default to 0."""
    return raw_screen.withColumns(
        {name: F.expr(leading_number(name)) for name in SCREEN_METRIC_COLUMNS}
    )


def with_grades(screen: DataFrame) -> DataFrame:
    """Append a signal and tone per metric, plus RSI advice. Grading uses unrounded values."""
    return screen.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _GRADE_FORMULAS.items())
    )


def with_card_text(screen: DataFrame) -> DataFrame:
    """Append formatted display text for each stock's label, price, ratios and scores."""
    return screen.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _CARD_FORMULAS.items())
    )


def with_reason_lists(screen: DataFrame) -> DataFrame:
    """Append ``technical_items`` and ``fundamental_items``, keeping order, duplicates and blanks."""
    return screen.selectExpr(
        "*",
        *(
            f"{list_items(f'{category}_reasons')} AS {category}_items"
            for category in REASON_CATEGORIES
        ),
    )


def unpivot_reason_lists(screen: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per input row and category, with ``id_columns``, ``side`` and ``items``."""
    stack_args = ", ".join(
        f"'{category}', {category}_reasons" for category in REASON_CATEGORIES
    )
    unpivoted = screen.selectExpr(
        *id_columns, f"stack({len(REASON_CATEGORIES)}, {stack_args}) AS (side, reasons)"
    )
    return unpivoted.selectExpr(
        *id_columns, "side", f"{list_items('reasons')} AS items"
    )


def explode_reasons(screen: DataFrame, *id_columns: str) -> DataFrame:
    """Explode to one row per input row, ``side`` and ``reason``, numbered from 1 in list order."""
    exploded = unpivot_reason_lists(screen, *id_columns).selectExpr(
        *id_columns, "side", "posexplode_outer(items) AS (place, reason)"
    )
    return exploded.selectExpr(*id_columns, "side", "place + 1 AS item_no", "reason")


def build_chart_data(screen: DataFrame, *id_columns: str) -> DataFrame:
    """Select the data series for the score, RSI and PE vs. PB charts."""
    return screen.selectExpr(
        *id_columns,
        f"left(stock_name, {SHORT_NAME_LENGTH}) AS short_name",
        *(
            name
            for name in SCREEN_METRIC_COLUMNS
            if name not in ("roe", "max_drawdown")
        ),
        f"{OVERBOUGHT_RSI} AS overbought_line",
        f"{OVERSOLD_RSI} AS oversold_line",
    )
