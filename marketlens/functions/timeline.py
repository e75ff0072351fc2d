"""Window expressions over the ordered rows of each partition key."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from marketlens.functions.literals import double, identifier
from marketlens.functions.numeric import pct_change, safe_divide
from marketlens.functions.smoothing import Formula, Recurrence, build_recurrences_column

Formulas = dict[str, Formula]

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
FULL_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Spark re-aggregates a sliding frame for every row, so long windows are composed of lagged
# subframes. Unlike differencing cumulative sums, this keeps outliers from affecting later windows.
_MAX_FRAME_ROWS = 20
_MIN_SUBFRAME_ROWS = 10
_SUBFRAMES_PER_WINDOW = 5

_TERM_PATTERN = re.compile(r"\b_term\d+\b")


def trailing_frame(length: int) -> str:
    """Return the window frame for the last ``length`` rows, including the current row."""
    if length < 1:
        raise ValueError(f"a window needs at least one row, not {length}")
    return f"ROWS BETWEEN {length - 1} PRECEDING AND CURRENT ROW"


class WindowBuilder:
    """Build window expressions, by default partitioned by ticker and ordered by trade date.

    The methods take and return SQL expressions, so they can be nested::

        window = WindowBuilder(bars_df)
        volatility = window.rolling_std(window.change("close_price", 1), 20)
        window.with_columns({"volatility": volatility})

    Lengths are in rows, not calendar days, and a rolling value is NULL unless every row in its
    window is non-null. ``order`` must be unique within a key. With one row per day, partition size
    is bounded by the number of dates, regardless of how often a date was loaded.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str | Sequence[str] = "ticker",
        order: str = "trade_date",
    ):
        self._rows = df
        self._key = [
            identifier(name) for name in ([key] if isinstance(key, str) else key)
        ]
        self._order = identifier(order)
        self._names: dict[str, str] = {}
        self._windowed: set[str] = set()

    def let(self, expression: str) -> str:
        """Alias an expression so that it is evaluated once and shared by all formulas using it."""
        return self._names.setdefault(expression, f"_term{len(self._names)}")

    def over(self, function_call: str, frame: str = "") -> str:
        """Apply a window function using this builder's partitioning and ordering."""
        window_spec = (
            f"PARTITION BY {', '.join(self._key)} ORDER BY {self._order} {frame}"
        )
        name = self.let(f"{function_call} OVER ({window_spec})")
        self._windowed.add(name)
        return name

    def with_columns(self, formulas: Mapping[str, Formula]) -> DataFrame:
        """Add one column per formula, replacing any input column with the same name.

        Recurrences run after the window functions and reuse their shuffle and sort.
        """
        recurrences = [
            formula for formula in formulas.values() if isinstance(formula, Recurrence)
        ]
        required_exprs = [
            formula for formula in formulas.values() if isinstance(formula, str)
        ]
        for recurrence in recurrences:
            required_exprs += [self.row_number(), *recurrence.expressions]

        df = self._rows
        for projection in self._layers(required_exprs):
            df = df.selectExpr("*", *projection)
        if recurrences:
            df = df.withColumn(
                "_smoothed", build_recurrences_column(recurrences, self.row_number())
            )
        recurrence_fields = {
            recurrence: f"_smoothed._{i}" for i, recurrence in enumerate(recurrences)
        }

        output_names = {name.lower() for name in formulas}
        passthrough_columns = [
            identifier(name)
            for name in self._rows.columns
            if name.lower() not in output_names
        ]
        new_columns = [
            f"{recurrence_fields.get(formula, formula)} AS {identifier(name)}"
            for name, formula in formulas.items()
        ]
        return df.selectExpr(*passthrough_columns, *new_columns)

    def row_number(self) -> str:
        return self.over("row_number()")

    def is_last(self) -> str:
        return self.over("lead(false, 1, true)")

    def lag(self, value: str, offset: int = 1) -> str:
        return self.over(f"lag({value}, {offset})") if offset else value

    def lead(self, value: str, offset: int = 1) -> str:
        return self.over(f"lead({value}, {offset})")

    def filled(self, value: str) -> str:
        """Forward-fill nulls with the latest non-null value."""
        return self.over(f"last({value}, true)", CUMULATIVE_FRAME)

    def diff(self, value: str, periods: int = 1) -> str:
        return self.let(f"({value}) - ({self.lag(value, periods)})")

    def change(self, value: str, periods: int, fill: bool = True) -> str:
        """Return the fractional change over ``periods`` rows, forward-filling nulls by default."""
        current = self.filled(value) if fill else value
        return self.let(pct_change(current, self.lag(current, periods)))

    def running_total(self, value: str) -> str:
        """Return the cumulative sum, which is NULL where ``value`` is NULL and then resumes."""
        return f"IF(({value}) IS NULL, NULL, {self.over(f'sum({value})', CUMULATIVE_FRAME)})"

    def rolling_sum(self, value: str, length: int) -> str:
        return self._if_full(self._sum(_nan_if_null(value), length), length)

    def rolling_mean(self, value: str, length: int) -> str:
        return self._if_full(
            f"{self._sum(_nan_if_null(value), length)} / {length}", length
        )

    def rolling_centre(self, value: str, length: int) -> str:
        """Return the rolling mean matching :meth:`rolling_std`; exact for a constant window."""
        return self._if_full(self._mean(_nan_if_null(value), length), length)

    def rolling_max(self, value: str, length: int) -> str:
        return self._if_full(self._max(_nan_if_null(value), length), length)

    def rolling_min(self, value: str, length: int) -> str:
        return self._if_full(
            f"-{self._max(_nan_if_null(f'-({value})'), length)}", length
        )

    def rolling_std(self, value: str, length: int) -> str:
        """Return the rolling sample standard deviation; exactly 0 for a constant window."""
        return self.let(f"sqrt({self.rolling_covariance(value, value, length)})")

    def rolling_covariance(self, x: str, y: str, length: int) -> str:
        """Return the rolling sample covariance; exactly 0 where either series is constant."""
        comoment = self._products(_nan_if_null(x), _nan_if_null(y), length)
        return self._if_full(safe_divide(comoment, f"{length - 1}"), length)

    def _if_full(self, statistic: str, length: int) -> str:
        return self.let(
            f"IF({self.row_number()} >= {length}, nanvl({statistic}, NULL), NULL)"
        )

    def _sum(self, value: str, length: int) -> str:
        if length <= _MAX_FRAME_ROWS:
            return self.over(f"sum({value})", trailing_frame(length))
        partial_sums = [
            self.lag(self._sum(value, size), offset) for offset, size in _pieces(length)
        ]
        return self.let(" + ".join(partial_sums))

    def _max(self, value: str, length: int) -> str:
        if length <= _MAX_FRAME_ROWS:
            return self.over(f"max({value})", trailing_frame(length))
        partial_maxima = [
            self.lag(self._max(value, size), offset) for offset, size in _pieces(length)
        ]
        return self.let(f"greatest({', '.join(partial_maxima)})")

    def _products(self, x: str, y: str, length: int) -> str:
        """Return the co-moment (sum of deviation products), merged from subframes (Chan et al.)."""
        if length <= _MAX_FRAME_ROWS:
            function_call = f"var_pop({x})" if x == y else f"covar_pop({x}, {y})"
            return self.let(
                f"{self.over(function_call, trailing_frame(length))} * {length}"
            )
        subframes = _pieces(length)
        within_terms = [
            self.lag(self._products(x, y, size), offset) for offset, size in subframes
        ]
        x_deltas, x_mean_delta = self._offsets(x, length)
        y_deltas, y_mean_delta = self._offsets(y, length)
        between_terms = [
            f"{size} * {x_delta} * {y_delta}"
            for (_, size), x_delta, y_delta in zip(subframes[1:], x_deltas, y_deltas)
        ]
        mean_correction = f"{length} * {x_mean_delta} * {y_mean_delta}"
        return self.let(
            f"{' + '.join(within_terms + between_terms)} - {mean_correction}"
        )

    def _offsets(self, value: str, length: int) -> tuple[list[str], str]:
        """Return the older subframe means and the window mean, relative to the latest subframe's.

        Centring on that mean instead of 0 keeps :meth:`_products` numerically stable.
        """
        (_, latest_size), *older_subframes = _pieces(length)
        reference_mean = self._mean(value, latest_size)
        deltas = [
            self.let(f"{self.lag(self._mean(value, size), offset)} - {reference_mean}")
            for offset, size in older_subframes
        ]
        weighted_sum = " + ".join(
            f"{size} * {delta}" for (_, size), delta in zip(older_subframes, deltas)
        )
        return deltas, self.let(f"({weighted_sum}) / {length}")

    def _mean(self, value: str, length: int) -> str:
        """Return the window mean, with no rounding error when all values are equal."""
        if length <= _MAX_FRAME_ROWS:
            is_constant = f"{self._products(value, value, length)} = 0"
            return self.let(
                f"IF({is_constant}, {value}, {self._sum(value, length)} / {length})"
            )
        (_, latest_size), *_ = _pieces(length)
        _, mean_delta = self._offsets(value, length)
        return self.let(f"{self._mean(value, latest_size)} + {mean_delta}")

    def _layers(self, expressions: Iterable[str]) -> list[list[str]]:
        """Group the terms that ``expressions`` depend on into projections, in evaluation order.

        Spark makes one pass per projection containing window functions, so windows at the same
        depth are grouped. Each term is computed as late as possible to keep early passes narrow.
        """
        depths: dict[str, tuple[int, int]] = {}

        def update_dependency_depths(
            expression: str, window_depth: int, scalar_depth: int
        ) -> None:
            for name in _TERM_PATTERN.findall(expression):
                depth = (
                    (window_depth + 1, 0)
                    if name in self._windowed
                    else (window_depth, scalar_depth + 1)
                )
                depths[name] = max(depth, depths.get(name, depth))

        for expression in expressions:
            update_dependency_depths(expression, 0, 0)
        projections: dict[tuple[int, int], list[str]] = {}
        for expression, name in reversed(self._names.items()):
            if name in depths:
                update_dependency_depths(expression, *depths[name])
                projections.setdefault(depths[name], []).insert(
                    0, f"{expression} AS {name}"
                )
        return [projections[depth] for depth in sorted(projections, reverse=True)]


def _nan_if_null(value: str) -> str:
    """Replace NULL with NaN: aggregates skip NULL, but NaN propagates through sum and max."""
    return f"coalesce(double({value}), {double(math.nan)})"


def _pieces(length: int) -> list[tuple[int, int]]:
    """Split a long window into a few subframes, returned as (lag offset, length) pairs."""
    size = _MIN_SUBFRAME_ROWS
    while size * _SUBFRAMES_PER_WINDOW < length:
        size *= _SUBFRAMES_PER_WINDOW
    return [(offset, min(size, length - offset)) for offset in range(0, length, size)]
