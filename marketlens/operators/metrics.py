"""Daily metrics: indicators, relative strength and signals for each bar."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame

from marketlens.functions.literals import NULL_DOUBLE, identifier
from marketlens.functions.timeline import Formulas, WindowBuilder
from marketlens.layouts import METRIC_COLUMNS, SIGNAL_COLUMNS, STRENGTH_COLUMNS
from marketlens.operators import indicators
from marketlens.operators.bars import get_earliest_change_dates
from marketlens.operators.indicators import (
    STANDARD_INDICATORS,
    Indicator,
    select_indicator_columns,
    with_indicators,
)
from marketlens.operators.keyed import aggregate, join_lookup_table
from marketlens.operators.optional_indicators import (
    OPTIONAL_COLUMNS,
    with_optional_indicators,
)
from marketlens.operators.relative import (
    relative_strength_expr,
    get_sector_members,
    with_bench_close,
    with_sector_close,
    with_sector_close_in_place,
)
from marketlens.operators.signals import (
    HISTORY_COLUMNS,
    STANDARD_RULES,
    RadarRules,
    macd_history,
    range_history,
    with_signals,
)
from marketlens.schemas import BAR_KEY

# Bar columns required to compute the radar score and buy signal.
RADAR_INPUTS = ("close_price", "volume")
SCORED_FLAGS = tuple(asdict(STANDARD_RULES.weights))
SIGNAL_OUTPUT_COLUMNS = ("radar_score", "buy_signal", "signal_light")
ENTERS_BUY = "buy_signal = 'BUY' AND previous_signal IS DISTINCT FROM 'BUY'"
EXITS_BUY = "buy_signal != 'BUY' AND previous_signal = 'BUY'"


@dataclass(frozen=True)
class Yardsticks:
    """Benchmark and sector baselines for relative strength. All fields are optional.

    A relative strength is null if its inputs are missing. Without index closes, sector strength is
    also null even if a sector map is provided, so every bar is AVOID.

    Set ``by_ticker`` when the bars are partitioned by ticker to join the sector levels without
    shuffling the bars. It does not affect the results.
    """

    index_log: DataFrame | None = None
    benchmark: str | None = None
    sector_map: DataFrame | None = None
    by_ticker: bool = False

    @property
    def levels(self) -> dict[str, str]:
        """Map each available relative strength to the baseline column added by :meth:`attach`."""
        levels = {}
        if self.index_log is not None and self.sector_map is not None:
            levels["reltosector20d"] = "sector_close"
        if self.index_log is not None and self.benchmark:
            levels["reltobenchmark20d"] = "bench_close"
        return levels

    def attach(
        self, bars: DataFrame, mean_columns: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Join the sector and benchmark levels for each bar's trade date."""
        if "reltosector20d" in self.levels:
            join_fn = (
                with_sector_close_in_place if self.by_ticker else with_sector_close
            )
            bars = join_fn(bars, get_sector_members(self.sector_map), mean_columns)
        if "reltobenchmark20d" in self.levels:
            bars = with_bench_close(bars, self.index_log, self.benchmark)
        return bars

    def radar_columns(self, bars: DataFrame) -> DataFrame:
        """Select only the columns required for the radar score and buy signal."""
        return bars.selectExpr(*BAR_KEY, *RADAR_INPUTS)

    def already_attached(self) -> "Yardsticks":
        """Return equivalent baselines for bars to which :meth:`attach` was already applied."""
        return _BarsWithBaselines(self.index_log, self.benchmark, self.sector_map)

    def affected_by(self, changed_bars: DataFrame) -> DataFrame:
        """Return each ``ticker`` affected by ``changed_bars`` and its earliest date, ``since``.

        A changed bar affects its sector index, and therefore every member's relative strength.
        """
        changed_tickers = get_earliest_change_dates(changed_bars)
        if "reltosector20d" not in self.levels:
            return changed_tickers
        members = get_sector_members(self.sector_map)
        changed_sectors = aggregate(
            changed_tickers.join(members, "ticker"), ["sector"], since="min(since)"
        )
        peers = join_lookup_table(members, changed_sectors, ["sector"], "inner").drop(
            "sector"
        )
        return peers.unionByName(changed_tickers.join(members, "ticker", "left_anti"))


class _BarsWithBaselines(Yardsticks):
    def attach(
        self, bars: DataFrame, mean_columns: Mapping[str, str] | None = None
    ) -> DataFrame:
        return bars

    def radar_columns(self, bars: DataFrame) -> DataFrame:
        return bars.selectExpr(*BAR_KEY, *RADAR_INPUTS, *self.levels.values())


def strengths(
    line: WindowBuilder, levels: Mapping[str, str], close: str = "close_price"
) -> Formulas:
    """Build both relative strength expressions, using null where ``levels`` has no baseline."""
    strength_exprs = {
        name: relative_strength_expr(line, level, close)
        for name, level in levels.items()
    }
    return dict.fromkeys(STRENGTH_COLUMNS, NULL_DOUBLE) | strength_exprs


def with_relative_strengths(
    bars: DataFrame, baselines: Yardsticks, *extras: Indicator
) -> DataFrame:
    """Append both relative strengths, their baseline levels, and any ``extras``."""
    strength_indicator = partial(strengths, levels=baselines.levels)
    return with_indicators(baselines.attach(bars), strength_indicator, *extras)


def confirmation_inputs(
    line: WindowBuilder,
    rules: RadarRules = STANDARD_RULES,
    close: str = "close_price",
    volume: str = "volume",
) -> Formulas:
    """Build the trend, momentum and volume expressions using the periods in ``rules``."""
    return {
        f"ma{rules.short_bars}": line.rolling_mean(close, rules.short_bars),
        f"ma{rules.long_bars}": line.rolling_mean(close, rules.long_bars),
        **indicators.rsi(line, rules.rsi_bars, close),
        **indicators.volume_ratio(line, rules.volume_bars, volume),
    }


def radar_inputs(
    line: WindowBuilder,
    levels: Mapping[str, str],
    rules: RadarRules = STANDARD_RULES,
    close: str = "close_price",
    volume: str = "volume",
) -> Formulas:
    """Build all indicator expressions required for the radar score and buy signal."""
    return {
        **confirmation_inputs(line, rules, close, volume),
        **strengths(line, levels, close),
        "macd_line": indicators.macd(line, close=close)["macd_line"],
    }


def compute_radar(
    bars: DataFrame,
    baselines: Yardsticks,
    rules: RadarRules = STANDARD_RULES,
    extras: Sequence[Indicator] = (),
) -> DataFrame:
    """Compute each bar's score and buy signal, with only the indicators and flags they require.

    ``extras`` are additional close- or volume-based indicators to compute in the same pass.
    """
    enriched_bars = baselines.attach(baselines.radar_columns(bars))
    inputs = partial(radar_inputs, levels=baselines.levels, rules=rules)
    indicators_df = with_indicators(enriched_bars, inputs, *extras)
    return with_signals(indicators_df, rules, [*SCORED_FLAGS, *SIGNAL_OUTPUT_COLUMNS])


def compute_buy_signals(
    bars: DataFrame, baselines: Yardsticks, rules: RadarRules = STANDARD_RULES
) -> DataFrame:
    """Compute each bar's ``buy_signal`` without the score, avoiding the Python step for MACD."""
    input_bars = baselines.radar_columns(bars)
    indicators_df = with_relative_strengths(
        input_bars, baselines, partial(confirmation_inputs, rules=rules)
    )
    return with_signals(indicators_df, rules, ["buy_signal"])


def previous_signal(line: WindowBuilder) -> Formulas:
    return {"previous_signal": line.lag("buy_signal")}


def compute_radar_history(
    bars: DataFrame,
    baselines: Yardsticks,
    history_indicator: Indicator,
    rules: RadarRules = STANDARD_RULES,
) -> DataFrame:
    """Compute each bar's buy signal and score, plus an indicator derived from ``buy_signal``.

    Spark loses partitioning information after a Python step. The buy signal does not need MACD, so
    windows over it can run first, avoiding the extra shuffle needed after :func:`compute_radar`.
    """
    signals = compute_buy_signals(bars, baselines, rules)
    history_df = with_indicators(
        signals,
        history_indicator,
        select_indicator_columns(indicators.macd, "macd_line"),
    )
    return with_signals(history_df, rules, ["radar_score"])


def compute_daily_metrics(
    bars: DataFrame,
    baselines: Yardsticks = Yardsticks(),
    rules: RadarRules = STANDARD_RULES,
    extras: Sequence[Indicator] = (),
    ordered: bool = False,
) -> DataFrame:
    """Append all 37 indicators, both relative strengths and all 17 signals to daily bars.

    Columns are in daily export order, followed by the baseline levels and any ``extras`` columns.
    If ``ordered`` is set, the bars are range-partitioned by ticker, so the result is sorted by
    ticker and date without a second shuffle of the wide rows.
    """
    enriched_bars = baselines.attach(bars)
    if ordered:
        enriched_bars = enriched_bars.repartitionByRange("ticker")
    return _order_export_columns(
        _compute_all_metrics(enriched_bars, baselines, rules, extras), bars
    )


def compute_extended_metrics(
    bars: DataFrame,
    baselines: Yardsticks = Yardsticks(),
    rules: RadarRules = STANDARD_RULES,
) -> DataFrame:
    """Compute the daily metrics with the placeholder columns and divergence flag populated."""
    enriched_bars = baselines.attach(bars)
    indicators_df = with_optional_indicators(
        enriched_bars, *get_metric_indicators(baselines, rules)
    )
    signal_columns = [name for name in SIGNAL_COLUMNS if name not in OPTIONAL_COLUMNS]
    return _order_export_columns(
        with_signals(indicators_df, rules, signal_columns).drop(*HISTORY_COLUMNS), bars
    )


def get_metric_indicators(
    baselines: Yardsticks, rules: RadarRules
) -> tuple[Indicator, ...]:
    """Return the standard indicators plus those required by the signals."""
    return (
        *STANDARD_INDICATORS,
        partial(radar_inputs, levels=baselines.levels, rules=rules),
        partial(range_history, rules=rules),
        macd_history,
    )


def get_lookback_bars(rules: RadarRules) -> int:
    """Return the number of preceding bars sufficient to fill every metric window."""
    window_sizes = (
        rules.short_bars,
        rules.long_bars,
        rules.rsi_bars,
        rules.volume_bars,
    )
    return max(
        *window_sizes,
        *indicators.MEAN_LENGTHS,
        rules.range_mean_bars + indicators.RANGE_BARS,
    )


def _compute_all_metrics(
    enriched_bars: DataFrame,
    baselines: Yardsticks,
    rules: RadarRules,
    extras: Sequence[Indicator] = (),
) -> DataFrame:
    indicators_df = with_indicators(
        enriched_bars, *get_metric_indicators(baselines, rules), *extras
    )
    return with_signals(indicators_df, rules).drop(*HISTORY_COLUMNS)


def _order_export_columns(metrics: DataFrame, bars: DataFrame) -> DataFrame:
    columns = dict.fromkeys([*bars.columns, *METRIC_COLUMNS, *metrics.columns])
    return metrics.selectExpr(*map(identifier, columns))
