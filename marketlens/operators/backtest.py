"""Backtest the radar: how long its signals persisted and which returns followed them."""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame

from marketlens.functions.numeric import finite_or_null, safe_divide
from marketlens.functions.timeline import Formulas, WindowBuilder
from marketlens.operators.indicators import forward_returns, with_indicators
from marketlens.operators.keyed import aggregate, drop_null_keys
from marketlens.operators.metrics import (
    RADAR_INPUTS,
    Yardsticks,
    confirmation_inputs,
    previous_signal,
    compute_radar_history,
    radar_inputs,
    with_relative_strengths,
)
from marketlens.operators.ranking import with_cumulative_weights
from marketlens.operators.signals import (
    STANDARD_RULES,
    RadarRules,
    Readings,
    confirmation_expr,
    with_signals,
)
from marketlens.schemas import BAR_KEY


def compute_signal_streaks(
    bars: DataFrame, benchmarks: Yardsticks, rules: RadarRules = STANDARD_RULES
) -> DataFrame:
    """Return one row per streak of a ticker's consecutive bars with the same signal.

    Missing days do not break a streak.
    """
    streaks = aggregate(
        compute_radar_history(bars, benchmarks, _streak_formulas, rules),
        ["ticker", "start_date", "buy_signal", "previous_signal"],
        end_date="max(trade_date)",
        bar_count="count(*)",
        peak_score="max(radar_score)",
        is_current="bool_or(is_latest)",
    )
    return streaks.selectExpr(
        "ticker", "start_date", "end_date", "* EXCEPT (ticker, start_date, end_date)"
    )


def count_signal_transitions(
    bars: DataFrame, benchmarks: Yardsticks, rules: RadarRules = STANDARD_RULES
) -> DataFrame:
    """Count signal transitions per month, with each one's share of its previous signal's total."""
    transitions = compute_radar_history(
        bars, benchmarks, previous_signal, rules
    ).selectExpr(
        "trunc(trade_date, 'month') AS month_start", "previous_signal", "buy_signal"
    )
    counts = aggregate(
        transitions.filter("previous_signal IS NOT NULL"),
        ["month_start", "previous_signal", "buy_signal"],
        bar_count="count(*)",
    )
    return counts.selectExpr(
        "*",
        "bar_count / sum(bar_count) OVER (PARTITION BY month_start, previous_signal) AS share",
    )


def summarise_returns_by_signal(
    signals: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Summarise forward returns by signal, score and horizon.

    ``signals`` must include the ``forward_returns`` column of each horizon.
    """
    stack_args = ", ".join(f"{horizon}, forward{horizon}d" for horizon in horizons)
    outcomes = signals.selectExpr(
        "buy_signal",
        "radar_score",
        f"stack({len(horizons)}, {stack_args}) AS (horizon, outcome)",
    )
    return aggregate(
        outcomes.filter("outcome IS NOT NULL"),
        ["buy_signal", "radar_score", "horizon"],
        bar_count="count(*)",
        mean_return="avg(outcome)",
        std_return="stddev_samp(outcome)",
        hit_rate="count_if(outcome > 0) / count(*)",
    )


def compute_score_rank_correlation(
    signals: DataFrame, outcome_col: str = "forward20d"
) -> DataFrame:
    """Compute the daily Spearman correlation between the score and ``outcome_col``.

    Ties get their average rank. The result is null for fewer than three bars, or if all scores or
    all outcomes are equal.
    """
    labelled = signals.filter(f"{outcome_col} IS NOT NULL").selectExpr(
        "trade_date", "radar_score", f"round({outcome_col}, 9) AS outcome"
    )
    counts = aggregate(labelled, labelled.columns, bars="count(*)")
    # Ranks are centred on 0 throughout, so sums of products are already covariances.
    ranked = with_cumulative_weights(
        counts, ["trade_date"], "outcome", "bars"
    ).selectExpr("*", "smaller + (equal - total) / 2 AS outcome_rank")
    by_score = aggregate(
        ranked,
        ["trade_date", "radar_score"],
        bars="sum(bars)",
        total="max(total)",
        outcome_ranks="sum(bars * outcome_rank)",
        outcome_squares="sum(bars * outcome_rank * outcome_rank)",
    )
    # A day has at most 101 distinct scores, which bounds the window partition size.
    cumulative_count = "sum(bars) OVER (PARTITION BY trade_date ORDER BY radar_score)"
    correlation = safe_divide(
        "sum(score_rank * outcome_ranks)",
        "sqrt(sum(bars * score_rank * score_rank) * sum(outcome_squares))",
    )
    return aggregate(
        by_score.selectExpr(
            "*", f"{cumulative_count} - (bars + total) / 2 AS score_rank"
        ),
        ["trade_date"],
        bar_count="sum(bars)",
        rank_correlation=f"IF(sum(bars) >= 3, {correlation}, NULL)",
    )


def sweep_thresholds(
    bars: DataFrame,
    benchmarks: Yardsticks,
    rsi_mins: Sequence[int],
    volume_pcts: Sequence[int],
) -> DataFrame:
    """Compute BUY counts and mean 20-bar returns over a grid of RSI and volume thresholds.

    The indicators are computed once, and bars are pre-filtered on the loosest thresholds before
    being expanded across the grid.
    """
    projected = bars.selectExpr(*BAR_KEY, *RADAR_INPUTS)
    metrics = with_relative_strengths(
        projected, benchmarks, confirmation_inputs, forward_returns
    )
    readings = Readings.of(metrics)
    prefilter = confirmation_expr(
        readings, f"{min(rsi_mins)}", f"{min(volume_pcts)} / 100"
    )
    grid = sorted(set(product(rsi_mins, volume_pcts)))
    stack_args = ", ".join(f"{rsi}, {volume}" for rsi, volume in grid)
    grid_expr = f"stack({len(grid)}, {stack_args}) AS (rsi_min, volume_pct)"
    buys = (
        with_signals(metrics, columns=["radar_pass"])
        .filter(f"radar_pass = 1 AND {prefilter}")
        .selectExpr("*", grid_expr)
        .filter(confirmation_expr(readings, "rsi_min", "volume_pct / 100"))
    )
    by_ticker = aggregate(
        buys,
        ["ticker", "rsi_min", "volume_pct"],
        buys="count(*)",
        measured="count(forward20d)",
        earned="sum(forward20d)",
    )
    grid_df = bars.sparkSession.sql(f"SELECT {grid_expr}")
    return aggregate(
        by_ticker.unionByName(grid_df, allowMissingColumns=True),
        ["rsi_min", "volume_pct"],
        buy_count="coalesce(sum(buys), 0)",
        ticker_count="count(ticker)",
        measured_count="coalesce(sum(measured), 0)",
        mean_return=safe_divide("sum(earned)", "sum(measured)"),
    )


def measure_revision_impact(prices: DataFrame, benchmarks: Yardsticks) -> DataFrame:
    """Compare each ticker's signals on first-loaded prices with those on revised prices.

    Both versions of a bar are kept in one row, so the two computations share every shuffle and sort.
    """
    agg_by_prefix = {"first_": "min_by", "final_": "max_by"}
    version_exprs = {
        prefix + name: finite_or_null(f"{agg_func}({name}, load_id)")
        for prefix, agg_func in agg_by_prefix.items()
        for name in RADAR_INPUTS
    }
    bars = aggregate(
        drop_null_keys(prices, BAR_KEY),
        BAR_KEY,
        is_revised="min(load_id) < max(load_id)",
        **version_exprs,
    )
    enriched = benchmarks.attach(
        bars,
        {f"{prefix}sector_close": f"{prefix}close_price" for prefix in agg_by_prefix},
    )

    def prefixed_inputs(line: WindowBuilder, prefix: str) -> Formulas:
        levels = {
            name: prefix + level if level == "sector_close" else level
            for name, level in benchmarks.levels.items()
        }
        formulas = radar_inputs(
            line, levels, close=f"{prefix}close_price", volume=f"{prefix}volume"
        )
        return {prefix + name: formula for name, formula in formulas.items()}

    signals = with_indicators(
        enriched, *(partial(prefixed_inputs, prefix=prefix) for prefix in agg_by_prefix)
    )
    for prefix in agg_by_prefix:
        signals = with_signals(
            signals, columns=["buy_signal", "radar_score"], prefix=prefix
        )
    return aggregate(
        signals,
        ["ticker"],
        bar_count="count(*)",
        revised_bars="count_if(is_revised)",
        signal_changes="count_if(first_buy_signal != final_buy_signal)",
        score_changes="count_if(first_radar_score != final_radar_score)",
        withdrawn_buys="count_if(first_buy_signal = 'BUY' AND final_buy_signal != 'BUY')",
    )


def _streak_formulas(line: WindowBuilder) -> Formulas:
    """Return formulas for a streak's start date, the prior streak's signal and the latest-bar flag."""
    lagged_signal = line.lag("buy_signal")
    is_streak_start = f"buy_signal IS DISTINCT FROM {lagged_signal}"
    return {
        "start_date": line.filled(f"IF({is_streak_start}, trade_date, NULL)"),
        "previous_signal": line.filled(f"IF({is_streak_start}, {lagged_signal}, NULL)"),
        "is_latest": line.is_last(),
    }
