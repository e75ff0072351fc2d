"""Aggregations and comparisons across the rows and dates of valuation reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from marketlens.functions.timeline import WindowBuilder
from marketlens.operators.keyed import (
    aggregate,
    first_per_key,
    join_lookup_table,
    shared,
)
from marketlens.operators.ranking import compute_descending_ranks, compute_exact_medians
from marketlens.operators.screen import (
    GRADING_SCALES,
    unpivot_reason_lists,
    with_grades,
)

REPORT_STOCK_KEY = ("report_date", "symbol")


def deduplicate_screen(screen: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the first row per report and symbol, with the original row count in ``line_count``."""
    projected = screen.selectExpr(*REPORT_STOCK_KEY, "line_no", *columns)
    return first_per_key(projected, REPORT_STOCK_KEY, "line_no", line_count="count(*)")


def get_selections(screen: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply :func:`deduplicate_screen` and flag the first row of each report as ``is_default``."""
    # Safe to broadcast: there is only one row per report date.
    first_line_numbers = broadcast(
        aggregate(screen, ["report_date"], opening_line="min(line_no)")
    )
    deduplicated = deduplicate_screen(screen, columns)
    return deduplicated.join(first_line_numbers, "report_date").selectExpr(
        *deduplicated.columns, "line_no = opening_line AS is_default"
    )


def compute_reason_frequencies(screen: DataFrame) -> DataFrame:
    """Count mentions, rows and symbols per reason, ranked by row count within each ``side``."""
    # Sorting each array makes duplicates adjacent, so counting distinct rows needs no extra shuffle.
    mentions = (
        unpivot_reason_lists(screen, "symbol")
        .selectExpr("symbol", "side", "sort_array(items) AS items")
        .selectExpr(
            "symbol",
            "side",
            """inline(transform(items, (item, i) -> named_struct(
                'reason', item, 'is_repeat', item <=> get(items, i - 1))))""",
        )
        .filter("reason != ''")
    )
    counts_by_symbol = aggregate(
        mentions,
        ["side", "reason", "symbol"],
        mentions="count(*)",
        lines="count_if(NOT is_repeat)",
    )
    counts = shared(
        aggregate(
            counts_by_symbol,
            ["side", "reason"],
            mention_count="sum(mentions)",
            line_count="sum(lines)",
            symbol_count="count(symbol)",
        )
    )
    ranks = compute_descending_ranks(counts, ["side"], "line_count", "reason_rank")
    return join_lookup_table(counts, ranks, ["side", "line_count"]).selectExpr(
        *counts.columns, "reason_rank"
    )


def compute_sector_valuation(screen: DataFrame, sector_members: DataFrame) -> DataFrame:
    """Compute under/overvalued counts by PE, median ratios and mean score per report and sector.

    Medians use positive ratios only, since losses and missing values have no meaningful multiple.
    """
    group_keys = ["report_date", "sector"]
    deduplicated = deduplicate_screen(screen, ["pe_ratio", "pb_ratio", "total_score"])
    stocks = shared(
        deduplicated.join(
            sector_members.withColumnRenamed("ticker", "symbol"), "symbol"
        )
    )
    overvalued, undervalued, _ = GRADING_SCALES["pe"].grades
    counts = aggregate(
        stocks,
        group_keys,
        stock_count="count(*)",
        undervalued_count=f"count_if(pe_ratio {undervalued.test})",
        overvalued_count=f"count_if(pe_ratio {overvalued.test})",
        mean_total_score="avg(total_score)",
    )
    multiples = stocks.selectExpr(
        *group_keys, "stack(2, 'pe', pe_ratio, 'pb', pb_ratio) AS (measure, multiple)"
    )
    medians = aggregate(
        compute_exact_medians(
            multiples.filter("multiple > 0"), [*group_keys, "measure"], "multiple"
        ),
        group_keys,
        median_pe="max(median) FILTER (WHERE measure = 'pe')",
        median_pb="max(median) FILTER (WHERE measure = 'pb')",
    )
    return counts.join(medians, group_keys, "left").selectExpr(
        "* EXCEPT (mean_total_score)", "mean_total_score"
    )


def find_grade_changes(screen: DataFrame) -> DataFrame:
    """Return one row per grade that changed since the stock's previous report."""
    metric_columns = ["rsi", "pe_ratio", "pb_ratio", "roe", "max_drawdown"]
    window = WindowBuilder(
        with_grades(deduplicate_screen(screen, metric_columns)), "symbol", "report_date"
    )
    previous_signals = {
        f"old_{metric}": window.lag(f"{metric}_signal") for metric in GRADING_SCALES
    }
    stack_args = ", ".join(
        f"'{metric}', old_{metric}, {metric}_signal" for metric in GRADING_SCALES
    )
    return (
        window.with_columns(
            {"previous_date": window.lag("report_date"), **previous_signals}
        )
        .selectExpr(
            "*",
            f"stack({len(GRADING_SCALES)}, {stack_args}) AS (measure_name, old_signal, new_signal)",
        )
        .filter("old_signal != new_signal")
        .selectExpr(
            "symbol",
            "report_date",
            "measure_name",
            "previous_date",
            "old_signal",
            "new_signal",
        )
    )


def with_bar_as_of(
    screen: DataFrame, bars: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Append ``trade_date`` and ``columns`` of the symbol's last bar on or before the report date.

    This as-of join unions the distinct report keys with the bars and forward-fills the latest
    bar, which avoids joining each row to the ticker's full history.
    """
    # Bars get even sort keys and reports odd ones, so a report sorts right after its same-day bar.
    bar_events = bars.selectExpr(
        "ticker AS symbol",
        "2L * unix_date(trade_date) AS moment",
        f"struct(trade_date, {', '.join(columns)}) AS bar",
    )
    report_keys = (
        screen.filter("symbol IS NOT NULL").select(*REPORT_STOCK_KEY).distinct()
    )
    report_events = report_keys.selectExpr(
        "*", "2L * unix_date(report_date) + 1 AS moment"
    )
    events = bar_events.unionByName(report_events, allowMissingColumns=True)
    window = WindowBuilder(events, "symbol", "moment")
    as_of_bars = window.with_columns({"bar": window.filled("bar")}).filter(
        "report_date IS NOT NULL"
    )
    return screen.join(
        as_of_bars.selectExpr(*REPORT_STOCK_KEY, "bar.*"),
        list(REPORT_STOCK_KEY),
        "left",
    )
