"""Daily and monthly aggregations across all stocks or sectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from marketlens.functions.literals import double
from marketlens.functions.numeric import is_above, is_below, finite_or_null, pct_change
from marketlens.functions.timeline import WindowBuilder
from marketlens.operators.keyed import aggregate, join_lookup_table, drop_null_keys
from marketlens.operators.metrics import ENTERS_BUY, EXITS_BUY
from marketlens.operators.ranking import compute_descending_ranks
from marketlens.operators.signals import SIGNAL_LIGHTS
from marketlens.schemas import BAR_KEY
from marketlens.workspace import materialise

# An HLL sketch with 2**14 registers estimates a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14
_IS_CANDIDATE = "buy_signal != 'AVOID'"
_VERDICT_COUNTS = {
    f"{name.lower()}_count": f"count_if(buy_signal = '{name}')"
    for name in SIGNAL_LIGHTS
}


def build_daily_shortlist(signals: DataFrame, size: int = 20) -> DataFrame:
    """Return each day's top ``size`` BUY and WATCH bars, ranked by score, signal and ticker."""
    candidates = materialise(
        signals.filter(_IS_CANDIDATE).selectExpr(*BAR_KEY, "buy_signal", "radar_score")
    )
    # Safe to broadcast: there is only one row per day.
    counts = broadcast(
        aggregate(candidates, ["trade_date"], candidate_count="count(*)")
    )
    return _top_n_per_day(candidates, size).join(counts, "trade_date")


def build_daily_digest(signals: DataFrame, size: int = 20) -> DataFrame:
    """Return each day's signal counts, ``shortlist``, and tickers that entered or exited BUY.

    ``signals`` must include each ticker's ``previous_signal``.
    """
    signals = materialise(
        signals.select(*BAR_KEY, "buy_signal", "previous_signal", "radar_score")
    )
    daily_summary = aggregate(
        signals,
        ["trade_date"],
        **_VERDICT_COUNTS,
        new_buys=f"sort_array(collect_list(ticker) FILTER (WHERE {ENTERS_BUY}))",
        lost_buys=f"sort_array(collect_list(ticker) FILTER (WHERE {EXITS_BUY}))",
    )
    shortlists = aggregate(
        _top_n_per_day(signals.filter(_IS_CANDIDATE), size),
        ["trade_date"],
        best="sort_array(collect_list(struct(list_rank, ticker)))",
    )
    shortlist_expr = "coalesce(best.ticker, array()) AS shortlist"
    return daily_summary.join(shortlists, "trade_date", "left").selectExpr(
        "trade_date", *_VERDICT_COUNTS, shortlist_expr, "new_buys", "lost_buys"
    )


def compute_market_breadth(signals: DataFrame) -> DataFrame:
    """Compute daily counts of advancers, decliners, closes above ``ma200`` and each signal.

    ``signals`` is either the daily metrics or the radar output with ``ret1d`` added.
    """
    return aggregate(
        signals,
        ["trade_date"],
        bar_count="count(*)",
        advancers=f"count_if({is_above('ret1d', '0')})",
        decliners=f"count_if({is_below('ret1d', '0')})",
        above_ma200=f"count_if({is_above('close_price', 'ma200')})",
        **_VERDICT_COUNTS,
        mean_score="avg(radar_score)",
    )


def compute_sector_rotation(sector_index: DataFrame) -> DataFrame:
    """Compute each sector's return between month ends, with its current and previous rank."""

    def previous_month_expr(window: WindowBuilder, column: str) -> str:
        is_consecutive = f"{window.lag('month_start')} = add_months(month_start, -1)"
        return f"IF({is_consecutive}, {window.lag(column)}, NULL)"

    daily_levels = sector_index.filter("sector_close > 0").selectExpr(
        "*", "trunc(trade_date, 'month') AS month_start"
    )
    level_window = WindowBuilder(
        aggregate(
            daily_levels,
            ["sector", "month_start"],
            level="max_by(sector_close, trade_date)",
        ),
        "sector",
        "month_start",
    )
    monthly_returns = materialise(
        level_window.with_columns(
            {
                "month_return": pct_change(
                    "level", previous_month_expr(level_window, "level")
                )
            }
        )
        .filter("month_return IS NOT NULL")
        .selectExpr(
            "sector",
            "month_start",
            "month_return",
            "round(month_return, 9) AS compared",
        )
    )
    ranks = compute_descending_ranks(
        monthly_returns, ["month_start"], "compared", "sector_rank"
    )
    rank_window = WindowBuilder(
        join_lookup_table(monthly_returns, ranks, ["month_start", "compared"]),
        "sector",
        "month_start",
    )
    return rank_window.with_columns(
        {"previous_rank": previous_month_expr(rank_window, "sector_rank")}
    ).selectExpr(
        "sector", "month_start", "month_return", "sector_rank", "previous_rank"
    )


def compute_return_quantiles(
    returns: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate daily percentiles of ``daily_return`` to a relative rank error of 1 / ``accuracy``."""
    fractions = ", ".join(double(percentile / 100) for percentile in percentiles)
    daily_quantiles = aggregate(
        returns.filter("daily_return IS NOT NULL"),
        ["trade_date"],
        return_count="count(*)",
        estimates=f"approx_percentile(daily_return, array({fractions}), {accuracy})",
    )
    return daily_quantiles.selectExpr(
        "trade_date",
        "return_count",
        *(
            f"estimates[{i}] AS p{percentile:02d}"
            for i, percentile in enumerate(percentiles)
        ),
    )


def estimate_active_tickers(prices: DataFrame) -> DataFrame:
    """Count rows with positive volume and estimate distinct tickers by month, year and overall.

    The price log is scanned once to build monthly HLL sketches, which are then merged.
    """
    traded = drop_null_keys(prices, BAR_KEY).filter(
        f"volume > 0 AND {finite_or_null('volume')} IS NOT NULL"
    )
    monthly_sketches = aggregate(
        traded.selectExpr("ticker", "trunc(trade_date, 'month') AS month_start"),
        ["month_start"],
        row_count="count(*)",
        tickers=f"hll_sketch_agg(xxhash64(ticker), {_SKETCH_BITS})",
    )
    labels = "array(date_format(month_start, 'yyyy-MM'), date_format(month_start, 'yyyy'), 'all')"
    return aggregate(
        monthly_sketches.selectExpr("*", f"explode({labels}) AS period_label"),
        ["period_label"],
        row_count="sum(row_count)",
        ticker_estimate="hll_sketch_estimate(hll_union_agg(tickers))",
    )


def _top_n_per_day(candidates: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` candidates for each day.

    Spark also applies the row-number limit before the shuffle, so no task receives a full day.
    """
    rank_expr = (
        "row_number() OVER (PARTITION BY trade_date"
        " ORDER BY radar_score DESC, buy_signal = 'BUY' DESC, ticker)"
    )
    return candidates.selectExpr(
        "trade_date", f"{rank_expr} AS list_rank", "ticker", "buy_signal", "radar_score"
    ).filter(f"list_rank <= {size}")
