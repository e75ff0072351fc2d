"""Backtest of an equal-weighted portfolio that buys after BUY and sells after AVOID.

Orders fill at the ticker's next positive close. Transaction costs and splits are not modelled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, last, product, try_divide

from marketlens.functions.timeline import WindowBuilder
from marketlens.operators.keyed import aggregate
from marketlens.schemas import BAR_KEY


def with_holdings(signals: DataFrame) -> DataFrame:
    """Return the bars with a positive close, with the position implied by ``buy_signal``.

    ``is_owned`` is true if the stock is held after the close. ``earning`` is the return since the
    previous close if the stock was held then. ``entry_date`` identifies the trade in either case.
    """
    window = WindowBuilder(
        signals.filter("close_price > 0").select(*BAR_KEY, "close_price", "buy_signal")
    )
    target_position = window.filled(
        "CASE buy_signal WHEN 'BUY' THEN true WHEN 'AVOID' THEN false END"
    )
    is_owned, was_owned = (
        window.let(f"coalesce({window.lag(target_position, offset)}, false)")
        for offset in (1, 2)
    )
    entry_date = window.filled(f"IF({is_owned} AND NOT {was_owned}, trade_date, NULL)")
    return window.with_columns(
        {
            "is_owned": is_owned,
            "earning": f"IF({was_owned}, close_price / {window.lag('close_price')} - 1, NULL)",
            "entry_date": f"IF({is_owned} OR {was_owned}, {entry_date}, NULL)",
        }
    )


def extract_trades(holdings: DataFrame) -> DataFrame:
    """Compute each trade's entry, exit and return. Open trades are valued at their last close."""
    trades = aggregate(
        holdings.filter("entry_date IS NOT NULL"),
        ["ticker", "entry_date"],
        entry_price="min_by(close_price, trade_date)",
        exit_date="max(trade_date) FILTER (WHERE NOT is_owned)",
        last_price="max_by(close_price, trade_date)",
        held_bars="count(earning)",
    )
    return trades.selectExpr("*", "last_price / entry_price - 1 AS trade_return")


def compute_portfolio_series(holdings: DataFrame, bench_closes: DataFrame) -> DataFrame:
    """Compute the daily position count, return, equity, drawdown and benchmark equity.

    ``bench_closes`` must have ``trade_date`` and a ``bench_close`` that is constant within a day.
    """
    daily_returns = aggregate(
        holdings,
        ["trade_date"],
        held_count="count(earning)",
        portfolio_return="coalesce(avg(earning), 0)",
    )
    valid_closes = bench_closes.filter("bench_close > 0")
    bench_levels = aggregate(valid_closes, ["trade_date"], level="max(bench_close)")
    # An unpartitioned window is safe here: there is only one row per day.
    cumulative_window = Window.orderBy("trade_date")
    first_level, last_level = (
        agg_fn("level", ignorenulls=True).over(cumulative_window)
        for agg_fn in (first, last)
    )
    return (
        daily_returns.join(bench_levels, "trade_date", "full")
        .withColumn(
            "equity", product(1 + col("portfolio_return")).over(cumulative_window)
        )
        .withColumn(
            "drawdown",
            try_divide("equity", F.max("equity").over(cumulative_window)) - 1,
        )
        .withColumn("bench_equity", last_level / first_level)
        .filter("held_count IS NOT NULL")
        .drop("level")
    )
