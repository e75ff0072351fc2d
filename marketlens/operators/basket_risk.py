"""One-day value at risk (VaR) of each day's BUY stocks, by historical simulation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from marketlens.functions.numeric import is_above
from marketlens.operators.keyed import aggregate


def join_trading_sessions(signals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Inner join to the dates in ``calendar``, adding a 1-based ``session`` number and ``has_next``."""
    trading_days = calendar.select("trade_date").dropna().distinct()
    # There is only one row per day, so the unpartitioned window and the broadcast stay small.
    sessions = trading_days.selectExpr(
        "trade_date",
        "row_number() OVER (ORDER BY trade_date) AS session",
        "lead(true, 1, false) OVER (ORDER BY trade_date) AS has_next",
    )
    return signals.join(broadcast(sessions), "trade_date")


def compute_buy_list_var(
    bars: DataFrame, scenarios: int = 250, tail_percent: int = 5
) -> DataFrame:
    """Compute the BUY basket's value at risk and next-session loss for each session with a BUY.

    ``bars`` must come from :func:`join_trading_sessions` and include ``buy_signal`` and
    ``daily_return``. A basket's daily loss is the negated mean return of its members, with missing
    returns treated as 0. The tail is the worst ``tail_percent`` percent of losses over the last
    ``scenarios`` sessions, with the count rounded up. ``value_at_risk`` is the smallest loss in the
    tail and ``expected_shortfall`` is the tail's mean.
    """
    buys = bars.filter("buy_signal = 'BUY'")
    bin_size = scenarios + 1
    # Binned range join: a BUY joins only its ticker's returns in the (at most two) bins it spans.
    range_start = f"greatest(session - {scenarios - 1}, 1)"
    range_end = "(session + 1)"
    bins = f"sequence({range_start} DIV {bin_size}, {range_end} DIV {bin_size})"
    returns = bars.filter("daily_return != 0").selectExpr(
        "ticker",
        f"session DIV {bin_size} AS block",
        "session AS scenario",
        "daily_return",
    )
    joined = buys.selectExpr("ticker", "session", f"explode({bins}) AS block").join(
        returns, ["ticker", "block"]
    )
    scenario_losses = aggregate(
        joined.filter(f"scenario BETWEEN {range_start} AND {range_end}"),
        ["session", "scenario"],
        loss="-sum(daily_return)",
    )
    session_losses = aggregate(
        scenario_losses,
        ["session"],
        past="collect_list(loss) FILTER (WHERE scenario <= session)",
        next="sum(loss) FILTER (WHERE scenario > session)",
    )
    baskets = aggregate(
        buys, ["trade_date", "session", "has_next"], stock_count="count(*)"
    )
    padded_losses = "transform(sequence(0, scenario_count - 1), place -> coalesce(get(past, place), 0D))"
    tail_size = f"int(ceil(scenario_count * {tail_percent} / 100))"
    return (
        baskets.join(session_losses, "session", "left")
        .selectExpr("*", f"least(session, {scenarios}) AS scenario_count")
        .selectExpr(
            "*", f"slice(sort_array({padded_losses}, false), 1, {tail_size}) AS tail"
        )
        .selectExpr(
            "trade_date",
            "stock_count",
            "scenario_count",
            "array_min(tail) / stock_count AS value_at_risk",
            "reduce(tail, 0D, (sum, loss) -> sum + loss) / size(tail) / stock_count"
            " AS expected_shortfall",
            "IF(has_next, coalesce(next, 0D) / stock_count, NULL) AS next_loss",
        )
        .selectExpr("*", f"{is_above('next_loss', 'value_at_risk')} AS breached")
    )
