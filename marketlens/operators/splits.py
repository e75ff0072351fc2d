"""Detect stock splits in unadjusted prices and back-adjust the price history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlens.functions.literals import double
from marketlens.functions.timeline import CUMULATIVE_FRAME, FULL_FRAME, WindowBuilder

# New shares per old share for common bonus issues, splits and reverse splits.
SPLIT_RATIOS = (1.5, 2, 3, 4, 5, 10, 1 / 2, 1 / 3, 1 / 4, 1 / 5, 1 / 10)


def with_split_adjustment(
    bars: DataFrame,
    ratios: Sequence[float] = SPLIT_RATIOS,
    tolerance: float = 0.1,
    confirmation_bars: int = 5,
) -> DataFrame:
    """Append ``split_ratio`` and ``share_factor``, and set ``adj_close`` to the split-adjusted close.

    A bar is treated as a split if its close times one of ``ratios`` is within ``tolerance`` of the
    previous close, and ``confirmation_bars`` closes on each side are all closer to their own side's
    price level than to the other's. A bad price that reverts sooner is not adjusted, and a recent
    jump stays unconfirmed until enough bars arrive. ``share_factor`` is the product of all later
    split ratios. Splits are inferred from prices, not read from corporate action data.
    """
    window = WindowBuilder(bars)
    close = window.let("IF(close_price > 0, close_price, NULL)")
    lag_closes = [
        window.over(f"lag({close}, {offset + 1}) IGNORE NULLS")
        for offset in range(confirmation_bars)
    ]
    lead_closes = [
        window.over(f"lead({close}, {offset}) IGNORE NULLS")
        for offset in range(1, confirmation_bars)
    ]
    previous_close = lag_closes[0]

    def is_closer_to(price: str, level: str, other_level: str) -> str:
        return f"abs(ln({price} / {level})) < abs(ln({price} / {other_level}))"

    stability_checks = [
        is_closer_to(price, previous_close, close) for price in lag_closes
    ]
    stability_checks += [
        is_closer_to(price, close, previous_close) for price in lead_closes
    ]
    when_clauses = " ".join(
        f"WHEN abs({close} * {double(ratio)} / {previous_close} - 1) <= {tolerance} THEN {double(ratio)}"
        for ratio in ratios
    )
    split_ratio = window.let(
        f"IF({' AND '.join(stability_checks)}, CASE {when_clauses} END, NULL)"
    )
    log_ratio_sum = f"sum(coalesce(ln({split_ratio}), 0))"
    factor = window.let(
        f"exp({window.over(log_ratio_sum, FULL_FRAME)} - {window.over(log_ratio_sum, CUMULATIVE_FRAME)})"
    )
    return window.with_columns(
        {
            "split_ratio": split_ratio,
            "share_factor": factor,
            "adj_close": f"close_price / {factor}",
        }
    )
