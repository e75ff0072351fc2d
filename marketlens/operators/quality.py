"""Data quality checks for stored prices and manually maintained reference data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from marketlens.functions.literals import double
from marketlens.functions.numeric import is_above, finite_or_null, pct_change
from marketlens.functions.timeline import WindowBuilder
from marketlens.operators.keyed import aggregate, last_per_key, drop_null_keys
from marketlens.schemas import BAR_KEY

_PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")

# Maps each check name to a SQL predicate that is true for price rows that fail it.
QUALITY_CHECKS = {
    "missing_key": "ticker IS NULL OR trade_date IS NULL",
    "missing_value": " OR ".join(
        f"{name} IS NULL" for name in (*_PRICE_COLUMNS, "volume")
    ),
    "nonpositive_price": f"least({', '.join(_PRICE_COLUMNS)}) <= 0",
    "high_below_low": "high_price < low_price",
    "outside_range": (
        "low_price <= high_price AND (least(open_price, close_price) < low_price"
        " OR greatest(open_price, close_price) > high_price)"
    ),
    "negative_volume": "volume < 0",
}


def find_duplicate_keys(prices: DataFrame) -> DataFrame:
    """Find (ticker, trade_date) keys loaded more than once, with the range of their closes."""
    keyed_prices = drop_null_keys(prices, BAR_KEY).selectExpr(
        *BAR_KEY, "load_id", f"{finite_or_null('close_price')} AS close_price"
    )
    # Each load has one close per key, so distinct loads can be counted per close and then summed.
    counts_by_close = aggregate(
        keyed_prices,
        [*BAR_KEY, "close_price"],
        row_count="count(*)",
        version_count="count(DISTINCT load_id)",
        last_load_id="max(load_id)",
    )
    return aggregate(
        counts_by_close,
        BAR_KEY,
        row_count="sum(row_count)",
        version_count="sum(version_count)",
        winning_load_id="max(last_load_id)",
        close_count="count(close_price)",
        min_close="min(close_price)",
        max_close="max(close_price)",
    ).filter("row_count > 1")


def find_invalid_rows(prices: DataFrame) -> DataFrame:
    """Return each invalid row as stored, once per ``fault``, including superseded loads."""
    normalised_prices = prices.selectExpr(
        "struct(*) AS stored",
        "load_id",
        *BAR_KEY,
        *(f"{finite_or_null(name)} AS {name}" for name in (*_PRICE_COLUMNS, "volume")),
    )
    stack_args = ", ".join(
        f"'{check_name}', {condition}"
        for check_name, condition in QUALITY_CHECKS.items()
    )
    violations = (
        normalised_prices.filter(
            " OR ".join(f"({condition})" for condition in QUALITY_CHECKS.values())
        )
        .selectExpr(
            "stored", f"stack({len(QUALITY_CHECKS)}, {stack_args}) AS (fault, found)"
        )
        .filter("found")
    )
    return violations.selectExpr("fault", "stored.*").distinct()


def find_missing_days(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find gaps where ``calendar`` has trading days between a ticker's consecutive bars."""
    window = WindowBuilder(drop_null_keys(prices, BAR_KEY).select(*BAR_KEY).distinct())
    date_pairs = window.with_columns({"next_date": window.lead("trade_date")})
    gaps = date_pairs.filter("date_diff(next_date, trade_date) > 1")

    sessions = calendar.filter("trade_date IS NOT NULL")
    clipped_gaps = gaps.withColumns(
        {
            "opens": sessions.selectExpr("min(trade_date)").scalar(),
            "ends": sessions.selectExpr("date_add(max(trade_date), 1)").scalar(),
        }
    ).selectExpr(
        "ticker",
        "trade_date AS previous_date",
        "next_date",
        "greatest(date_add(trade_date, 1), opens) AS first_day",
        "least(next_date, ends) AS day",
    )
    # Safe to broadcast: there is only one row per day from the first session to the last.
    session_lookup = broadcast(_build_session_lookup(sessions))
    gap_start_lookup = session_lookup.selectExpr(
        "day AS first_day",
        "sessions_before AS sessions_skipped",
        "session AS first_missing",
    )
    return (
        clipped_gaps.join(gap_start_lookup, "first_day")
        .join(session_lookup, "day")
        .selectExpr(
            "ticker",
            "previous_date",
            "next_date",
            "first_missing",
            "bigint(sessions_before - sessions_skipped) AS missing_days",
        )
        .filter("missing_days > 0")
    )


def find_price_jumps(bars: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Find bars whose absolute return since the previous positive close exceeds ``threshold``."""
    window = WindowBuilder(bars.filter("close_price > 0"))
    previous_close = window.lag("close_price")
    return window.with_columns(
        {
            "previous_date": window.lag("trade_date"),
            "previous_close": previous_close,
            "next_close": window.lead("close_price"),
            "jump": pct_change("close_price", previous_close),
        }
    ).filter(is_above("abs(jump)", double(threshold)))


def reconcile_universe(
    universe: DataFrame, sector_map: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return every ticker in the universe, sector map or prices, and flag any discrepancies."""

    def get_latest_sectors(df: DataFrame, source: str) -> DataFrame:
        latest = last_per_key(
            df.select("ticker", "sector", "line_no"), ["ticker"], "line_no"
        )
        return latest.selectExpr(
            "ticker", f"true AS in_{source}", f"sector AS {source}_sector"
        )

    price_coverage = aggregate(
        prices.filter("ticker IS NOT NULL"),
        ["ticker"],
        bar_count="count(DISTINCT trade_date)",
        last_date="max(trade_date)",
    )
    return (
        get_latest_sectors(universe, "universe")
        .join(get_latest_sectors(sector_map, "map"), "ticker", "full")
        .join(price_coverage, "ticker", "full")
        .withColumn("newest_date", prices.selectExpr("max(trade_date)").scalar())
        .selectExpr(
            "ticker",
            "in_universe IS NOT NULL AS in_universe",
            "in_map IS NOT NULL AS in_map",
            "universe_sector",
            "map_sector",
            "coalesce(universe_sector != map_sector, false) AS sectors_differ",
            "coalesce(bar_count, 0) AS bar_count",
            "last_date",
            "date_diff(newest_date, last_date) AS days_stale",
        )
    )


def _build_session_lookup(sessions: DataFrame) -> DataFrame:
    """Map each calendar day to its count of earlier sessions and the first session on or after it.

    The lookup covers the first session through the day after the last session.
    """
    return (
        sessions.selectExpr("sort_array(collect_set(trade_date)) AS sessions")
        .filter("size(sessions) > 0")
        .selectExpr(
            "array_append(sessions, date_add(array_max(sessions), 1)) AS sessions"
        )
        .selectExpr("""inline(transform(sessions, (session, i) -> named_struct(
                'sessions_before', i,
                'session', session,
                'first_day', coalesce(date_add(get(sessions, i - 1), 1), session))))""")
        .selectExpr(
            "explode(sequence(first_day, session)) AS day", "sessions_before", "session"
        )
    )
