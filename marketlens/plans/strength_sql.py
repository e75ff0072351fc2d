"""DuckDB statements for the relative strength queries."""

from marketlens.plans.inputs_sql import (
    BARS,
    BENCHMARK_CLOSES,
    TICKER_WINDOW,
    INDEX_CLOSES,
    SECTORS,
    change,
    filled,
)


def _relative_strength_sql(
    source: str, level_column: str, alias: str, window: str = TICKER_WINDOW
) -> str:
    return f"""
SELECT * EXCLUDE (close_price, own, other), {change("own", 20)} - {change("other", 20)} AS {alias}
FROM (SELECT *, {filled("close_price")} AS own, {filled(level_column)} AS other FROM ({source}) {window})
{window}"""


def build_benchmark_strength_sql(bars: str, closes: str = BENCHMARK_CLOSES) -> str:
    bars_with_benchmark = f"""
SELECT ticker, trade_date, close_price, bench_close
FROM ({bars}) LEFT JOIN ({closes}) USING (trade_date)"""
    return _relative_strength_sql(
        bars_with_benchmark, "bench_close", "reltobenchmark20d"
    )


def build_sector_strength_sql(bars: str) -> str:
    bars_with_sector = f"""
SELECT ticker, trade_date, close_price, sector,
       CASE WHEN sector IS NOT NULL
            THEN avg(close_price) OVER (PARTITION BY sector, trade_date) END AS sector_close
FROM ({bars}) LEFT JOIN ({SECTORS}) USING (ticker)"""
    return _relative_strength_sql(bars_with_sector, "sector_close", "reltosector20d")


REL_TO_BENCHMARK = build_benchmark_strength_sql(BARS)
REL_TO_SECTOR = build_sector_strength_sql(BARS)

RELATIVE_STRENGTH = f"""
SELECT * FROM (SELECT ticker, trade_date, close_price FROM ({BARS}))
JOIN ({REL_TO_SECTOR}) USING (ticker, trade_date)
JOIN ({REL_TO_BENCHMARK}) USING (ticker, trade_date)"""

SECTOR_INDEX = f"""
SELECT sector, trade_date, count(*) AS member_count, count(close_price) AS priced_count,
       avg(close_price) AS sector_close
FROM ({BARS}) JOIN ({SECTORS}) USING (ticker) WHERE sector IS NOT NULL GROUP BY ALL"""

_BARS_BY_INDEX = f"""
SELECT ticker, symbol, trade_date, close_price, bench_close
FROM (SELECT *, unnest((SELECT list(DISTINCT symbol) FROM index_closes)) AS symbol FROM ({BARS}))
LEFT JOIN ({INDEX_CLOSES}) USING (symbol, trade_date) WHERE symbol IS NOT NULL"""
_TICKER_INDEX_WINDOW = "WINDOW w AS (PARTITION BY ticker, symbol ORDER BY trade_date)"

REL_TO_EVERY_INDEX = f"""
SELECT ticker, symbol, max(trade_date) AS trade_date,
       arg_max_null(strength, trade_date) AS reltobenchmark20d, count(strength) AS measured_bars,
       count(*) FILTER (strength > 1e-9) AS ahead_bars
FROM ({_relative_strength_sql(_BARS_BY_INDEX, "bench_close", "strength", _TICKER_INDEX_WINDOW)})
GROUP BY ticker, symbol"""
