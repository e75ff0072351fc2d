"""DuckDB reference SQL for the audit queries."""

from marketlens.plans.inputs_sql import (
    BARS,
    TICKER_WINDOW,
    LISTINGS,
    SECTORS,
    finite_or_null,
)

SECTOR_MAP_LAST_WINS = """
SELECT ticker, arg_max_null(sector, line_no) AS sector, count(*) AS line_count,
       count(DISTINCT sector) AS sector_count
FROM sector_map WHERE ticker IS NOT NULL GROUP BY ticker"""

DUPLICATE_BAR_KEYS = f"""
SELECT ticker, trade_date, count(*) AS row_count, count(DISTINCT load_id) AS version_count,
       max(load_id) AS winning_load_id, count(DISTINCT c) AS close_count,
       min(c) AS min_close, max(c) AS max_close
FROM (SELECT *, {finite_or_null("close_price")} AS c FROM prices)
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

BAR_QUALITY_AUDIT = f"""
WITH loads AS (
  SELECT DISTINCT load_id, ticker, trade_date, {finite_or_null("open_price")} AS o,
         {finite_or_null("high_price")} AS h, {finite_or_null("low_price")} AS l, {finite_or_null("close_price")} AS c,
         {finite_or_null("volume")} AS v
  FROM prices
), checked AS (
  SELECT load_id, ticker, trade_date, unnest([
    CASE WHEN ticker IS NULL OR trade_date IS NULL THEN 'missing_key' END,
    CASE WHEN o + h + l + c + v IS NULL THEN 'missing_value' END,
    CASE WHEN o <= 0 OR h <= 0 OR l <= 0 OR c <= 0 THEN 'nonpositive_price' END,
    CASE WHEN h < l THEN 'high_below_low' END,
    CASE WHEN l <= h AND (o < l OR o > h OR c < l OR c > h) THEN 'outside_range' END,
    CASE WHEN v < 0 THEN 'negative_volume' END]) AS fault
  FROM loads)
SELECT * FROM checked WHERE fault IS NOT NULL"""

MISSING_TRADING_DAYS = f"""
WITH steps AS (
  SELECT ticker, trade_date AS previous_date, lead(trade_date) OVER w AS next_date
  FROM ({BARS}) {TICKER_WINDOW}
), calendar AS (SELECT DISTINCT trade_date FROM index_closes WHERE symbol = 'BROAD')
SELECT ticker, previous_date, next_date, min(trade_date) AS first_missing, count(*) AS missing_days
FROM steps JOIN calendar ON trade_date > previous_date AND trade_date < next_date GROUP BY ALL"""

PRICE_JUMP_AUDIT = f"""
SELECT ticker, trade_date, lag(trade_date) OVER w AS previous_date,
       lag(close_price) OVER w AS previous_close, close_price,
       lead(close_price) OVER w AS next_close, close_price / previous_close - 1 AS jump
FROM ({BARS}) WHERE close_price > 0 {TICKER_WINDOW} QUALIFY abs(jump) - 0.25 > 1e-9"""

UNIVERSE_RECONCILIATION = f"""
WITH stored AS (
  SELECT ticker, count(DISTINCT trade_date) AS days, max(trade_date) AS last_date
  FROM prices WHERE ticker IS NOT NULL GROUP BY ticker)
SELECT ticker, u.ticker IS NOT NULL AS in_universe, m.ticker IS NOT NULL AS in_map,
       u.sector AS universe_sector, m.sector AS map_sector,
       coalesce(u.sector != m.sector, false) AS sectors_differ, coalesce(days, 0) AS bar_count,
       last_date, ((SELECT max(trade_date) FROM prices) - last_date)::INT AS days_stale
FROM ({LISTINGS}) u FULL JOIN ({SECTORS}) m USING (ticker) FULL JOIN stored USING (ticker)"""
