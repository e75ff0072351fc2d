"""DuckDB statements for the final output of streaming queries that have no batch equivalent."""

from marketlens.plans.hindsight_sql import RADAR_OUTCOMES
from marketlens.plans.indicators_sql import EMA, MACD, VWAP, join_on_bar_key
from marketlens.plans.inputs_sql import BARS
from marketlens.plans.strength_sql import SECTOR_INDEX

STREAM_RUNNING_INDICATORS = f"""
SELECT ticker, trade_date, count(*) OVER history AS bar_count, close_price, ema20, ema50, ema200,
       macd_line, macd_signal, vwap
FROM ({join_on_bar_key(BARS, EMA, MACD, VWAP)})
WINDOW history AS (PARTITION BY ticker) QUALIFY trade_date = max(trade_date) OVER history"""

STREAM_SECTOR_INDEX = f"SELECT * EXCLUDE (priced_count) FROM ({SECTOR_INDEX})"

STREAM_BUY_ALERTS = f"""
SELECT ticker, trade_date, previous_signal, close_price, radar_score FROM ({RADAR_OUTCOMES})
WHERE buy_signal = 'BUY' AND previous_signal != 'BUY'"""

STREAM_LOAD_MONITOR = """
WITH stamped AS (
  SELECT *, loaded_at::DATE AS load_date, hour(loaded_at)::INT AS load_hour FROM prices
), hours AS (
  SELECT load_date, load_hour, count(*) AS row_count, count(DISTINCT load_id) AS load_count,
         count(DISTINCT load_id) FILTER (trade_date < load_date) AS late_count,
         count(DISTINCT load_id) FILTER (ticker IS NULL OR trade_date IS NULL) AS keyless_count
  FROM stamped GROUP BY load_date, load_hour
), busiest AS (
  SELECT load_date, load_hour, ticker, count(DISTINCT load_id) AS loads
  FROM stamped WHERE ticker IS NOT NULL GROUP BY load_date, load_hour, ticker
  QUALIFY row_number() OVER (PARTITION BY load_date, load_hour ORDER BY loads DESC, ticker) = 1)
SELECT hours.*, ticker AS top_ticker, coalesce(loads, 0) AS top_loads
FROM hours LEFT JOIN busiest USING (load_date, load_hour)"""
