"""DuckDB SQL for the market summary queries that have exact, deterministic results."""

from marketlens.plans.indicators_sql import BAR_RETURNS, join_on_bar_key
from marketlens.plans.inputs_sql import BARS, BENCHMARK_CLOSES, TICKER_WINDOW, change
from marketlens.plans.signals_sql import RADAR
from marketlens.plans.strength_sql import SECTOR_INDEX

DAILY_TOP_RADAR = f"""
SELECT trade_date, ticker, buy_signal, radar_score, count(*) OVER day AS candidate_count,
       row_number() OVER (day ORDER BY radar_score DESC, buy_signal, ticker)::INT AS list_rank
FROM ({RADAR}) WHERE buy_signal IN ('BUY', 'WATCH')
WINDOW day AS (PARTITION BY trade_date) QUALIFY list_rank <= 20"""

MARKET_BREADTH = f"""
SELECT trade_date, count(*) AS bar_count, count(*) FILTER (ret1d > 1e-9) AS advancers,
       count(*) FILTER (ret1d < -1e-9) AS decliners,
       count(*) FILTER (close_price - ma200 > 1e-9) AS above_ma200,
       count(*) FILTER (buy_signal = 'BUY') AS buy_count,
       count(*) FILTER (buy_signal = 'WATCH') AS watch_count,
       count(*) FILTER (buy_signal = 'AVOID') AS avoid_count, avg(radar_score) AS mean_score
FROM ({join_on_bar_key(RADAR, BAR_RETURNS)}) GROUP BY trade_date"""

SECTOR_ROTATION = f"""
WITH levels AS (
  SELECT sector, date_trunc('month', trade_date)::DATE AS month_start,
         arg_max(sector_close, trade_date) AS level
  FROM ({SECTOR_INDEX}) WHERE sector_close > 0 GROUP BY ALL
), ranked AS (
  SELECT a.sector, a.month_start, a.level / b.level - 1 AS month_return,
         rank() OVER (PARTITION BY a.month_start
                      ORDER BY round(a.level / b.level - 1, 9) DESC)::INT AS sector_rank
  FROM levels a JOIN levels b
  ON a.sector = b.sector AND a.month_start = b.month_start + INTERVAL 1 MONTH)
SELECT a.*, b.sector_rank AS previous_rank
FROM ranked a LEFT JOIN ranked b
ON a.sector = b.sector AND a.month_start = b.month_start + INTERVAL 1 MONTH"""

LATEST_PER_TICKER = f"""
SELECT * EXCLUDE (load_id), row_number() OVER w AS bar_count FROM ({BARS}) {TICKER_WINDOW}
QUALIFY lead(trade_date) OVER w IS NULL"""

PERIOD_BARS = " UNION ALL ".join(f"""
SELECT ticker, '{grain}' AS grain, date_trunc('{grain}', trade_date)::DATE AS period_start,
       max(trade_date) AS last_date, count(*) AS bar_count,
       arg_min(open_price, trade_date) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, arg_max(close_price, trade_date) AS close_price,
       sum(volume) AS volume, sum(turnover) AS turnover
FROM ({BARS}) GROUP BY 1, 2, 3""" for grain in ("week", "month"))

MAX_DRAWDOWN = f"""
WITH falls AS (
  SELECT *, max(close_price) OVER w AS peak, close_price / peak - 1 AS fall
  FROM ({BARS}) WHERE close_price > 0 {TICKER_WINDOW}
), worst AS (
  SELECT ticker, min(fall) AS max_drawdown, arg_max(fall, trade_date) AS current_drawdown
  FROM falls GROUP BY ticker
), troughs AS (
  SELECT worst.*, min(trade_date) AS trough_date, arg_min(peak, trade_date) AS top
  FROM falls JOIN worst USING (ticker) WHERE fall - max_drawdown <= 1e-9 GROUP BY ALL)
SELECT ticker, max_drawdown, min(trade_date) AS peak_date, trough_date, current_drawdown
FROM falls JOIN troughs USING (ticker) WHERE close_price = top GROUP BY ALL"""

ROLLING_BETA = f"""
WITH pairs AS (
  SELECT ticker, trade_date, {change("close_price", 1)} AS s, {change("bench_close", 1)} AS m
  FROM ({BARS}) JOIN ({BENCHMARK_CLOSES}) USING (trade_date)
  WHERE close_price > 0 AND bench_close > 0 {TICKER_WINDOW}
), moments AS (
  SELECT ticker, trade_date, count(s) OVER f = 60 AND min(m) OVER f < max(m) OVER f AS defined,
         min(s) OVER f < max(s) OVER f AS moves, regr_slope(s, m) OVER f AS slope,
         corr(s, m) OVER f AS pearson
  FROM pairs WINDOW f AS (PARTITION BY ticker ORDER BY trade_date ROWS 59 PRECEDING))
SELECT ticker, trade_date, CASE WHEN defined AND moves THEN slope WHEN defined THEN 0 END AS beta,
       CASE WHEN defined AND moves THEN pearson END AS correlation
FROM moments"""
