"""DuckDB reference SQL for the queries that evaluate historical radar signal performance."""

from marketlens.plans.inputs_sql import (
    BARS,
    BENCHMARK_CLOSES,
    TICKER_WINDOW,
    DAILY_RETURNS,
    deduplicated_bars_sql,
)
from marketlens.plans.signals_sql import (
    RADAR,
    build_radar_inputs_sql,
    build_verdict_sql,
)


def _forward_return_sql(horizon: int) -> str:
    future_close = f"lead(close_price, {horizon}) OVER w"
    return f"CASE WHEN close_price > 0 AND {future_close} > 0 THEN {future_close} / close_price - 1 END"


RADAR_OUTCOMES = f"""
SELECT *, {_forward_return_sql(1)} AS forward1d, {_forward_return_sql(5)} AS forward5d, {_forward_return_sql(20)} AS forward20d,
       lag(buy_signal) OVER w AS previous_signal
FROM ({RADAR}) {TICKER_WINDOW}"""

SIGNAL_SPELLS = f"""
WITH islands AS (
  SELECT *, row_number() OVER w
            - row_number() OVER (PARTITION BY ticker, buy_signal ORDER BY trade_date) AS island
  FROM ({RADAR}) {TICKER_WINDOW}
), spells AS (
  SELECT ticker, buy_signal, min(trade_date) AS start_date, max(trade_date) AS end_date,
         count(*) AS bar_count, max(radar_score) AS peak_score
  FROM islands GROUP BY ticker, buy_signal, island)
SELECT *, lag(buy_signal) OVER s AS previous_signal, lead(start_date) OVER s IS NULL AS is_current
FROM spells WINDOW s AS (PARTITION BY ticker ORDER BY start_date)"""

SIGNAL_TRANSITIONS = f"""
SELECT month_start, previous_signal, buy_signal, count(*) AS bar_count,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start, previous_signal) AS share
FROM (SELECT *, date_trunc('month', trade_date)::DATE AS month_start FROM ({RADAR_OUTCOMES}))
WHERE previous_signal IS NOT NULL GROUP BY month_start, previous_signal, buy_signal"""

SIGNAL_FORWARD_RETURNS = f"""
SELECT buy_signal, radar_score, horizon, count(*) AS bar_count, avg(r) AS mean_return,
       stddev_samp(r) AS std_return, avg((r > 0)::INT) AS hit_rate
FROM (SELECT *, unnest([1, 5, 20]) AS horizon, unnest([forward1d, forward5d, forward20d]) AS r
      FROM ({RADAR_OUTCOMES}))
WHERE r IS NOT NULL GROUP BY ALL"""


def _mean_rank_sql(order_expr: str) -> str:
    window = f"(PARTITION BY trade_date ORDER BY {order_expr})"
    return f"(rank() OVER {window} + count(*) OVER {window}) / 2"


SCORE_RANK_CORRELATION = f"""
SELECT trade_date, count(*) AS bar_count,
       CASE WHEN count(*) >= 3 AND min(a) < max(a) AND min(b) < max(b)
            THEN corr(a, b) END AS rank_correlation
FROM (SELECT trade_date, {_mean_rank_sql("radar_score")} AS a, {_mean_rank_sql("round(forward20d, 9)")} AS b
      FROM ({RADAR_OUTCOMES}) WHERE forward20d IS NOT NULL)
GROUP BY trade_date"""

THRESHOLD_SWEEP = f"""
WITH settings AS (
  SELECT rsi_min, unnest([100, 120, 150, 200]) AS volume_pct
  FROM (SELECT unnest([40, 44, 48, 52, 56]) AS rsi_min)
), trending AS (
  SELECT * FROM ({RADAR_OUTCOMES})
  WHERE radar_pass = 1 AND close_price - ma50 > 1e-9 AND close_price - ma200 > 1e-9)
SELECT rsi_min, volume_pct, count(ticker) AS buy_count, count(DISTINCT ticker) AS ticker_count,
       count(forward20d) AS measured_count, avg(forward20d) AS mean_return
FROM settings LEFT JOIN trending
ON rsi14 >= rsi_min - 1e-9 AND volumeratio20 >= volume_pct / 100 - 1e-9 GROUP BY ALL"""

REVISION_IMPACT = f"""
WITH versions AS (
  SELECT ticker, trade_date, count(DISTINCT load_id) AS loads FROM prices GROUP BY ALL)
SELECT ticker, count(*) AS bar_count, count(*) FILTER (loads > 1) AS revised_bars,
       count(*) FILTER (early.buy_signal != late.buy_signal) AS signal_changes,
       count(*) FILTER (early.radar_score != late.radar_score) AS score_changes,
       count(*) FILTER (early.buy_signal = 'BUY' AND late.buy_signal != 'BUY') AS withdrawn_buys
FROM ({build_verdict_sql(build_radar_inputs_sql(deduplicated_bars_sql("load_id")))}) early
JOIN ({RADAR}) late USING (ticker, trade_date) JOIN versions USING (ticker, trade_date)
GROUP BY ticker"""

VERDICT_BACKTEST = f"""
WITH orders AS (
  SELECT *, last_value(nullif(buy_signal, 'WATCH') IGNORE NULLS) OVER w AS last_order
  FROM ({RADAR}) WHERE close_price > 0 {TICKER_WINDOW}
), days AS (
  SELECT trade_date, count(r) AS held_count, coalesce(avg(r), 0) AS portfolio_return,
         product(1 + coalesce(avg(r), 0)) OVER (ORDER BY trade_date) AS equity
  FROM (SELECT trade_date, CASE WHEN lag(last_order, 2) OVER w = 'BUY'
                                THEN close_price / lag(close_price) OVER w - 1 END AS r
        FROM orders {TICKER_WINDOW})
  GROUP BY trade_date
), levels AS (
  SELECT trade_date, bench_close / first(bench_close) OVER (ORDER BY trade_date) AS bench_equity
  FROM ({BENCHMARK_CLOSES}) SEMI JOIN ({BARS}) USING (trade_date) WHERE bench_close > 0)
SELECT *, equity / max(equity) OVER (ORDER BY trade_date) - 1 AS drawdown
FROM days ASOF LEFT JOIN levels USING (trade_date)"""

BUY_LIST_RISK = f"""
WITH calendar AS (
  SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS n
  FROM ({BENCHMARK_CLOSES}) WHERE trade_date IS NOT NULL),
losses AS (
  SELECT today.trade_date, other.n > today.n AS is_next, count(*) AS stock_count,
         -avg(coalesce(moves.r, 0)) AS loss
  FROM (SELECT ticker, trade_date FROM ({RADAR}) WHERE buy_signal = 'BUY') buys
  JOIN calendar today ON today.trade_date = buys.trade_date
  JOIN calendar other ON other.n BETWEEN today.n - 249 AND today.n + 1
  LEFT JOIN ({DAILY_RETURNS}) moves
    ON moves.ticker = buys.ticker AND moves.trade_date = other.trade_date
  GROUP BY today.trade_date, today.n, other.n),
tails AS (
  SELECT trade_date, stock_count, count_if(NOT is_next)::INT AS scenario_count,
         list(loss ORDER BY loss DESC) FILTER (NOT is_next) AS ranked,
         max(loss) FILTER (is_next) AS next_loss
  FROM losses GROUP BY ALL)
SELECT trade_date, stock_count, scenario_count,
       ranked[(scenario_count + 19) // 20] AS value_at_risk,
       list_avg(ranked[1:(scenario_count + 19) // 20]) AS expected_shortfall, next_loss,
       next_loss - value_at_risk > 1e-9 AS breached
FROM tails"""
