"""DuckDB SQL for the indicator queries, using plain window frames and recursive CTEs."""

from marketlens.plans.inputs_sql import (
    BARS,
    TICKER_WINDOW,
    change,
    filled,
    rolling,
    rolling_std,
)


def _numbered_rows_sql(bars_sql: str, column: str) -> str:
    return f"""
SELECT ticker, trade_date, {column} AS x, row_number() OVER w AS i FROM ({bars_sql}) {TICKER_WINDOW}"""


def _recursive_ewm_sql(bars_sql: str, column: str, span: int, alias: str) -> str:
    alpha = f"(2e0 / {span + 1})"
    decay = f"pow(1 - {alpha}, s.i - r.seen)"
    return f"""
WITH RECURSIVE s AS MATERIALIZED ({_numbered_rows_sql(bars_sql, column)}), r AS (
  SELECT ticker, trade_date, i, x AS y, i AS seen FROM s WHERE i = 1
  UNION ALL
  SELECT s.ticker, s.trade_date, s.i,
         coalesce(({decay} * r.y + {alpha} * s.x) / ({decay} + {alpha}), s.x, r.y),
         CASE WHEN s.x IS NULL THEN r.seen ELSE s.i END
  FROM r JOIN s ON s.ticker = r.ticker AND s.i = r.i + 1)
SELECT ticker, trade_date, y AS {alias} FROM r"""


def _adjusted_ewm_sql(bars_sql: str, column: str, spans: list[int]) -> str:
    """Build a query returning ``column`` as ``x`` and its adjusted EWM per span as ``mean<span>``."""
    anchor_exprs = [
        f"coalesce(x, 0) AS n{span}, (x IS NOT NULL)::DOUBLE AS d{span}"
        for span in spans
    ]
    recursive_exprs = [
        f"n{span} * (1 - 2e0 / {span + 1}) + coalesce(s.x, 0),"
        f" d{span} * (1 - 2e0 / {span + 1}) + (s.x IS NOT NULL)::DOUBLE"
        for span in spans
    ]
    mean_exprs = [f"n{span} / nullif(d{span}, 0) AS mean{span}" for span in spans]
    return f"""
WITH RECURSIVE s AS MATERIALIZED ({_numbered_rows_sql(bars_sql, column)}), r AS (
  SELECT ticker, trade_date, i, x, {", ".join(anchor_exprs)} FROM s WHERE i = 1
  UNION ALL
  SELECT s.ticker, s.trade_date, s.i, s.x, {", ".join(recursive_exprs)}
  FROM r JOIN s ON s.ticker = r.ticker AND s.i = r.i + 1)
SELECT ticker, trade_date, x, {", ".join(mean_exprs)} FROM r"""


def macd_line_sql(bars_sql: str) -> str:
    ewm_sql = _adjusted_ewm_sql(bars_sql, "close_price", [12, 26])
    return f"SELECT ticker, trade_date, mean12 - mean26 AS macd_line FROM ({ewm_sql})"


def sma_sql(bars_sql: str) -> str:
    sma_exprs = ", ".join(
        f"{rolling('avg', 'close_price', n)} AS ma{n}" for n in (20, 50, 200)
    )
    return f"SELECT ticker, trade_date, {sma_exprs} FROM ({bars_sql}) {TICKER_WINDOW}"


def rsi_sql(bars_sql: str) -> str:
    return f"""
SELECT ticker, trade_date,
       100 - 100 / (1 + {rolling("avg", "(abs(step) + step) / 2", 14)}
                      / nullif({rolling("avg", "(abs(step) - step) / 2", 14)}, 0)) AS rsi14
FROM (SELECT *, close_price - lag(close_price) OVER w AS step FROM ({bars_sql}) {TICKER_WINDOW})
{TICKER_WINDOW}"""


def volume_ratio_sql(bars_sql: str) -> str:
    return f"""
SELECT ticker, trade_date, {rolling("avg", "volume", 20)} AS avgvol20,
       volume / nullif(avgvol20, 0) AS volumeratio20
FROM ({bars_sql}) {TICKER_WINDOW}"""


def join_on_bar_key(base_query: str, *other_queries: str) -> str:
    """Inner join queries that have one row per bar on ticker and trade date, keeping all columns."""
    joins = " ".join(
        f"JOIN ({query}) USING (ticker, trade_date)" for query in other_queries
    )
    return f"SELECT * FROM ({base_query}) {joins}"


SMA = sma_sql(BARS)
RSI = rsi_sql(BARS)
VOLUME_RATIO = volume_ratio_sql(BARS)

EMA = join_on_bar_key(
    *(
        _recursive_ewm_sql(BARS, "close_price", span, f"ema{span}")
        for span in (20, 50, 200)
    )
)

MACD = f"""
SELECT ticker, trade_date, x AS macd_line, mean9 AS macd_signal, x - mean9 AS macd_hist
FROM ({_adjusted_ewm_sql(macd_line_sql(BARS), "macd_line", [9])})"""

EWM_SMOOTHING = join_on_bar_key(
    _recursive_ewm_sql(BARS, "volume", 10, "ewm_recursive"),
    f"""
SELECT ticker, trade_date, mean10 AS ewm_adjusted FROM ({_adjusted_ewm_sql(BARS, "volume", [10])})""",
)

BOLLINGER_BANDS = f"""
SELECT ticker, trade_date, mean AS bb_middle, mean + 2 * sd AS bb_upper, mean - 2 * sd AS bb_lower,
       (bb_upper - bb_lower) / nullif(mean, 0) AS bb_width,
       (close_price - bb_lower) / nullif(bb_upper - bb_lower, 0) AS bb_pctb
FROM (SELECT *, {rolling("avg", "close_price", 20)} AS mean, {rolling_std("close_price", 20)} AS sd
      FROM ({BARS}) {TICKER_WINDOW})"""

_MIDPOINTS = ", ".join(
    f"({rolling('max', 'high_price', n)} + {rolling('min', 'low_price', n)}) / 2 AS mid{n}"
    for n in (9, 26, 52)
)
ICHIMOKU = f"""
SELECT ticker, trade_date, mid9 AS ichimoku_tenkan, mid26 AS ichimoku_kijun,
       lag((mid9 + mid26) / 2, 26) OVER w AS ichimoku_senkoua,
       lag(mid52, 26) OVER w AS ichimoku_senkoub, lead(close_price, 26) OVER w AS ichimoku_chikou
FROM (SELECT *, {_MIDPOINTS} FROM ({BARS}) {TICKER_WINDOW}) {TICKER_WINDOW}"""

STOCHASTIC = f"""
SELECT ticker, trade_date, stoch_k, {rolling("avg", "stoch_k", 3)} AS stoch_d
FROM (SELECT *, {rolling("max", "high_price", 14)} AS top, {rolling("min", "low_price", 14)} AS low,
             (close_price - low) / nullif(top - low, 0) AS stoch_k
      FROM ({BARS}) {TICKER_WINDOW}) {TICKER_WINDOW}"""

BAR_RETURNS = f"""
SELECT ticker, trade_date, {change("c", 1)} AS ret1d, {change("c", 5)} AS ret5d,
       {change("c", 20)} AS ret20d, ret20d AS roc_20, (open_price - p) / nullif(p, 0) AS gap_pct
FROM (SELECT *, {filled("close_price")} AS c, lag(close_price) OVER w AS p
      FROM ({BARS}) {TICKER_WINDOW}) {TICKER_WINDOW}"""

HISTORICAL_VOLATILITY = f"""
SELECT ticker, trade_date, {rolling_std("ret1d", 20)} * sqrt(252) AS hv20
FROM ({BAR_RETURNS}) {TICKER_WINDOW}"""

VWAP = f"""
SELECT ticker, trade_date,
       CASE WHEN amount IS NOT NULL
            THEN sum(amount) OVER w / nullif(sum(volume) OVER w, 0) END AS vwap
FROM (SELECT *, (high_price + low_price + close_price) / 3 * volume AS amount FROM ({BARS}))
{TICKER_WINDOW}"""

AVERAGE_RANGE = f"""
SELECT ticker, trade_date, {rolling("avg", "high_price - low_price", 14)} AS atr14
FROM ({BARS}) {TICKER_WINDOW}"""

_COMPUTED_INDICATORS = join_on_bar_key(
    BARS,
    SMA,
    EMA,
    BOLLINGER_BANDS,
    ICHIMOKU,
    MACD,
    RSI,
    STOCHASTIC,
    BAR_RETURNS,
    HISTORICAL_VOLATILITY,
    VWAP,
    VOLUME_RATIO,
    AVERAGE_RANGE,
)
ALL_INDICATORS = f"""
SELECT *, NULL::DOUBLE AS adx, NULL::DOUBLE AS di_plus, NULL::DOUBLE AS di_minus,
       NULL::DOUBLE AS obv, NULL::DOUBLE AS cmf_20
FROM ({_COMPUTED_INDICATORS})"""

METRICS_DATE_RANGE = f"""
SELECT ticker, trade_date, ma200, ema200, macd_line, vwap, ichimoku_chikou, ret20d
FROM ({join_on_bar_key(SMA, EMA, macd_line_sql(BARS), VWAP, ICHIMOKU, BAR_RETURNS)})
WHERE trade_date BETWEEN DATE '2020-07-01' AND DATE '2020-09-30'"""

ROLLING_STATS = " UNION ALL ".join(f"""(
SELECT ticker, trade_date, {n} AS window_bars, {rolling("avg", "turnover", n)} AS roll_mean,
       {rolling_std("turnover", n)} AS roll_std, {rolling("min", "turnover", n)} AS roll_min,
       {rolling("max", "turnover", n)} AS roll_max
FROM ({BARS}) {TICKER_WINDOW})""" for n in (60, 250))

SERIES_CHANGES = f"""
SELECT ticker, trade_date, lag(volume, 5) OVER w AS back5, lead(volume, 5) OVER w AS ahead5,
       volume - lag(volume) OVER w AS diff1, {change("volume", 5)} AS change5,
       {change("known", 5)} AS change5_filled,
       CASE WHEN volume IS NOT NULL THEN sum(volume) OVER w END AS running_total
FROM (SELECT *, {filled("volume")} AS known FROM ({BARS}) {TICKER_WINDOW}) {TICKER_WINDOW}"""

MONEY_FLOW = f"""
SELECT ticker, trade_date, sum(signed) OVER w AS obv,
       {rolling("sum", "flow", 20)} / nullif({rolling("sum", "volume", 20)}, 0) AS cmf_20
FROM (
  SELECT *, CASE WHEN close_price > lag(close_price) OVER w THEN volume
                 WHEN close_price < lag(close_price) OVER w THEN -volume ELSE 0 END AS signed,
         CASE WHEN high_price = low_price THEN 0
              ELSE volume * (2 * close_price - high_price - low_price) / (high_price - low_price)
         END AS flow
  FROM ({BARS}) WHERE high_price + low_price + close_price + volume IS NOT NULL {TICKER_WINDOW})
{TICKER_WINDOW}"""


def _wilder_smoothing_sql(table: str, columns: list[str], seed_row: int) -> str:
    """Apply Wilder smoothing to ``columns``, seeded with their 14-row mean at ``i = seed_row``."""
    return f"""
WITH RECURSIVE r AS (
  SELECT ticker, max(i) AS i, {", ".join(f"avg({column}) AS {column}" for column in columns)}
  FROM {table} WHERE i BETWEEN {seed_row - 13} AND {seed_row}
  GROUP BY ticker HAVING count(*) = 14
  UNION ALL
  SELECT s.ticker, s.i, {", ".join(f"(13 * r.{column} + s.{column}) / 14" for column in columns)}
  FROM r JOIN {table} s ON s.ticker = r.ticker AND s.i = r.i + 1)
SELECT * FROM r"""


DIRECTIONAL_MOVEMENT = f"""
WITH moves AS MATERIALIZED (
  SELECT ticker, trade_date, row_number() OVER w AS i, lag(close_price) OVER w AS p,
         high_price - lag(high_price) OVER w AS up, lag(low_price) OVER w - low_price AS down,
         greatest(high_price - low_price, abs(high_price - p), abs(low_price - p)) AS span,
         CASE WHEN up - down > 1e-9 AND up > 1e-9 THEN up ELSE 0 END AS plus,
         CASE WHEN down - up > 1e-9 AND down > 1e-9 THEN down ELSE 0 END AS minus
  FROM ({BARS}) WHERE high_price + low_price + close_price IS NOT NULL {TICKER_WINDOW}
), directions AS MATERIALIZED (
  SELECT ticker, i, coalesce(100 * plus / nullif(span, 0), 0) AS di_plus,
         coalesce(100 * minus / nullif(span, 0), 0) AS di_minus,
         coalesce(100 * abs(di_plus - di_minus) / nullif(di_plus + di_minus, 0), 0) AS adx
  FROM ({_wilder_smoothing_sql("moves", ["span", "plus", "minus"], 15)}))
SELECT ticker, trade_date, di_plus, di_minus, smoothed.adx
FROM moves LEFT JOIN directions USING (ticker, i)
LEFT JOIN ({_wilder_smoothing_sql("directions", ["adx"], 28)}) smoothed USING (ticker, i)"""
