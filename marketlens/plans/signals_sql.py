"""DuckDB statements for the signal queries."""

from marketlens.plans.indicators_sql import (
    AVERAGE_RANGE,
    BOLLINGER_BANDS,
    MACD,
    SMA,
    VOLUME_RATIO,
    macd_line_sql,
    rsi_sql,
    join_on_bar_key,
    sma_sql,
    volume_ratio_sql,
)
from marketlens.plans.inputs_sql import BARS, BENCHMARK_CLOSES, TICKER_WINDOW, rolling
from marketlens.plans.strength_sql import (
    REL_TO_BENCHMARK,
    build_benchmark_strength_sql,
    build_sector_strength_sql,
)


def _flag_sql(condition: str) -> str:
    return f"coalesce({condition}, false)::INT"


def build_verdict_sql(indicators: str) -> str:
    """Build SQL that adds the signal flags, radar score and verdict to the ``indicators`` query."""
    return f"""
SELECT *, {_flag_sql("ma50 - ma200 > 1e-9")} AS goldencross_shortoverlong,
       {_flag_sql("macd_line > 1e-9")} AS macd_abovezero,
       {_flag_sql("rsi14 >= 48 - 1e-9")} AS rsi_bullrange,
       {_flag_sql("rsi14 <= 45 + 1e-9")} AS rsi_bearrange,
       {_flag_sql("volumeratio20 >= 1.2 - 1e-9")} AS vol_expansion_flag,
       {_flag_sql("reltosector20d > 1e-9")} AS beats_sector,
       {_flag_sql("reltosector20d > 1e-9 OR reltobenchmark20d > 1e-9")} AS radar_pass,
       {_flag_sql("close_price - ma50 > 1e-9 AND close_price - ma200 > 1e-9")}
         * rsi_bullrange * vol_expansion_flag AS tech_confirm,
       20 * tech_confirm + 20 * radar_pass + 15 * macd_abovezero + 15 * goldencross_shortoverlong
         + 10 * rsi_bullrange + 10 * vol_expansion_flag + 10 * beats_sector AS radar_score,
       ['AVOID', 'WATCH', 'BUY'][1 + radar_pass * (1 + tech_confirm)] AS buy_signal,
       ['🔴', '🟡', '🟢'][1 + radar_pass * (1 + tech_confirm)] AS signal_light
FROM ({indicators})"""


def build_radar_inputs_sql(bars: str, closes: str = BENCHMARK_CLOSES) -> str:
    """Build SQL that joins the bars to every indicator required for the verdict."""
    radar_bars = "SELECT * FROM radar_bars"
    indicators = [
        sma_sql(radar_bars),
        rsi_sql(radar_bars),
        volume_ratio_sql(radar_bars),
        macd_line_sql(radar_bars),
    ]
    strengths = [
        build_sector_strength_sql(radar_bars),
        build_benchmark_strength_sql(radar_bars, closes),
    ]
    return f"WITH radar_bars AS MATERIALIZED ({bars}) {join_on_bar_key(radar_bars, *indicators, *strengths)}"


RADAR = build_verdict_sql(build_radar_inputs_sql(BARS))

RADAR_VERDICT = f"""
SELECT ticker, trade_date, close_price, radar_pass, tech_confirm, radar_score, buy_signal,
       signal_light
FROM ({RADAR})"""

TECH_CONFIRM = f"""
SELECT ticker, trade_date, rsi_bullrange, rsi_bearrange, vol_expansion_flag, tech_confirm
FROM ({RADAR})"""

MA_REGIME = f"""
SELECT ticker, trade_date, ma50, ma200,
       {_flag_sql("ma50 - ma200 > 1e-9")} AS goldencross_shortoverlong,
       {_flag_sql("ma200 - ma50 > 1e-9")} AS deathcross_shortunderlong
FROM ({SMA})"""

MA_CROSS_EVENTS = f"""
SELECT ticker, trade_date, CASE WHEN ma50 > ma200 THEN 'golden' ELSE 'death' END AS cross_kind,
       ma50, ma200
FROM ({SMA}) WHERE abs(ma50 - ma200) > 1e-9 {TICKER_WINDOW}
QUALIFY (ma50 > ma200) != lag(ma50 > ma200) OVER w"""

BOLLINGER_BREAKS = f"""
SELECT ticker, trade_date, {_flag_sql("close_price - bb_upper > 1e-9")} AS bb_breakout_upper,
       {_flag_sql("bb_lower - close_price > 1e-9")} AS bb_breakdown_lower
FROM ({join_on_bar_key(BARS, BOLLINGER_BANDS)})"""

MACD_SIGNALS = f"""
SELECT ticker, trade_date, {_flag_sql("macd_line > 1e-9")} AS macd_abovezero,
       {_flag_sql("macd_hist > 1e-9 AND lag(macd_hist) OVER w <= 1e-9")} AS macd_bullcross,
       {_flag_sql("macd_hist < -1e-9 AND lag(macd_hist) OVER w >= -1e-9")} AS macd_bearcross
FROM ({MACD}) {TICKER_WINDOW}"""

ATR_BREAKOUT = f"""
SELECT *, {_flag_sql(f"atr14 >= 1.5 * {rolling('avg', 'atr14', 20)} - 1e-9")} AS atr_breakout_flag
FROM ({AVERAGE_RANGE}) {TICKER_WINDOW}"""

COMPOSITE_SIGNALS = join_on_bar_key(
    f"""
SELECT ticker, trade_date, rsi_bullrange, rsi_bearrange, 0 AS rsi_divergence_flag,
       vol_expansion_flag, radar_pass, tech_confirm, buy_signal, signal_light, radar_score
FROM ({RADAR})""",
    f"SELECT * EXCLUDE (ma50, ma200) FROM ({MA_REGIME})",
    f"SELECT * EXCLUDE (atr14) FROM ({ATR_BREAKOUT})",
    BOLLINGER_BREAKS,
    MACD_SIGNALS,
)

_DEFAULTED_INDICATORS = f"""
SELECT ticker, trade_date, close_price, ma50, volumeratio20, reltobenchmark20d,
       0 AS ma200, 0 AS macd_line, 0 AS reltosector20d, 50 AS rsi14
FROM ({join_on_bar_key(BARS, SMA, VOLUME_RATIO, REL_TO_BENCHMARK)})"""

SIGNALS_WITH_DEFAULTS = f"""
SELECT ticker, trade_date, goldencross_shortoverlong,
       {_flag_sql("ma50 < -1e-9")} AS deathcross_shortunderlong, 0 AS bb_breakout_upper,
       {_flag_sql("close_price < -1e-9")} AS bb_breakdown_lower, macd_abovezero, 0 AS macd_bullcross,
       0 AS macd_bearcross, rsi_bullrange, rsi_bearrange, 0 AS rsi_divergence_flag,
       0 AS atr_breakout_flag, vol_expansion_flag, radar_pass, tech_confirm, buy_signal,
       signal_light, radar_score
FROM ({build_verdict_sql(_DEFAULTED_INDICATORS)})"""

RADAR_CUSTOM_RULES = f"""
WITH stepped AS (
  SELECT *, close_price - lag(close_price) OVER w AS step FROM ({RADAR}) {TICKER_WINDOW}
), measured AS (
  SELECT ticker, trade_date, close_price, radar_pass, macd_abovezero, beats_sector,
         {rolling("avg", "close_price", 20)} AS short, {rolling("avg", "close_price", 60)} AS long,
         100 - 100 / (1 + {rolling("avg", "(abs(step) + step) / 2", 9)}
                        / nullif({rolling("avg", "(abs(step) - step) / 2", 9)}, 0)) AS rsi,
         volume / nullif({rolling("avg", "volume", 10)}, 0) AS ratio
  FROM stepped {TICKER_WINDOW}
), flagged AS (
  SELECT *, {_flag_sql("rsi >= 55 - 1e-9")} AS bullish, {_flag_sql("ratio >= 1.5 - 1e-9")} AS expanding,
         {_flag_sql("close_price - short > 1e-9 AND close_price - long > 1e-9")}
           * bullish * expanding AS tech_confirm
  FROM measured)
SELECT ticker, trade_date, tech_confirm,
       least(100, greatest(0, 40 * tech_confirm + 30 * radar_pass + 20 * macd_abovezero
         + 20 * {_flag_sql("short - long > 1e-9")} + 15 * bullish + 15 * beats_sector
         - 25 * expanding)) AS radar_score,
       ['AVOID', 'WATCH', 'BUY'][1 + radar_pass * (1 + tech_confirm)] AS buy_signal
FROM flagged"""
