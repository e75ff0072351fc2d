"""DuckDB statements for the valuation queries."""

from marketlens.plans.inputs_sql import SECTORS
from marketlens.plans.loading_sql import (
    DECIMAL_PATTERN,
    WHITESPACE_PATTERN,
    csv_cell_sql,
    csv_lines_sql,
)
from marketlens.plans.signals_sql import RADAR_VERDICT
from marketlens.schemas import SCREEN_METRIC_COLUMNS


def _parse_metric_sql(text: str) -> str:
    numeric_prefix = (
        f"regexp_extract({text}, '^{WHITESPACE_PATTERN}*({DECIMAL_PATTERN})', 1)"
    )
    return f"coalesce(try_cast({numeric_prefix} AS DOUBLE), 0)"


def _items(text: str) -> str:
    reasons = (
        rf"string_split(regexp_replace(coalesce({text}, ''), '[\[\]'']', '', 'g'), ',')"
    )
    trimmed = f"regexp_replace(piece, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"
    return f"list_transform({reasons}, lambda piece: {trimmed})"


def _add_grades_sql(source: str) -> str:
    return f"""
SELECT *,
  CASE WHEN rsi > 70 THEN '超买' WHEN rsi < 30 THEN '超卖' ELSE '中性' END AS rsi_signal,
  CASE WHEN rsi > 70 THEN '考虑卖出' WHEN rsi < 30 THEN '考虑买入' ELSE '观望' END AS rsi_advice,
  CASE WHEN pe_ratio > 25 THEN '高估' WHEN pe_ratio < 15 THEN '低估' ELSE '合理' END AS pe_signal,
  CASE WHEN pb_ratio > 3 THEN '偏高' WHEN pb_ratio < 1.5 THEN '偏低' ELSE '正常' END AS pb_signal,
  CASE WHEN roe * 100 > 15 THEN '优秀' WHEN roe * 100 > 10 THEN '良好' ELSE '一般' END AS roe_signal,
  CASE WHEN max_drawdown * 100 < -50 THEN '深度回撤' WHEN max_drawdown * 100 < -30 THEN '中度回撤'
       ELSE '轻微回撤' END AS drawdown_signal
FROM ({source})"""


def _signal_color_sql(signal: str) -> str:
    return f"""
CASE WHEN {signal} IN ('超买', '高估', '偏高', '深度回撤') THEN 'red'
     WHEN {signal} IN ('超卖', '低估', '偏低', '优秀', '轻微回撤') THEN 'green'
     WHEN {signal} IN ('合理', '正常', '良好') THEN 'blue'
     WHEN {signal} = '中度回撤' THEN 'yellow' ELSE 'gray' END"""


def _format_fixed_sql(value: str) -> str:
    """Format to two decimals, offsetting ties away from zero because printf rounds half to even."""
    tie_offset = (
        f"CASE WHEN abs({value}) * 8 % 2 = 1 THEN sign({value}) * 1e-3 ELSE 0 END"
    )
    return f"printf('%.2f', {value} + {tie_offset})"


def _format_compact_sql(value: str) -> str:
    return rf"regexp_replace(({value} + 0e0)::TEXT, '\.0$', '')"


_MEASURES = ("rsi", "pe", "pb", "roe", "drawdown")
_SIGNAL_COLUMNS = ", ".join(f"{measure}_signal" for measure in _MEASURES)

_PARSED_SCREEN_ROWS = f"""
SELECT * REPLACE ({", ".join(f"{_parse_metric_sql(name)} AS {name}" for name in SCREEN_METRIC_COLUMNS)})
FROM screen_rows"""

_DEDUPED_SCREEN_ROWS = f"""
SELECT *, count(*) OVER stock AS line_count FROM ({_PARSED_SCREEN_ROWS}) WHERE symbol IS NOT NULL
WINDOW stock AS (PARTITION BY report_date, symbol) QUALIFY line_no = min(line_no) OVER stock"""

SCAN_SCREEN_CSV = f"""
SELECT file_id, row_no, {csv_cell_sql("symbol")} AS symbol, {csv_cell_sql("name")} AS stock_name,
       {", ".join(f"{_parse_metric_sql(csv_cell_sql(name))} AS {name}" for name in SCREEN_METRIC_COLUMNS)},
       {csv_cell_sql("technical_reasons")} AS technical_reasons,
       {csv_cell_sql("fundamental_reasons")} AS fundamental_reasons
FROM ({csv_lines_sql("screen_files")})"""

SCREEN_REPORT = f"""
SELECT file_id, row_no, symbol, stock_name, total_score, {_SIGNAL_COLUMNS}, rsi_advice,
       {_items("technical_reasons")} AS technical_items,
       {_items("fundamental_reasons")} AS fundamental_items
FROM ({_add_grades_sql(SCAN_SCREEN_CSV)})"""

VALUATION_GRADES = f"""
SELECT line_no, symbol, {_SIGNAL_COLUMNS}, rsi_advice,
       {", ".join(f"{_signal_color_sql(measure + '_signal')} AS {measure}_tone" for measure in _MEASURES)}
FROM ({_add_grades_sql(_PARSED_SCREEN_ROWS)})"""

STOCK_SCORECARD = f"""
SELECT line_no, concat(symbol, ' - ', stock_name) AS stock_label,
       '¥' || {_format_fixed_sql("current_price")} AS price_text, {_format_fixed_sql("rsi")} AS rsi_text,
       {_format_fixed_sql("pe_ratio")} AS pe_text, {_format_fixed_sql("pb_ratio")} AS pb_text,
       {_format_fixed_sql("roe * 100")} || '%' AS roe_text,
       {_format_fixed_sql("max_drawdown * 100")} || '%' AS drawdown_text,
       {_format_compact_sql("technical_score")} || '/10' AS technical_text,
       {_format_compact_sql("fundamental_score")} || '/10' AS fundamental_text,
       {_format_compact_sql("total_score")} || '/20' AS total_text
FROM ({_PARSED_SCREEN_ROWS})"""

REASON_REPORT = " UNION ALL ".join(
    f"""
SELECT line_no, symbol, '{category}' AS side, generate_subscripts(items, 1)::INT AS item_no,
       unnest(items) AS reason
FROM (SELECT *, {_items(f"{category}_reasons")} AS items FROM screen_rows)"""
    for category in ("technical", "fundamental")
)

SCREEN_CHART_DATA = f"""
SELECT line_no, report_date, left(stock_name, 4) AS short_name, current_price, rsi, pe_ratio,
       pb_ratio, technical_score, fundamental_score, total_score,
       70 AS overbought_line, 30 AS oversold_line
FROM ({_PARSED_SCREEN_ROWS})"""

LOOKUP_SYMBOL = f"""
SELECT report_date, symbol, line_no, stock_name, total_score, line_count,
       line_no IN (SELECT min(line_no) FROM screen_rows GROUP BY report_date) AS is_default
FROM ({_DEDUPED_SCREEN_ROWS})"""

REASON_FREQUENCIES = f"""
SELECT *, rank() OVER (PARTITION BY side ORDER BY line_count DESC)::INT AS reason_rank
FROM (SELECT side, reason, count(*) AS mention_count, count(DISTINCT line_no) AS line_count,
             count(DISTINCT symbol) AS symbol_count
      FROM ({REASON_REPORT}) WHERE reason != '' GROUP BY ALL)"""

SECTOR_VALUATION = f"""
SELECT report_date, sector, count(*) AS stock_count,
       count(*) FILTER (pe_ratio < 15) AS undervalued_count,
       count(*) FILTER (pe_ratio > 25) AS overvalued_count,
       median(pe_ratio) FILTER (pe_ratio > 0) AS median_pe,
       median(pb_ratio) FILTER (pb_ratio > 0) AS median_pb, avg(total_score) AS mean_total_score
FROM ({_DEDUPED_SCREEN_ROWS}) JOIN ({SECTORS}) ON symbol = ticker WHERE sector IS NOT NULL GROUP BY ALL"""

SCREEN_GRADE_CHANGES = f"""
SELECT symbol, report_date, measure_name, lag(report_date) OVER w AS previous_date,
       lag(new_signal) OVER w AS old_signal, new_signal
FROM (SELECT *, unnest({list(_MEASURES)}) AS measure_name, unnest([{_SIGNAL_COLUMNS}]) AS new_signal
      FROM ({_add_grades_sql(_DEDUPED_SCREEN_ROWS)}))
WINDOW w AS (PARTITION BY symbol, measure_name ORDER BY report_date)
QUALIFY old_signal != new_signal"""

SCREEN_WITH_SIGNALS = f"""
SELECT line_no, symbol, report_date, pe_signal, roe_signal, trade_date, close_price, buy_signal,
       radar_score
FROM ({_add_grades_sql(_PARSED_SCREEN_ROWS)}) ASOF LEFT JOIN ({RADAR_VERDICT})
ON symbol = ticker AND report_date >= trade_date"""
