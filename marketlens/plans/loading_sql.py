"""DuckDB SQL for the data loading queries."""

from marketlens.layouts import PRICES
from marketlens.plans.inputs_sql import BARS, TICKER_WINDOW
from marketlens.schemas import BAR_VALUE_COLUMNS

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def _parse_number_sql(text_expr: str) -> str:
    cast_expr = f"try_cast(trim({text_expr}, ' ') AS DOUBLE)"
    is_decimal = f"regexp_full_match({text_expr}, ' *{DECIMAL_PATTERN} *')"
    return f"CASE WHEN {is_decimal} AND isfinite({cast_expr}) THEN {cast_expr} END"


def _parse_date_sql(text_expr: str) -> str:
    is_iso_format = rf"regexp_full_match({text_expr}, ' *\d\d\d\d-\d\d-\d\d *')"
    return (
        f"CASE WHEN {is_iso_format} THEN try_cast(trim({text_expr}, ' ') AS DATE) END"
    )


def _with_trade_date_sql(table: str) -> str:
    return f"""
SELECT *, {_parse_date_sql("date_text")} AS trade_date,
       trim(date_text, ' ') != '' AND trade_date IS NULL AS is_bad
FROM {table}"""


def csv_cell_sql(header: str) -> str:
    """Extract the ``header`` field from a :func:`csv_lines_sql` row, or NULL if it is empty."""
    return f"nullif(cells[list_position(headers, '{header}')], '')"


def csv_lines_sql(files_table: str) -> str:
    """Parse a table of whole CSV files into one row per data line, with ``cells`` and ``headers``."""
    return rf"""
WITH texts AS (
  SELECT file_id, list_filter(
    string_split_regex(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n'),
    lambda line: NOT regexp_full_match(line, '{WHITESPACE_PATTERN}*')) AS lines
  FROM {files_table}
), split AS (
  SELECT file_id, generate_subscripts(lines, 1) - 1 AS row_no, list_transform(
    regexp_extract_all(',' || unnest(lines), ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda c: CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END) AS cells
  FROM texts)
SELECT *, first(cells) OVER (PARTITION BY file_id ORDER BY row_no) AS headers
FROM split QUALIFY row_no > 0"""


_IN_PERIOD = "trade_date BETWEEN DATE '2019-01-01' AND DATE '2021-01-29'"

_LISTED_TICKERS = """
SELECT DISTINCT ticker, split_part(ticker, '.', 1) AS code,
       right(ticker, 3) IN ('.SH', '.SZ') AND code != '' AS supported
FROM universe WHERE ticker IS NOT NULL"""

INGEST_REJECTS = f"""
SELECT ticker, CASE WHEN NOT supported THEN 'unsupported' WHEN bad > 0 THEN 'bad_date'
                    WHEN good = 0 THEN 'no_data' END AS reason,
       CASE WHEN reason = 'bad_date' THEN bad ELSE 0 END AS bad_rows
FROM (SELECT ticker, supported, count(DISTINCT load_id) FILTER (is_bad) AS bad,
             count(*) FILTER ({_IN_PERIOD}) AS good
      FROM ({_LISTED_TICKERS}) LEFT JOIN ({_with_trade_date_sql("vendor_bars")}) USING (code) GROUP BY ALL)
WHERE reason IS NOT NULL"""

INGEST_EQUITY_BARS = f"""
SELECT ticker, trade_date, {_parse_number_sql("open_text")} AS open_price,
       {_parse_number_sql("high_text")} AS high_price, {_parse_number_sql("low_text")} AS low_price,
       {_parse_number_sql("close_text")} AS close_price, close_price AS adj_close,
       {_parse_number_sql("volume_text")} AS volume, {_parse_number_sql("turnover_text")} AS turnover
FROM ({_LISTED_TICKERS}) JOIN ({_with_trade_date_sql("vendor_bars")}) USING (code)
WHERE {_IN_PERIOD} AND ticker NOT IN (SELECT ticker FROM ({INGEST_REJECTS}))
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY load_id DESC) = 1"""

INGEST_INDEX_BARS = f"""
WITH named AS (
  SELECT *, CASE code WHEN '0009001' THEN 'WIDE' ELSE code END AS symbol
  FROM ({_with_trade_date_sql("vendor_index_bars")}) WHERE code IS NOT NULL)
SELECT symbol, trade_date, {_parse_number_sql("close_text")} AS close_price FROM named
WHERE trade_date >= DATE '2019-01-01' AND symbol NOT IN (SELECT symbol FROM named WHERE is_bad)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_id DESC) = 1"""

FETCH_REQUESTS = f"""
SELECT ticker, supported, CASE WHEN supported THEN code END AS code,
       CASE WHEN due THEN strftime(first_day, '%Y%m%d') END AS start_text,
       CASE WHEN due THEN '20210129' END AS end_text
FROM (SELECT *, greatest(last_day + 1, DATE '2019-01-01') AS first_day,
             supported AND first_day <= DATE '2021-01-29' AS due
      FROM ({_LISTED_TICKERS})
      LEFT JOIN (SELECT ticker, max(trade_date) AS last_day FROM prices GROUP BY ALL)
      USING (ticker))"""

_PRICE_VALUE_EXPRS = ", ".join(
    f"{_parse_number_sql(csv_cell_sql(header))} AS {name}"
    for header, name in zip(PRICES.headers[2:], BAR_VALUE_COLUMNS)
)
SCAN_PRICES_CSV = f"""
SELECT file_id, row_no, {csv_cell_sql("Ticker")} AS ticker, {_parse_date_sql(csv_cell_sql("Date"))} AS trade_date,
       {_PRICE_VALUE_EXPRS}
FROM ({csv_lines_sql("price_files")})"""

_BAR_VALUES_STRUCT = f"struct_pack({', '.join(BAR_VALUE_COLUMNS)})"
UPSERT_PRICE_HISTORY = f"""
SELECT ticker, trade_date, unnest(coalesce(landed, held)),
       CASE WHEN held IS NULL THEN 'inserted' WHEN landed IS NULL THEN 'kept'
            WHEN landed IS NOT DISTINCT FROM held THEN 'unchanged' ELSE 'updated'
       END AS merge_action
FROM (SELECT ticker, trade_date, {_BAR_VALUES_STRUCT} AS held FROM ({BARS}))
FULL JOIN (SELECT ticker, trade_date, {_BAR_VALUES_STRUCT} AS landed FROM ({INGEST_EQUITY_BARS}))
USING (ticker, trade_date)"""

COMPACT_PRICE_HISTORY = (
    f"SELECT *, row_number() OVER w AS bar_no FROM ({BARS}) {TICKER_WINDOW}"
)
