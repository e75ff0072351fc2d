"""Column names and schemas of the input tables."""

BAR_KEY = ("ticker", "trade_date")
BAR_VALUE_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adj_close",
    "volume",
    "turnover",
)

# Maps the vendor's CSV headers to raw string columns.
VENDOR_HEADERS = {
    "日期": "date_text",
    "开盘": "open_text",
    "收盘": "close_text",
    "最高": "high_text",
    "最低": "low_text",
    "成交量": "volume_text",
    "成交额": "turnover_text",
}

# The numeric columns of a valuation report.
SCREEN_METRIC_COLUMNS = (
    "current_price",
    "rsi",
    "pe_ratio",
    "pb_ratio",
    "roe",
    "max_drawdown",
    "technical_score",
    "fundamental_score",
    "total_score",
)
SCREEN_REASON_COLUMNS = ("technical_reasons", "fundamental_reasons")


def _typed(names, data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


def _build_load_log_schema(columns: str) -> str:
    """Build an append-only log schema. A higher load_id is newer; equal IDs are duplicates."""
    return f"load_id BIGINT, {columns}, loaded_at TIMESTAMP_NTZ"


_VENDOR_LOG_SCHEMA = _build_load_log_schema(
    _typed(["code", *VENDOR_HEADERS.values()], "STRING")
)
_RAW_SCREEN_SCHEMA = _typed(
    ["symbol", "stock_name", *SCREEN_METRIC_COLUMNS, *SCREEN_REASON_COLUMNS], "STRING"
)
_CSV_FILES_SCHEMA = "file_id BIGINT, file_name STRING, csv_text STRING"

TABLE_SCHEMAS = {
    "prices": _build_load_log_schema(
        f"ticker STRING, trade_date DATE, {_typed(BAR_VALUE_COLUMNS, 'DOUBLE')}"
    ),
    "index_closes": _build_load_log_schema(
        "symbol STRING, trade_date DATE, close_price DOUBLE"
    ),
    "vendor_bars": _VENDOR_LOG_SCHEMA,
    "vendor_index_bars": _VENDOR_LOG_SCHEMA,
    "universe": "line_no BIGINT, ticker STRING, stock_name STRING, sector STRING",
    "sector_map": "line_no BIGINT, ticker STRING, sector STRING",
    "screen_rows": f"line_no BIGINT, report_date DATE, {_RAW_SCREEN_SCHEMA}",
    "screen_files": _CSV_FILES_SCHEMA,
    "price_files": _CSV_FILES_SCHEMA,
}
