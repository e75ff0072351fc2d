"""DuckDB SQL for the cleaned inputs shared by the other queries."""

from marketlens.schemas import BAR_VALUE_COLUMNS


def finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def rolling(agg_func: str, expr: str, length: int) -> str:
    """Aggregate the last ``length`` rows of window ``w``; NULL unless all ``length`` are non-null."""
    over_clause = f"OVER (w ROWS {length - 1} PRECEDING)"
    return f"CASE WHEN count({expr}) {over_clause} = {length} THEN {agg_func}({expr}) {over_clause} END"


def rolling_std(expr: str, length: int) -> str:
    is_constant = f"{rolling('min', expr, length)} = {rolling('max', expr, length)}"
    return f"CASE WHEN {is_constant} THEN 0 ELSE {rolling('stddev_samp', expr, length)} END"


def filled(expr: str) -> str:
    return f"last_value({expr} IGNORE NULLS) OVER w"


def change(expr: str, periods: int) -> str:
    return f"({expr} / nullif(lag({expr}, {periods}) OVER w, 0) - 1)"


def deduplicated_bars_sql(order_by: str) -> str:
    """Deduplicate prices on ticker and trade date, keeping the first row by ``order_by``."""
    return f"""
SELECT ticker, trade_date, load_id, {", ".join(f"{finite_or_null(name)} AS {name}" for name in BAR_VALUE_COLUMNS)}
FROM prices WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY {order_by}) = 1"""


TICKER_WINDOW = "WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)"

BARS = deduplicated_bars_sql("load_id DESC")

SECTORS = """
SELECT ticker, sector FROM sector_map WHERE ticker IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY line_no DESC) = 1"""

LISTINGS = """
SELECT ticker, stock_name, sector FROM universe WHERE ticker IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY line_no DESC) = 1"""

INDEX_CLOSES = f"""
SELECT symbol, trade_date, {finite_or_null("close_price")} AS bench_close FROM index_closes
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_id DESC) = 1"""

BENCHMARK_CLOSES = (
    f"SELECT trade_date, bench_close FROM ({INDEX_CLOSES}) WHERE symbol = 'BROAD'"
)

DAILY_RETURNS = f"""
SELECT ticker, trade_date, close_price / previous - 1 AS r
FROM (SELECT *, lag(close_price) OVER w AS previous FROM ({BARS}) {TICKER_WINDOW})
WHERE close_price > 0 AND previous > 0"""
