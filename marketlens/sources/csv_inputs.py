"""Read user-supplied and vendor CSV files into typed tables.

Each reader takes a :data:`CsvSource`: a file or directory path, or a DataFrame of whole files.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.literals import string
from marketlens.functions.text import parse_date, parse_number
from marketlens.layouts import BENCHMARKS, PRICES, CsvLayout
from marketlens.operators.screen import with_parsed_metrics
from marketlens.schemas import (
    SCREEN_METRIC_COLUMNS,
    SCREEN_REASON_COLUMNS,
    VENDOR_HEADERS,
)
from marketlens.sources.csv_files import read_csv_path, parse_csv_texts

CsvSource = str | DataFrame

# Supports a trillion rows in each of eight million files.
_ROW_NUMBER_BITS = 40
_CODE_PARTITION_PATTERN = string(r"/code=([^/]+)/")
_FILE_STEM_PATTERN = string(r"/([^/.]+)[^/]*\z")


def read_prices(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Read price files, one row per data line. Unparseable dates and numbers become null."""
    return _read_time_series(spark, source, PRICES)


def read_benchmarks(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Read index closes from files with the headers Symbol, Date and Close."""
    return _read_time_series(spark, source, BENCHMARKS)


def read_screens(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Read valuation reports, parsing metrics as numbers and leaving reason lists as strings."""
    identity_mapping = {
        name: name for name in (*SCREEN_METRIC_COLUMNS, *SCREEN_REASON_COLUMNS)
    }
    headers = {"symbol": "symbol", "name": "stock_name", **identity_mapping}
    return with_parsed_metrics(_read_raw_csv(spark, source, headers))


def read_ticker_list(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Read a ticker list or sector map as strings, with ``line_no`` in file and row order."""
    return add_sequence_column(read_list_records(spark, source), "line_no")


def read_list_records(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Read numbered records from spreadsheet-exported lists, whose quoted fields may span lines."""
    headers = {"Ticker": "ticker", "Name": "stock_name", "Sector": "sector"}
    return _read_raw_csv(spark, source, headers, multiline=True)


def read_vendor_files(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Read files with the vendor's headers into a load log of raw string columns.

    A row's code comes from its ``code`` field, falling back to a ``code=...`` partition directory
    in the file path, then to the file name up to the first dot.
    """
    raw_rows = _read_raw_csv(spark, source, {"code": "code", **VENDOR_HEADERS})
    code_fallbacks = [
        f"nullif(regexp_extract(concat('/', file_name), {pattern}, 1), '')"
        for pattern in (_CODE_PARTITION_PATTERN, _FILE_STEM_PATTERN)
    ]
    rows_with_code = raw_rows.selectExpr(
        f"coalesce(code, {', '.join(code_fallbacks)}) AS code", "* EXCEPT (code)"
    )
    return add_sequence_column(rows_with_code, "load_id")


def add_sequence_column(df: DataFrame, column_name: str) -> DataFrame:
    """Replace the file ID, file name and row number with one monotonically increasing column."""
    return df.selectExpr(
        f"file_id * {2**_ROW_NUMBER_BITS} + row_no AS {column_name}",
        "* EXCEPT (file_id, file_name, row_no)",
    )


def _read_raw_csv(
    spark: SparkSession,
    source: CsvSource,
    headers: Mapping[str, str],
    multiline: bool = False,
) -> DataFrame:
    if isinstance(source, DataFrame):
        return parse_csv_texts(source, headers, multiline)
    return read_csv_path(spark, source, headers, multiline)


def _read_time_series(
    spark: SparkSession, source: CsvSource, layout: CsvLayout
) -> DataFrame:
    key_column, date_column, *numeric_columns = layout.columns
    return _read_raw_csv(
        spark, source, dict(zip(layout.headers, layout.columns))
    ).selectExpr(
        "file_id",
        "file_name",
        "row_no",
        key_column,
        f"{parse_date(date_column)} AS {date_column}",
        *(f"{parse_number(column)} AS {column}" for column in numeric_columns),
    )
