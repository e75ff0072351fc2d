"""Shared test helpers: test data builders, DuckDB reference queries and result assertions."""

import math
import os
from collections.abc import Sequence
from datetime import date, datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlens.schemas import TABLE_SCHEMAS
from marketlens.session import build_session
from marketlens.sources.tables import create_local_df, table_path

FIRST_DAY = date(2020, 1, 1)


def create_local_session() -> SparkSession:
    session = build_session(
        "marketlens tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def bar_date(bar_no: int) -> date:
    """Return the date of bar ``bar_no`` (1-based) in a daily series with no gaps."""
    return FIRST_DAY + timedelta(bar_no - 1)


def make_price_row(
    load_id: int,
    ticker: str | None,
    bar_no: int | None,
    close: float | None,
    **overrides,
):
    """Build a price log row. Other prices are derived from the close unless set in ``overrides``."""

    def offset_close(offset: float) -> float | None:
        return None if close is None else close + offset

    return {
        "load_id": load_id,
        "ticker": ticker,
        "trade_date": None if bar_no is None else bar_date(bar_no),
        "open_price": offset_close(-0.5),
        "high_price": offset_close(1.0),
        "low_price": offset_close(-1.0),
        "close_price": offset_close(0.0),
        "adj_close": offset_close(0.0),
        "volume": 1000.0,
        "turnover": 1e6,
        "loaded_at": datetime.combine(bar_date(bar_no or 1), datetime.min.time())
        + timedelta(hours=8),
    } | overrides


def make_price_rows(
    ticker: str, closes: Sequence[float | None], first_load: int = 0, **overrides
):
    return [
        make_price_row(first_load + bar_no, ticker, bar_no, close, **overrides)
        for bar_no, close in enumerate(closes, 1)
    ]


def table(
    spark: SparkSession, table_name: str, rows: Sequence[dict | tuple]
) -> DataFrame:
    """Create a DataFrame with the schema of an input table, filling omitted columns with null."""
    columns = StructType.fromDDL(TABLE_SCHEMAS[table_name]).names
    records = (
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    )
    return create_local_df(
        spark,
        (tuple(map(row.get, columns)) for row in records),
        TABLE_SCHEMAS[table_name],
    )


def make_bars(spark: SparkSession, **closes: Sequence[float | None]) -> DataFrame:
    """Create a bars DataFrame from each ticker's close prices."""
    rows = [
        row
        for ticker, series in closes.items()
        for row in make_price_rows(ticker, series)
    ]
    return table(spark, "prices", rows).drop("load_id", "loaded_at")


def by_ticker(df: DataFrame) -> dict[str, dict[str, list]]:
    """Collect a DataFrame as ``{ticker: {column: values}}``, with values in date order."""
    series: dict[str, dict[str, list]] = {}
    for row in df.toArrow().sort_by("trade_date").to_pylist():
        for column, value in row.items():
            series.setdefault(row["ticker"], {}).setdefault(column, []).append(value)
    return series


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(x is not None, x) for x in row]
    )


def scanned(df: DataFrame, metric: str, path_filter: str = "") -> int:
    """Run a query and sum ``metric`` over the file scans whose path contains ``path_filter``."""

    def sum_metric(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_metric(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_metric(node.plan())
        if node_type == "FileSourceScanExec":
            matches_path = (
                path_filter in node.relation().location().rootPaths().toString()
            )
            return matches_path * node.metrics().apply(metric).value()
        return sum(
            sum_metric(node.children().apply(n)) for n in range(node.children().size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = table_path(data_dir, table_name)
            file_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
            if os.path.exists(path):
                connection.read_parquet(file_glob).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match in any order, with a 1e-9 tolerance for floats."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(
        expected.column_names
    ), actual.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sort_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)

    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(actual_col.type):
            both_null = (
                actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
            )
            matches = both_null | np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-9
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                bool,
            )
        if not matches.all():
            first_mismatch = int(np.argmin(matches))
            raise AssertionError(
                f"{name} differs in {np.sum(~matches)} rows, first {actual_col[first_mismatch]} instead of"
                f" {expected_col[first_mismatch]} in {actual.slice(first_mismatch, 1).to_pylist()}"
            )


def assert_close(actual: Sequence, expected: Sequence) -> None:
    """Assert that two sequences match within 1e-9 and have None at the same positions."""
    assert len(actual) == len(expected)
    for row_no, (actual_value, expected_value) in enumerate(zip(actual, expected), 1):
        if actual_value is None or expected_value is None:
            is_match = actual_value is expected_value
        else:
            is_match = math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-9
            )
        assert is_match, f"row {row_no}: {actual_value} instead of {expected_value}"
