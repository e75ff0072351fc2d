"""Tests for the publishing jobs and their CLI. All vendor rows are synthetic."""

from pathlib import Path

import pytest

from marketlens import cli
from marketlens.jobs import loads, screen
from marketlens.operators.indicators import returns
from marketlens.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    get_data_dir,
    table,
    collect_sorted,
)

VENDOR_SCHEMA = """
    load_id BIGINT, code STRING, `日期` STRING, `收盘` STRING, `开盘` STRING, `最高` STRING,
    `最低` STRING, `成交量` STRING, `成交额` STRING, `振幅` STRING"""


def make_vendor_df(spark, rows):
    """Create a DataFrame with the vendor's column names from (load_id, code, date, close) rows."""
    return create_local_df(spark, [(*row, *["1"] * 6) for row in rows], VENDOR_SCHEMA)


def make_universe_df(spark, *tickers):
    return table(spark, "universe", list(enumerate(tickers)))


def write(path: Path, *lines: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines), "utf-8")
    return str(path)


def test_screen_command_publishes_three_tables(spark, tmp_path):
    write(tmp_path / "in" / "empty.csv")
    write(
        tmp_path / "in" / "q1.csv",
        "name,rsi,technical_reasons",
        "𠮷野家控股,71,\"['a', 'b']\"",
    )
    assert (
        cli.main(["screen", "--reports", f"{tmp_path}/in", "--output", str(tmp_path)])
        == 0
    )

    def read_output(table_name, *columns):
        return collect_sorted(
            spark.read.parquet(f"{tmp_path}/{table_name}").select(*columns)
        )

    assert read_output(screen.SCORECARDS, "rsi_text", "rsi_signal") == [
        ("71.00", "超买")
    ]
    assert read_output(screen.REASON_ITEMS, "reason") == [("",), ("a",), ("b",)]
    assert read_output(screen.CHART_DATA, "short_name", "pb_ratio") == [("𠮷野家控", 0)]


def test_query_command_writes_result(spark, tmp_path):
    data_dir = get_data_dir("sf0.001")
    assert (
        cli.main(["query", "vwap", "--data", data_dir, "--output", str(tmp_path)]) == 0
    )
    output_df = spark.read.parquet(f"{tmp_path}/vwap")
    assert_same_rows(output_df, cli.discover_queries()["vwap"](spark, data_dir))
