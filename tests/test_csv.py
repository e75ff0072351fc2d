"""Tests for CSV ingestion and export layouts. The malformed files are synthetic."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException

from marketlens.layouts import DAILY_METRICS, SNAPSHOT, SNAPSHOT_TEMPLATE
from marketlens.operators.relative import get_sector_members
from marketlens.session import changed_settings
from marketlens.sources import csv_inputs
from marketlens.sources.csv_files import read_csv_path, parse_csv_texts
from marketlens.sources.paths import read_optional_input
from marketlens.sources.tables import read_if_exists
from tests.support import bar_date, table, collect_sorted

HEADERS = {"a": "first", "b": "second"}
CSV_TEXTS = [
    '\ufeff\r\n  \r\nb,extra,"a"\r\n2,x,1\r\n\r\n"4,""5""",, 3 ,too,long\r\n6\r\n',
    'a\n7\n7\n\u3000\n,\n"open,8',
    "A,b\n",
    "",
]
EXPECTED_ROWS = [
    (1, 1, "1", "2"),
    (1, 2, " 3 ", '4,"5"'),
    (1, 3, None, "6"),
    (2, 1, "7", None),
    (2, 2, "7", None),
    (2, 3, None, None),
    (2, 4, "open,8", None),
]


def make_files_df(spark, texts):
    rows = [(file_no, f"{file_no}.csv", text) for file_no, text in enumerate(texts, 1)]
    return table(spark, "price_files", rows)


def write_files(directory: Path, texts) -> str:
    for file_no, text in enumerate(texts, 1):
        (directory / f"{file_no} 报表 5%+a.csv").write_bytes(text.encode())
    return str(directory)


def test_each_file_is_parsed_with_its_own_header(spark):
    parsed_df = parse_csv_texts(make_files_df(spark, [*CSV_TEXTS, None]), HEADERS)
    assert collect_sorted(parsed_df.drop("file_name")) == EXPECTED_ROWS


def test_directory_input_matches_file_table_input(spark, tmp_path):
    parsed_df = read_csv_path(spark, write_files(tmp_path, CSV_TEXTS), HEADERS)
    assert collect_sorted(parsed_df.drop("file_name")) == EXPECTED_ROWS


def test_row_numbers_are_preserved_across_chunks_and_splits(spark, tmp_path):
    text = "b,a\n" + "".join(f"x,{row_no}\n\n" for row_no in range(1, 2501))
    expected = [(row_no, str(row_no)) for row_no in range(1, 2501)]
    parsed_df = parse_csv_texts(make_files_df(spark, [text]), HEADERS)
    assert collect_sorted(parsed_df["row_no", "first"]) == expected
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        parsed_df = read_csv_path(spark, write_files(tmp_path, [text]), HEADERS)
        assert collect_sorted(parsed_df["row_no", "first"]) == expected


def test_read_prices_casts_columns_and_nulls_invalid_values(spark):
    text = "Close,Date,Ticker\n 1.5 ,2018-10-08,007.SH\n--,2018-13-01, x\n"
    prices_df = csv_inputs.read_prices(spark, make_files_df(spark, [text]))
    assert collect_sorted(
        prices_df["row_no", "ticker", "trade_date", "close_price", "volume"]
    ) == [
        (1, "007.SH", date(2018, 10, 8), 1.5, None),
        (2, " x", None, None, None),
    ]


def test_sector_map_keeps_last_row_per_ticker(spark, tmp_path):
    texts = [
        "Ticker,Sector\n01.SZ,银行\n02.SZ,地产\n01.SZ,保险\n",
        "Sector,Ticker\n白酒,02.SZ\n",
    ]
    sector_map_df = csv_inputs.read_ticker_list(spark, write_files(tmp_path, texts))
    assert collect_sorted(get_sector_members(sector_map_df)) == [
        ("01.SZ", "保险"),
        ("02.SZ", "白酒"),
    ]


def test_ticker_list_supports_multiline_quoted_fields_across_splits(spark, tmp_path):
    names = [
        "Acme\nHoldings",
        'say "hi",\r\n\n \nbye\r',
        "\n",
        "long\n" * 900,
        "plain",
    ] * 20
    records = [(f"{i}.SH", name, "Bank") for i, name in enumerate(names)]
    with (tmp_path / "list.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([("Ticker", "Name", "Sector"), (), *records])
    files_df = make_files_df(spark, [(tmp_path / "list.csv").read_bytes().decode()])
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        for source in (str(tmp_path), files_df):
            tickers_df = csv_inputs.read_ticker_list(spark, source)
            assert [row[1:] for row in collect_sorted(tickers_df)] == records


def test_multiline_read_checkpoints_only_one_row_per_split(
    spark, tmp_path, monkeypatch
):
    csv_body = "".join(f'"{row_no}\n\n",x,{row_no}\n\n' for row_no in range(1, 901))
    path = write_files(
        tmp_path, ["\n \n", "\n" * 2500 + f'b,"two\nlines",a\n{csv_body}', "a\n7"]
    )
    df_class, row_counts = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: row_counts.append(df.count()) or original_checkpoint(df),
    )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = collect_sorted(
            read_csv_path(spark, path, HEADERS, multiline=True).drop("file_name")
        )
    assert rows == [
        *((1, n, f"{n}", f"{n}\n\n") for n in range(1, 901)),
        (2, 1, "7", None),
    ]
    assert max(row_counts) < 20


def test_ticker_list_raises_on_stray_quote(spark, tmp_path):
    path = write_files(
        tmp_path, ['Ticker,Name\n1.SH,5" Disks\n2.SH,Bank\n3.SH,8" Disks\n']
    )
    with pytest.raises(PySparkException, match="stray quote"):
        csv_inputs.read_ticker_list(spark, path).collect()


def test_vendor_code_is_read_from_column_partition_directory_or_file_name(
    spark, tmp_path
):
    (tmp_path / "code=002").mkdir()
    (tmp_path / "001.SZ.csv").write_text("收盘,振幅,日期\n9.5,1,2020-01-02\n", "utf-8")
    (tmp_path / "code=002" / "day.csv").write_text("日期,收盘\n2020-01-02,8\n", "utf-8")
    (tmp_path / "mixed.csv").write_text("code,日期,收盘\n003,2020-01-02,7\n", "utf-8")
    vendor_df = csv_inputs.read_vendor_files(spark, str(tmp_path))
    assert collect_sorted(vendor_df["code", "close_text"]) == [
        ("001", "9.5"),
        ("002", "8"),
        ("003", "7"),
    ]


def test_optional_input_is_none_only_for_missing_path(spark, tmp_path):
    for path in (None, f"{tmp_path}/none.csv", f"{tmp_path}/none.parquet"):
        assert read_optional_input(spark, path, "index_closes") is None
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        read_if_exists(lambda: spark.read.parquet(str(tmp_path)))


def test_export_headers_are_in_expected_order():
    assert ",".join(DAILY_METRICS.headers) == (
        "Ticker,Date,Open,High,Low,Close,AdjClose,Volume,Turnover,MA20,MA50,MA200,EMA20,EMA50,"
        "EMA200,BB_Middle,BB_Upper,BB_Lower,BB_Width,BB_PctB,Ichimoku_Tenkan,Ichimoku_Kijun,"
        "Ichimoku_SenkouA,Ichimoku_SenkouB,Ichimoku_Chikou,MACD_Line,MACD_Signal,MACD_Hist,RSI14,"
        "Stoch_K,Stoch_D,ROC_20,ADX,DI_Plus,DI_Minus,ATR14,HV20,Gap_Pct,VWAP,OBV,CMF_20,AvgVol20,"
        "VolumeRatio20,Ret1D,Ret5D,Ret20D,RelToSector20D,RelToBenchmark20D,"
        "GoldenCross_ShortOverLong,DeathCross_ShortUnderLong,BB_Breakout_Upper,BB_Breakdown_Lower,"
        "MACD_AboveZero,MACD_BullCross,MACD_BearCross,RSI_BullRange,RSI_BearRange,"
        "RSI_Divergence_Flag,ATR_Breakout_Flag,Vol_Expansion_Flag,Radar_Pass,Tech_Confirm,"
        "Buy_Signal,Signal_Light,Radar_Score"
    )
    assert ",".join(SNAPSHOT_TEMPLATE.headers) == (
        "Ticker,Name,Sector,Close,MA50,MA200,RSI14,AvgVol20,Volume,VolumeRatio20,RelToSector20D,"
        "RelToBenchmark20D,Radar_Pass,Tech_Confirm,Buy_Signal,Suggest_Action,Signal_Light,"
        "Radar_Score,Data_Updated_At,Status"
    )
    assert ",".join(SNAPSHOT.headers) == (
        "Ticker,Close,MA50,MA200,RSI14,AvgVol20,Volume,VolumeRatio20,RelToSector20D,"
        "RelToBenchmark20D,Radar_Pass,Tech_Confirm,Buy_Signal,Signal_Light,Radar_Score"
    )
