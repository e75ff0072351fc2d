"""Headers, column order and types of the CSV files that the jobs publish."""

from dataclasses import dataclass

# Daily export headers, in the order that downstream consumers import them.
_BAR_HEADERS = "Ticker Date Open High Low Close AdjClose Volume Turnover".split()
_INDICATOR_HEADERS = """
    MA20 MA50 MA200 EMA20 EMA50 EMA200 BB_Middle BB_Upper BB_Lower BB_Width BB_PctB
    Ichimoku_Tenkan Ichimoku_Kijun Ichimoku_SenkouA Ichimoku_SenkouB Ichimoku_Chikou
    MACD_Line MACD_Signal MACD_Hist RSI14 Stoch_K Stoch_D ROC_20 ADX DI_Plus DI_Minus
    ATR14 HV20 Gap_Pct VWAP OBV CMF_20 AvgVol20 VolumeRatio20 Ret1D Ret5D Ret20D
""".split()
_STRENGTH_HEADERS = "RelToSector20D RelToBenchmark20D".split()
_SIGNAL_HEADERS = """
    GoldenCross_ShortOverLong DeathCross_ShortUnderLong BB_Breakout_Upper BB_Breakdown_Lower
    MACD_AboveZero MACD_BullCross MACD_BearCross RSI_BullRange RSI_BearRange RSI_Divergence_Flag
    ATR_Breakout_Flag Vol_Expansion_Flag Radar_Pass Tech_Confirm Buy_Signal Signal_Light Radar_Score
""".split()

# Headers of the snapshot import template. The plain snapshot omits the two label columns and the
# three blank columns that the consumer fills in.
_TEMPLATE_HEADERS = """
    Ticker Name Sector Close MA50 MA200 RSI14 AvgVol20 Volume VolumeRatio20
    RelToSector20D RelToBenchmark20D Radar_Pass Tech_Confirm Buy_Signal Suggest_Action
    Signal_Light Radar_Score Data_Updated_At Status
""".split()
_LABEL_HEADERS = ["Name", "Sector"]
_BLANK_HEADERS = ["Suggest_Action", "Data_Updated_At", "Status"]

# Column name overrides. All other columns use the lowercased header.
_HEADER_TO_COLUMN = {
    "Date": "trade_date",
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "AdjClose": "adj_close",
    "Name": "stock_name",
}

# Column type overrides. All other columns are DOUBLE.
_HEADER_TYPES = {
    "Date": "DATE",
    **dict.fromkeys(_SIGNAL_HEADERS, "INT"),
    **dict.fromkeys(["Ticker", "Symbol", "Buy_Signal", "Signal_Light"], "STRING"),
    **dict.fromkeys(_LABEL_HEADERS + _BLANK_HEADERS, "STRING"),
}


def _to_column_names(headers) -> tuple[str, ...]:
    return tuple(_HEADER_TO_COLUMN.get(header, header.lower()) for header in headers)


@dataclass(frozen=True)
class CsvLayout:
    """The file name, headers and sort order of a published CSV table."""

    file_name: str
    headers: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return _to_column_names(self.headers)

    @property
    def schema(self) -> str:
        return self._typed(self.columns)

    @property
    def file_schema(self) -> str:
        return self._typed(self.headers)

    def _typed(self, names: tuple[str, ...]) -> str:
        types = (_HEADER_TYPES.get(header, "DOUBLE") for header in self.headers)
        return ", ".join(f"{name} {data_type}" for name, data_type in zip(names, types))


INDICATOR_COLUMNS = _to_column_names(_INDICATOR_HEADERS)
STRENGTH_COLUMNS = _to_column_names(_STRENGTH_HEADERS)
SIGNAL_COLUMNS = _to_column_names(_SIGNAL_HEADERS)
METRIC_COLUMNS = INDICATOR_COLUMNS + STRENGTH_COLUMNS + SIGNAL_COLUMNS
BLANK_COLUMNS = _to_column_names(_BLANK_HEADERS)

PRICES = CsvLayout("prices.csv", tuple(_BAR_HEADERS), ("ticker", "trade_date"))
BENCHMARKS = CsvLayout(
    "benchmarks.csv", ("Symbol", "Date", "Close"), ("symbol", "trade_date")
)
DAILY_METRICS = CsvLayout(
    "daily_metrics.csv",
    (*_BAR_HEADERS, *_INDICATOR_HEADERS, *_STRENGTH_HEADERS, *_SIGNAL_HEADERS),
    ("ticker", "trade_date"),
)
SNAPSHOT_TEMPLATE = CsvLayout(
    "snapshot_template.csv", tuple(_TEMPLATE_HEADERS), ("ticker",)
)
SNAPSHOT = CsvLayout(
    "snapshot.csv",
    tuple(
        header
        for header in _TEMPLATE_HEADERS
        if header not in _LABEL_HEADERS + _BLANK_HEADERS
    ),
    ("ticker",),
)
