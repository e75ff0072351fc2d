"""Input table access and shared settings for the built-in queries."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.bars import deduplicate_bars, deduplicate_bars_by_ticker
from marketlens.operators.indicators import Indicator, with_indicators
from marketlens.operators.ingest import DEFAULT_START, Period
from marketlens.operators.metrics import RADAR_INPUTS, Yardsticks, compute_radar
from marketlens.operators.relative import get_sector_members
from marketlens.operators.signals import STANDARD_RULES, RadarRules
from marketlens.schemas import BAR_VALUE_COLUMNS
from marketlens.sources.tables import read_table

BENCHMARK = "BROAD"
RUN_DAY = date(2021, 1, 29)
LOAD_PERIOD = Period(DEFAULT_START, RUN_DAY)

# The code of the vendor's broadest index, and the symbol it is stored under.
WIDE_INDEX_CODE = "0009001"
WIDE_INDEX = "WIDE"

CLOSE_COLUMNS = ("close_price",)
RANGE_COLUMNS = ("high_price", "low_price", "close_price")


@dataclass(frozen=True)
class MarketData:
    """Reader for a data directory with one Parquet table per entry in ``TABLE_SCHEMAS``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def bars(self, value_columns: Sequence[str] = BAR_VALUE_COLUMNS) -> DataFrame:
        return deduplicate_bars(self.table("prices"), value_columns).drop("load_id")

    def bars_by_ticker(
        self,
        value_columns: Sequence[str] = BAR_VALUE_COLUMNS,
        num_partitions: int | None = None,
    ) -> DataFrame:
        return deduplicate_bars_by_ticker(
            self.table("prices"), value_columns, num_partitions
        ).drop("load_id")

    def members(self) -> DataFrame:
        return get_sector_members(self.table("sector_map"))

    def yardsticks(self, by_ticker: bool = False) -> Yardsticks:
        index_closes = self.table("index_closes")
        sector_map = self.table("sector_map")
        return Yardsticks(index_closes, BENCHMARK, sector_map, by_ticker)

    def indicators(
        self, input_columns: Sequence[str], *indicators: Indicator
    ) -> DataFrame:
        """Return each bar's key columns and the indicators computed from ``input_columns``."""
        return with_indicators(self.bars(input_columns), *indicators).drop(
            *input_columns
        )

    def verdicts(
        self, *extra_indicators: Indicator, rules: RadarRules = STANDARD_RULES
    ) -> DataFrame:
        bars = self.bars_by_ticker(RADAR_INPUTS)
        return compute_radar(
            bars, self.yardsticks(by_ticker=True), rules, extra_indicators
        )
