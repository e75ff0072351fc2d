"""Update relative strength incrementally from separate feeds of stock bars and index closes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlens.functions.timeline import Formulas, WindowBuilder
from marketlens.operators.bars import deduplicate_bars, get_earliest_change_dates
from marketlens.operators.indicators import with_indicators
from marketlens.operators.relative import (
    INDEX_DAY_KEY,
    STRENGTH_BARS,
    benchmark_strength,
    deduplicate_index_closes,
    with_bench_close,
)
from marketlens.schemas import BAR_KEY
from marketlens.sources.keyed_table import VERSION_COLUMN
from marketlens.sources.scratch import Scratch
from marketlens.sources.selections import MONTH, on_days_of
from marketlens.streaming.bar_store import BarStore, Reach, TradedDays
from marketlens.streaming.base import FeedJob

_FORWARD_FILL_COLUMNS = {
    "filled_close": "close_price",
    "filled_bench_close": "bench_close",
}


def union_feeds(prices_df: DataFrame, index_closes_df: DataFrame) -> DataFrame:
    """Union the two feeds. Stock rows have a null ``symbol`` and index rows a null ``ticker``."""
    common_columns = ["load_id", "trade_date", "close_price"]
    return prices_df.select("ticker", *common_columns).unionByName(
        index_closes_df.select("symbol", *common_columns), allowMissingColumns=True
    )


class StreamingBenchmarkStrength(FeedJob):
    """Consumes :func:`union_feeds` output. A day's stock and index rows may arrive in any order.

    A ticker is recomputed from its earliest trading day on which its close or the index close
    changed. Published rows store their forward-filled closes, so a lookback of 20 rows before that
    day is enough.
    """

    def __init__(self, spark: SparkSession, output_dir: str, benchmark: str):
        super().__init__(spark, output_dir)
        self._benchmark = benchmark
        self._bars = BarStore(spark, f"{output_dir}/bars", ["close_price"])
        self._days = TradedDays(spark, f"{output_dir}/traded_days", STRENGTH_BARS)
        self._index = self._table(
            "index_closes",
            "symbol STRING, trade_date DATE, load_id BIGINT, close_price DOUBLE",
            INDEX_DAY_KEY,
            newest_by="load_id",
        )
        self.strength = self._table(
            "strength",
            """ticker STRING, trade_date DATE, bench_close DOUBLE, reltobenchmark20d DOUBLE,
            filled_close DOUBLE, filled_bench_close DOUBLE""",
            BAR_KEY,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark, "batch") as scratch:
            recompute_range = self._days.reach(
                self._store(batch_df, batch_id), batch_id, scratch
            )
            strength_df = with_indicators(
                self._stretch(recompute_range, batch_id),
                benchmark_strength,
                _build_forward_fill_formulas,
            )
            self.strength.commit(strength_df.filter("is_revised"), batch_id)

    def result(self) -> DataFrame:
        return self.strength.read().drop(*_FORWARD_FILL_COLUMNS)

    def _stretch(self, recompute_range: Reach, batch_id: int) -> DataFrame:
        """Return the closes of the revised bars and their lookback, using one shuffle by ticker."""
        bars_df = self._bars.table.unmerged(batch_id)
        closes_df = with_bench_close(
            bars_df, self._index.read(batch_id), self._benchmark
        ).selectExpr(
            *BAR_KEY,
            MONTH,
            *_FORWARD_FILL_COLUMNS.values(),
            "load_id AS recency",
            "true AS is_revised",
        )
        published_df = self.strength.unmerged(batch_id - 1).selectExpr(
            *BAR_KEY, MONTH, *_FORWARD_FILL_COLUMNS, VERSION_COLUMN, "false"
        )
        in_range_df = recompute_range.both(closes_df.union(published_df)).filter(
            "is_revised = (trade_date >= since)"
        )
        previous_date_expr = "lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date, recency DESC)"
        flagged_df = in_range_df.selectExpr(
            "*", f"trade_date IS DISTINCT FROM {previous_date_expr} AS is_newest"
        )
        return flagged_df.filter("is_newest").drop("is_newest")

    def _store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's bars and index closes, and return each ticker's earliest affected date."""
        index_closes_df = deduplicate_index_closes(
            batch_df.filter(col("symbol") == self._benchmark)
        )
        self._index.commit(index_closes_df, batch_id)
        changed_dates_filter = on_days_of(self._index.changes(batch_id), "trade_date")
        new_bars_df = self._bars.add(
            deduplicate_bars(batch_df, ["close_price"]), batch_id
        )
        self._days.add(new_bars_df, batch_id)
        affected_bars_df = self._bars.table.read(
            batch_id - 1, changed_dates_filter
        ).drop("load_id")
        return get_earliest_change_dates(new_bars_df.unionByName(affected_bars_df))


def _build_forward_fill_formulas(line: WindowBuilder) -> Formulas:
    return {
        name: line.filled(source_column)
        for name, source_column in _FORWARD_FILL_COLUMNS.items()
    }
