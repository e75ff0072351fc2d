"""An hourly health report on the price feed."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.keyed import aggregate
from marketlens.operators.quality import QUALITY_CHECKS
from marketlens.sources.selections import on_days_of
from marketlens.streaming.base import FeedJob

_HOUR_KEY = ("load_date", "load_hour")
_LOAD_KEY = (*_HOUR_KEY, "load_id", "ticker", "is_late", "is_keyless")


class LoadMonitor(FeedJob):
    """Reports hourly counts of rows and of distinct, late and missing-key loads, and the top ticker.

    Duplicates of a load share its timestamp, so a batch only needs to read earlier loads from the
    same hours to deduplicate them.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._deliveries = self._table(
            "deliveries",
            """load_date DATE, load_hour INT, load_id BIGINT, batch_id BIGINT,
            ticker STRING, is_late BOOLEAN, is_keyless BOOLEAN, copies BIGINT""",
            [*_HOUR_KEY, "load_id", "batch_id"],
            newest_by=None,
        )
        self.hours = self._table(
            "hours",
            """load_date DATE, load_hour INT, row_count BIGINT, load_count BIGINT,
            late_count BIGINT, keyless_count BIGINT, top_ticker STRING, top_loads BIGINT""",
            _HOUR_KEY,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        loads_df = batch_df.selectExpr(
            "date(loaded_at) AS load_date",
            "hour(loaded_at) AS load_hour",
            "load_id",
            "ticker",
            "trade_date < date(loaded_at) AS is_late",
            f"{QUALITY_CHECKS['missing_key']} AS is_keyless",
        )
        deliveries_df = aggregate(loads_df, _LOAD_KEY, copies="count(*)")
        self._deliveries.commit(
            deliveries_df.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id
        )
        affected_hours_filter = on_days_of(
            self._deliveries.changes(batch_id), *_HOUR_KEY
        )
        self.hours.commit(
            _aggregate_hourly(self._deliveries.read(batch_id, affected_hours_filter)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.hours.read()


def _aggregate_hourly(deliveries_df: DataFrame) -> DataFrame:
    """Aggregate by load, then ticker, then hour, to avoid skew from a hot ticker or hour."""
    ticker_counts_df = aggregate(
        aggregate(deliveries_df, _LOAD_KEY, copies="sum(copies)"),
        [*_HOUR_KEY, "ticker"],
        copies="sum(copies)",
        loads="count(*)",
        late="count_if(is_late)",
        keyless="count_if(is_keyless)",
    )
    non_null_ticker_filter = "FILTER (WHERE ticker IS NOT NULL)"
    return aggregate(
        ticker_counts_df,
        _HOUR_KEY,
        row_count="sum(copies)",
        load_count="sum(loads)",
        late_count="sum(late)",
        keyless_count="sum(keyless)",
        top_ticker=f"min_by(ticker, struct(-loads, ticker)) {non_null_ticker_filter}",
        top_loads=f"coalesce(max(loads) {non_null_ticker_filter}, 0)",
    )
