"""Stream raw vendor rows into the typed price table."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import ingest
from marketlens.operators.ingest import Period
from marketlens.schemas import BAR_VALUE_COLUMNS
from marketlens.sources.scratch import Scratch
from marketlens.streaming.bar_store import BarStore
from marketlens.streaming.base import FeedJob

# A ticker's outcome is monotonic: it moves from no data to loaded, and from either to rejected.
_STAGE_EXPR = (
    "CASE WHEN reason = 'no_data' THEN 0 WHEN reason IS NULL THEN 1 ELSE 2 END"
)


class VendorIngest(FeedJob):
    """Streaming version of the equity load. A bad date in any batch permanently rejects its ticker.

    Batches never read previously stored data. The first batch of a run records an outcome for
    every listed ticker; later batches record one only for the tickers they load or reject.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, universe: DataFrame, period: Period
    ):
        super().__init__(spark, output_dir)
        self._tickers = ingest.listed_tickers(universe)
        self._period = period
        self._has_listed_all = False
        self._bars = BarStore(spark, f"{output_dir}/bars", BAR_VALUE_COLUMNS).table
        self._outcomes = self._table(
            "outcomes",
            "ticker STRING, reason STRING, stage INT",
            ["ticker"],
            newest_by="stage",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = ingest.parse_vendor_rows(batch_df)
        with Scratch(self.spark, "batch") as scratch:
            loads_df = scratch.save(ingest.deciding_loads(parsed_df, self._period))
            outcomes_df = ingest.load_outcomes(self._tickers, loads_df, self._period)
            if self._has_listed_all:
                outcomes_df = outcomes_df.filter(
                    "reason IS NULL OR reason = 'bad_date'"
                )
            # Commit outcomes first, so readers never see bars for a ticker that this batch rejects.
            self._outcomes.commit(
                outcomes_df.selectExpr("*", f"{_STAGE_EXPR} AS stage"), batch_id
            )
            self._bars.commit(ingest.equity_bars(self._tickers, loads_df), batch_id)
        self._has_listed_all = True

    def rejects(self) -> DataFrame:
        """Return the listed tickers that are rejected or have no data yet, with the ``reason``."""
        return self._outcomes.read().filter("reason IS NOT NULL").drop("stage")

    def result(self) -> DataFrame:
        return (
            self._bars.read()
            .join(self.rejects(), "ticker", "left_anti")
            .drop("load_id")
        )
