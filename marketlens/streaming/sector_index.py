"""Update the daily sector indexes incrementally as member bars arrive or are corrected."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.bars import deduplicate_bars
from marketlens.operators.relative import (
    SECTOR_DAY_KEY,
    compute_sector_means,
    get_sector_members,
)
from marketlens.sources.selections import on_days_of
from marketlens.streaming.base import FeedJob


class StreamingSectorIndex(FeedJob):
    """Recomputes each (sector, date) pair affected by a batch from its members' current closes.

    A bar is assigned to its ticker's sector at arrival time. If the sector map changes, replay the
    feed into a new output directory.
    """

    def __init__(self, spark: SparkSession, output_dir: str, sector_map: DataFrame):
        super().__init__(spark, output_dir)
        self._members = get_sector_members(sector_map)
        self._closes = self._table(
            "member_closes",
            "sector STRING, trade_date DATE, ticker STRING, load_id BIGINT, close_price DOUBLE",
            ["trade_date", "sector", "ticker"],
            newest_by="load_id",
        )
        self.index = self._table(
            "sector_index",
            "sector STRING, trade_date DATE, member_count BIGINT, sector_close DOUBLE",
            SECTOR_DAY_KEY,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_closes_df = deduplicate_bars(batch_df, ["close_price"]).join(
            self._members, "ticker"
        )
        self._closes.commit(new_closes_df, batch_id)
        affected_keys_filter = on_days_of(
            self._closes.changes(batch_id), "trade_date", "sector"
        )
        self.index.commit(
            compute_sector_means(self._closes.read(batch_id, affected_keys_filter)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.index.read()
