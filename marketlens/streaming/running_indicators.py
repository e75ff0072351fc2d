"""Update each ticker's latest close and full-history averages incrementally."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.bars import deduplicate_bars, get_earliest_change_dates
from marketlens.sources.scratch import Scratch
from marketlens.sources.selections import MONTH, Selection, month_of, of_tickers
from marketlens.streaming.bar_store import BarStore
from marketlens.streaming.base import WholeRowFeedJob
from marketlens.streaming.running_state import READINGS, STATE_TYPE, final_states

_INPUT_COLUMNS = ("high_price", "low_price", "close_price", "volume")


class RunningIndicators(WholeRowFeedJob):
    """Publishes updated indicators for the tickers in each batch.

    In-order bars update a ticker's state without reading its history. Only a ticker with a late or
    corrected bar is recomputed from its first bar, and that scan skips other tickers' Parquet pages.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._bars = BarStore(spark, f"{output_dir}/bars", _INPUT_COLUMNS)
        self._states = self._table(
            "states", f"ticker STRING, state {STATE_TYPE}", ["ticker"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_bars_df = self._bars.add(
            deduplicate_bars(batch_df, _INPUT_COLUMNS), batch_id
        )
        states_df = self._states.read(batch_id - 1)
        with Scratch(self.spark, "batch") as scratch:
            affected_states_df = scratch.save(
                get_earliest_change_dates(new_bars_df).join(states_df, "ticker")
            )
            valid_states_df = affected_states_df.filter("since > state.trade_date")
            stale_states_df = affected_states_df.filter("since <= state.trade_date")
            # Save separately so Spark knows the size and can broadcast a short ticker list.
            revised_df = scratch.save(
                stale_states_df.selectExpr("ticker", "state.trade_date AS last_day")
            )
            history_df = self._bars.table.read(
                batch_id, _select_through_last_day(revised_df)
            ).drop("load_id")
            is_late = [
                new_bars_df.ticker == revised_df.ticker,
                new_bars_df.trade_date <= revised_df.last_day,
            ]
            bars_df = new_bars_df.join(revised_df, is_late, "left_anti").unionByName(
                history_df
            )
            self._states.commit(final_states(valid_states_df, bars_df), batch_id)

    def result(self) -> DataFrame:
        return _extract_indicators(self._states.read())

    def published(self, batch_id: int) -> DataFrame:
        """Return the indicators of the tickers updated by the given batch."""
        return _extract_indicators(self._states.changes(batch_id))


def _select_through_last_day(tickers_df: DataFrame) -> Selection:
    """Build a filter for each ticker's bars through ``last_day``, pruning later month partitions."""
    days_df = tickers_df.selectExpr("unix_date(last_day) AS number")
    latest_row = days_df.orderBy("number", ascending=False).first()
    end_date = f"date_from_unix_date({latest_row.number if latest_row else 'NULL'})"
    date_predicate = f"{MONTH} <= {month_of(end_date)} AND trade_date <= {end_date}"
    select_tickers = of_tickers(tickers_df)
    return lambda df: select_tickers(df.filter(date_predicate)).filter(
        "trade_date <= last_day"
    )


def _extract_indicators(states_df: DataFrame) -> DataFrame:
    state_columns = ("state.trade_date", "state.bar_count", "state.close_price")
    indicator_exprs = (f"{expr} AS {name}" for name, expr in READINGS.items())
    return states_df.selectExpr("ticker", *state_columns, *indicator_exprs).drop(
        "macd_hist"
    )
