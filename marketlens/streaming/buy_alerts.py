"""Raise alerts when a stock's signal changes to BUY, and withdraw those that corrections undo."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.indicators import with_indicators
from marketlens.operators.metrics import (
    ENTERS_BUY,
    RADAR_INPUTS,
    Yardsticks,
    get_lookback_bars,
    previous_signal,
    radar_inputs,
)
from marketlens.operators.signals import STANDARD_RULES, RadarRules, with_signals
from marketlens.schemas import BAR_KEY
from marketlens.sources.keyed_table import TOMBSTONE_COLUMN, VERSION_COLUMN
from marketlens.sources.scratch import Scratch
from marketlens.streaming.base import WholeRowFeedJob
from marketlens.streaming.running_bars import PEER_GROUP, RunningBars
from marketlens.streaming.running_state import RADAR_FIELDS, with_resumed_indicators

_ALERT_DETAIL_COLUMNS = "previous_signal, close_price, radar_score"
_ALERT_KEY = [*BAR_KEY, PEER_GROUP]
_ALERT_SCHEMA = f"""
    ticker STRING, trade_date DATE, {PEER_GROUP} STRING,
    previous_signal STRING, close_price DOUBLE, radar_score INT, event STRING"""


class BuyAlerts(WholeRowFeedJob):
    """Recomputes radar signals for the dates a batch affects in each sector and commits the diff.

    Active alerts and the event log share one table: the log is its commit history. They are
    therefore always consistent, and replaying a batch raises no duplicate alerts.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        benchmarks: Yardsticks,
        rules: RadarRules = STANDARD_RULES,
    ):
        super().__init__(spark, output_dir)
        self._rules = rules
        self._inputs = partial(radar_inputs, levels=benchmarks.levels, rules=rules)
        lookback_bars = get_lookback_bars(rules) + 1
        self._bars = RunningBars(
            spark, output_dir, RADAR_INPUTS, benchmarks, lookback_bars, RADAR_FIELDS
        )
        self._alerts = self._table(
            "alerts", _ALERT_SCHEMA, BAR_KEY, cluster_by=PEER_GROUP
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark, "batch") as scratch:
            bars_df, recompute_range = self._bars.advance(batch_df, batch_id, scratch)
            indicators_df = with_resumed_indicators(bars_df, self._inputs)
            signals_df = with_signals(
                indicators_df, self._rules, ["buy_signal", "radar_score"]
            )
            recomputed_df = with_indicators(signals_df, previous_signal).filter(
                f"is_revised AND {ENTERS_BUY}"
            )
            existing_df = self._alerts.read(batch_id - 1, recompute_range.revised)
            self._alerts.commit(_diff_alerts(existing_df, recomputed_df), batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read().drop("event", PEER_GROUP)

    def log(self) -> DataFrame:
        """Return every ``event`` by batch: ``raised``, ``withdrawn`` or ``revised`` (new details)."""
        events_df = self._alerts.changes().drop(TOMBSTONE_COLUMN, PEER_GROUP)
        return events_df.withColumnRenamed(VERSION_COLUMN, "batch_id")


def _diff_alerts(existing_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    before_df = existing_df.selectExpr(
        *_ALERT_KEY, f"struct({_ALERT_DETAIL_COLUMNS}) AS standing"
    )
    after_df = recomputed_df.selectExpr(
        *_ALERT_KEY, f"struct({_ALERT_DETAIL_COLUMNS}) AS due"
    )
    event_expr = """CASE
        WHEN standing IS NULL THEN 'raised' WHEN due IS NULL THEN 'withdrawn' ELSE 'revised' END"""
    return (
        after_df.join(before_df, _ALERT_KEY, "full")
        .filter("standing IS DISTINCT FROM due")
        .selectExpr("*", "coalesce(due, standing) AS alert")
        .selectExpr(
            *_ALERT_KEY,
            "alert.*",
            f"{event_expr} AS event",
            f"due IS NULL AS {TOMBSTONE_COLUMN}",
        )
    )
