"""Data quality checks for the stored prices and the manually maintained reference tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlens.jobs.history import quarantine_faults
from marketlens.operators import quality
from marketlens.operators.relative import resolve_sector_map
from marketlens.plans.inputs import BENCHMARK, CLOSE_COLUMNS, MarketData
from marketlens.schemas import BAR_KEY
from marketlens.workspace import new_temp_path


def sector_map_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sector map to the last entry per ticker, with counts that show overrides."""
    return resolve_sector_map(MarketData(spark, data_dir).table("sector_map"))


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker and date keys loaded more than once, and report whether their closes conflict."""
    return quality.find_duplicate_keys(MarketData(spark, data_dir).table("prices"))


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid price rows that would distort indicators, and return their failed checks."""
    report = quarantine_faults(
        MarketData(spark, data_dir).table("prices"), new_temp_path(spark, "audit")
    )
    return report.quarantine.selectExpr("load_id", "fault", *BAR_KEY)


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's history, using the benchmark's trading calendar."""
    market = MarketData(spark, data_dir)
    calendar = market.table("index_closes").filter(col("symbol") == BENCHMARK)
    return quality.find_missing_days(market.table("prices"), calendar)


def price_jump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find close-to-close jumps that suggest an unadjusted split or a bad price."""
    return quality.find_price_jumps(
        MarketData(spark, data_dir).bars(CLOSE_COLUMNS)
    ).selectExpr(
        *BAR_KEY, "previous_date", "previous_close", "close_price", "next_close", "jump"
    )


def universe_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ticker universe, flagging unlisted, unmapped, conflicting and stale tickers."""
    market = MarketData(spark, data_dir)
    return quality.reconcile_universe(
        *map(market.table, ("universe", "sector_map", "prices"))
    )
