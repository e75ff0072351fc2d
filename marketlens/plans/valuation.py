"""Queries over the valuation reports."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs.screen import publish_screen
from marketlens.operators import screen, screen_history
from marketlens.plans.inputs import MarketData
from marketlens.sources.csv_inputs import read_screens
from marketlens.workspace import new_temp_path


def scan_screen_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valuation report files with differing schemas into one typed table."""
    return read_screens(spark, MarketData(spark, data_dir).table("screen_files")).drop(
        "file_name"
    )


def screen_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the report files, grade every stock, and publish scorecards, reasons and chart data."""
    files = MarketData(spark, data_dir).table("screen_files")
    scorecards = publish_screen(spark, files, new_temp_path(spark, "screen"))
    grade_columns = [
        name for name in screen.GRADE_COLUMNS if not name.endswith("_tone")
    ]
    reason_columns = [f"{category}_items" for category in screen.REASON_CATEGORIES]
    return screen.with_reason_lists(scorecards).selectExpr(
        "file_id",
        "row_no",
        "symbol",
        "stock_name",
        "total_score",
        *grade_columns,
        *reason_columns,
    )


def valuation_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each stock on RSI, price to earnings, price to book, return on equity and drawdown."""
    graded = screen.with_grades(_read_screen_rows(spark, data_dir))
    return graded.selectExpr("line_no", "symbol", *screen.GRADE_COLUMNS)


def stock_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each screened stock's label, price, ratios and scores as scorecard text."""
    return screen.with_card_text(_read_screen_rows(spark, data_dir)).selectExpr(
        "line_no", *screen.CARD_COLUMNS
    )


def reason_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each screened stock's technical and fundamental reasons into one row per reason."""
    return screen.explode_reasons(
        MarketData(spark, data_dir).table("screen_rows"), "line_no", "symbol"
    )


def screen_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the score, RSI and PE vs. PB charts."""
    return screen.build_chart_data(
        _read_screen_rows(spark, data_dir), "line_no", "report_date"
    )


def lookup_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row shown for each symbol in a report, flagging the default selection."""
    return screen_history.get_selections(
        _read_screen_rows(spark, data_dir), ["stock_name", "total_score"]
    )


def reason_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the screening reasons by frequency and count the stocks each applies to."""
    return screen_history.compute_reason_frequencies(
        MarketData(spark, data_dir).table("screen_rows")
    )


def sector_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valuation metrics and scores by report and sector."""
    members = MarketData(spark, data_dir).members()
    return screen_history.compute_sector_valuation(
        _read_screen_rows(spark, data_dir), members
    )


def screen_grade_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's upgrades and downgrades between its consecutive reports."""
    return screen_history.find_grade_changes(_read_screen_rows(spark, data_dir))


def screen_with_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valuation row to the latest technical verdict as of its report date."""
    screen_columns = ["line_no", "symbol", "report_date", "pe_signal", "roe_signal"]
    signal_columns = ["close_price", "buy_signal", "radar_score"]
    graded = screen.with_grades(_read_screen_rows(spark, data_dir)).selectExpr(
        *screen_columns
    )
    joined = screen_history.with_bar_as_of(
        graded, MarketData(spark, data_dir).verdicts(), signal_columns
    )
    return joined.selectExpr(*screen_columns, "trade_date", *signal_columns)


def _read_screen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen.with_parsed_metrics(MarketData(spark, data_dir).table("screen_rows"))
