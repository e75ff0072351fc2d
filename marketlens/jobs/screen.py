"""Valuation screen job: read report files and publish scorecards, reasons and chart data."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import screen
from marketlens.sources.csv_inputs import CsvSource, read_screens
from marketlens.sources.folders import write_table

SCORECARDS = "scorecards"
REASON_ITEMS = "reason_items"
CHART_DATA = "chart_data"

_ROW_KEY_COLUMNS = ("file_id", "row_no", "symbol")


def publish_screen(
    spark: SparkSession, reports: CsvSource, output_dir: str
) -> DataFrame:
    """Grade every row in ``reports``, write the three output tables and return the scorecards.

    The files are parsed only once; reasons and chart data are derived from the written scorecards.
    """
    graded_df = screen.with_card_text(screen.with_grades(read_screens(spark, reports)))
    scorecards = write_table(graded_df, f"{output_dir}/{SCORECARDS}")
    write_table(
        screen.explode_reasons(scorecards, *_ROW_KEY_COLUMNS),
        f"{output_dir}/{REASON_ITEMS}",
    )
    write_table(
        screen.build_chart_data(scorecards, *_ROW_KEY_COLUMNS),
        f"{output_dir}/{CHART_DATA}",
    )
    return scorecards
