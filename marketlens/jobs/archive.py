"""Archive one Markdown report per trading day."""

from pyspark.sql import DataFrame

from marketlens.functions.literals import string
from marketlens.operators.market import build_daily_digest
from marketlens.operators.metrics import (
    Yardsticks,
    previous_signal,
    compute_radar_history,
)
from marketlens.operators.signals import SIGNAL_LIGHTS, STANDARD_RULES, RadarRules
from marketlens.sources.folders import rename_single_part_file
from marketlens.workspace import materialise

REPORTS = "reports"
REPORT_FILE = "report.md"

_SECTIONS = {
    "Shortlist": "shortlist",
    "Gained BUY": "new_buys",
    "Lost BUY": "lost_buys",
}


def archive_reports(
    bars_df: DataFrame,
    benchmark_inputs: Yardsticks,
    output_dir: str,
    rules: RadarRules = STANDARD_RULES,
) -> DataFrame:
    """Write ``reports/day=<date>/report.md`` for each day with a bar, and return the reports.

    Uses dynamic partition overwrite, so a rerun replaces only the days present in its input.
    """
    digest_df = build_daily_digest(
        compute_radar_history(bars_df, benchmark_inputs, previous_signal, rules)
    )
    reports_df = materialise(
        digest_df.selectExpr("*", f"{_render_markdown()} AS report_text")
    )
    output_df = reports_df.selectExpr("string(trade_date) AS day", "report_text")
    reports_dir = f"{output_dir}/{REPORTS}"
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("day").text(reports_dir)
    # Safe to collect: there is only one row per trading day.
    for (day,) in output_df.select("day").collect():
        rename_single_part_file(
            bars_df.sparkSession, f"{reports_dir}/day={day}", REPORT_FILE
        )
    return reports_df


def _render_markdown() -> str:
    parts = [string("# Radar report for "), "string(trade_date)"]
    parts.append(string("\n\n| Verdict | Stocks |\n|---|---|"))
    for signal, icon in SIGNAL_LIGHTS.items():
        parts += [string(f"\n| {icon} {signal} | "), f"{signal.lower()}_count", "' |'"]
    for title, tickers_col in _SECTIONS.items():
        numbered_items = f"transform({tickers_col}, (ticker, place) -> (place + 1) || '. ' || ticker)"
        section_body = f"IF(size({tickers_col}) = 0, 'None.', array_join({numbered_items}, {string('\n')}))"
        parts += [string(f"\n\n## {title}\n\n"), section_body]
    return f"concat({', '.join(parts)})"
