"""Start a streaming job by name, using tables in the data directory as file stream sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.ingest import Period
from marketlens.operators.metrics import Yardsticks
from marketlens.sources.tables import read_table, table_path
from marketlens.streaming.benchmark_strength import (
    StreamingBenchmarkStrength,
    union_feeds,
)
from marketlens.streaming.buy_alerts import BuyAlerts
from marketlens.streaming.feeds import read_feed
from marketlens.streaming.load_monitor import LoadMonitor
from marketlens.streaming.metrics_refresh import MetricsRefresh
from marketlens.streaming.running_indicators import RunningIndicators
from marketlens.streaming.sector_index import StreamingSectorIndex
from marketlens.streaming.vendor_ingest import VendorIngest

STREAM_NAMES = (
    "ingest",
    "indicators",
    "sectors",
    "strength",
    "alerts",
    "metrics",
    "monitor",
)


def start_stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str,
    benchmark: str | None = None,
    period: Period = Period(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume the job ``name``, which writes to ``<output_dir>/<name>``."""
    job_dir = f"{output_dir}/{name}"

    def read_static(table_name: str) -> DataFrame:
        return read_table(spark, data_dir, table_name)

    def read_stream(table_name: str) -> DataFrame:
        return read_feed(spark, table_path(data_dir, table_name), table_name)

    def load_benchmarks() -> Yardsticks:
        return Yardsticks(
            read_static("index_closes"), benchmark, read_static("sector_map")
        )

    match name:
        case "ingest":
            job = VendorIngest(spark, job_dir, read_static("universe"), period)
            stream_df = read_stream("vendor_bars")
        case "indicators":
            job = RunningIndicators(spark, job_dir)
            stream_df = read_stream("prices")
        case "sectors":
            job = StreamingSectorIndex(spark, job_dir, read_static("sector_map"))
            stream_df = read_stream("prices")
        case "strength":
            if not benchmark:
                raise ValueError("the strength stream needs a benchmark")
            job = StreamingBenchmarkStrength(spark, job_dir, benchmark)
            stream_df = union_feeds(read_stream("prices"), read_stream("index_closes"))
        case "alerts":
            job = BuyAlerts(spark, job_dir, load_benchmarks())
            stream_df = read_stream("prices")
        case "metrics":
            job = MetricsRefresh(spark, job_dir, load_benchmarks())
            stream_df = read_stream("prices")
        case "monitor":
            job = LoadMonitor(spark, job_dir)
            stream_df = read_stream("prices")
        case _:
            raise ValueError(f"{name} is not one of {STREAM_NAMES}")
    return job.start(stream_df, trigger_interval)
