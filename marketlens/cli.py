"""Command-line interface for the scheduled jobs and predefined queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs.daily import publish_metrics, run_daily
from marketlens.jobs.loads import NothingLoadedError, load_equities, load_indexes
from marketlens.jobs.metrics_history import MetricsHistory
from marketlens.jobs.screen import publish_screen
from marketlens.operators.bars import deduplicate_bars
from marketlens.operators.ingest import DEFAULT_START, Period
from marketlens.operators.metrics import Yardsticks
from marketlens.plans import (
    audits,
    hindsight,
    indicators,
    learning,
    loading,
    market,
    reports,
    signals,
    streams,
    strength,
    valuation,
)
from marketlens.session import build_session
from marketlens.sources.bucketed import read_bucketed, write_bucketed
from marketlens.sources.editions import KEPT_EDITIONS
from marketlens.sources.folders import materialise_before_overwrite, write_and_count
from marketlens.sources.paths import read_input, read_optional_input
from marketlens.streaming.launch import STREAM_NAMES, start_stream

logger = logging.getLogger(__name__)

BUCKETED_BARS = "bars_by_ticker"

_QUERY_MODULES = (
    audits,
    hindsight,
    indicators,
    learning,
    loading,
    market,
    reports,
    signals,
    streams,
    strength,
    valuation,
)

_OPTIONS = {
    "--tickers": {"required": True, "help": "the ticker list"},
    "--vendor": {"required": True, "help": "the vendor's landed equity rows"},
    "--vendor-indexes": {"required": True, "help": "the vendor's landed index rows"},
    "--prices": {"required": True, "help": "daily bars"},
    "--reports": {"required": True, "help": "a valuation report, or a folder of them"},
    "--data": {"required": True, "help": "a folder with the standard Parquet tables"},
    "--benchmarks": {"help": "index closes; without them every verdict is AVOID"},
    "--benchmark": {"help": "the symbol of the index to measure against"},
    "--sectors": {"help": "the sector map"},
    "--start": {
        "type": date.fromisoformat,
        "default": DEFAULT_START,
        "help": "the first day",
    },
    "--end": {"type": date.fromisoformat, "help": "the last day"},
    "--interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "--editions": {
        "type": int,
        "default": KEPT_EDITIONS,
        "help": "how many to keep of an export",
    },
    "--plain-csv": {"action": "store_true", "help": "do not gzip the daily metrics"},
    "--buckets": {
        "type": int,
        "help": "their number; by default that of shuffle partitions",
    },
    "--bucketed": {
        "action": "store_true",
        "help": "the prices are what bucket-prices wrote",
    },
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(build_session(f"marketlens {args.command}"), args)
    except (NothingLoadedError, FileExistsError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _load_equities(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the prices file from landed vendor rows."""
    universe_df = read_input(spark, args.tickers, "universe")
    vendor_df = read_input(spark, args.vendor, "vendor_bars")
    load_equities(
        universe_df, vendor_df, args.output, args.start, args.end, args.editions
    )


def _load_indexes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the benchmarks file from landed vendor rows."""
    vendor_df = read_input(spark, args.vendor_indexes, "vendor_index_bars")
    aliases = dict(args.index or [])
    codes = list(aliases) or None
    load_indexes(
        vendor_df, args.output, codes, aliases, args.start, args.end, args.editions
    )


def _bucket_prices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store price bars by ticker, so that later runs of the metrics need not shuffle them."""
    write_bucketed(_bars(spark, args), f"{args.output}/{BUCKETED_BARS}", args.buckets)


def _metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the daily metrics and the snapshot from price bars."""
    benchmark_inputs = _read_benchmark_inputs(spark, args, by_ticker=args.bucketed)
    bars_df = read_bucketed(spark, args.prices) if args.bucketed else _bars(spark, args)
    compressed = not args.plain_csv
    publish_metrics(
        bars_df,
        benchmark_inputs,
        args.output,
        editions=args.editions,
        compressed=compressed,
    )


def _update_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge price bars into a stored history, and renew the metrics that any input has changed."""
    report = MetricsHistory(spark, args.output).update(
        _bars(spark, args), _read_benchmark_inputs(spark, args)
    )
    logger.info(
        "wrote %d rows of metrics as version %d", report.row_count, report.version
    )


def _daily_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load equities and the benchmark, then write the daily metrics and the snapshot."""
    index_code, benchmark = args.index
    run_daily(
        read_input(spark, args.tickers, "universe"),
        read_input(spark, args.vendor, "vendor_bars"),
        read_input(spark, args.vendor_indexes, "vendor_index_bars"),
        _read_sector_map(spark, args),
        args.output,
        index_code,
        benchmark,
        args.start,
        args.end,
        args.editions,
        compressed=not args.plain_csv,
    )


def _screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write scorecards, reasons and chart data from valuation reports."""
    publish_screen(spark, args.reports, args.output)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a streaming job's tables up to date with the files that have landed."""
    period = Period(args.start, args.end)
    query = start_stream(
        spark, args.name, args.data, args.output, args.benchmark, period, args.interval
    )
    query.awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the result of a ready-made query as Parquet."""
    path = f"{args.output}/{args.name}"
    result_df = discover_queries()[args.name](spark, args.data)
    row_count = write_and_count(materialise_before_overwrite(result_df, path), path)
    logger.info("wrote %d rows to %s", row_count, path)


def _bars(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return deduplicate_bars(read_input(spark, args.prices, "prices")).drop("load_id")


def _read_benchmark_inputs(
    spark: SparkSession, args: argparse.Namespace, by_ticker: bool = False
) -> Yardsticks:
    closes_df = read_optional_input(spark, args.benchmarks, "index_closes")
    return Yardsticks(
        closes_df, args.benchmark, _read_sector_map(spark, args), by_ticker
    )


def _read_sector_map(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return read_input(spark, args.sectors, "sector_map") if args.sectors else None


def _code_and_alias(text: str) -> tuple[str, str]:
    code, _, alias = text.partition("=")
    return code, alias or code


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marketlens",
        epilog="An input path is Parquet if it ends in .parquet, else CSV.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--output", required=True, help="the folder to publish into"
        )
        return subparser

    period_options = ("--start", "--end")
    index_kwargs = {"type": _code_and_alias, "metavar": "CODE[=ALIAS]"}
    load_options = (*period_options, "--editions")
    add_command("load-equities", _load_equities, "--tickers", "--vendor", *load_options)
    add_command(
        "load-indexes", _load_indexes, "--vendor-indexes", *load_options
    ).add_argument(
        "--index",
        action="append",
        help="an index to load; all by default",
        **index_kwargs,
    )
    add_command("bucket-prices", _bucket_prices, "--prices", "--buckets")
    benchmark_options = ("--benchmarks", "--benchmark", "--sectors")
    add_command(
        "metrics",
        _metrics,
        "--prices",
        "--bucketed",
        *benchmark_options,
        "--editions",
        "--plain-csv",
    )
    add_command("update-history", _update_history, "--prices", *benchmark_options)
    input_options = ("--tickers", "--vendor", "--vendor-indexes", "--sectors")
    add_command(
        "daily-run", _daily_run, *input_options, *load_options, "--plain-csv"
    ).add_argument("--index", required=True, help="the benchmark", **index_kwargs)
    add_command("screen", _screen, "--reports")
    add_command(
        "stream", _stream, "--data", "--benchmark", "--interval", *period_options
    ).add_argument("name", choices=STREAM_NAMES)
    add_command("query", _query, "--data").add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    return parser
