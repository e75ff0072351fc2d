"""Vendor ingestion jobs: load equities into the prices file and indexes into the benchmarks file."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from marketlens.layouts import BENCHMARKS, PRICES
from marketlens.operators import ingest
from marketlens.operators.ingest import DEFAULT_START, Period
from marketlens.sources.editions import KEPT_EDITIONS, Publication
from marketlens.sources.exports import stage_export
from marketlens.sources.folders import write_table
from marketlens.sources.scratch import Scratch
from marketlens.sources.tables import create_local_df

logger = logging.getLogger(__name__)

EQUITY_REJECTS = "equity_rejects"
INDEX_REJECTS = "index_rejects"


class NothingLoadedError(RuntimeError):
    """Raised when no bars could be loaded for any listed ticker."""


@dataclass(frozen=True)
class LoadReport:
    """The number of rows written, and counts of rejected tickers or indexes by reason."""

    row_count: int
    rejected: Mapping[str, int]


def get_equity_load_status(
    universe_df: DataFrame, vendor_df: DataFrame, period: Period
) -> DataFrame:
    """Return every listed ticker with its vendor code and rejection reason, if any."""
    dates_df = ingest.parse_vendor_rows(vendor_df, values=[])
    return ingest.load_outcomes(ingest.listed_tickers(universe_df), dates_df, period)


def load_equities(
    universe_df: DataFrame,
    vendor_df: DataFrame,
    output_dir: str,
    start: date = DEFAULT_START,
    end: date | None = None,
    retained_versions: int = KEPT_EDITIONS,
) -> LoadReport:
    """Publish bars for all listed tickers from ``start`` to ``end`` (default: today).

    Tickers that fail are skipped and recorded in a rejects table published with the bars. If all
    fail, nothing is written. The vendor data is scanned only once.
    """
    spark = universe_df.sparkSession
    period = Period(start, end or date.today())
    tickers_df = ingest.listed_tickers(universe_df)
    with Scratch(spark, "load") as scratch, Publication(
        spark, output_dir, retained_versions
    ) as publication:
        loads_df = scratch.save(
            ingest.deciding_loads(ingest.parse_vendor_rows(vendor_df), period)
        )
        status_df = scratch.save(ingest.load_outcomes(tickers_df, loads_df, period))
        reason_counts = _count_by_reason(status_df)
        if not reason_counts.pop(None, 0):
            raise NothingLoadedError(
                f"no listed ticker yields bars; rejected: {reason_counts}"
            )
        _log_rejects(status_df, reason_counts, publication.place(EQUITY_REJECTS))
        bars_df = ingest.equity_bars(ingest.accepted(status_df), loads_df)
        return LoadReport(stage_export(publication, bars_df, PRICES), reason_counts)


def load_indexes(
    vendor_df: DataFrame,
    output_dir: str,
    codes: Sequence[str] | None = None,
    aliases: Mapping[str, str] | None = None,
    start: date = DEFAULT_START,
    end: date | None = None,
    retained_versions: int = KEPT_EDITIONS,
) -> LoadReport:
    """Publish closes for the indexes in ``codes`` (default: all), each under its alias or code.

    Indexes that fail are skipped and recorded in a rejects table published with the closes.
    """
    spark, period, aliases = vendor_df.sparkSession, Period(start, end), aliases or {}
    parsed_df = ingest.parse_index_rows(vendor_df, aliases, codes)
    if codes is None:
        codes_df = parsed_df.select("code")
    else:
        symbols = [(aliases.get(code, code),) for code in codes]
        codes_df = create_local_df(spark, symbols, "code STRING")
    requests_df = codes_df.distinct().selectExpr("code AS symbol", "code")
    with Scratch(spark, "load") as scratch, Publication(
        spark, output_dir, retained_versions
    ) as publication:
        loads_df = scratch.save(ingest.deciding_loads(parsed_df, period))
        status_df = scratch.save(ingest.load_outcomes(requests_df, loads_df, period))
        reason_counts = _count_by_reason(ingest.rejected(status_df))
        _log_rejects(status_df, reason_counts, publication.place(INDEX_REJECTS))
        closes_df = ingest.index_bars(ingest.accepted(status_df), loads_df)
        return LoadReport(
            stage_export(publication, closes_df, BENCHMARKS), reason_counts
        )


def _count_by_reason(status_df: DataFrame) -> dict[str | None, int]:
    return dict(status_df.groupBy("reason").count().collect())


def _log_rejects(
    status_df: DataFrame, reason_counts: Mapping[str, int], path: str
) -> None:
    write_table(ingest.rejected(status_df), path)
    for reason, count in sorted(reason_counts.items()):
        logger.warning("skipped %d as %s; they are listed in %s", count, reason, path)
