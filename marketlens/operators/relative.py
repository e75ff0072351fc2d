"""Relative strength: a stock's return against a market index and against its own sector."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from marketlens.functions.numeric import finite_or_null
from marketlens.functions.timeline import Formulas, WindowBuilder
from marketlens.operators.keyed import (
    aggregate,
    last_per_key,
    join_lookup_table,
    shared,
)

STRENGTH_BARS = 20
SECTOR_DAY_KEY = ("sector", "trade_date")
INDEX_DAY_KEY = ("symbol", "trade_date")
_MEAN_CLOSE = {"sector_close": "close_price"}


def resolve_sector_map(sector_map: DataFrame) -> DataFrame:
    """Keep the last line for each ticker, with counts of its lines and distinct sectors."""
    return last_per_key(
        sector_map.select("ticker", "sector", "line_no"),
        ["ticker"],
        "line_no",
        line_count="count(*)",
        sector_count="count(DISTINCT sector)",
    ).drop("line_no")


def get_sector_members(sector_map: DataFrame) -> DataFrame:
    """Return ``ticker`` and ``sector`` for tickers whose last line has a non-null sector."""
    return (
        resolve_sector_map(sector_map)
        .filter("sector IS NOT NULL")
        .select("ticker", "sector")
    )


def compute_sector_index(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the unweighted mean close for each sector and day.

    The index averages prices rather than returns, so it jumps when a member is missing a day.
    """
    return compute_sector_means(bars.join(members, "ticker"))


def compute_sector_means(member_bars: DataFrame) -> DataFrame:
    """Compute the sector index from bars that already have a ``sector`` column."""
    return aggregate(
        member_bars,
        SECTOR_DAY_KEY,
        member_count="count(*)",
        priced_count="count(close_price)",
        sector_close="avg(close_price)",
    )


def with_sector_close(
    bars: DataFrame, members: DataFrame, mean_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Append ``sector`` and the day's ``sector_close``; both are null for an unmapped ticker.

    ``mean_columns`` maps output column names to the input columns to average. The bars are used
    for both the aggregation and the result, so drop unused columns first.
    """
    mean_columns = mean_columns or _MEAN_CLOSE
    sector_bars = shared(
        bars.drop("sector", *mean_columns).join(members, "ticker", "left")
    )
    return join_lookup_table(
        sector_bars,
        _average_by_sector_day(sector_bars.filter("sector IS NOT NULL"), mean_columns),
        SECTOR_DAY_KEY,
    )


def with_sector_close_in_place(
    bars: DataFrame, members: DataFrame, mean_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Like :func:`with_sector_close`, but with ``ticker`` as the only join key for the bars.

    Each member receives its sector's full index as a single map, bounded by the number of trading
    days, so bars already partitioned by ticker are never shuffled. Members are salted by ticker
    hash to avoid skew from large sectors.
    """
    mean_columns = mean_columns or _MEAN_CLOSE
    bars = bars.drop("sector", *mean_columns)
    sector_index = _average_by_sector_day(bars.join(members, "ticker"), mean_columns)
    num_partitions = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salt with the same hash as the shuffle, so that rows with the same salt stay in one partition
    # and their copies of the index compress well.
    salted_members = shared(members).selectExpr(
        "*", f"pmod(hash(ticker), {num_partitions}) AS lane"
    )
    entries = sector_index.selectExpr(
        "sector", f"(trade_date, {', '.join(mean_columns)}) AS entry"
    )
    sectors = aggregate(
        entries.unionByName(salted_members, allowMissingColumns=True),
        ["sector"],
        entries="collect_list(entry)",
        years="collect_set(year(entry.trade_date))",
        lanes="collect_set(lane)",
    )
    # Spark map lookups are linear scans, so use one map per year to keep them fast.
    entries_by_year = "transform(years, number -> filter(entries, day -> year(day.trade_date) = number))"
    date_maps = ", ".join(
        f"map_from_arrays(days.trade_date, days.{name}) AS {name}"
        for name in mean_columns
    )
    year_map = f"map_from_arrays(years, transform({entries_by_year}, days -> struct({date_maps})))"
    sector_series = sectors.selectExpr("sector", "lanes", f"{year_map} AS _series")
    member_series = salted_members.repartition(num_partitions, "sector", "lane").join(
        sector_series.selectExpr("*", "explode(lanes) AS lane"), ["sector", "lane"]
    )
    level_exprs = (
        f"_series[year(trade_date)].{name}[trade_date] AS {name}"
        for name in mean_columns
    )
    joined = bars.join(
        member_series.select("ticker", "sector", "_series").hint("merge"),
        "ticker",
        "left",
    )
    return joined.selectExpr("* EXCEPT (_series)", *level_exprs)


def _average_by_sector_day(
    member_bars: DataFrame, mean_columns: Mapping[str, str]
) -> DataFrame:
    averages = {name: f"avg({column})" for name, column in mean_columns.items()}
    return aggregate(member_bars, SECTOR_DAY_KEY, **averages)


def deduplicate_index_closes(index_log: DataFrame) -> DataFrame:
    """Keep the latest load for each index and day, replacing NaN and infinite closes with null."""
    latest = last_per_key(
        index_log.select(*INDEX_DAY_KEY, "load_id", "close_price"),
        INDEX_DAY_KEY,
        "load_id",
    )
    return latest.selectExpr(
        *INDEX_DAY_KEY, "load_id", f"{finite_or_null('close_price')} AS close_price"
    )


def with_bench_close(bars: DataFrame, index_log: DataFrame, symbol: str) -> DataFrame:
    """Append ``bench_close``, the close of index ``symbol`` on the bar's exact trade date."""
    closes = deduplicate_index_closes(index_log.filter(col("symbol") == symbol))
    # Safe to broadcast: a single index has only one row per day.
    benchmark = broadcast(closes.selectExpr("trade_date", "close_price AS bench_close"))
    return bars.drop("bench_close").join(benchmark, "trade_date", "left")


def relative_strength_expr(
    line: WindowBuilder,
    baseline: str,
    close: str = "close_price",
    length: int = STRENGTH_BARS,
) -> str:
    """Build an expression for the return of ``close`` minus the return of ``baseline``.

    Both columns are forward-filled, and ``length`` is counted in the ticker's own bars.
    """
    return line.let(f"{line.change(close, length)} - {line.change(baseline, length)}")


def benchmark_strength(line: WindowBuilder) -> Formulas:
    """Build the benchmark relative strength expression. Requires a ``bench_close`` column."""
    return {"reltobenchmark20d": relative_strength_expr(line, "bench_close")}


def with_benchmark_strength(
    bars: DataFrame, index_log: DataFrame, symbol: str
) -> DataFrame:
    """Append ``bench_close`` and ``reltobenchmark20d``."""
    window = WindowBuilder(with_bench_close(bars, index_log, symbol))
    return window.with_columns(benchmark_strength(window))


def with_sector_strength(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Append ``sector``, ``sector_close`` and ``reltosector20d`` (0 in a single-member sector)."""
    window = WindowBuilder(with_sector_close(bars, members))
    return window.with_columns(
        {"reltosector20d": relative_strength_expr(window, "sector_close")}
    )
