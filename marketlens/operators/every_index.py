"""Relative strength against every stored index at once."""

from pyspark.sql import DataFrame

from marketlens.functions.numeric import is_above
from marketlens.functions.timeline import WindowBuilder
from marketlens.operators.keyed import aggregate, join_lookup_table, shared
from marketlens.operators.relative import (
    INDEX_DAY_KEY,
    deduplicate_index_closes,
    relative_strength_expr,
)
from marketlens.schemas import BAR_KEY
from marketlens.session import estimate_task_count
from marketlens.sources.folders import estimate_size_bytes


def compute_strength_by_index(bars: DataFrame, index_log: DataFrame) -> DataFrame:
    """Compute the latest relative strength per ticker and index, with supporting bar counts.

    The counts cover bars with a non-null strength and bars that outperformed the index. Each index
    is expanded to every date that has a bar, so a ticker and an index get a row even if their dates
    never overlap.

    The bars are repartitioned by ticker before being joined to every index. If the index days are
    small enough for Spark to broadcast, the windows over the joined rows need no further shuffle.
    """
    bars = shared(bars.selectExpr(*BAR_KEY, "close_price"))
    closes = deduplicate_index_closes(index_log).selectExpr(
        *INDEX_DAY_KEY, "close_price AS bench_close"
    )
    symbols = index_log.filter("symbol IS NOT NULL").select("symbol").distinct()
    index_days = (
        symbols.withColumn("days", bars.selectExpr("collect_set(trade_date)").scalar())
        .selectExpr("symbol", "explode(days) AS trade_date")
        .join(closes, list(INDEX_DAY_KEY), "left")
    )
    # AQE would size the partitions for the bars, but each task has to sort the larger join output.
    # Partitioning by ticker is uneven, so double the count to leave headroom for skew.
    num_partitions = 2 * estimate_task_count(
        bars.sparkSession, (estimate_size_bytes(bars) or 0) * symbols.count()
    )
    joined = join_lookup_table(
        bars.repartition(num_partitions, "ticker"), index_days, ["trade_date"], "inner"
    )
    builder = WindowBuilder(joined, ["ticker", "symbol"])
    return aggregate(
        builder.with_columns(
            {"strength": relative_strength_expr(builder, "bench_close")}
        ),
        ["ticker", "symbol"],
        trade_date="max(trade_date)",
        reltobenchmark20d="max_by(strength, trade_date)",
        measured_bars="count(strength)",
        ahead_bars=f"count_if({is_above('strength', '0')})",
    )
