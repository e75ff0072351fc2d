"""Detect calm, trending and stressed market regimes and summarise radar performance in each."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlens.functions.numeric import is_above, safe_divide
from marketlens.functions.timeline import WindowBuilder
from marketlens.models.clustering import with_clusters
from marketlens.operators.indicators import historical_volatility
from marketlens.operators.keyed import aggregate
from marketlens.operators.relative import deduplicate_index_closes
from marketlens.sources.folders import write_table

REGIME_SUMMARY_TABLE = "regime_summary"
FEATURES = ("bench_return", "bench_volatility", "breadth")


def fit_regimes(
    signals: DataFrame, index_log: DataFrame, benchmark: str, output_dir: str
) -> DataFrame:
    """Label each day with a ``regime`` and write a summary of radar performance per regime.

    Days are clustered by the benchmark's 20-day return and volatility and by breadth, the share of
    stocks above their 50-bar average. The cluster with the highest volatility minus return is
    ``stressed``; of the others, the one with the larger absolute mean return is ``trending``. The
    labels are fitted on the full history and are not a forecast. ``buy_return`` and
    ``market_return`` are the mean ``forward20d`` of the day's BUY bars and of all its bars.
    """
    daily_features = _compute_benchmark_features(index_log, benchmark).join(
        _aggregate_daily_market_stats(signals), "trade_date"
    )
    clustered = with_clusters(daily_features.dropna(subset=list(FEATURES)), FEATURES, 3)
    labelled = clustered.selectExpr(
        "trade_date",
        f"{_regime_name_expr(clustered)} AS regime",
        "* EXCEPT (trade_date, cluster_no)",
    )
    summary = aggregate(
        labelled,
        ["regime"],
        day_count="count(*)",
        **{name: f"avg({name})" for name in FEATURES},
        measured_buys="sum(measured_buys)",
        buy_return=safe_divide("sum(measured_buys * buy_return)", "sum(measured_buys)"),
        buy_edge=safe_divide(
            "sum(measured_buys * (buy_return - market_return))", "sum(measured_buys)"
        ),
    )
    write_table(summary, f"{output_dir}/{REGIME_SUMMARY_TABLE}")
    return labelled


def _compute_benchmark_features(index_log: DataFrame, benchmark: str) -> DataFrame:
    closes = deduplicate_index_closes(index_log.filter(col("symbol") == benchmark))
    builder = WindowBuilder(closes.filter("close_price > 0"), "symbol")
    features = {
        "bench_return": builder.change("close_price", 20),
        "bench_volatility": historical_volatility(builder)["hv20"],
    }
    return builder.with_columns(features).select("trade_date", *features)


def _aggregate_daily_market_stats(signals: DataFrame) -> DataFrame:
    buy_filter = "FILTER (WHERE buy_signal = 'BUY')"
    return aggregate(
        signals,
        ["trade_date"],
        breadth=safe_divide(
            f"count_if({is_above('close_price', 'ma50')})", "count(ma50)"
        ),
        measured_buys=f"count(forward20d) {buy_filter}",
        buy_return=f"avg(forward20d) {buy_filter}",
        market_return="avg(forward20d)",
    )


def _regime_name_expr(clustered: DataFrame) -> str:
    """Build a SQL expression that maps ``cluster_no`` to a regime; a single cluster is ``calm``."""
    centroids = aggregate(
        clustered,
        ["cluster_no"],
        stress="avg(bench_volatility - bench_return)",
        trend="abs(avg(bench_return))",
    ).collect()
    expr = "'calm'"
    for regime, metric in (("stressed", "stress"), ("trending", "trend")):
        if len(centroids) > 1:
            *centroids, top_centroid = sorted(
                centroids, key=lambda centroid: centroid[metric]
            )
            expr = f"IF(cluster_no = {top_centroid.cluster_no}, '{regime}', {expr})"
    return expr
