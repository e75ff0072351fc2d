"""Cluster stocks into styles by mean return, volatility and volume."""

from pyspark.sql import DataFrame

from marketlens.models.clustering import with_clusters
from marketlens.operators.indicators import daily_return, with_indicators
from marketlens.operators.keyed import aggregate
from marketlens.sources.folders import write_table

CENTRES_TABLE = "cluster_centres"

_FEATURES = {
    "mean_return": "avg(daily_return)",
    "std_return": "stddev_samp(daily_return)",
    "log_volume": "ln(avg(volume) FILTER (WHERE volume > 0))",
}


def fit_styles(
    bars: DataFrame, output_dir: str, num_clusters: int = 5, min_returns: int = 60
) -> DataFrame:
    """Return the features and ``cluster_no`` of each traded ticker with enough daily returns.

    Also writes the cluster centroids, in the original feature units.
    """
    ticker_features = aggregate(
        with_indicators(bars, daily_return),
        ["ticker"],
        returns="count(daily_return)",
        **_FEATURES,
    )
    eligible = ticker_features.filter(
        f"returns >= {min_returns} AND log_volume IS NOT NULL"
    )
    clustered = with_clusters(eligible.drop("returns"), list(_FEATURES), num_clusters)
    centroid_exprs = {name: f"avg({name})" for name in _FEATURES}
    write_table(
        aggregate(clustered, ["cluster_no"], ticker_count="count(*)", **centroid_exprs),
        f"{output_dir}/{CENTRES_TABLE}",
    )
    return clustered
