"""Tests that compare the models with NumPy reference solutions and check their holdout metrics."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from marketlens.models import holdout, market_factor, regimes, styles
from marketlens.models.clustering import ClusteringError, with_clusters
from marketlens.models.outperformance import predict_outperformance
from marketlens.models.volatility import forecast_volatility
from marketlens.operators.indicators import forward_returns
from marketlens.operators.metrics import SCORED_FLAGS, Yardsticks, compute_radar
from marketlens.plans import learning
from marketlens.plans.hindsight_sql import RADAR_OUTCOMES
from marketlens.plans.inputs import MarketData
from marketlens.plans.inputs_sql import DAILY_RETURNS
from marketlens.plans.learning import HOLDOUT_START
from marketlens.sources.folders import write_and_count
from marketlens.sources.tables import create_local_df
from tests.markets import (
    closes_to_bars,
    returns_to_closes,
    make_correlated_closes,
    closes_to_returns,
)
from tests.support import (
    assert_close,
    assert_same_rows,
    make_bars,
    bar_date,
    run_sql,
    table,
)

CUTOFF_FILTER = "trade_date < DATE '2020-09-01'"


@pytest.fixture(scope="module")
def market(spark, data_dir):
    return MarketData(spark, data_dir)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.mark.parametrize("start_cells", [1500**2, 0], ids=["one pass", "iterated"])
def test_market_factor_matches_leading_singular_vector(spark, tmp_path, start_cells):
    closes = make_correlated_closes(count=12, size=5, days=150)
    with_edge_cases = closes.assign(flat=3.0, short=closes["f00s0"].head(40))
    result_df = market_factor.fit_market_factor(
        closes_to_bars(spark, with_edge_cases), str(tmp_path), 60, start_cells
    )

    returns = closes_to_returns(closes).dropna(how="all")
    z_scores = ((returns - returns.mean()) / returns.std()).fillna(0).to_numpy()
    _, singular_values, right_vectors = np.linalg.svd(z_scores)
    loadings = right_vectors[0] * np.sign(right_vectors[0].sum())
    actual = to_pandas(result_df).sort_values("ticker")
    assert actual["return_count"].tolist() == returns.count().tolist()
    assert_close(actual["loading"], loadings)
    assert_close(
        actual["variance_share"].unique(),
        [singular_values[0] ** 2 / (z_scores**2).sum()],
    )
    factor_series = to_pandas(
        spark.read.parquet(f"{tmp_path}/{market_factor.FACTOR_SERIES_TABLE}")
    )
    assert_close(
        factor_series.sort_values("trade_date")["factor_return"], z_scores @ loadings
    )


def test_market_factor_query_covers_tickers_with_nonzero_variance(spark, data_dir):
    returns = run_sql(DAILY_RETURNS, data_dir).to_pandas().query("ticker != 'flat'")
    returns = returns.pivot(index="trade_date", columns="ticker", values="r")
    leading_vector = np.linalg.svd(
        ((returns - returns.mean()) / returns.std()).fillna(0)
    ).Vh[0]
    actual = to_pandas(learning.market_factor(spark, data_dir)).sort_values("ticker")
    assert actual["ticker"].tolist() == list(returns)
    assert_close(actual["loading"], leading_vector * np.sign(leading_vector.sum()))


def test_radar_weights_match_ridge_regression(spark, market):
    bars = (
        run_sql(RADAR_OUTCOMES, market.data_dir).to_pandas().dropna(subset="forward20d")
    )
    design_matrix = bars[list(SCORED_FLAGS)].assign(intercept=1)
    penalty = np.sqrt(0.001 * len(bars)) * np.eye(8)[:7]
    weights, *_ = np.linalg.lstsq(
        np.vstack([design_matrix, penalty]), [*bars["forward20d"], *[0] * 7]
    )
    actual = to_pandas(learning.fit_radar_weights(spark, market.data_dir)).set_index(
        "term"
    )
    assert_close(actual.loc[design_matrix.columns, "weight"], weights)
    assert actual["active_bars"].to_dict() == design_matrix.sum().to_dict()


def test_style_clusters_are_compact_and_converged(spark, tmp_path, market):
    features = to_pandas(styles.fit_styles(market.bars(), str(tmp_path))).set_index(
        "ticker"
    )
    labels = features.pop("cluster_no")
    points = (features - features.mean()) / features.std()
    centroids = points.groupby(labels).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert squared_distances.min(axis=1).sum() < 0.5 * (points**2).to_numpy().sum()
    assert spark.read.parquet(f"{tmp_path}/{styles.CENTRES_TABLE}").count() == 5


@pytest.mark.parametrize("values", [[], [1, 1], [1, 2, 2], [0] * 200 + [1, 2, 3, 1e6]])
def test_cluster_count_is_capped_by_distinct_points(spark, values):
    df = create_local_df(
        spark, [(float(value), 7.0) for value in values], "x DOUBLE, same DOUBLE"
    )
    labels = {row.cluster_no for row in with_clusters(df, ["x", "same"], 5).collect()}
    assert labels == set(range(len(set(values))))


def test_clustering_raises_when_not_converged(spark):
    df = spark.range(500).selectExpr("sin(id) AS x", "cos(3 * id) AS y")
    with pytest.raises(ClusteringError):
        with_clusters(df, ["x", "y"], 5, attempts=2, max_iterations=2)


def test_volatility_forecast_beats_baseline_without_lookahead_bias(
    spark, tmp_path, market
):
    forecast = forecast_volatility(market.bars(), HOLDOUT_START, str(tmp_path))
    predictions = to_pandas(forecast.rows)
    mae, baseline_mae = (
        predictions[["forecast", "hv20"]]
        .sub(predictions["future_hv20"], axis=0)
        .abs()
        .mean()
    )
    assert predictions["forecast"].between(0, 10).all()
    assert mae < 0.95 * baseline_mae
    metrics_df = spark.read.parquet(f"{tmp_path}/{holdout.QUALITY_TABLE}")[
        "metric", "value"
    ]
    assert dict(metrics_df.collect())["mean_absolute_error"] == pytest.approx(mae)

    cutoff_forecast = forecast_volatility(
        market.bars().where(CUTOFF_FILTER), HOLDOUT_START, str(tmp_path)
    )
    assert_same_rows(
        cutoff_forecast.rows.drop("future_hv20"),
        forecast.rows.where(CUTOFF_FILTER).drop("future_hv20"),
    )


def test_classifier_is_comparable_to_baseline_without_lookahead_bias(tmp_path, market):
    def predict(bars):
        return predict_outperformance(
            bars, market.yardsticks(), HOLDOUT_START, str(tmp_path)
        )

    # After write_and_count, which any export runs, the session can no longer be serialised.
    write_and_count(market.spark.range(1), f"{tmp_path}/export")
    forecast = predict(market.bars())
    metrics = forecast.quality
    predictions = to_pandas(forecast.rows).dropna()
    positive_ranks = predictions["probability"].rank()[predictions["outcome"] == 1]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(predictions) - len(positive_ranks)
    )
    assert metrics["roc_area"] == pytest.approx(auc)
    assert metrics["roc_area"] >= metrics["baseline_roc_area"] - 0.03
    assert metrics["log_loss"] <= 1.03 * metrics["baseline_log_loss"]

    cutoff_forecast = predict(market.bars().where(CUTOFF_FILTER))
    assert_same_rows(
        cutoff_forecast.rows.drop("outcome"),
        forecast.rows.where(CUTOFF_FILTER).drop("outcome"),
    )


def test_forecasts_fall_back_to_baselines_without_training_data(spark, tmp_path):
    bars = make_bars(spark, A=[10, 11] * 15)
    holdout_start = date(2019, 1, 1)
    volatility = forecast_volatility(bars, holdout_start, str(tmp_path))
    assert [row.forecast == row.hv20 for row in volatility.rows.collect()] == [
        True
    ] * 10
    benchmarks = Yardsticks(
        table(spark, "index_closes", [(1, "I", bar_date(1), 9.0)]), "I"
    )
    outperformance = predict_outperformance(
        bars, benchmarks, holdout_start, str(tmp_path)
    )
    assert [row.probability for row in outperformance.rows.collect()] == [0.5] * 10
    assert volatility.model_path is outperformance.model_path is None


def test_fit_regimes_recovers_simulated_regimes(spark, tmp_path):
    regime_params = {
        "calm": (0, 0.003),
        "trending": (0.008, 0.004),
        "stressed": (-0.008, 0.03),
    }
    rng = np.random.default_rng(4)
    signs = np.tile([1, -1], 75)
    index_returns = np.concatenate(
        [drift + volatility * signs for drift, volatility in regime_params.values()]
    )
    closes = returns_to_closes(
        index_returns[:, None] + rng.normal(0, 0.004, (len(index_returns), 30))
    )
    index_levels = returns_to_closes(index_returns[:, None]).iloc[:, 0]
    index_log = table(
        spark,
        "index_closes",
        [(n, "I", bar_date(n), x) for n, x in enumerate(index_levels, 1)],
    )
    radar_df = compute_radar(
        closes_to_bars(spark, closes),
        Yardsticks(index_log, "I"),
        extras=[forward_returns],
    )
    regimes_df = regimes.fit_regimes(radar_df, index_log, "I", str(tmp_path))
    regime_by_date = dict(regimes_df["trade_date", "regime"].collect())
    for i, regime in enumerate(regime_params):
        assert {regime_by_date[bar_date(150 * i + day)] for day in range(60, 151)} == {
            regime
        }
    assert spark.read.parquet(f"{tmp_path}/{regimes.REGIME_SUMMARY_TABLE}").count() == 3
