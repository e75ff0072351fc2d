"""Predict the probability that a stock outperforms the benchmark over its next 20 bars."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marketlens.functions.literals import day, double
from marketlens.functions.numeric import is_above, pct_change, safe_divide
from marketlens.functions.timeline import Formulas, WindowBuilder
from marketlens.models.holdout import (
    Forecast,
    publish_forecast,
    score_with_saved_model,
    split_examples,
)
from marketlens.operators.indicators import returns
from marketlens.operators.keyed import aggregate
from marketlens.operators.metrics import Yardsticks, compute_radar
from marketlens.operators.relative import relative_strength_expr
from marketlens.schemas import BAR_KEY

HORIZON = 20

# Feature name -> (SQL expression, typical scale). Features are scaled as tanh(value / scale) so that
# a bad price cannot dominate the fit, and imputed as 0 until their window is full.
_FEATURES = {
    "against_benchmark": ("reltobenchmark20d", 0.2),
    "against_sector": ("reltosector20d", 0.2),
    "last_week": ("ret5d", 0.1),
    "last_month": ("ret20d", 0.2),
    "over_short_mean": (pct_change("close_price", "ma50"), 0.2),
    "over_long_mean": (pct_change("close_price", "ma200"), 0.4),
    "macd_share": (safe_divide("macd_line", "close_price"), 0.05),
    "rsi_lead": ("rsi14 - 50", 40),
    "volume_lead": ("volumeratio20 - 1", 1),
}
# Candidate L2 penalties, strongest first, and the trailing fraction of the training period's
# days that is used to validate them.
_PENALTIES = (1.0, 0.1, 0.01)
_VALIDATION_SHARE = 0.25


def predict_outperformance(
    bars: DataFrame, benchmarks: Yardsticks, split_date: date, output_dir: str
) -> Forecast:
    """Fit a logistic regression on the bars before ``split_date`` and score the remaining bars.

    The penalty is tuned within the training period. The model is evaluated against two baselines:
    ranking by current relative strength, and always predicting the training base rate. The base
    rate is also the fallback prediction if the training set contains only one class.
    """
    metrics = compute_radar(bars, benchmarks, extras=[returns, _label_formulas])
    examples = metrics.filter("reltobenchmark20d IS NOT NULL").selectExpr(
        *BAR_KEY,
        "outcome",
        "outcome_date",
        "reltobenchmark20d",
        *(
            f"coalesce(nanvl(tanh(({expr}) / {scale}), NULL), 0) AS {name}"
            for name, (expr, scale) in _FEATURES.items()
        ),
    )
    train_df, test_df = split_examples(examples, list(_FEATURES), "outcome", split_date)
    (base_rate,) = train_df.selectExpr("coalesce(avg(outcome), 0.5D)").first()
    if 0 < base_rate < 1 and not train_df.isEmpty():
        estimator = _build_estimator(_tune_penalty(train_df))
        scored, model_path = score_with_saved_model(
            estimator, train_df, test_df, output_dir
        )
        probability = vector_to_array("probability")[1]
    else:
        scored = test_df
        model_path = None
        probability = lit(base_rate)
    scored = scored.withColumn("probability", probability)
    predictions = scored.selectExpr(*BAR_KEY, "outcome", "probability")
    return publish_forecast(
        predictions,
        _evaluate_predictions(scored.filter("outcome IS NOT NULL"), base_rate),
        model_path,
        output_dir,
    )


def _label_formulas(line: WindowBuilder) -> Formulas:
    future_strength = line.lead(relative_strength_expr(line, "bench_close"), HORIZON)
    return {
        "outcome": f"int({is_above(future_strength, '0')})",
        "outcome_date": line.lead("trade_date", HORIZON),
    }


def _build_estimator(penalty: float) -> LogisticRegression:
    return LogisticRegression(labelCol="outcome", regParam=penalty, tol=1e-4)


def _tune_penalty(train_df: DataFrame) -> float:
    """Select the penalty by log loss on the last training days, preferring the strongest.

    A stock's labels overlap in time, so a weaker penalty must improve the loss by one standard
    error computed across stocks, not across bars.
    """
    min_date, max_date = train_df.selectExpr(
        "min(trade_date)", "max(trade_date)"
    ).first()
    cutoff = day(max_date - (max_date - min_date) * _VALIDATION_SHARE)
    fit_df = train_df.filter(f"outcome_date < {cutoff}")
    validation_df = train_df.filter(f"trade_date >= {cutoff}")
    if fit_df.select("outcome").distinct().count() < 2:
        return _PENALTIES[0]
    for i, penalty in enumerate(_PENALTIES):
        probability = _probability_expr(_build_estimator(penalty).fit(fit_df))
        validation_df = validation_df.selectExpr(
            "*", f"{_log_loss_expr(probability)} AS loss{i}"
        )
    indices = range(len(_PENALTIES))
    gains = aggregate(
        validation_df,
        ["ticker"],
        **{f"gain{n}": f"sum(loss0 - loss{n})" for n in indices},
    )
    lower_bounds = gains.selectExpr(
        *(
            f"coalesce(avg(gain{n}) - stddev(gain{n}) / sqrt(count(*)), 0)"
            for n in indices
        )
    ).first()
    return _PENALTIES[lower_bounds.index(max(lower_bounds))]


def _probability_expr(model: LogisticRegressionModel) -> str:
    """Return the predicted probability as a SQL expression.

    A freshly fitted model references the Spark session, which cannot be serialised to tasks.
    """
    terms = [
        f"{double(weight)} * {name}"
        for name, weight in zip(_FEATURES, model.coefficients)
    ]
    return f"(1 / (1 + exp(-({' + '.join([double(model.intercept), *terms])}))))"


def _log_loss_expr(probability: str) -> str:
    return f"-ln(greatest(IF(outcome = 1, {probability}, 1 - {probability}), 1e-15))"


def _evaluate_predictions(
    labelled_df: DataFrame, base_rate: float
) -> dict[str, float | None]:
    """Compute log loss and ROC AUC for the model and its baselines.

    The AUC is exact, with ties counting half: Spark range-partitions and sorts the distinct scores.
    """
    metrics = (
        labelled_df.selectExpr(
            "double(count(*)) AS measured_rows",
            f"avg({_log_loss_expr('probability')}) AS log_loss",
            f"avg({_log_loss_expr(double(base_rate))}) AS baseline_log_loss",
            "min(outcome) < max(outcome) AS has_both_outcomes",
        )
        .first()
        .asDict()
    )
    has_both_classes = metrics.pop("has_both_outcomes")
    score_cols = {"roc_area": "probability", "baseline_roc_area": "reltobenchmark20d"}
    for name, score_col in score_cols.items():
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=score_col, labelCol="outcome", numBins=0
        )
        metrics[name] = evaluator.evaluate(labelled_df) if has_both_classes else None
    return metrics
