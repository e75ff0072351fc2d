"""Forecast each stock's volatility over its next 20 bars."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from marketlens.functions.numeric import clip, finite_or_null, safe_divide
from marketlens.functions.timeline import (
    CUMULATIVE_FRAME,
    WindowBuilder,
    trailing_frame,
)
from marketlens.models.holdout import (
    Forecast,
    publish_forecast,
    score_with_saved_model,
    split_examples,
)
from marketlens.operators.indicators import TRADING_DAYS_PER_YEAR, historical_volatility
from marketlens.schemas import BAR_KEY

HORIZON = 20

# Larger daily moves are clipped: they are mostly splits and bad prices, which do not recur.
_MAX_DAILY_MOVE = 0.1
# Added before taking logarithms, since a halted stock has zero volatility.
_VOLATILITY_FLOOR = 0.1


def forecast_volatility(bars: DataFrame, split_date: date, output_dir: str) -> Forecast:
    """Regress log future volatility on short- and long-term absolute returns and high-low ranges.

    The log transform targets the typical outcome rather than the mean, which is dominated by rare
    jumps. If the training set is empty, the forecast falls back to the current volatility.
    """
    examples, feature_cols = _build_examples(bars)
    train_df, test_df = split_examples(examples, feature_cols, "label", split_date)
    if train_df.isEmpty():
        scored = test_df
        model_path = None
        forecast_expr = "hv20"
    else:
        estimator = LinearRegression(solver="normal", regParam=1e-4)
        scored, model_path = score_with_saved_model(
            estimator, train_df, test_df, output_dir
        )
        forecast_expr = f"greatest(exp(prediction) - {_VOLATILITY_FLOOR}, 0)"
    predictions = scored.selectExpr(
        *BAR_KEY, "hv20", "future_hv20", f"{forecast_expr} AS forecast"
    )
    metrics = predictions.selectExpr(
        "double(count(future_hv20)) AS measured_rows",
        "avg(abs(forecast - future_hv20)) AS mean_absolute_error",
        "avg(abs(hv20 - future_hv20)) AS baseline_mean_absolute_error",
    )
    return publish_forecast(
        predictions, metrics.first().asDict(), model_path, output_dir
    )


def _build_examples(bars: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return one example per bar with a non-null volatility, and the feature column names.

    The features have no look-ahead.
    """
    builder = WindowBuilder(bars)
    volatility = historical_volatility(builder)["hv20"]
    future_volatility = builder.lead(volatility, HORIZON)
    abs_return = builder.let(
        clip(f"abs({builder.change('close_price', 1)})", 0, _MAX_DAILY_MOVE)
    )
    daily_range = builder.let(
        clip(safe_divide("high_price - low_price", "close_price"), 0, _MAX_DAILY_MOVE)
    )

    def log_annualised_mean(expr: str, frame: str) -> str:
        mean = f"coalesce({builder.over(f'avg({expr})', frame)}, 0)"
        return f"ln({mean} * sqrt({TRADING_DAYS_PER_YEAR}) + {_VOLATILITY_FLOOR})"

    features = {
        "move_week": log_annualised_mean(abs_return, trailing_frame(5)),
        "move_month": log_annualised_mean(abs_return, trailing_frame(20)),
        "move_ever": log_annualised_mean(abs_return, CUMULATIVE_FRAME),
        "spread_week": log_annualised_mean(daily_range, trailing_frame(5)),
        "spread_month": log_annualised_mean(daily_range, trailing_frame(20)),
        "spread_ever": log_annualised_mean(daily_range, CUMULATIVE_FRAME),
    }
    targets = {
        "hv20": volatility,
        "future_hv20": future_volatility,
        "label": f"ln({finite_or_null(future_volatility)} + {_VOLATILITY_FLOOR})",
        "outcome_date": builder.lead("trade_date", HORIZON),
    }
    examples = builder.with_columns(targets | features).filter("hv20 IS NOT NULL")
    return examples.selectExpr(*BAR_KEY, *targets, *features), list(features)
