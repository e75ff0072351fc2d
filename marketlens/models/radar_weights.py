"""Fit weights for the radar's flags against forward returns."""

import numpy as np
from pyspark.sql import DataFrame

from marketlens.operators.keyed import aggregate
from marketlens.operators.metrics import SCORED_FLAGS
from marketlens.sources.folders import write_local_rows

WEIGHTS_TABLE = "radar_weights"


def fit_radar_weights(
    signals: DataFrame,
    output_dir: str,
    outcome_col: str = "forward20d",
    penalty: float = 0.001,
) -> DataFrame:
    """Fit a ridge regression of ``outcome_col`` on the scored flags; write and return the weights.

    The objective is the mean squared error plus ``penalty`` times the squared flag weights. Seven
    flags have at most 128 combinations, so one aggregation yields a linear system small enough to
    solve exactly on the driver. The weights are null if no row has an outcome.
    """
    flag_groups = aggregate(
        signals.filter(f"{outcome_col} IS NOT NULL"),
        SCORED_FLAGS,
        bars="count(*)",
        earned=f"sum({outcome_col})",
    ).collect()
    terms = ["intercept", *SCORED_FLAGS]
    matrix = np.array([(1, *row) for row in flag_groups], float).reshape(
        -1, len(terms) + 2
    )
    design = matrix[:, :-2]
    bar_counts = matrix[:, -2]
    outcome_sums = matrix[:, -1]

    weights = [None] * len(terms)
    if flag_groups:
        ridge = penalty * bar_counts.sum() * np.diag([0] + [1] * len(SCORED_FLAGS))
        weights = np.linalg.solve(
            (design.T * bar_counts) @ design + ridge, design.T @ outcome_sums
        ).tolist()
    return write_local_rows(
        signals.sparkSession,
        zip(terms, weights, map(int, bar_counts @ design)),
        "term STRING, weight DOUBLE, active_bars BIGINT",
        f"{output_dir}/{WEIGHTS_TABLE}",
    )
