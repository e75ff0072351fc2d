"""Estimate the market factor as the first principal component of stock returns.

The standardised returns form a days-by-tickers matrix. The number of tickers is unbounded but the
number of days is limited by the calendar, so the eigenproblem is solved on the day-by-day Gram
matrix. Each task reduces its tickers to a few vectors indexed by day, and only the sums of those
vectors are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from marketlens.functions.literals import double
from marketlens.operators.tiles import slice_batches, build_return_series, to_matrix
from marketlens.sources.folders import write_local_rows
from marketlens.sources.tables import create_local_df
from marketlens.workspace import materialise

FACTOR_SERIES_TABLE = "factor_series"

_LOADINGS_SCHEMA = "ticker STRING, return_count BIGINT, loading DOUBLE"
_SERIES_SCHEMA = "trade_date DATE, factor_return DOUBLE"
_LANCZOS_BLOCK_SIZE = 16
_RESIDUAL_TOLERANCE = 1e-12


def fit_market_factor(
    bars: DataFrame,
    output_dir: str,
    min_returns: int = 60,
    initial_basis_elements: int = 1500**2,
) -> DataFrame:
    """Return each ticker's ``loading`` and the ``variance_share``, and write the daily factor.

    Loadings have unit norm and a positive sum. The eigensolver starts with as many basis vectors
    as fit in ``initial_basis_elements`` values; by default, six years of data take a single pass.
    """
    spark = bars.sparkSession
    non_constant_filter = "array_min(returns) < array_max(returns)"
    series = materialise(
        build_return_series(bars, min_returns).filter(non_constant_filter)
    )
    days = np.sort(
        series.selectExpr("explode(days)").distinct().toArrow()[0].to_numpy()
    )
    if not len(days):
        write_local_rows(
            spark, [], _SERIES_SCHEMA, f"{output_dir}/{FACTOR_SERIES_TABLE}"
        )
        return create_local_df(spark, [], f"{_LOADINGS_SCHEMA}, variance_share DOUBLE")

    eigenvalue, eigenvector = _compute_top_eigenpair(
        series, days, initial_basis_elements
    )
    loadings = materialise(
        _compute_loadings(series, days, eigenvector / np.sqrt(eigenvalue))
    )
    # The sum of squares of n standardised values is n - 1.
    loading_sum, total_variance = loadings.selectExpr(
        "sum(loading)", "sum(return_count - 1)"
    ).first()
    sign = 1 if loading_sum >= 0 else -1

    factor = sign * np.sqrt(eigenvalue) * eigenvector
    dates = days.astype("datetime64[D]").tolist()
    write_local_rows(
        spark,
        zip(dates, factor.tolist()),
        _SERIES_SCHEMA,
        f"{output_dir}/{FACTOR_SERIES_TABLE}",
    )
    return loadings.selectExpr(
        "ticker",
        "return_count",
        f"{sign} * loading AS loading",
        f"{double(eigenvalue / total_variance)} AS variance_share",
    )


def _compute_top_eigenpair(
    series: DataFrame, days: np.ndarray, initial_basis_elements: int
) -> tuple[float, np.ndarray]:
    """Compute the top eigenpair of the day-by-day Gram matrix using block Lanczos.

    The subspace is extended with the residuals of the leading Ritz vectors until the top residual
    is within tolerance. If the initial basis spans the full space, one iteration is enough.
    """
    basis_size = min(
        len(days), max(_LANCZOS_BLOCK_SIZE, initial_basis_elements // len(days))
    )
    basis = np.linalg.qr(
        np.random.default_rng(0).standard_normal((len(days), basis_size))
    ).Q
    gram_products = _multiply_by_gram_matrix(series, days, basis)
    while True:
        values, vectors = np.linalg.eigh(basis.T @ gram_products)
        values = values[::-1][:_LANCZOS_BLOCK_SIZE]
        vectors = vectors[:, ::-1][:, :_LANCZOS_BLOCK_SIZE]
        residuals = gram_products @ vectors - basis @ vectors * values
        if (
            basis.shape[1] == len(days)
            or np.linalg.norm(residuals[:, 0]) <= _RESIDUAL_TOLERANCE * values[0]
        ):
            return values[0], basis @ vectors[:, 0]
        new_block = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, new_block])
        gram_products = np.hstack(
            [gram_products, _multiply_by_gram_matrix(series, days, new_block)]
        )


def _multiply_by_gram_matrix(
    series: DataFrame, days: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Multiply the Gram matrix by ``vectors``, summing each partition's partial product by day."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_product = np.zeros(vectors.shape)
        for batch in slice_batches(batches):
            day_indexes, z_scores = _standardise_batch(batch, days)
            partial_product[day_indexes] += z_scores.T @ (
                z_scores @ vectors[day_indexes]
            )
        if partial_product.any():
            yield pa.record_batch(
                {
                    "place": np.arange(len(days)),
                    "share": pa.array(list(partial_product)),
                }
            )

    totals = (
        series.mapInArrow(multiply_partition, "place BIGINT, share ARRAY<DOUBLE>")
        .groupBy("place")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("share"))).alias("total"))
        .toArrow()
    )
    return np.stack(totals.sort_by("place")["total"].to_numpy())


def _compute_loadings(
    series: DataFrame, days: np.ndarray, weights: np.ndarray
) -> DataFrame:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            day_indexes, z_scores = _standardise_batch(batch, days)
            ticker_batch = batch.select(["ticker", "return_count"])
            yield ticker_batch.append_column("loading", z_scores @ weights[day_indexes])

    series_with_counts = series.selectExpr("*", "bigint(size(returns)) AS return_count")
    return series_with_counts.mapInArrow(project, _LOADINGS_SCHEMA)


def _standardise_batch(
    batch: pa.RecordBatch, days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of the batch's days in ``days`` and its z-scores, with 0 where missing."""
    batch_days, returns = to_matrix(batch)
    centred = returns - np.nanmean(returns, axis=1, keepdims=True)
    z_scores = centred / np.nanstd(returns, axis=1, ddof=1, keepdims=True)
    return np.searchsorted(days, batch_days), np.nan_to_num(z_scores)
