"""Quantize embeddings to integer points, so that sums and distances are exact.

Results are therefore independent of row order and partitioning.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from marketlens.functions.literals import double
from marketlens.functions.numeric import finite_or_null

IS_FINITE_EMBEDDING = f"forall(embedding, x -> {finite_or_null('x')} IS NOT NULL)"

# Upper bound on the squared norm, so the squared distance between any two points fits in 64 bits.
_MAX_SQUARED_NORM = 2.0**60


def quantize_valid_vectors(
    vectors_df: DataFrame, dimension: int, scale: float
) -> DataFrame:
    """Return each ``row`` as a struct, with ``embedding`` quantized to ``point`` = floor(scale * x).

    Drops vectors that are null, have the wrong dimension, or contain a null, NaN or infinity.
    """
    return vectors_df.filter(
        f"size(embedding) = {dimension} AND {IS_FINITE_EMBEDDING}"
    ).selectExpr(
        "struct(*) AS row",
        f"transform(embedding, x -> floor({double(scale)} * double(x))) point",
    )


def take_first_points(
    points_df: DataFrame, order_expr: str, count: int, dimension: int
) -> np.ndarray:
    """Collect the first ``count`` points by a SQL sort key, with nulls last and ties broken by value."""
    keyed_df = points_df.selectExpr(
        f"{order_expr} IS NULL AS is_last", f"{order_expr} AS place", "point"
    )
    top_df = keyed_df.orderBy(*keyed_df.columns).limit(count)
    (rows,) = top_df.select(sort_array(collect_list(struct(*keyed_df.columns)))).first()
    return _validate_points(
        np.array([row.point for row in rows], np.int64).reshape(-1, dimension)
    )


def as_matrix(points: pa.Array, dimension: int) -> np.ndarray:
    return _validate_points(points.flatten().to_numpy().reshape(-1, dimension))


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each vector along the last axis."""
    return np.einsum("...i,...i->...", vectors, vectors)


def _validate_points(points: np.ndarray) -> np.ndarray:
    if (squared_norms(points.astype(float)) > _MAX_SQUARED_NORM).any():
        raise OverflowError(
            "squared distances would exceed 64 bits; choose a smaller scale"
        )
    return points
