"""Exact ranks and medians within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlens.operators.keyed import aggregate, shared
from marketlens.workspace import materialise

# Log-scale buckets are under 1% wide, so the full range of doubles needs fewer than 200,000.
_BUCKETS_PER_LOG_UNIT = 128


def with_cumulative_weights(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Append per-group sums of ``weight_col``: ``smaller`` values, ``equal`` values and ``total``.

    Values are split into narrow buckets. Only bucket totals are summed per group; rows are sorted
    within each bucket. Pre-aggregate ``df`` by value so that ties occupy a single row.
    """
    bucket_expr = (
        f"sign({value_col}) * floor(log1p(abs({value_col})) * {_BUCKETS_PER_LOG_UNIT})"
    )
    bucketed = shared(df).selectExpr("*", f"{bucket_expr} AS band")
    keys = ", ".join(group_cols)
    offsets = aggregate(
        bucketed, [*group_cols, "band"], band_weight=f"sum({weight_col})"
    ).selectExpr(
        *group_cols,
        "band",
        f"sum(band_weight) OVER (PARTITION BY {keys} ORDER BY band) - band_weight AS band_start",
        f"sum(band_weight) OVER (PARTITION BY {keys}) AS total",
    )
    bucket_window = f"PARTITION BY {keys}, band ORDER BY {value_col}"
    running_totals = bucketed.join(offsets, [*group_cols, "band"]).selectExpr(
        "*",
        f"sum({weight_col}) OVER ({bucket_window}) AS through",
        f"sum({weight_col}) OVER ({bucket_window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW) AS equal",
    )
    return running_totals.selectExpr(
        *df.columns, "band_start + through - equal AS smaller", "equal", "total"
    )


def with_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Append a 1-based global row number, ordered by all columns."""
    sorted_df = df.orderBy(*df.columns).selectExpr(
        "*", "spark_partition_id() AS part", "monotonically_increasing_id() AS place"
    )
    sorted_df = materialise(sorted_df)
    # An unpartitioned window is safe here: there is only one row per Spark partition.
    offsets = aggregate(
        sorted_df, ["part"], size="count(*)", last="max(place)"
    ).selectExpr("part", "sum(size) OVER (ORDER BY part) - last AS shift")
    return sorted_df.join(offsets, "part").selectExpr(
        *df.columns, f"place + shift AS {output_col}"
    )


def compute_descending_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank each distinct value in its group as 1 plus the number of rows with a greater value."""
    value_counts = aggregate(df, [*group_cols, value_col], row_count="count(*)")
    return with_cumulative_weights(
        value_counts, group_cols, value_col, "row_count"
    ).selectExpr(
        *group_cols, value_col, f"int(total - smaller - equal + 1) AS {output_col}"
    )


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's exact ``median``, ignoring nulls.

    For an even count, the median is the mean of the two middle values.
    """
    value_counts = aggregate(
        df.filter(f"{value_col} IS NOT NULL"),
        [*group_cols, value_col],
        row_count="count(*)",
    )
    middle_values = with_cumulative_weights(
        value_counts, group_cols, value_col, "row_count"
    ).filter("2 * smaller <= total AND 2 * (smaller + equal) >= total")
    return aggregate(middle_values, group_cols, median=f"avg({value_col})")
