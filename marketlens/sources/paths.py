"""Read inputs by path: as Parquet with the table's schema if it ends in .parquet, else as CSV."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.schemas import TABLE_SCHEMAS
from marketlens.sources import csv_inputs
from marketlens.sources.editions import current_path
from marketlens.sources.tables import read_if_exists


def read_input(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read ``path`` as the input table ``table``. In CSV input, later lines count as newer.

    The path of a published export resolves to its current version.
    """
    path = current_path(spark, path)
    is_parquet = path.rstrip("/").endswith(".parquet")
    match table:
        case "vendor_bars" | "vendor_index_bars" if is_parquet:
            # Infer the schema, since the files may still use the vendor's column names.
            return spark.read.parquet(path)
        case _ if is_parquet:
            return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
        case "vendor_bars" | "vendor_index_bars":
            return csv_inputs.read_vendor_files(spark, path)
        case "prices":
            return csv_inputs.add_sequence_column(
                csv_inputs.read_prices(spark, path), "load_id"
            )
        case "index_closes":
            return csv_inputs.add_sequence_column(
                csv_inputs.read_benchmarks(spark, path), "load_id"
            )
        case "universe" | "sector_map":
            return csv_inputs.read_ticker_list(spark, path)
    raise ValueError(f"{table} cannot be read from CSV")


def read_optional_input(
    spark: SparkSession, path: str | None, table: str
) -> DataFrame | None:
    """Like :func:`read_input`, but return None if ``path`` is unset or does not exist."""
    return read_if_exists(lambda: read_input(spark, path, table)) if path else None
