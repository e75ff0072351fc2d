"""Intermediate tables, written to the shared directory so they survive executor loss."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import SHUFFLE_CLEANUP_SETTINGS, changed_settings
from marketlens.sources.folders import get_fs_and_path
from marketlens.workspace import new_temp_path


def write_temp_table(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a temporary table that lasts as long as the shared directory; read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and has a known size.
    """
    return _write(df, new_temp_path(df.sparkSession, prefix))


class Scratch:
    """A context manager that stores a job's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_temp_path(spark, prefix)
        self._numbers = count()
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._remove(self._folder)

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self._folder}/{next(self._numbers)}"
        saved_df = _write(df, path)
        self._paths[saved_df] = path
        return saved_df

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`save`. They must not be read afterwards."""
        for table in tables:
            self._remove(self._paths.pop(table))

    def _remove(self, path: str) -> None:
        fs, hadoop_path = get_fs_and_path(self._spark, path)
        fs.delete(hadoop_path, True)


def _write(df: DataFrame, path: str) -> DataFrame:
    with changed_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        df.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)
