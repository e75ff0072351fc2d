"""File system utilities for any Hadoop-compatible path, and safe overwrites of job output."""

import re
import time
from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import expr

from marketlens.session import SHUFFLE_CLEANUP_SETTINGS, changed_settings
from marketlens.sources.tables import create_local_df
from marketlens.workspace import materialise

SUCCESS_MARKER = "_SUCCESS"
# Matches the files left by complete or partial Spark writes, including their checksum files.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-|_SUCCESS|_temporary|spark-staging-|__magic)"
)
# Spark estimates an unknown source size as Long.MaxValue, scaled by the selected columns.
_UNKNOWN_SIZE_THRESHOLD = 1 << 50


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def entries(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under a directory, or 0 if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    return fs.getContentSummary(hadoop_path).getLength()


def estimate_size_bytes(df: DataFrame) -> int | None:
    """Return Spark's size estimate for ``df``, or None if the size of its source is unknown."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return size if size < _UNKNOWN_SIZE_THRESHOLD else None


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the write to ``path`` completed and left a success marker."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_without_checksums(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_without_checksums(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def set_mtimes_in_name_order(spark: SparkSession, path: str) -> None:
    """Set modification times one second apart, so a file stream reads the files in name order."""
    fs, _ = get_fs_and_path(spark, path)
    now = int(time.time())
    for seconds_ago, name in enumerate(sorted(entries(spark, path), reverse=True)):
        _, file_path = get_fs_and_path(spark, f"{path}/{name}")
        fs.setTimes(file_path, (now - seconds_ago) * 1000, -1)


def rename_single_part_file(spark: SparkSession, path: str, name: str) -> None:
    """Rename the single part file that Spark wrote to ``path``."""
    (part_file,) = (
        entry for entry in entries(spark, path) if entry.startswith("part-")
    )
    _move(spark, f"{path}/{part_file}", f"{path}/{name}")


def check_no_unexpected_files(
    spark: SparkSession, path: str, allowed_pattern: re.Pattern = _SPARK_OUTPUT_PATTERN
) -> None:
    """Raise FileExistsError if any entry in the directory does not match ``allowed_pattern``."""
    for name in entries(spark, path):
        if not allowed_pattern.match(name):
            raise FileExistsError(
                f"{path} holds {name}, which is not output of an earlier run"
            )


def materialise_before_overwrite(df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` if ``path`` exists, so a failed computation leaves the old table intact."""
    return materialise(df) if exists(df.sparkSession, path) else df


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites ``path``. Raise if it contains anything but Spark output."""
    check_no_unexpected_files(df.sparkSession, path)
    return (
        df.write.mode("overwrite")
        .option("path", path)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    create_overwrite_writer(materialise_before_overwrite(df, path), path).save(
        format="parquet"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_local_rows(
    spark: SparkSession, rows: Iterable[tuple], schema: str, path: str
) -> DataFrame:
    """Write a few driver-side rows, such as model parameters, using :func:`write_table`."""
    return write_table(create_local_df(spark, rows, schema).coalesce(1), path)


def write_and_count(
    df: DataFrame, path: str, file_format: str = "parquet", **options
) -> int:
    """Overwrite the table at ``path`` and return the row count observed during the write."""
    observation = Observation()
    observed_df = df.observe(observation, expr("count(*) AS row_count"))
    with changed_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        create_overwrite_writer(observed_df, path).save(format=file_format, **options)
    return observation.get["row_count"]


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects via the JVM, as PySpark has no API for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_fs_without_checksums(spark: SparkSession, path: str):
    """Like :func:`get_fs_and_path`, but bypass checksum files, which a crash could leave stale."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    checksum_fs_class = spark._jvm.org.apache.hadoop.fs.ChecksumFileSystem
    if is_instance_of(spark.sparkContext._gateway, fs, checksum_fs_class):
        return fs.getRawFileSystem(), hadoop_path
    return fs, hadoop_path


def _move(spark: SparkSession, path: str, new_path: str) -> None:
    (fs, source), (_, target) = get_fs_and_path(spark, path), get_fs_and_path(
        spark, new_path
    )
    if not fs.exists(target.getParent()):
        fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not rename {path} to {new_path}")
