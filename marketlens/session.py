"""Spark session setup and tuning settings for these jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# HotSpot does not JIT-compile larger methods, so long expressions run faster when Spark splits them.
CODEGEN_LIMIT_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# These settings never affect query results.
RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **CODEGEN_LIMIT_SETTINGS,
    # One run of the daily metrics generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}
# Shuffle files are not reused after a table is written, so they can be deleted immediately.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Tasks read whole row groups, so small scan tasks need files written with small row groups.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 << 20)}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TARGET_TASK_SIZE = "8m"
_STORED_BYTES_PER_PARTITION = 2 << 20
_STORED_BYTES_PER_TASK = 8 << 20
_MAX_PARTITIONS = 20_000


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master comes from ``settings`` or from ``spark-submit``."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=options).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_small_scan_settings() -> dict[str, str]:
    """Return settings that keep scan partitions small enough to aggregate in memory."""
    return {"spark.sql.files.maxPartitionBytes": _TARGET_TASK_SIZE}


def get_small_task_settings(spark: SparkSession, stored_bytes: int) -> dict[str, str]:
    """Return settings that keep task size bounded for ``stored_bytes`` of Parquet input.

    Spark sizes tasks by compressed bytes, and narrow rows take 50x that space in hash tables.
    """
    configured_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    )
    required_partitions = min(
        stored_bytes // _STORED_BYTES_PER_PARTITION, _MAX_PARTITIONS
    )
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _TARGET_TASK_SIZE,
        **get_small_scan_settings(),
        _INITIAL_PARTITIONS_KEY: str(max(configured_partitions, required_partitions)),
    }


def estimate_task_count(spark: SparkSession, stored_bytes: int) -> int:
    """Estimate the task count from Parquet size, never below the initial shuffle partition count."""
    configured_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    )
    return max(
        configured_partitions,
        min(stored_bytes // _STORED_BYTES_PER_TASK, _MAX_PARTITIONS),
    )
