"""Store bars bucketed by ticker, so that joins and windows on the ticker need no shuffle.

Spark keeps bucketing metadata in its catalog. This module stores the bucket count in the Parquet
schema instead, so any session can read the directory, with or without a metastore.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.literals import string
from marketlens.schemas import BAR_KEY
from marketlens.sources.folders import (
    qualify_path,
    is_write_complete,
    materialise_before_overwrite,
    create_overwrite_writer,
)

_BUCKET_COUNT_KEY = "buckets"


def write_bucketed(
    bars: DataFrame,
    path: str,
    num_buckets: int | None = None,
    is_partitioned: bool = False,
) -> None:
    """Overwrite ``path`` with the bars, writing one sorted file per bucket.

    ``num_buckets`` defaults to the shuffle partition count. Set ``is_partitioned`` to skip the
    shuffle when the bars are already partitioned by ticker into that many partitions. If they are
    not, the table is still correct, but a bucket will have multiple files.
    """
    spark = bars.sparkSession
    num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bars = materialise_before_overwrite(bars, path)
    partitioned = bars if is_partitioned else bars.repartition(num_buckets, "ticker")
    writer = create_overwrite_writer(
        partitioned.withMetadata("ticker", {_BUCKET_COUNT_KEY: num_buckets}),
        qualify_path(spark, path),
    )
    with _temp_external_table(spark) as table_name:
        bucketed_writer = writer.bucketBy(num_buckets, "ticker").sortBy(*BAR_KEY)
        bucketed_writer.saveAsTable(table_name, "parquet", compression="zstd")


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read bars written by :func:`write_bucketed`, exposing their bucketing to the planner."""
    if not is_write_complete(spark, path):
        raise FileNotFoundError(f"{path} is missing or was not written to its end")
    schema = spark.read.parquet(path).schema
    if _BUCKET_COUNT_KEY not in schema["ticker"].metadata:
        raise ValueError(f"{path} is not bucketed by ticker")
    with _temp_external_table(spark) as table_name:
        spark.sql(f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet
            CLUSTERED BY (ticker) SORTED BY ({", ".join(BAR_KEY)})
            INTO {schema["ticker"].metadata[_BUCKET_COUNT_KEY]:d} BUCKETS
            LOCATION {string(qualify_path(spark, path))}""")
        return spark.table(table_name)


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name. The table is external, so dropping it on exit keeps its files."""
    table_name = f"marketlens_bars_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
