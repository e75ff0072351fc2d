"""Duplicate hash detection for workloads that produce a hash for every few bytes of text.

One Spark row per hash would be several times the size of the corpus, so records are shuffled in
bundles: one row per bucket and pool (coalesced batch) of records, with each field packed as a
binary array. When there are so many buckets that bundles would be nearly empty, records are routed
to their bucket in two or three shuffles.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from marketlens.llm.arrays import (
    to_binary_array,
    mix64,
    find_run_starts,
    get_text_buffers,
)
from marketlens.sources.scratch import Scratch

Records = dict[str, np.ndarray]
_Batches = Iterator[pa.RecordBatch]

# Sentinel count for a hot key, which has too many records to send to a single task.
HOT_KEY_MARKER = np.iinfo(np.int16).max
# Sentinel count for a hot key's redundant records, which need not go to that key's bucket.
_REDUNDANT_MARKER = -HOT_KEY_MARKER
_HOT_KEY_MIN_COUNT = 16
_POOL_RECORDS = 500_000
_BUCKET_RECORDS = 450_000
_BUNDLES_PER_POOL = 8192
_BUCKETS_PER_TASK = 6
_MAX_TASKS = 200_000
_NUMPY_TYPES = {"long": np.int64, "int": np.int32, "short": np.int16}


def cogroup_repeated_records(
    df: DataFrame,
    extract_fn: Callable[[pa.RecordBatch], Iterable[Records]],
    fields: Mapping[str, str],
    estimated_records: float,
    owners: DataFrame,
    scratch: Scratch,
) -> PandasCogroupedOps:
    """Cogroup the records that have a duplicate key with their source rows in ``owners``.

    ``extract_fn`` produces about ``estimated_records`` records from ``df``, a materialized table.
    Each record has a 64-bit hash ``key``, an ``owner`` (its source row's ``id``) and the
    ``fields``, which map names to SQL integer types. Output records also carry their key's
    ``count``. Use :func:`unbundle` to read each group's records.

    To avoid skew, a key that is frequent within a pool sends only one of those records to the key's
    bucket, and all of its records in every pool get the count ``HOT_KEY_MARKER``. As a result, no
    task holds all records of a hot key.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(parallelism, math.ceil(estimated_records / _BUCKET_RECORDS)) | 1
    types = {"key": "long", "owner": "long", **fields, "count": "short"}
    schema = ", ".join(
        [
            "bucket int",
            *(f"{name}_{sql_type} binary" for name, sql_type in types.items()),
        ]
    )
    key_router = _ShuffleRouter(_salted_shuffle_key, num_buckets, types, schema)
    owner_router = _ShuffleRouter(
        lambda records: records["owner"], num_buckets, types, schema
    )

    def bundle_by_key(batches: _Batches) -> _Batches:
        for records in _coalesce_batches(chain.from_iterable(map(extract_fn, batches))):
            records["count"] = np.ones(len(records["key"]), np.int16)
            _mark_hot_keys(records, _HOT_KEY_MIN_COUNT)
            yield key_router.bundle(records, lane=int(records["key"].sum()))

    def count_keys(bucket: tuple[pa.Scalar, ...], batches: _Batches) -> _Batches:
        buffered, lane = None, bucket[0].as_py()
        for records in _coalesce_batches(map(unbundle, batches)):
            if buffered:
                _mark_hot_keys(buffered, HOT_KEY_MARKER)
                yield owner_router.bundle(
                    _filter_repeated_keys(
                        _select_records(
                            buffered, buffered["count"] == _REDUNDANT_MARKER
                        )
                    ),
                    lane,
                )
                records = _concat_records(
                    [
                        _select_records(
                            buffered, buffered["count"] != _REDUNDANT_MARKER
                        ),
                        records,
                    ]
                )
            buffered = records
        yield owner_router.bundle(_filter_repeated_keys(buffered), lane)

    counted = key_router.delivered(df.mapInArrow(bundle_by_key, schema)).applyInArrow(
        count_keys, schema
    )
    bucketed_owners = owners.withColumn("bucket", expr(f"int(pmod(id, {num_buckets}))"))
    return owner_router.delivered(scratch.save(counted)).cogroup(
        owner_router.grouped(bucketed_owners)
    )


def unbundle(bundles: pa.Table | pa.RecordBatch) -> Records:
    """Unpack bundles into records. Bundle columns are named ``<field>_<type>``."""
    fields = pa.table(bundles).drop_columns("bucket")
    records = {}
    for column_name, column in zip(fields.column_names, fields.columns):
        name, _, sql_type = column_name.rpartition("_")
        data, _ = get_text_buffers(column.combine_chunks())
        records[name] = data.view(_NUMPY_TYPES[sql_type])
    return records


@dataclass(frozen=True)
class _ShuffleRouter:
    """Routes each record to its ``target`` bucket, narrowing the bucket range on each shuffle."""

    target: Callable[[Records], np.ndarray]
    buckets: int
    types: Mapping[str, str]
    schema: str

    @property
    def _relays(self) -> int:
        return int(math.log(self.buckets, _BUNDLES_PER_POOL))

    def bundle(self, records: Records, lane: int, hop: int = 0) -> pa.RecordBatch:
        """Pack one bundle per bucket range; ``lane`` selects the destination within the range."""
        range_width = _BUNDLES_PER_POOL ** (self._relays - hop)
        range_ids = self.target(records) % self.buckets // range_width
        order = np.argsort(
            range_ids.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        starts = find_run_starts(range_ids[order])
        arrays = {
            f"{name}_{sql_type}": to_binary_array(
                starts, records[name][order], _NUMPY_TYPES[sql_type]
            )
            for name, sql_type in self.types.items()
        }
        bucket = (
            range_ids[order[starts]].astype(np.int32) * range_width + lane % range_width
        )
        return pa.record_batch({"bucket": bucket, **arrays})

    def grouped(self, df: DataFrame) -> GroupedData:
        """Group by bucket, with several per task because shuffles create a block per task pair."""
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_waves = math.ceil(self.buckets / (_BUCKETS_PER_TASK * parallelism))
        return df.repartitionById(
            min(num_waves * parallelism, _MAX_TASKS), "bucket"
        ).groupBy("bucket")

    def delivered(self, bundles: DataFrame, hop: int = 0) -> GroupedData:
        def rebundle(bucket: tuple[pa.Scalar, ...], batches: _Batches) -> _Batches:
            for records in _coalesce_batches(map(unbundle, batches)):
                yield self.bundle(records, bucket[0].as_py(), hop + 1)

        grouped = self.grouped(bundles)
        if hop == self._relays:
            return grouped
        return self.delivered(grouped.applyInArrow(rebundle, self.schema), hop + 1)


def _salted_shuffle_key(records: Records) -> np.ndarray:
    shuffle_key = np.where(
        records["count"] == _REDUNDANT_MARKER, records["owner"], records["key"]
    )
    return mix64(shuffle_key.view(np.uint64))


def _count_per_key(records: Records) -> np.ndarray:
    """Return the total count of each record's key, capped at ``HOT_KEY_MARKER``."""
    key_codes, _ = pd.factorize(records["key"])
    totals = np.bincount(key_codes, np.abs(records["count"]))
    return np.minimum(totals, HOT_KEY_MARKER).astype(np.int16)[key_codes]


def _filter_repeated_keys(records: Records) -> Records:
    totals = _count_per_key(records)
    return _select_records(records | {"count": totals}, totals > 1)


def _mark_hot_keys(records: Records, least: int) -> None:
    """Mark keys with a count >= ``least`` as hot, and all but one record of each as redundant."""
    is_hot = _count_per_key(records) >= least
    is_redundant = pd.Index(records["key"][is_hot]).duplicated()
    records["count"][is_hot] = np.where(is_redundant, _REDUNDANT_MARKER, HOT_KEY_MARKER)


def _coalesce_batches(parts: Iterable[Records]) -> Iterator[Records]:
    pool, num_records = [], 0
    for part in parts:
        pool.append(part)
        num_records += len(part["key"])
        if num_records >= _POOL_RECORDS:
            yield _concat_records(pool)
            pool, num_records = [], 0
    if num_records:
        yield _concat_records(pool)


def _concat_records(parts: list[Records]) -> Records:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _select_records(records: Records, mask: np.ndarray) -> Records:
    return {name: values[mask] for name, values in records.items()}
