"""Merge-on-read upserts on a partitioned Parquet directory.

Each commit writes only its own rows to a new partition and becomes visible once Spark writes the
success marker. An interrupted commit is therefore invisible, and retrying a completed one is a
no-op. Reads return the latest row for each key. A table supports only one writer at a time.

A table with a date key is also partitioned by month, and its files are sorted. Spark discovers the
partitions and skips data using the filters in :mod:`marketlens.sources.selections`.
Wide tables are written without a shuffle; narrow tables are first rebalanced by month.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DateType, StructType

from marketlens.functions.literals import identifier
from marketlens.operators.keyed import last_per_key
from marketlens.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    SMALL_ROW_GROUP_OPTIONS,
    changed_settings,
)
from marketlens.sources.folders import (
    entries,
    is_write_complete,
    create_overwrite_writer,
    get_stored_bytes,
)
from marketlens.sources.places import MOST_MARKED_ROWS, with_places, without_places
from marketlens.sources.selections import MONTH, Selection, everything, month_of
from marketlens.sources.tables import create_local_df

VERSION_COLUMN = "table_version"
TOMBSTONE_COLUMN = "is_removed"

_COMMIT_COLUMN = "commit_no"
_CHANGES_PARTITION = "commit_kind=changes"
_COMPACTED_PARTITION = "commit_kind=compacted"
# A Parquet page is the smallest unit that a reader can skip.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
# Opening a file costs more than writing a small one, so spread even small commits across all cores.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}
# At this many columns or more, a shuffle costs more than the better file layout saves.
_WIDE_TABLE_THRESHOLD = 32
_SMALL_COMMIT_BYTES = 1 << 20


class KeyedTable:
    """A table with one row per non-null key, in files sorted by ``cluster_by`` and then the keys.

    By default, reads return the most recently committed row for each key. With ``newest_by``, they
    return the row with the highest value in that column, regardless of commit order. Pass
    ``newest_by=None`` to skip deduplication if no key is ever committed twice.

    After the first commit, every ``compact_every`` commits are also compacted into one, and those
    compactions are compacted in turn. This keeps read and write amplification logarithmic in the
    number of commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        newest_by: str | None = VERSION_COLUMN,
        compact_every: int = 16,
        cluster_by: str | None = None,
    ):
        if compact_every < 2:
            raise ValueError("a compaction takes at least two commits")
        data_schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.path = path
        self.keys = list(keys)
        self.columns = data_schema.fieldNames()
        self._spark = spark
        self._stored = (
            StructType(list(data_schema))
            .add(VERSION_COLUMN, "long")
            .add(TOMBSTONE_COLUMN, "boolean")
        )
        self._day = next(
            (key for key in keys if data_schema[key].dataType == DateType()), None
        )
        self._order = list(dict.fromkeys([cluster_by or keys[0], *keys]))
        self._is_wide = len(self.columns) >= _WIDE_TABLE_THRESHOLD
        self._newest_by = newest_by
        self._compact_every = compact_every

    def latest_version(self) -> int | None:
        """Return the version of the latest completed commit, or None if there is none."""
        return next(filter(self.has_version, self._versions()), None)

    def has_version(self, version: int) -> bool:
        return is_write_complete(self._spark, self._folder(_CHANGES_PARTITION, version))

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Upsert ``df`` as ``version`` (by default the next version) and return that version.

        ``df`` must have one row per key. A row whose optional ``is_removed`` column is true is a
        tombstone that deletes its key.
        """
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        if self.has_version(version):
            return version
        versioned_df = df.selectExpr(
            *map(identifier, self.columns),
            f"{version}L AS {VERSION_COLUMN}",
            (
                TOMBSTONE_COLUMN
                if TOMBSTONE_COLUMN in df.columns
                else f"false AS {TOMBSTONE_COLUMN}"
            ),
        )
        self._write(versioned_df.to(self._stored), _CHANGES_PARTITION, version)
        if (span := self._span(version)) > 1:
            recent_commits = self._commits(version, after=version - span)
            self._write(
                self._newest(recent_commits, everything), _COMPACTED_PARTITION, version
            )
        return version

    def replace(self, select: Selection, df: DataFrame) -> int:
        """Atomically replace the rows matching ``select`` with the matching rows of ``df``."""
        existing_keys_df = self.read(select=select).select(*self.keys)
        incoming_df = select(self._with_month(df)).selectExpr("*", "true AS is_fresh")
        merged_df = incoming_df.join(existing_keys_df, self.keys, "full")
        return self.commit(
            merged_df.selectExpr("*", f"is_fresh IS NULL AS {TOMBSTONE_COLUMN}")
        )

    def read(
        self,
        as_of: int | None = None,
        select: Selection = everything,
        versioned: bool = False,
    ) -> DataFrame:
        """Read a snapshot of the table at version ``as_of``, by default the latest.

        ``select`` is applied to the scan, before any shuffle. If ``versioned`` is true, the result
        includes ``table_version``, the commit that wrote each row.
        """
        df = self._newest(self._commits(as_of), select).filter(
            f"NOT {TOMBSTONE_COLUMN}"
        )
        return (
            df.drop(TOMBSTONE_COLUMN)
            if versioned
            else df.drop(TOMBSTONE_COLUMN, VERSION_COLUMN)
        )

    def unmerged(self, as_of: int) -> DataFrame:
        """Return the raw scan behind :meth:`read`, with superseded rows, versions and partitions.

        A caller that already sorts by the keys can deduplicate in that step and save a shuffle.
        """
        return self._scan(list(self._commits(as_of).values()))

    def changes(self, version: int | None = None) -> DataFrame:
        """Return the changelog of one or all commits, with ``table_version`` and ``is_removed``."""
        committed = filter(
            self.has_version, self._versions() if version is None else [version]
        )
        return self._as_stored(
            self._scan([self._folder(_CHANGES_PARTITION, v) for v in committed])
        )

    def _newest(self, commits: dict[int, str], select: Selection) -> DataFrame:
        scan_df = self._scan(list(commits.values()))
        if self._newest_by is None or len(commits) < 2:
            return self._as_stored(select(scan_df))
        if self._newest_by != VERSION_COLUMN:
            df = self._as_stored(select(scan_df))
            return self._as_stored(last_per_key(df, self.keys, self._newest_by))
        delta_keys_df = select(
            scan_df.filter(f"{_COMMIT_COLUMN} > {min(commits)}")
        ).select(*self.keys, VERSION_COLUMN)
        needs_merge = self._contested(commits)
        unaffected_df = self._as_stored(
            select(scan_df.filter(f"({needs_merge}) IS NOT TRUE"))
        )
        keys_only = self._is_wide or (select is everything and self._is_bulky(commits))
        return unaffected_df.union(
            self._unreplaced(
                scan_df.filter(needs_merge), delta_keys_df, select, keys_only
            )
        )

    def _is_bulky(self, commits: dict[int, str]) -> bool:
        """Return whether rows are much wider than their keys and the later commits are large."""
        delta_paths = (
            path for version, path in commits.items() if version > min(commits)
        )
        sizes = (get_stored_bytes(self._spark, path) for path in delta_paths)
        return (
            len(self.columns) > 4 * len(self.keys) and sum(sizes) > _SMALL_COMMIT_BYTES
        )

    def _contested(self, commits: dict[int, str]) -> str:
        """Build a SQL predicate for the partitions that may contain superseded rows.

        It matches all but the latest commit and, if partitioned by month, only the updated months.
        """
        is_older = f"{_COMMIT_COLUMN} < {max(commits)}"
        if not self._day:
            return is_older
        delta_paths = (
            path for version, path in commits.items() if version > min(commits)
        )
        names = {name for path in delta_paths for name in entries(self._spark, path)}
        months = re.findall(rf"\b{MONTH}=(-?\d+)", " ".join(sorted(names)))
        return f"{is_older} AND {MONTH} IN ({', '.join(months) or 'NULL'})"

    def _unreplaced(
        self,
        scan_df: DataFrame,
        delta_keys_df: DataFrame,
        select: Selection,
        keys_only: bool,
    ) -> DataFrame:
        """Drop the rows of ``scan_df`` that are superseded by a newer version of their key.

        The join compares only keys and versions, so full rows are not shuffled if ``delta_keys_df``
        is small. With ``keys_only``, only the keys go through the join, which avoids that shuffle
        even if it is large, as long as the scan has at most ``MOST_MARKED_ROWS`` rows.
        """
        key_conditions = [
            f"own.{key} = later.{key}" for key in map(identifier, self.keys)
        ]
        is_superseded = expr(
            " AND ".join(
                [*key_conditions, f"own.{VERSION_COLUMN} < later.{VERSION_COLUMN}"]
            )
        )

        def join_delta_keys(df: DataFrame, how: str) -> DataFrame:
            return df.alias("own").join(
                delta_keys_df.alias("later"), is_superseded, how
            )

        if keys_only and scan_df.count() <= MOST_MARKED_ROWS:
            indexed_df = select(with_places(scan_df))
            return self._as_stored(
                without_places(indexed_df, join_delta_keys(indexed_df, "left_semi"))
            )
        return self._as_stored(join_delta_keys(select(scan_df), "left_anti"))

    def _commits(self, as_of: int | None, after: int = -1) -> dict[int, str]:
        """Return the fewest completed directories covering ``(after, as_of]``, keyed by version."""
        paths, max_version = {}, as_of
        for version in self._versions():
            if version <= after or (max_version is not None and version > max_version):
                continue
            compacted_path = self._folder(_COMPACTED_PARTITION, version)
            span = self._span(version)
            if span > 1 and is_write_complete(self._spark, compacted_path):
                paths[version], max_version = compacted_path, version - span
            elif self.has_version(version):
                paths[version] = self._folder(_CHANGES_PARTITION, version)
        return paths

    def _span(self, version: int) -> int:
        """Return the number of commits that a compaction at this version covers."""
        span = 1
        while version and version % (span * self._compact_every) == 0:
            span *= self._compact_every
        return span

    def _versions(self) -> list[int]:
        """List all commit versions in descending order, including incomplete ones."""
        names = entries(self._spark, f"{self.path}/{_CHANGES_PARTITION}")
        suffixes = (name.removeprefix(f"{_COMMIT_COLUMN}=") for name in names)
        return sorted(map(int, filter(str.isdecimal, suffixes)), reverse=True)

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}/{_COMMIT_COLUMN}={version}"

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType(list(self._stored)).add(_COMMIT_COLUMN, "long")
        if self._day:
            schema.add(MONTH, "integer")
        if not paths:
            return create_local_df(self._spark, [], schema.toDDL())
        return (
            self._spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*map(identifier, self._stored.names))

    def _with_month(self, df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("*", f"{month_of(self._day)} AS {MONTH}") if self._day else df
        )

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        partition_columns = [MONTH] if self._day else []
        df = self._with_month(df)
        settings = SHUFFLE_CLEANUP_SETTINGS
        options = _SMALL_PAGE_OPTIONS
        if not self._is_wide:
            df = df.hint("rebalance", MONTH) if partition_columns else df
            settings = settings | _PARALLEL_WRITE_SETTINGS
            options = options | SMALL_ROW_GROUP_OPTIONS
        sorted_df = df.sortWithinPartitions(*partition_columns, *self._order)
        with changed_settings(df.sparkSession, settings):
            writer = create_overwrite_writer(
                sorted_df, self._folder(kind, version)
            ).options(**options)
            writer.save(
                format="parquet", partitionBy=partition_columns, compression="zstd"
            )


class RewrittenTable(KeyedTable):
    """A keyed table whose commits supersede a large share of the rows being read.

    An anti join against the later commits' keys would scan those commits twice and still shuffle
    most rows, so this table deduplicates with a single scan and aggregation instead.
    """

    def _newest(self, commits: dict[int, str], select: Selection) -> DataFrame:
        df = self._as_stored(select(self._scan(list(commits.values()))))
        if self._newest_by is None or len(commits) < 2:
            return df
        return self._as_stored(last_per_key(df, self.keys, self._newest_by))
