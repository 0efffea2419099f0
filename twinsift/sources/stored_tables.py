"""Versioned Parquet tables that jobs update incrementally.

Each batch is written to its own folder and becomes visible once its commit marker exists. As a result, a job that
fails mid-write leaves the table unchanged, duplicate versions are detected, and write cost scales with batch size
rather than table size. Committed rows are never physically deleted. Each table assumes a single writer at a time.

Large batches are hash-partitioned by their first column, so lookups on that column read only the matching buckets.
"""

import logging
import math
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinsift.frames import broadcast_if_small, get_latest_per_key
from twinsift.runtime import materialize_and_count, store
from twinsift.sources.files import (
    list_names,
    make_folder,
    remove_folder,
    rename,
    size_in_bytes,
    write_text,
)

# Above this folder count, recent folders are compacted into one to keep reads fast.
MAX_FOLDERS = 32
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 16_384
DELETED_COLUMN = "_deleted"
_VERSION_COLUMN = "_version"
_BUCKET_COLUMN = "hash_bucket"

_log = logging.getLogger(__name__)


class AppendTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path = spark, path
        self._stored_schema = StructType.fromDDL(
            f"{schema}, {_VERSION_COLUMN} bigint, {DELETED_COLUMN} boolean"
        )
        self.columns = self._stored_schema.names[:-2]

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if the table has no commits."""
        folders = self._folders()
        return _parse_version_range(folders[-1])[-1] + 1 if folders else 0

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``."""
        return self._scan(self._folders(before)).select(self.columns)

    def ever(
        self, wanted: DataFrame, n_lookup_keys: int, before: int | None = None
    ) -> DataFrame:
        """Return all stored rows, including superseded ones, that match ``wanted`` on its columns.

        ``n_lookup_keys`` is an upper bound on the row count of ``wanted``.
        """
        stored_rows = self._scan(self._folders(before), wanted)
        return stored_rows.join(
            broadcast_if_small(wanted, n_lookup_keys), wanted.columns, "left_semi"
        )

    def lookup(
        self, wanted: DataFrame, n_lookup_keys: int, before: int | None = None
    ) -> DataFrame:
        """Return the current rows that match ``wanted`` on its columns, which must be immutable across updates.

        ``n_lookup_keys`` is an upper bound on the row count of ``wanted``.
        """
        folders = self._folders(before)
        return self._current(
            (
                self.ever(wanted, n_lookup_keys, before)
                if folders
                else self._scan(folders)
            ),
            len(folders),
        )

    def unseen(
        self, rows: DataFrame, keys: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Deduplicate ``rows`` by ``keys`` and return those whose keys are not already in the table."""
        rows = rows.dropDuplicates(list(keys))
        if not self._folders(before):
            return rows
        rows, n_rows = materialize_and_count(rows)
        return rows.join(
            self.lookup(rows.select(*keys), n_rows, before).select(*keys),
            list(keys),
            "left_anti",
        )

    def commit(self, rows: DataFrame, version: int | None = None) -> bool:
        """Commit a batch and return whether the table changed. Empty batches and already-used versions are no-ops."""
        next_version = self.next_version()
        version = next_version if version is None else version
        if version < next_version or not self._publish(
            rows, range(version, version + 1)
        ):
            return False
        if len(folders := self._folders()) > MAX_FOLDERS:
            self._compact(folders)
        return True

    def _compact(self, folders: list[str]) -> None:
        """Compact folders, starting at the first one that is no larger than all later folders combined.

        This ensures that large folders are rarely rewritten.
        """
        sizes = [size_in_bytes(self.spark, f"{self.path}/{name}") for name in folders]
        start_index = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            0,
        )
        compacted_rows = self._latest(self._scan(folders[start_index:]))
        self._publish(
            compacted_rows,
            range(
                _parse_version_range(folders[start_index]).start,
                _parse_version_range(folders[-1]).stop,
            ),
        )
        make_folder(self.spark, f"{self.path}/_merged")
        for name in folders[start_index:]:
            rename(
                self.spark,
                f"{self.path}/_committed/{name}",
                f"{self.path}/_merged/{name}",
            )

    def _publish(self, rows: DataFrame, versions: range) -> bool:
        name = f"{versions[-1]:010d}-{len(versions):010d}-{uuid.uuid4().hex}"
        metadata_exprs = (
            f"{versions[-1]}L AS {_VERSION_COLUMN}",
            (
                DELETED_COLUMN
                if DELETED_COLUMN in rows.columns
                else f"false AS {DELETED_COLUMN}"
            ),
        )
        rows = rows.selectExpr(*self.columns, *metadata_exprs).to(self._stored_schema)
        rows, n_rows = materialize_and_count(
            rows, lambda df: store(df, name, self.path)
        )
        if (n_buckets := min(math.ceil(n_rows / ROWS_PER_BUCKET), MAX_BUCKETS)) > 1:
            staging_name, name = name, f"{name}-{n_buckets}"
            bucketed_rows = rows.withColumn(
                _BUCKET_COLUMN, self._bucket(n_buckets)
            ).hint("rebalance", _BUCKET_COLUMN)
            bucketed_rows.write.parquet(
                f"{self.path}/{name}", partitionBy=_BUCKET_COLUMN
            )
            remove_folder(self.spark, f"{self.path}/{staging_name}")
        if n_rows:
            write_text(self.spark, f"{self.path}/_committed/{name}", "")
            _log.info("committed %d rows to %s/%s", n_rows, self.path, name)
        return n_rows > 0

    def _folders(self, before: int | None = None) -> list[str]:
        """List committed folders, oldest first, excluding those superseded by compaction.

        Markers of superseded folders are archived in ``_merged`` and listed only when ``before`` falls inside a
        compacted version range.
        """
        folders, marker_names = [], list_names(self.spark, f"{self.path}/_committed")
        if before is not None and any(
            before in _parse_version_range(name)[1:] for name in marker_names
        ):
            marker_names = sorted(
                {*marker_names, *list_names(self.spark, f"{self.path}/_merged")}
            )
        for name in marker_names:
            versions = _parse_version_range(name)
            if before is None or versions[-1] < before:
                folders = [
                    folder
                    for folder in folders
                    if _parse_version_range(folder)[-1] not in versions
                ] + [name]
        return folders

    def _bucket(self, n_buckets: int) -> Column:
        bucket_field = self._stored_schema[0]
        return F.pmod(
            F.xxhash64(F.col(bucket_field.name).cast(bucket_field.dataType)),
            F.lit(n_buckets),
        )

    def _scan(
        self, folders: Sequence[str], wanted: DataFrame | None = None
    ) -> DataFrame:
        """Scan the given folders, pruning buckets that no ``wanted`` row hashes to."""
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self._stored_schema
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        read_parquet = self.spark.read.schema(self._stored_schema).parquet
        unpartitioned_paths = [
            f"{self.path}/{name}" for name in folders if not _parse_bucket_count(name)
        ]
        scans = [read_parquet(*unpartitioned_paths)] if unpartitioned_paths else []
        for name in filter(_parse_bucket_count, folders):
            scan = read_parquet(f"{self.path}/{name}")
            if wanted is not None and self.columns[0] in wanted.columns:
                lookup_buckets = (
                    wanted.select(self._bucket(_parse_bucket_count(name)))
                    .distinct()
                    .collect()
                )
                scan = scan.filter(
                    F.col(_BUCKET_COLUMN).isin([bucket for (bucket,) in lookup_buckets])
                )
            scans.append(scan.drop(_BUCKET_COLUMN))
        return reduce(DataFrame.union, scans)

    def _latest(self, stored_rows: DataFrame) -> DataFrame:
        """Return the stored rows that have not been superseded by a later version."""
        return stored_rows

    def _current(self, stored_rows: DataFrame, n_folders: int) -> DataFrame:
        return (
            (self._latest(stored_rows) if n_folders > 1 else stored_rows)
            .filter(f"NOT {DELETED_COLUMN}")
            .select(self.columns)
        )


class UpsertTable(AppendTable):
    """A table with one row per key. Commits upsert rows by key, or delete them if ``DELETED_COLUMN`` is true."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        Only batches after the oldest folder are aggregated by key.
        """
        folders = self._folders(before)
        base_rows = self._current(self._scan(folders[:1]), 1)
        if len(folders) <= 1:
            return base_rows
        delta_rows = self._scan(folders[1:])
        unchanged_rows = base_rows.join(
            delta_rows.select(self.keys), self.keys, "left_anti"
        )
        return self._current(delta_rows, len(folders) - 1).unionByName(unchanged_rows)

    def having(self, wanted: DataFrame, n_lookup_keys: int) -> DataFrame:
        """Like :meth:`lookup`, but for mutable columns. Historical matches are looked up by key and filtered again."""
        current_rows = self.lookup(
            *materialize_and_count(self.ever(wanted, n_lookup_keys).select(self.keys))
        )
        return current_rows.join(
            broadcast_if_small(wanted, n_lookup_keys), wanted.columns, "left_semi"
        ).select(self.columns)

    def newer(
        self, rows: DataFrame, order_cols: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Return the latest input row per key by ``order_cols``, if it is newer than any stored row for that key."""
        rows = get_latest_per_key(rows, self.keys, order_cols)
        if not self._folders(before):
            return rows
        rows, n_rows = materialize_and_count(rows)
        stored_rows = self.lookup(rows.select(self.keys), n_rows, before)
        stored_rows = stored_rows.select(
            *self.keys, F.struct(*order_cols).alias("stored")
        )
        is_newer = F.col("stored").isNull() | (F.struct(*order_cols) > F.col("stored"))
        return rows.join(stored_rows, self.keys, "left").filter(is_newer).drop("stored")

    def replace(
        self, old_rows: DataFrame, new_rows: DataFrame, version: int | None = None
    ) -> bool:
        """Replace the stored ``old_rows`` with ``new_rows``, writing only the inserts, updates and deletes."""
        value_struct = F.struct(
            *(name for name in self.columns if name not in self.keys)
        )
        old_rows = old_rows.select(*self.keys, value_struct.alias("old"))
        new_rows = new_rows.select(*self.keys, value_struct.alias("new"))
        changed_rows = old_rows.join(new_rows, self.keys, "full").filter(
            "old IS DISTINCT FROM new"
        )
        return self.commit(
            changed_rows.selectExpr(
                *self.keys, "new.*", f"new IS NULL AS {DELETED_COLUMN}"
            ),
            version,
        )

    def _latest(self, stored_rows: DataFrame) -> DataFrame:
        value_cols = [
            name for name in (*self.columns, DELETED_COLUMN) if name not in self.keys
        ]
        return stored_rows.groupBy(self.keys).agg(
            *(F.max_by(name, _VERSION_COLUMN).alias(name) for name in value_cols)
        )


def _parse_version_range(folder: str) -> range:
    """Parse the version range from a folder name, which starts with its last version and its version count."""
    last_version, n_versions = map(int, folder.split("-")[:2])
    return range(last_version - n_versions + 1, last_version + 1)


def _parse_bucket_count(folder: str) -> int:
    """Parse the bucket count from a folder name's suffix, or return 0 for an unpartitioned folder."""
    return int([*folder.split("-"), 0][3])
