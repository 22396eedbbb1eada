"""A Parquet table that supports atomic upserts by key."""

import json
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from packhouse.distributed.joins import null_safe_join, fits_broadcast_threshold
from packhouse.distributed.sessions import moved_to, clone_session
from packhouse.sources.folders import (
    Version,
    VersionedFolder,
    glob_paths,
    read_text,
    write_text,
)

# Reads slow down as versions accumulate, so a table is compacted once it has this many live versions.
MAX_LIVE_VERSIONS = 50

_COMPACTION_LOAD_NAME = "compaction"
_STREAM_LOAD_PATTERN = re.compile(r"batch-(\d+)")

_BUCKET_COLUMN = "_bucket"
# Ids are bucketed by this many leading bits, and each bucket spans at least 2**8 ids. Recent ids therefore fall into
# a few buckets no matter how large the ids grow, and every table has fewer than 2,000 buckets.
_LEADING_BITS, _MIN_SPARE_BITS = 6, 8
# Manifest that maps each bucket a compaction did not rewrite to the earlier compaction that still holds it.
_UNCHANGED_MANIFEST_FILE = "_untouched.json"
# Keeping one file writer open per bucket lets a task skip the sort. Past this limit, Spark sorts the remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 32}


def get_stream_load_name(batch_id: int) -> str:
    """Return the load name for a micro-batch. These loads must be written in increasing batch id order."""
    return f"batch-{batch_id}"


class _ReadFilter(NamedTuple):
    """The buckets to read (None for all) and a filter to apply to each version's rows."""

    buckets: Collection[int] | None = None
    narrow: Callable[[DataFrame], DataFrame] = lambda rows: rows


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table in a `VersionedFolder`. Each key's rows come from the latest version that contains it.

    A write stores only the changed rows and needs no partition per key, which would create billions of
    small files. A key, such as a round, may have many rows. Writes to a table without a key are appends.
    An ``append_only`` table is never read by the job that writes it, and is compacted only on request.

    ``bucket_by`` is an id or timestamp column, which must be part of the key if there is one. The table is then
    partitioned by id range or by day. Lookups prune the partitions they do not need, and a compaction rewrites
    only the partitions modified since the previous one.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    append_only: bool = False
    bucket_by: str | None = None

    def __post_init__(self) -> None:
        if self.bucket_by and self.key and self.bucket_by not in self.key:
            raise ValueError(
                f"a key's rows must share a bucket, so {self.bucket_by} must be part of the key"
            )

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._current_rows(self._live_versions(), _ReadFilter())

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys``, using a null-safe semi join on all of its columns.

        The buckets of ``keys`` and the range of its first column are pushed down, so recent keys skip old data.
        Filters on the table's key columns run before versions are merged, so small lookups shuffle few rows.
        """
        versions = self._live_versions()
        if not versions:
            return self.read()
        column, dtype = keys.dtypes[0]
        buckets_agg = (
            F.collect_set(self._bucket)
            if self.bucket_by in keys.columns
            else F.lit(None)
        )
        *bounds, buckets = keys.agg(
            F.min(column).cast("string"), F.max(column).cast("string"), buckets_agg
        ).first()
        in_range = F.isnull(column) | F.col(column).between(
            *(F.lit(bound).cast(dtype) for bound in bounds)
        )
        lookup_keys = (
            F.broadcast(keys) if fits_broadcast_threshold(keys) else keys.distinct()
        )

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return null_safe_join(
                rows.filter(in_range), lookup_keys, keys.columns, "left_semi"
            )

        if not self.key or set(keys.columns) <= set(self.key):
            return self._current_rows(versions, _ReadFilter(buckets, filter_by_keys))
        # A later version may update non-key columns, so match on those only after merging the versions.
        key_filter = _ReadFilter(
            buckets, lambda rows: rows.filter(in_range) if column in self.key else rows
        )
        return filter_by_keys(self._current_rows(versions, key_filter))

    def write(
        self,
        rows: DataFrame,
        *,
        clear: DataFrame | None = None,
        load: str | None = None,
        in_order: bool = False,
    ) -> None:
        """Upsert the rows, replacing all existing rows with the same keys.

        Existing rows for the keys in ``clear`` are deleted even if there are no replacements. A named ``load`` is
        applied at most once, so replays are idempotent. Rows are rebalanced by bucket to avoid every task writing
        a file to every bucket. Set ``in_order`` if they are already range-partitioned by the ``bucket_by`` column,
        to write them without a shuffle or sort.
        """
        if load is not None and self.has_load(load):
            return
        changes = self._as_changes(rows)
        if clear is not None:
            tombstones = self._with_bucket(
                clear.select(*self.key, F.lit(True).alias("_deleted"))
            )
            tombstones = self._gathered(tombstones) if in_order else tombstones
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = (
            moved_to(clone_session(self.spark, _CONCURRENT_WRITER_SETTINGS), changes)
            if in_order
            else self._gathered(changes)
        )
        self._write(changes, self._folder.next_path(load or "run"))
        if not self.append_only:
            self.compact(MAX_LIVE_VERSIONS)

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table with the given rows. Older versions are no longer read."""
        self._write_compaction(self._gathered(self._as_changes(rows)), untouched={})

    def is_compact(self) -> bool:
        """Return whether the latest write was a compaction or rewrite."""
        return [version.load for version in self._live_versions()] == [
            _COMPACTION_LOAD_NAME
        ]

    def discard_unused(self) -> list[str]:
        """Delete obsolete versions created by this run. Return the paths of obsolete versions from other runs."""
        versions = self._live_versions()
        return self._folder.discard_except([*versions, *self._homes(versions).values()])

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return next(self._folder.newest_first(), None) is not None

    def has_load(self, load: str) -> bool:
        """Return whether the named load was committed. For a micro-batch, the search stops at a lower batch id."""
        target = _STREAM_LOAD_PATTERN.fullmatch(load)
        for version in self._folder.newest_first():
            if version.load == load:
                return True
            if (
                target
                and (match := _STREAM_LOAD_PATTERN.fullmatch(version.load))
                and int(match[1]) < int(target[1])
            ):
                break
        return False

    def compact(self, min_versions: int = 2) -> None:
        """Merge the live versions if there are at least ``min_versions``, sorting by key or else the first column."""
        versions = self._live_versions()
        if len(versions) < min_versions:
            return
        deltas = [
            version for version in versions if version.load != _COMPACTION_LOAD_NAME
        ]
        modified = (
            set().union(*map(self._buckets_in, deltas)) if self.bucket_by else None
        )
        untouched = {
            bucket: base.number
            for bucket, base in self._homes(versions).items()
            if bucket not in modified
        }
        rows = self._as_changes(self._current_rows(versions, _ReadFilter(modified)))
        sort_columns = (*self._bucket_columns, *(self.key or self._fields.names[:1]))
        # Salt the sort with a row hash so that a skewed key can be split across range partitions.
        self._write_compaction(
            rows.orderBy(*sort_columns, F.xxhash64(*self._fields.names)), untouched
        )

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def _folder(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path)

    @property
    def _bucket_columns(self) -> list[str]:
        return [_BUCKET_COLUMN] if self.bucket_by else []

    @property
    def _bucket(self) -> Column:
        """A row's bucket: the start of its id range, or its date as a number like 20240501. Nulls map to -1."""
        value = F.col(self.bucket_by)
        if isinstance(self._fields[self.bucket_by].dataType, IntegralType):
            masked_bits = F.greatest(
                F.length(F.bin(value)) - _LEADING_BITS, F.lit(_MIN_SPARE_BITS)
            )
            bucket = value.bitwiseAND(
                F.call_function("shiftleft", F.lit(-1).cast("bigint"), masked_bits)
            )
        else:
            bucket = (
                10_000 * F.year(value).cast("bigint")
                + 100 * F.month(value)
                + F.day(value)
            )
        return F.coalesce(bucket, F.lit(-1))

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_BUCKET_COLUMN, self._bucket) if self.bucket_by else rows

    def _as_changes(self, rows: DataFrame) -> DataFrame:
        return self._with_bucket(
            rows.to(self._fields).withColumn("_deleted", F.lit(False))
        )

    def _gathered(self, changes: DataFrame) -> DataFrame:
        return changes.hint("rebalance", _BUCKET_COLUMN) if self.bucket_by else changes

    def _buckets_in(self, version: Version) -> set[int]:
        return {
            int(path.rpartition("=")[2])
            for path in glob_paths(self.spark, f"{version.path}/{_BUCKET_COLUMN}=*")
        }

    def _homes(self, versions: Sequence[Version]) -> dict[int, Version]:
        """Map each bucket to the compaction that holds its base data, before later live versions are applied."""
        if (
            not self.bucket_by
            or not versions
            or versions[0].load != _COMPACTION_LOAD_NAME
        ):
            return {}
        manifest = json.loads(
            read_text(self.spark, f"{versions[0].path}/{_UNCHANGED_MANIFEST_FILE}")
        )
        inherited = {
            int(bucket): self._folder.version(number, _COMPACTION_LOAD_NAME)
            for bucket, number in manifest.items()
        }
        return inherited | dict.fromkeys(self._buckets_in(versions[0]), versions[0])

    def _live_versions(self) -> list[Version]:
        """Return the latest compaction and all later versions, oldest first."""
        versions = []
        for version in self._folder.newest_first():
            versions.append(version)
            if version.load == _COMPACTION_LOAD_NAME:
                break
        return versions[::-1]

    def _write(
        self, changes: DataFrame, path: str, mode: str = "errorifexists"
    ) -> None:
        changes.write.partitionBy(*self._bucket_columns, *self.partition_by).parquet(
            path, mode
        )

    def _write_compaction(self, changes: DataFrame, untouched: dict[int, int]) -> None:
        path = self._folder.next_path(_COMPACTION_LOAD_NAME)
        write_text(
            self.spark, f"{path}/{_UNCHANGED_MANIFEST_FILE}", json.dumps(untouched)
        )
        self._write(changes, path, "append")

    def _current_rows(
        self, versions: Sequence[Version], read_filter: _ReadFilter
    ) -> DataFrame:
        """Merge the versions, keeping each key's rows from its latest version and dropping tombstones."""
        buckets, version_paths = read_filter.buckets, [
            [version.path] for version in versions
        ]
        if bases := self._homes(versions):
            base_buckets = bases.keys() if buckets is None else bases.keys() & buckets
            version_paths[0] = [
                f"{bases[bucket].path}/{_BUCKET_COLUMN}={bucket}"
                for bucket in sorted(base_buckets)
            ]
        version_paths = [paths for paths in version_paths if paths]
        if not version_paths:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._fields
            ]
            return self.spark.range(1).select(*null_columns).limit(0)

        def scan(path_groups: Sequence[list[str]]) -> DataFrame:
            metadata_ddl = "_deleted boolean, version int, load string" + (
                f", {_BUCKET_COLUMN} bigint" if self.bucket_by else ""
            )
            reader = self.spark.read.schema(f"{self.schema}, {metadata_ddl}").option(
                "basePath", self.path
            )
            rows = reader.parquet(*(path for paths in path_groups for path in paths))
            return read_filter.narrow(
                rows
                if buckets is None
                else rows.filter(F.col(_BUCKET_COLUMN).isin(sorted(buckets)))
            )

        rows = scan(version_paths[-1:] if self.key else version_paths)
        if self.key and len(version_paths) > 1:
            latest_versions = (
                scan(version_paths[1:])
                .groupBy(*self.key)
                .agg(F.max("version").alias("_newest"))
            )
            older_rows = null_safe_join(
                scan(version_paths[:-1]), latest_versions, self.key, "left"
            )
            rows = rows.unionByName(
                older_rows.filter("_newest IS NULL OR version = _newest").drop(
                    "_newest"
                )
            )
        return rows.filter("NOT _deleted").select(*self._fields.names)
