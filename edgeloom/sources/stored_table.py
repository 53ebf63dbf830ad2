"""Versioned Parquet tables with atomic overwrite, append and upsert."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from edgeloom.plans.matching import matching_rows
from edgeloom.plans.workspace import Workspace, save_with_metrics
from edgeloom.session import rows_per_bucket
from edgeloom.sources.filesystem import Folder, write_folder
from edgeloom.sources.manifest import Manifest, Version

SNAPSHOT, CHANGES = "snapshot", "changes"
UNLABELLED = "_"
BUCKET_COLUMN = "hash_bucket"
MAX_BUCKETS = 2**16
# Compaction extends to an older version only if it is at most this many times the combined size of the newer ones.
MERGE_RATIO = 2


class VersionedTable:
    """A table stored as immutable version directories tracked by a ``Manifest``.

    Each version is either a full snapshot or the rows changed by one or more batches. Interrupted writes
    are never visible, and commits do not rely on renames. Versions are tagged with a batch label, and
    batches that are already committed are skipped, which makes replays idempotent.

    With a ``key``, a batch's rows replace all existing rows with the same key (upsert); without one, they
    are appended. Once there are more than ``max_changes`` versions, the newer ones are compacted. A large
    older version is rewritten only when the newer ones reach a comparable size.

    With ``bucket_by``, large versions are hash-bucketed on those columns. The bucket count is a power of two
    that scales with the version's size. ``lookup`` then reads only the buckets for the requested keys.

    Concurrent writers are not supported. Superseded versions are retained for readers still using them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        max_changes: int = 16,
        bucket_by: Sequence[str] = (),
    ) -> None:
        if key and not set(bucket_by) <= set(key):
            raise ValueError(
                "A table with a key can only be bucketed by columns of that key"
            )
        self._spark = spark
        self._folder = Folder(spark, path)
        self._manifest = Manifest(self._folder)
        self._schema = StructType.fromDDL(schema)
        self._key = list(key)
        self._max_changes = max_changes
        self._bucket_by = list(bucket_by)

    def exists(self) -> bool:
        return bool(self._manifest.live())

    def has_batch(self, batch: str) -> bool:
        return self._manifest.has_batch(_validate_batch_label(batch))

    def last_batch(self) -> str | None:
        """Return the batch label of the latest version, or ``None`` if there are no versions."""
        return next(
            (version.batch for version in reversed(self._manifest.live())), None
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes. It is empty if nothing has been written."""
        return self._combine(self._manifest.live())

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return current rows matching ``keys`` on shared key columns, or on all shared columns if there is no key.

        Rows are filtered before versions are merged, so a small batch does not shuffle the whole table.
        """
        versions = self._manifest.live()
        keys = keys.select(
            *(name for name in self._key or self._schema.names if name in keys.columns)
        )
        max_buckets = max((version.buckets for version in versions), default=1)
        if max_buckets > 1 and set(self._bucket_by) <= set(keys.columns):
            key_counts = dict(keys.groupBy(self._bucket(max_buckets)).count().collect())
            return self._newest(
                versions,
                partial(matching_rows, keys=keys, count=sum(key_counts.values())),
                key_counts,
            )
        return self._newest(
            versions, partial(matching_rows, keys=keys, count=keys.count())
        )

    def replace(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        return self._scan(
            [
                self._write(
                    df,
                    [],
                    SNAPSHOT,
                    UNLABELLED if batch is None else _validate_batch_label(batch),
                )
            ]
        )

    def merge(
        self, df: DataFrame, batch: str, count: int | None = None, dealt: bool = False
    ) -> None:
        """Upsert or append ``df``, unless a batch with this label has already been committed.

        Bucketing materializes the rows to count them, then shuffles them. Pass an upper bound on the row count as
        ``count`` to skip materialization. If ``df`` is already partitioned by ``bucket_for(count)``, also set
        ``dealt`` to skip the shuffle. Neither option affects the table's contents.
        """
        if self.has_batch(batch):
            return
        retained, to_compact = self._due_for_merging(self._manifest.live())
        if to_compact:
            base_df = self._combine(to_compact)
            df = df.to(self._schema)
            df = self._overlay(base_df, df) if self._key else base_df.union(df)
            count = None
        self._write(
            df,
            retained,
            SNAPSHOT if to_compact and not retained else CHANGES,
            batch,
            count,
            dealt,
        )

    def bucket_for(self, count: int) -> Column | None:
        """Return the bucket expression for a version of ``count`` rows, or ``None`` if it would not be bucketed."""
        num_buckets = self._bucket_count(count)
        return self._bucket(num_buckets) if num_buckets > 1 else None

    def _due_for_merging(
        self, versions: list[Version]
    ) -> tuple[list[Version], list[Version]]:
        """Split the live versions into older ones to retain and newer ones to compact in the next write."""
        if len(versions) <= self._max_changes:
            return versions, []
        cutoff = len(versions) // 2
        while cutoff and versions[cutoff - 1].rows <= MERGE_RATIO * sum(
            version.rows for version in versions[cutoff:]
        ):
            cutoff -= 1
        return versions[:cutoff], versions[cutoff:]

    def _write(
        self,
        df: DataFrame,
        retained: list[Version],
        kind: str,
        batch: str,
        count: int | None = None,
        dealt: bool = False,
    ) -> Version:
        entry_number = self._manifest.last_number() + 1
        # The "v" prefix prevents an uncommitted version from being mistaken for a legacy (pre-manifest) one.
        name = f"v{entry_number:010d}.{kind}.{batch}.{uuid.uuid4().hex[:8]}"
        version = Version(
            name,
            batch,
            *self._write_files(df.to(self._schema), self._folder / name, count, dealt),
        )
        self._manifest.commit(entry_number, [*retained, version])
        return version

    def _write_files(
        self, df: DataFrame, folder: Folder, count: int | None, dealt: bool
    ) -> tuple[int, int, list[int]]:
        """Write the data files and return the row count, the bucket count and the IDs of empty buckets."""
        if self._bucket_by and count is None:
            with Workspace(self._spark, "version") as workspace:
                df, count = workspace.store_counted(df)
                return self._write_files(df, folder, count, dealt=False)
        write_parquet = partial(
            write_folder, path=folder.path, file_format="parquet", compression="zstd"
        )
        num_buckets = self._bucket_count(count or 0)
        if num_buckets == 1:
            return (
                save_with_metrics(df, write_parquet, count=F.count("*"))[1]["count"],
                1,
                [],
            )

        def write_buckets(bucketed_df: DataFrame) -> None:
            write_parquet(
                bucketed_df.sortWithinPartitions(BUCKET_COLUMN, *self._bucket_by),
                partition_by=[BUCKET_COLUMN],
            )

        df = df.withColumn(BUCKET_COLUMN, self._bucket(num_buckets))
        # Rebalancing mitigates skew by splitting a hot key's bucket across several write tasks.
        bucketed_df = df if dealt else df.hint("rebalance", BUCKET_COLUMN)
        row_count = save_with_metrics(bucketed_df, write_buckets, count=F.count("*"))[
            1
        ]["count"]
        bucket_dirs = set(folder.children(f"{BUCKET_COLUMN}=*"))
        return (
            row_count,
            num_buckets,
            [
                i
                for i in range(num_buckets)
                if f"{BUCKET_COLUMN}={i}" not in bucket_dirs
            ],
        )

    def _bucket_count(self, count: int) -> int:
        return (
            min(2 ** (count // rows_per_bucket(self._spark)).bit_length(), MAX_BUCKETS)
            if self._bucket_by
            else 1
        )

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(
            xxhash64(*(col(c).cast(self._schema[c].dataType) for c in self._bucket_by)),
            num_buckets,
        )

    def _paths(self, version: Version, bucket_ids: Collection[int] | None) -> list[str]:
        """Return the paths for ``bucket_ids``, which must be based on a bucket count no smaller than the version's."""
        folder = self._folder / version.folder
        if bucket_ids is None or version.buckets == 1:
            return [folder.path]
        buckets_to_read = {
            bucket_id % version.buckets for bucket_id in bucket_ids
        }.difference(version.empty_buckets)
        return [
            (folder / f"{BUCKET_COLUMN}={bucket_id}").path
            for bucket_id in sorted(buckets_to_read)
        ]

    def _scan(
        self, versions: list[Version], bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        paths = [
            path for version in versions for path in self._paths(version, bucket_ids)
        ]
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _combine(self, versions: list[Version]) -> DataFrame:
        if not self._key or len(versions) <= 1:
            return self._scan(versions)
        return self._overlay(self._scan(versions[:1]), self._newest(versions[1:]))

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            base_df.join(updates_df, self._key, "left_anti")
            .unionByName(updates_df)
            .select(*self._schema.names)
        )

    def _newest(
        self,
        versions: list[Version],
        wanted: Callable[[DataFrame], DataFrame] = lambda df: df,
        bucket_ids: Collection[int] | None = None,
    ) -> DataFrame:
        if not self._key or len(versions) <= 1:
            return wanted(self._scan(versions, bucket_ids)).select(*self._schema.names)
        scans = (self._scan([version], bucket_ids) for version in versions)
        versioned_dfs = (
            scan.withColumn("_version", lit(index)) for index, scan in enumerate(scans)
        )
        version_rank = rank().over(
            Window.partitionBy(*self._key).orderBy(desc("_version"))
        )
        df = wanted(reduce(DataFrame.union, versioned_dfs))
        return (
            df.withColumn("_age", version_rank)
            .filter("_age = 1")
            .select(*self._schema.names)
        )


def _validate_batch_label(batch: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", batch):
        raise ValueError(
            f"A batch label holds only letters, digits, '-' and '_', not {batch!r}"
        )
    return batch
