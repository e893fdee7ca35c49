"""Merge-on-read upserts on plain Parquet, with cost proportional to change size, not table size.

A table consists of a full snapshot, such as `000000000-snapshot`, and later change sets, such as
`000000001-changes`, which contain only the rows for changed keys. A version becomes visible once it
is committed to the log, so a job that fails mid-write leaves the table unchanged. Concurrent
writers are not supported.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from starlane.plans.joins import (
    KeySample,
    can_broadcast,
    input_bytes,
    key_join,
    lookup_join,
)
from starlane.plans.narrowing import (
    prefilter_key_sample,
    prefilter_by_keys,
    split_by_bloom_filter,
)
from starlane.sources import files
from starlane.sources.frames import union_by_name
from starlane.sources.parquet_files import read_parquet, write_table
from starlane.sources.schemas import LONG, build_schema
from starlane.sources.versions import TableVersion, VersionLog

# Target bucket size. Snapshots are hash-partitioned by key so selective reads prune most buckets.
BUCKET_BYTES = 256 * 2**20

# Set to true in the session config to delete directories that only time travel reads still need.
# Applies only to directories written by the current application.
EXPIRY_SETTING = "spark.starlane.expireOwnVersions"

_own_folders: set[str] = set()


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table that supports upserts by key. Key matching is null-safe.

    Set `unique` to false if a key may have multiple rows. When a version exceeds `max_changes`
    directories, the newest are compacted into one to bound read amplification. The snapshot is
    rewritten only once the changes reach half its size. Its bucket count is based on input size,
    so set `max_buckets` to 1 for a small aggregate of large inputs.

    Reading a table that is not `unique` samples it for hot keys. Provide a `key_sample` of the
    upstream table to skip that pass.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    unique: bool = True
    max_changes: int = 16
    max_buckets: int = 4096
    key_sample: KeySample | None = None

    @property
    def version(self) -> int:
        """The latest committed version number, or -1 if there are no commits."""
        return self._log.read().number

    def read(
        self,
        keys: DataFrame | None = None,
        as_of: int | None = None,
        exact: bool = True,
    ) -> DataFrame:
        """Read the table at its latest version, or at version `as_of`.

        `keys` must have one row per key and filters the read before any shuffle. If the caller
        joins on the keys anyway, set `exact` to false: a `unique` table then skips its own
        semi-join and may also return current rows for other keys.
        """
        df = self._newest_rows(self._log.read(as_of), keys, exact)
        return df.where("_removed IS NOT TRUE").select(*self.schema.names)

    def create(self, df: DataFrame) -> None:
        """Write `df` as version 0, unless the table already exists."""
        if self.version < 0:
            self.replace(df)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with `df`."""
        self._commit(self._write_snapshot(df, self._next(version).number))

    def upsert(
        self,
        df: DataFrame,
        remove_when: Column | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert `df` by key, treating rows that match `remove_when` as deletes."""
        new_version = self._next(version)
        is_removed = F.lit(False) if remove_when is None else remove_when
        changes = df.withColumns(
            {"_version": F.lit(new_version.number), "_removed": is_removed}
        )
        folder = self._write(
            changes.to(self._stored_schema), f"{new_version.number:09d}-changes"
        )
        new_version = new_version._replace(folders=(folder, *new_version.folders))
        self._commit(
            self._fold(new_version)
            if len(new_version.folders) > self.max_changes
            else new_version
        )

    def replace_keys(
        self, keys: DataFrame, df: DataFrame, version: int | None = None
    ) -> None:
        """Delete all rows matching `keys` and upsert `df` in a single commit."""
        tombstones = keys.select(*self.keys, F.lit(True).alias("_removed"))
        self.upsert(union_by_name([df, tombstones]), F.col("_removed"), version)

    def update_to(self, df: DataFrame) -> None:
        """Sync a table with unique keys to match `df`, writing only the keys that differ."""
        desired, current = df.to(self.schema), self.read()
        self.replace_keys(current.exceptAll(desired), desired.exceptAll(current))

    @property
    def _log(self) -> VersionLog:
        return VersionLog(self.spark, f"{self.path}/_versions")

    @property
    def _stored_schema(self) -> StructType:
        return build_schema(self.schema, _version=LONG, _removed=BooleanType())

    def _newest_rows(
        self, version: TableVersion, keys: DataFrame | None = None, exact: bool = True
    ) -> DataFrame:
        """Return the latest rows for each key, including tombstones."""
        df = self._scan(version, keys)
        if keys is not None:
            keys = keys.select(*self.keys)
            df = prefilter_by_keys(df, keys)
            if self.unique and not exact:
                # Each key has few versions, and the caller's join reuses this shuffle and sort.
                latest_version = F.max("_version").over(Window.partitionBy(*self.keys))
                df = df.withColumn("_newest", latest_version)
                return df.where("_version <=> _newest").drop("_newest")
            df = self._join(df, keys, "semi")
        if len(version.folders) < 2:
            return df
        change_sets = [
            name for name in version.folders if not name.endswith("snapshot")
        ]
        changes = self._scan(version._replace(folders=change_sets))
        if keys is not None:
            return self._survivors(df, prefilter_by_keys(changes, keys))
        if can_broadcast(changes):
            return self._survivors(df, changes)
        possibly_changed, unchanged = split_by_bloom_filter(
            df, changes.select(*self.keys)
        )
        return union_by_name([self._survivors(possibly_changed, changes), unchanged])

    def _join(self, df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        if self.unique:
            return key_join(df, lookup, self.keys, how, nulls_match=True)
        sample = self.key_sample and prefilter_key_sample(self.key_sample, lookup)
        return lookup_join(df, lookup, self.keys, how, nulls_match=True, sample=sample)

    def _survivors(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        """Drop rows superseded by `changes`. Snapshot rows have a null version."""
        latest_versions = changes.groupBy(*self.keys).agg(
            F.max("_version").alias("_newest")
        )
        return (
            self._join(df, latest_versions, "left")
            .where("_version <=> _newest")
            .drop("_newest")
        )

    def _scan(self, version: TableVersion, keys: DataFrame | None = None) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in version.folders]
        if version.buckets > 1 and paths[-1].endswith("snapshot"):
            names = files.list_names(self.spark, snapshot_path := paths.pop())
            buckets = {name for name in names if name.startswith("bucket=")}
            if keys is not None:
                key_buckets = (
                    keys.select(self._bucket(version.buckets)).distinct().collect()
                )
                buckets &= {f"bucket={bucket_id}" for (bucket_id,) in key_buckets}
            paths += [f"{snapshot_path}/{bucket}" for bucket in sorted(buckets)]
        return read_parquet(self.spark, self._stored_schema, *paths)

    def _bucket(self, num_buckets: int) -> Column:
        typed_keys = [
            F.col(key).try_cast(self.schema[key].dataType) for key in self.keys
        ]
        return F.pmod(F.xxhash64(*typed_keys), num_buckets)

    def _next(self, number: int | None) -> TableVersion:
        current = self._log.read()
        if current.number < 0 and files.exists(
            self.spark, f"{self.path}/{1:09d}-changes"
        ):
            raise RuntimeError(f"{self.path} holds changes but no log of its versions")
        if number is not None and number <= current.number:
            raise ValueError(
                f"{self.path} is at version {current.number}; cannot write {number}"
            )
        return current._replace(number=current.number + 1 if number is None else number)

    def _fold(self, version: TableVersion) -> TableVersion:
        """Compact the newer half of the directories.

        Older directories are added in turn while each is at most twice the size selected so far.
        """
        sizes = [
            files.size(self.spark, f"{self.path}/{name}") for name in version.folders
        ]
        num_to_compact = len(sizes) // 2 + 1
        while num_to_compact < len(sizes) and sizes[num_to_compact] <= 2 * sum(
            sizes[:num_to_compact]
        ):
            num_to_compact += 1
        df = self._newest_rows(
            version._replace(folders=version.folders[:num_to_compact])
        )
        if num_to_compact == len(sizes):
            return self._write_snapshot(
                df.where("_removed IS NOT TRUE"), version.number
            )
        folder = self._write(df.hint("rebalance"), f"{version.number:09d}-folded")
        return version._replace(folders=(folder, *version.folders[num_to_compact:]))

    def _write_snapshot(self, df: DataFrame, number: int) -> TableVersion:
        df = df.to(self.schema)
        name = f"{number:09d}-snapshot"
        num_buckets = min(math.ceil(input_bytes(df) / BUCKET_BYTES), self.max_buckets)
        if num_buckets <= 1:
            return TableVersion(number, (self._write(df, name),))
        bucketed_df = df.withColumn("bucket", self._bucket(num_buckets)).hint(
            "rebalance", "bucket"
        )
        sorted_df = bucketed_df.sortWithinPartitions("bucket", *self.keys)
        return TableVersion(
            number, (self._write(sorted_df, name, partition_by="bucket"),), num_buckets
        )

    def _write(self, df: DataFrame, name: str, partition_by: str | None = None) -> str:
        _own_folders.add(write_table(df, self.path, name, partition_by))
        return name

    def _commit(self, version: TableVersion) -> None:
        """Commit `version`. Expiry also retains the previous version for micro-batch retries."""
        self._log.append(version)
        if self.spark.conf.get(EXPIRY_SETTING, "false") == "true":
            previous = self._log.read(version.number - 1)
            superseded = set(self._log.read(previous.number - 1).folders) - set(
                previous.folders
            )
            for path in _own_folders & {f"{self.path}/{name}" for name in superseded}:
                files.remove(self.spark, path)
                _own_folders.remove(path)
