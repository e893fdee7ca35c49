"""Commit log that records which directories make up each table version.

A version is committed once its manifest exists. A small pointer file records the latest attempted
commit, so finding the current version takes only a few storage calls regardless of history length.
"""

import json
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from starlane.sources import files


class TableVersion(NamedTuple):
    """A version's `folders` (newest first, snapshot last) and its number of snapshot `buckets`."""

    number: int = -1
    folders: tuple[str, ...] = ()
    buckets: int = 1


@dataclass(frozen=True)
class VersionLog:
    """A log of version manifests stored under `path`."""

    spark: SparkSession
    path: str

    def read(self, as_of: int | None = None) -> TableVersion:
        """Return the latest committed version, at or before `as_of` if given."""
        latest = self._latest_attempt()
        for number in range(latest if as_of is None else min(as_of, latest), -1, -1):
            if files.exists(self.spark, manifest_path := self._manifest(number)):
                folders, num_buckets = json.loads(
                    files.read_text(self.spark, manifest_path)
                )
                return TableVersion(number, tuple(folders), num_buckets)
        return TableVersion()

    def append(self, version: TableVersion) -> None:
        """Commit a version whose data has already been written."""
        files.write_text(self.spark, f"{self.path}/latest", f"{version.number:09d}")
        files.write_text_atomic(
            self.spark, self._manifest(version.number), json.dumps(version[1:])
        )

    def _manifest(self, number: int) -> str:
        return f"{self.path}/{number:09d}.json"

    def _latest_attempt(self) -> int:
        if not files.exists(self.spark, pointer_path := f"{self.path}/latest"):
            return -1
        if len(version_text := files.read_text(self.spark, pointer_path)) == 9:
            return int(version_text)
        # The pointer file is only partially written, so fall back to listing the manifests.
        names = files.list_names(self.spark, self.path)
        return max(
            (int(name[:9]) for name in names if name.endswith(".json")), default=-1
        )
