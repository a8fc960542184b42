"""Atomic commits using versioned directories.

Each write goes to a new numbered directory and becomes visible only once that directory contains
a `_COMMITTED` marker. If a job fails midway, readers still see the previous version. Nothing is
ever overwritten, renamed or deleted, so the protocol is also safe on object stores. Only one
writer per root is supported at a time.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokework.frames import create_local_df
from spokework.storage import files

# Inclusive [first, last] ranges of version numbers, so metadata grows only with the number of gaps.
VersionRanges = list[list[int]]


@dataclass(frozen=True)
class Version:
    """A numbered version directory and its commit metadata (`facts`).

    A table that spans multiple versions lists them in the latest version's metadata, so opening it
    takes a single lookup regardless of the number of writes.
    """

    number: int
    path: str
    facts: dict


class VersionedDirectory:
    """Manages the numbered version directories under a root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._highest = 0

    def path(self, version_number: int) -> str:
        """Return the directory path for a version."""
        return f"{self.root}/version={version_number:06d}"

    def latest(self) -> Version | None:
        """Return the latest committed version, if any, skipping interrupted writes."""
        for version_number in range(self._highest_number(), 0, -1):
            path = self.path(version_number)
            if files.exists(self.spark, f"{path}/_COMMITTED"):
                metadata = json.loads(
                    files.read_text(self.spark, f"{path}/_facts.json")
                )
                return Version(version_number, path, metadata)
        return None

    def facts(self) -> dict:
        """Return the latest commit metadata, or an empty dict if nothing has been committed."""
        version = self.latest()
        return version.facts if version else {}

    def current_path(self) -> str:
        """Return the path of the latest committed version, or raise `FileNotFoundError`."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been stored under {self.root} yet")
        return version.path

    @contextmanager
    def new(self) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the context exits successfully."""
        version_number = self._highest_number() + 1
        version = Version(version_number, self.path(version_number), {})
        yield version
        files.create_text(
            self.spark, f"{version.path}/_facts.json", json.dumps(version.facts)
        )
        files.create_text(self.spark, f"{version.path}/_COMMITTED")

    def scan(self, paths: list[str], schema: StructType) -> DataFrame:
        """Read Parquet directories under the root in one scan that supports partition pruning."""
        if not paths:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        return reader.parquet(*paths).select(*schema.fieldNames())

    def _highest_number(self) -> int:
        """Find the highest version number, listing the root once and then probing incrementally."""
        if not (self._highest and files.exists(self.spark, self.path(self._highest))):
            names = files.children(self.spark, self.root)
            matches = (re.fullmatch(r"version=(\d+)", name) for name in names)
            self._highest = max(
                (int(match[1]) for match in matches if match), default=0
            )
        max_version = self._highest
        while files.exists(self.spark, self.path(max_version + 1)):
            max_version += 1
        self._highest = max_version
        return max_version


def add_to_ranges(
    ranges: VersionRanges, version_number: int, max_ranges: int | None = None
) -> VersionRanges:
    """Append a higher version number, merging the two closest ranges if over `max_ranges`."""
    if ranges and ranges[-1][1] == version_number - 1:
        return [*ranges[:-1], [ranges[-1][0], version_number]]
    ranges = [*ranges, [version_number, version_number]]
    if max_ranges and len(ranges) > max_ranges:
        gap_index = min(
            range(1, len(ranges)), key=lambda i: ranges[i][0] - ranges[i - 1][1]
        )
        ranges[gap_index - 1 : gap_index + 1] = [
            [ranges[gap_index - 1][0], ranges[gap_index][1]]
        ]
    return ranges


def expand_ranges(ranges: VersionRanges) -> list[int]:
    """Expand inclusive ranges into a list of version numbers."""
    return [number for first, last in ranges for number in range(first, last + 1)]
