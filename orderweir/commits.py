"""Directory layout of a table's numbered commits, and discovery of the commits to read.

A commit becomes visible once Spark writes its `_SUCCESS` marker. It is a single batch, a merge
that supersedes a range of batches, or a snapshot that supersedes all commits up to its number.
Commits are stored in nested directories with a fan-out of 64, and snapshots write a marker at the
table root, so opening a table lists only a few small directories regardless of history length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from orderweir import storage

# String column that increases with every commit. Sort by it first for last-write-wins semantics.
COMMIT_COLUMN = "_commit"

# Among commits with the same number, each kind supersedes those listed before it.
BATCH = "batch"
MERGE = "merge"
SNAPSHOT = "snapshot"

_PARTITION_LEVELS = {"_shelf": 64**3, "_volume": 64**2, "_page": 64}
_COMMIT_NAME_PATTERN = re.compile(rf"(\d+)\.({BATCH}|{MERGE}|{SNAPSHOT})\.(.+)")


class Commit(NamedTuple):
    """A single write, with its sequence number, kind and a label identifying the writer.

    A merge label starts with the number of its first batch, followed by a dot.
    """

    number: int
    kind: str
    label: str

    @classmethod
    def parse(cls, name: str) -> Commit:
        """Parse a commit from its string representation."""
        number, kind, label = _COMMIT_NAME_PATTERN.fullmatch(name).groups()
        return cls(int(number), kind, label)

    @property
    def first(self) -> int:
        """The number of the first batch covered by this batch or merge commit."""
        return int(self.label.partition(".")[0]) if self.kind == MERGE else self.number

    def folder_in(self, table_path: str) -> str:
        """Return this commit's directory under `table_path`."""
        partition_dirs = (
            f"{name}={self.number // size * size:012d}"
            for name, size in _PARTITION_LEVELS.items()
        )
        return "/".join([table_path, *partition_dirs, f"{COMMIT_COLUMN}={self}"])

    def __str__(self) -> str:
        return f"{self.number:012d}.{self.kind}.{self.label}"


def write_marker(spark: SparkSession, table_path: str, kind: str, value: str) -> None:
    """Store table metadata in the name of an empty marker file, read by `CommitHistory.marked`."""
    storage.touch(spark, f"{table_path}/_{kind}-{value}")


class CommitHistory:
    """A view of a table's commits. Create a new instance to see later snapshots."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._top = storage.list_names(spark, path)
        if any(name.startswith(f"{COMMIT_COLUMN}=") for name in self._top):
            raise ValueError(
                f"{path} has the flat layout of version 0.1; rebuild it elsewhere"
            )

    def marked(self, kind: str) -> list[str]:
        """Return the values recorded by `write_marker` for `kind`, in sorted order."""
        return [
            name.partition("-")[2] for name in self._top if name.startswith(f"_{kind}-")
        ]

    def is_complete(self, commit: Commit) -> bool:
        """Return whether the commit has a `_SUCCESS` marker."""
        return storage.exists(self._spark, f"{commit.folder_in(self._path)}/_SUCCESS")

    def newest_first(
        self, number_filter: Callable[[int], bool] = lambda _: True
    ) -> Iterator[Commit]:
        """Yield commits that pass `number_filter`, newest first, including incomplete ones.

        Directories are listed lazily, and pruned if their starting number fails the filter.
        """

        def walk(directory: str, names: list[str]) -> Iterator[Commit]:
            for name in reversed(names):
                level, _, value = name.partition("=")
                if level == COMMIT_COLUMN and number_filter(Commit.parse(value).number):
                    yield Commit.parse(value)
                elif level in _PARTITION_LEVELS and number_filter(int(value)):
                    subdir = f"{directory}/{name}"
                    yield from walk(subdir, storage.list_names(self._spark, subdir))

        return walk(self._path, self._top)

    def next_number(self) -> int:
        """Return the sequence number for the next commit."""
        return next((commit.number + 1 for commit in self.newest_first()), 0)

    def snapshot(self) -> Commit | None:
        """Return the latest complete snapshot, if any."""
        candidates = map(Commit.parse, reversed(self.marked(SNAPSHOT)))
        return next(filter(self.is_complete, candidates), None)

    def live(self) -> list[Commit]:
        """Return the minimal set of commits needed to read the whole table, oldest first.

        A merge that overlaps the snapshot was created while the snapshot was being written, so
        its individual batches are read instead.
        """
        snapshot = self.snapshot()
        lower_bound, upper_bound, live_commits = (
            snapshot.number if snapshot else -1,
            math.inf,
            [],
        )
        for commit in self.newest_first(lambda number: number < upper_bound):
            if commit.number <= lower_bound:
                break
            if commit.first > lower_bound and self.is_complete(commit):
                if commit.kind == SNAPSHOT:
                    snapshot = commit
                    break
                live_commits.insert(0, commit)
                upper_bound = commit.first
        return [snapshot, *live_commits] if snapshot else live_commits
