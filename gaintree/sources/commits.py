"""Atomic Parquet commits for restartable jobs.

Each write goes to a new subdirectory and is committed only once Spark writes its `_SUCCESS` marker. Interrupted
writes are therefore invisible to readers, and committed files are never modified or deleted, so this is also safe
on object stores. Commits are grouped by number into nested page directories, so a lookup takes only a few small
listings regardless of how long the job has run. Each output supports a single writer at a time.
"""

from __future__ import annotations

import math
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct

from gaintree.sources.folders import SUCCESS_MARKER_OPTIONS, matching_paths
from gaintree.sources.frames import create_local_df

# Size of the commit number range covered by a page directory at each level, outermost first.
PAGE_SIZES = (1_000_000, 10_000, 100)

_SUCCESS_MARKER_PATTERN = re.compile(
    r"(?P<path>.*/commit=(?P<number>\d+)-try-\d+-from-(?P<first>\d+))/_SUCCESS"
)


class Commit(NamedTuple):
    """A completed write that covers commits `first` through `number`, inclusive."""

    number: int
    first: int
    path: str


class CommitLog:
    """A log of numbered commits, independent of file format."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def latest(self, before: float = math.inf) -> Commit | None:
        """Return the highest-numbered commit below `before`, using its last successful attempt."""

        def iter_commits_desc(folder: str, depth: int) -> Iterator[Commit]:
            if depth < len(PAGE_SIZES):
                for page in reversed(matching_paths(self.spark, f"{folder}/page-*")):
                    if int(page.rpartition("-")[2]) < before:
                        yield from iter_commits_desc(page, depth + 1)
            else:
                markers = reversed(
                    matching_paths(self.spark, f"{folder}/commit=*/_SUCCESS")
                )
                for match in filter(
                    None, map(_SUCCESS_MARKER_PATTERN.fullmatch, markers)
                ):
                    yield Commit(
                        int(match["number"]), int(match["first"]), match["path"]
                    )

        return next(
            (
                commit
                for commit in iter_commits_desc(self.folder, 0)
                if commit.number < before
            ),
            None,
        )

    def live_commits(self) -> list[Commit]:
        """Return the commits needed to read the current state, oldest first. Superseded ones are safe to expire."""
        commits = []
        while commit := self.latest(commits[-1].first if commits else math.inf):
            commits.append(commit)
        return commits[::-1]

    def new_attempt(self, number: int = 0, first: int = 0) -> str:
        """Return an unused path for the next write attempt of commit `number`."""
        page_path = "/".join(
            f"page-{number - number % size:010d}" for size in PAGE_SIZES
        )
        prefix = f"{self.folder}/{page_path}/commit={number:010d}"
        return f"{prefix}-try-{len(matching_paths(self.spark, f'{prefix}-*')):04d}-from-{first}"


class _CommittedTable(CommitLog):
    def __init__(self, spark: SparkSession, folder: str, ddl: str) -> None:
        super().__init__(spark, folder)
        self.ddl = ddl

    def _write(self, rows: DataFrame, number: int, first: int) -> None:
        rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            self.new_attempt(number, first)
        )

    def _read(self, commit: Commit | None) -> DataFrame:
        if commit is None:
            return create_local_df(self.spark, [], self.ddl)
        return self.spark.read.schema(self.ddl).parquet(commit.path)


class SnapshotTable(_CommittedTable):
    """A table that is fully replaced on each write. Readers see the latest committed snapshot."""

    def publish(self, rows: DataFrame, number: int) -> None:
        """Write snapshot `number`, superseding any existing snapshot with the same number."""
        self._write(rows, number, first=0)

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the highest-numbered snapshot below `before`, or an empty DataFrame if there is none."""
        return self._read(self.latest(before))


class _CompactingTable(_CommittedTable, ABC):
    """A merge-on-read table that accepts incremental writes without a full rewrite.

    Compaction is tiered: every `fan_in` commits in one tier are merged into a single commit in the next, so both
    read and write amplification grow only logarithmically.
    """

    def __init__(self, spark: SparkSession, folder: str, ddl: str, fan_in: int) -> None:
        super().__init__(spark, folder, ddl)
        self.fan_in = fan_in

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current row for each key. `key_filter` can filter each commit by key before the merge."""
        return self._merged(
            [key_filter(self._read(commit)) for commit in self.live_commits() or [None]]
        )

    def _append(self, rows: DataFrame, number: int) -> None:
        n_merged = 1
        while (number + 1) % (n_merged * self.fan_in) == 0:
            n_merged *= self.fan_in
        first = number + 1 - n_merged
        dfs_to_compact = [
            self._read(commit)
            for commit in self.live_commits()
            if commit.number >= first
        ]
        self._write(self._merged([*dfs_to_compact, rows]), number, first)

    def _merged(self, dfs: Sequence[DataFrame]) -> DataFrame:
        if len(dfs) == 1:
            return dfs[0]
        indexed_dfs = (
            df.withColumn("_part", lit(index)) for index, df in enumerate(dfs)
        )
        return self._combine(
            reduce(DataFrame.unionByName, indexed_dfs), dfs[0].columns
        ).select(dfs[0].columns)

    @abstractmethod
    def _combine(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Reduce `rows` to one row per key. A higher `_part` value indicates a more recent write."""


class KeyedTable(_CompactingTable):
    """A table with one row per key that supports upserts.

    For each key, the row with the highest `precedence` values is kept, with ties resolved by the latest write.
    This makes upserts idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ddl: str,
        key: str,
        precedence: Sequence[str] = (),
        fan_in: int = 10,
    ) -> None:
        super().__init__(spark, folder, ddl, fan_in)
        self.key = key
        self.precedence = precedence

    def upsert(self, rows: DataFrame) -> None:
        """Atomically insert or update rows. Keys must be unique within `rows`."""
        self._append(rows, latest.number + 1 if (latest := self.latest()) else 0)

    def _combine(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        values = struct(*(name for name in columns if name != self.key))
        current_values = max_by(values, struct(*self.precedence, "_part"))
        return (
            rows.groupBy(self.key)
            .agg(current_values.alias("_row"))
            .select(self.key, "_row.*")
        )


class SumAggregateTable(_CompactingTable):
    """A table of sums grouped by `keys`. Files are sorted by key to enable data skipping on the leading key."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ddl: str,
        keys: Sequence[str],
        fan_in: int = 10,
    ) -> None:
        super().__init__(spark, folder, ddl, fan_in)
        self.keys = keys

    def add(self, rows: DataFrame, number: int) -> None:
        """Add batch `number` to the sums unless it is already committed. Keys must be unique within `rows`."""
        latest = self.latest()
        if latest is None or latest.number < number:
            self._append(rows, number)

    def _write(self, rows: DataFrame, number: int, first: int) -> None:
        super()._write(rows.sortWithinPartitions(*self.keys), number, first)

    def _combine(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        return rows.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in columns if name not in self.keys)
        )
