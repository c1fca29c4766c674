"""Job output tables that tolerate failures and retries on any Hadoop file system.

Each write is a plain Spark write to a new numbered directory under the table path, and is committed once
Spark adds the ``_SUCCESS`` marker. A table consists of its latest full snapshot plus subsequent appends.
Nothing is overwritten, so a partial write leaves the previous state readable. A write may include an
idempotency token, such as a micro-batch id; later writes with the same token are skipped.
Concurrent writers are not supported. Results for external tools are published as plain files instead.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaperf.session import create_local_dataframe
from mediaperf.sources.file_system import (
    exists,
    has_success_marker,
    glob_paths,
    remove_dir,
    rename,
    get_size_bytes,
)

BATCHES_PER_FOLDER = 100

_DIGITS = 8


class Commit(NamedTuple):
    """One write. Its folder is named like ``00000001-full`` or ``00000002-add.batch-1``."""

    number: int
    kind: str
    folder: str


class StoredTable:
    """A table in any Spark file format that supports atomic replacement and exactly-once appends."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        store_format: str = "parquet",
        **options: str,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.store_format = store_format
        self.options = options
        self._written_schema = None
        self._own_folders: set[str] = set()
        self._last_gathered: list[str] = []

    def replace(self, df: DataFrame, token: str = "", **options: object) -> Self:
        """Replace the table's contents. ``options`` are passed to the Spark writer."""
        return self._write(df, "full", token, **options)

    def append(self, df: DataFrame, token: str = "") -> Self:
        """Append rows to the table."""
        return self._write(df, "add", token)

    def append_batch(self, df: DataFrame, batch_id: int) -> Self:
        """Idempotently write a micro-batch to an append-only table, using path lookups instead of a directory listing.

        Every ``BATCHES_PER_FOLDER`` batches are compacted into one directory of large files, rewriting each row once.
        """
        batch_dir = self._batch_folder(batch_id, f"batch-{batch_id}")
        if not exists(self.spark, batch_dir):
            self._save(df, batch_dir)
        if (batch_id + 1) % BATCHES_PER_FOLDER == 0:
            self._gather_batches(batch_id + 1 - BATCHES_PER_FOLDER, batch_id)
        return self

    def publish(self, df: DataFrame) -> Self:
        """Replace the table directory with plain data files that external tools can read.

        Data is written to a staging directory first. The previous contents are archived under ``_versions``.
        """
        parent, _, name = self.path.rpartition("/")
        version_dir = f"{parent}/_versions/{name}-{time.time_ns()}"
        self._save(df, f"{version_dir}-unfinished")
        if exists(self.spark, self.path):
            rename(self.spark, self.path, version_dir)
        rename(self.spark, f"{version_dir}-unfinished", self.path)
        self.spark.catalog.refreshByPath(self.path)
        return self

    def has(self, token: str) -> bool:
        """Return whether a write with this idempotency token has been committed."""
        if not re.fullmatch(r"[\w-]+", token):
            raise ValueError(
                f"A token may hold only letters, digits, '_' and '-': {token!r}"
            )
        return any(self._commits(f".{token}/_SUCCESS"))

    def folders(self) -> list[str]:
        """Return the table's active data directories, for tools that read its files directly."""
        live_commits = self._live_commits()
        if any(commit.kind == "merge" for commit in live_commits):
            raise ValueError(
                f"{self.path} holds unmerged changes: read it through its job, or compact it first"
            )
        range_matches = filter(
            None,
            (
                re.search(r"\.batches-(\d+)-(\d+)$", commit.folder)
                for commit in live_commits
            ),
        )
        compacted_tokens = {
            f"batch-{batch_id}"
            for match in range_matches
            for batch_id in range(int(match[1]), int(match[2]) + 1)
        }
        return [
            commit.folder
            for commit in live_commits
            if commit.folder.rpartition(".")[2] not in compacted_tokens
        ]

    def read(self) -> DataFrame:
        """Read the current table state. Later writes are not visible, and ``publish`` invalidates the DataFrame."""
        return self._read(self.folders())

    def read_last_write(self) -> DataFrame:
        return self._read(self.folders()[-1:])

    def _read(self, paths: list[str]) -> DataFrame:
        if paths:
            return self.spark.read.load(
                paths,
                self.store_format,
                self.schema or self._written_schema,
                **self.options,
            )
        if self.schema is None:
            raise FileNotFoundError(f"No finished write under {self.path}")
        return create_local_dataframe(self.spark, [], self.schema)

    def _write(self, df: DataFrame, kind: str, token: str, **options: object) -> Self:
        if token and self.has(token):
            return self
        commit_number = 1 + next((commit.number for commit in self._commits()), 0)
        return self._save(df, self._folder(commit_number, kind, token), **options)

    def _folder(self, commit_number: int, kind: str, token: str) -> str:
        return f"{self.path}/{commit_number:0{_DIGITS}d}-{kind}" + (
            f".{token}" if token else ""
        )

    def _batch_folder(self, batch_id: int, token: str) -> str:
        """Return the batch's committed directory or the next unused path, skipping failed attempts."""
        candidate_dirs = (
            self._folder(commit_number, "add", token)
            for commit_number in count(batch_id + 1)
        )
        return next(
            path
            for path in candidate_dirs
            if not exists(self.spark, path) or has_success_marker(self.spark, path)
        )

    def _gather_batches(self, first_batch_id: int, last_batch_id: int) -> None:
        """Compact a range of batches, and delete the previous compaction's inputs if this instance wrote them."""
        target_dir = self._batch_folder(
            last_batch_id, f"batches-{first_batch_id}-{last_batch_id}"
        )
        if exists(self.spark, target_dir):
            return
        batch_dirs = (
            self._batch_folder(batch_id, f"batch-{batch_id}")
            for batch_id in range(first_batch_id, last_batch_id + 1)
        )
        committed_dirs = [path for path in batch_dirs if exists(self.spark, path)]
        self._save(self._read(committed_dirs).hint("rebalance"), target_dir)
        for path in self._own_folders.intersection(self._last_gathered):
            remove_dir(self.spark, path)
            self._own_folders.remove(path)
        self._last_gathered = committed_dirs

    def _save(self, df: DataFrame, target_dir: str, **options: object) -> Self:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.save(
            target_dir, self.store_format, "errorifexists", **self.options, **options
        )
        self._written_schema = df.schema
        self._own_folders.add(target_dir)
        return self

    def _commits(self, suffix: str = "") -> Iterator[Commit]:
        """Yield commits matching a path suffix, newest first, so that callers need not scan the full history."""
        for path in glob_paths(
            self.spark, f"{self.path}/{'[0-9]' * _DIGITS}-{{full,add,merge}}*{suffix}"
        ):
            dir_name = path.removesuffix("/_SUCCESS").rpartition("/")[2]
            commit_number, kind = dir_name.partition(".")[0].split("-", 1)
            yield Commit(int(commit_number), kind, f"{self.path}/{dir_name}")

    def _live_commits(self) -> list[Commit]:
        live_commits = []
        for commit in self._commits("/_SUCCESS"):
            live_commits.append(commit)
            if commit.kind == "full":
                return live_commits[::-1]
        published_commits = (
            [Commit(0, "full", self.path)]
            if has_success_marker(self.spark, self.path)
            else []
        )
        return published_commits + live_commits[::-1]


class MergedTable(StoredTable):
    """A keyed merge-on-read table that writes only deltas, so merge cost scales with the size of the changes.

    ``combine`` reduces the rows for each key to a single row. It must be associative and preserve the
    schema, for example by summing values or selecting the latest row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        compaction_interval: int = 20,
    ):
        super().__init__(spark, path, schema)
        self.combine = combine
        self.compaction_interval = compaction_interval

    def read(self, *columns: Column | str) -> DataFrame:
        """Read one row per key. Pass ``columns``, including those ``combine`` needs, to prune before the shuffle."""
        commit_dirs = [commit.folder for commit in self._live_commits()]
        df = self._read(commit_dirs).select(*(columns or ["*"]))
        return df if len(commit_dirs) == 1 else self.combine(df).select(*df.columns)

    def merge(self, changes: DataFrame, token: str = "") -> Self:
        """Merge changes into the table, periodically compacting the accumulated deltas into a full snapshot."""
        live_commits = self._live_commits()
        if not self._is_compaction_due(live_commits):
            return self._write(
                self.combine(changes), "merge" if live_commits else "full", token
            )
        existing_df = self._read([commit.folder for commit in live_commits])
        self.replace(self.combine(changes.unionByName(existing_df)), token)
        self._remove_own_commits(before=live_commits[0].number)
        return self

    def merge_batch(self, changes: DataFrame, batch_id: int) -> Self:
        """Idempotently merge a streaming micro-batch."""
        return self.merge(changes, f"batch-{batch_id}")

    def compact(self) -> Self:
        """Compact all deltas into a full snapshot that any Parquet reader can use."""
        return self.replace(self.read())

    def _is_compaction_due(self, live_commits: list[Commit]) -> bool:
        """Check at each interval whether deltas total at least half the base size, which bounds write amplification."""
        if not live_commits or len(live_commits) % self.compaction_interval:
            return False
        base_size, *delta_sizes = (
            get_size_bytes(self.spark, commit.folder) for commit in live_commits
        )
        return 2 * sum(delta_sizes) >= base_size

    def _remove_own_commits(self, before: int) -> None:
        """Delete this instance's commits that predate the previous snapshot, which is retained for active readers."""
        for commit in self._commits():
            if commit.number < before and commit.folder in self._own_folders:
                remove_dir(self.spark, commit.folder)
                self._own_folders.remove(commit.folder)


class RollupTable(MergedTable):
    """A small merged table that is compacted on every merge, so that dashboards can read it as plain Parquet."""

    def _is_compaction_due(self, live_commits: list[Commit]) -> bool:
        return bool(live_commits)


def make_sum_combiner(
    *keys: str, **agg_overrides: Callable[[str], Column]
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``combine`` function that sums each non-key column, unless ``agg_overrides`` sets another aggregate."""

    def combine(df: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_overrides.get(name, F.sum)(name).alias(name)
            for name in df.columns
            if name not in keys
        ]
        return df.groupBy(*keys).agg(*agg_exprs)

    return combine
