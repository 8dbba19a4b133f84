"""Output tables with atomic commits, so a failed job cannot corrupt them.

Each write goes to a new subfolder and becomes visible only once a small JSON commit file references
it. A job that fails mid-write leaves an unreferenced folder and is safe to rerun. Each table
supports one writing application at a time.

    TABLE/part=w1a2b3c/...        data files for one write
    TABLE/notes/00000000.json     commit file: data folder, schema and metadata such as counts
"""

from __future__ import annotations

import re
import threading
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightrate.operators.groups import get_latest_per_key
from nightrate.session import records_to_df
from nightrate.sources.files import read_files, write_files
from nightrate.storage.files import Folder, ManagedFolder

_NUMBERING_LOCK = threading.Lock()


@dataclass(frozen=True)
class Commit:
    """Metadata for a committed write."""

    number: int
    folder: str
    schema: dict[str, Any]
    file_format: str
    details: dict[str, Any]
    n_rows: int | None = None


@dataclass(frozen=True)
class StagedWrite:
    """Data files that have been written but not yet committed."""

    folder: ManagedFolder
    schema: StructType
    n_rows: int


class _StoredTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        rows_per_file: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.partition_by = tuple(partition_by)
        self.rows_per_file = rows_per_file
        self._notes = Folder(spark, f"{path}/notes")
        self._opened: dict[str, Commit] = {}

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._notes.names())

    def parts(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [self._note(name) for name in self._notes.names()]

    def location(self, commit: Commit) -> str:
        """Return the path of a commit's data folder."""
        return f"{self.path}/{commit.folder}"

    def read_parts(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by the given commits."""
        if not commits:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return read_files(
            self.spark,
            [self.location(commit) for commit in commits],
            commits[-1].file_format,
            StructType.fromJson(commits[-1].schema),
            base_path=self.path,
        )

    def draft(self, df: DataFrame) -> StagedWrite:
        """Stage the rows, counting them in the same pass. They are not visible until `commit`."""
        folder = self._new_folder()
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("n_rows"))
        path = f"{self.path}/{folder.name}"
        write_files(
            observed_df, path, self.file_format, self.partition_by, self.rows_per_file
        )
        return StagedWrite(folder, df.schema, observation.get["n_rows"])

    def draft_per_date(
        self, df: DataFrame, date_col: str
    ) -> dict[str | None, StagedWrite]:
        """Stage each date's rows, without `date_col`, in one write. Key the result by date string.

        As in SQL equality, a null date matches no rows, so its staged write is empty.
        """
        staging_folder = self._new_folder()
        data_df = df.drop(date_col)
        path = f"{self.path}/{staging_folder.name}"
        partition_by = [date_col, *self.partition_by]
        write_files(df, path, self.file_format, partition_by, self.rows_per_file)
        # The dates come from the partition paths, so this count decodes no Parquet columns.
        written_df = read_files(self.spark, [path], self.file_format, df.schema)
        staged_by_date = {}
        for day, n_rows in (
            written_df.groupBy(F.col(date_col).cast("string")).count().collect()
        ):
            if day is None:
                staged_by_date[day] = self.draft(data_df.limit(0))
            else:
                staged_by_date[day] = StagedWrite(
                    self._new_folder(), data_df.schema, n_rows
                )
                staging_folder.move_out(f"{date_col}={day}", staged_by_date[day].folder)
        staging_folder.remove()
        return staged_by_date

    def commit(self, staged: StagedWrite, **details: Any) -> Commit:
        """Commit a staged write, recording `details` as commit metadata."""
        with _NUMBERING_LOCK:
            commit_number = len(self._notes.names())
            schema = staged.schema.jsonValue()
            commit = Commit(
                commit_number,
                staged.folder.name,
                schema,
                self.file_format,
                details,
                staged.n_rows,
            )
            self._notes.create_json(f"{commit_number:08d}.json", asdict(commit))
        return commit

    def _new_folder(self) -> ManagedFolder:
        return Folder(self.spark, self.path).new_subfolder("part=w")

    def _note(self, name: str) -> Commit:
        """Load a commit file. Commits are immutable, so the result is cached."""
        if name not in self._opened:
            self._opened[name] = Commit(**self._notes.read_json(name))
        return self._opened[name]


class VersionedTable(_StoredTable):
    """A table where each write creates a version, addressed as `latest`, `v0`, `v1` and so on."""

    def publish(self, df: DataFrame, **details: Any) -> Self:
        """Write the rows as the next version, recording `details` as commit metadata."""
        self.commit(self.draft(df), **details)
        return self

    def version(self, alias: str = "latest") -> Commit:
        """Resolve a version alias to its commit."""
        commit_files = self._notes.names()
        if alias == "latest" and commit_files:
            return self._note(commit_files[-1])
        if re.fullmatch(r"v[0-9]+", alias) and int(alias[1:]) < len(commit_files):
            return self._note(commit_files[int(alias[1:])])
        raise FileNotFoundError(f"{self.path} has no version {alias!r}")

    def read(
        self, alias: str = "latest", schema_if_new: StructType | str | None = None
    ) -> DataFrame:
        """Read one version. Raises if the table has no commits, unless `schema_if_new` is set."""
        if schema_if_new is not None and not self.exists():
            return records_to_df(self.spark, [], schema_if_new)
        return self.read_parts([self.version(alias)])


class AppendOnlyTable(_StoredTable):
    """A table whose contents are the union of all its commits."""

    def append(self, df: DataFrame, **details: Any) -> Commit:
        """Append the rows atomically, recording `details` as commit metadata."""
        return self.commit(self.draft(df), **details)

    def read(self, schema_if_new: StructType | str | None = None) -> DataFrame:
        """Read all rows. Raises if the table has no commits, unless `schema_if_new` is set."""
        commits = self.parts()
        if not commits and schema_if_new is not None:
            return records_to_df(self.spark, [], schema_if_new)
        return self.read_parts(commits)


class UpsertTable(_StoredTable):
    """A merge-on-read table that keeps the row with the highest `order` values for each key.

    This makes merges idempotent and independent of arrival order. A merge writes only a delta until
    a read would span `max_parts` commits; the next merge compacts them into a full snapshot. With
    `max_parts=1`, every merge writes a full snapshot. Compaction deletes superseded data files
    only if this instance wrote them and has not exposed them to a reader.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order: Sequence[str],
        max_parts: int = 8,
    ) -> None:
        super().__init__(spark, path)
        self.key = key
        self.order = order
        self.max_parts = max_parts
        self._unread: list[ManagedFolder] = []

    def start_from(self, initial_df: DataFrame) -> None:
        """Initialize the table if it has no commits. `initial_df` must have unique keys."""
        if not self.exists():
            self._add(initial_df, complete=True)

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert the rows: update existing keys and insert new ones."""
        active_commits = self._live_parts()
        should_compact = len(active_commits) >= self.max_parts
        df = (
            self.read_parts(active_commits).unionByName(updates_df)
            if should_compact
            else updates_df
        )
        self._add(
            get_latest_per_key(df, self.key, self.order),
            complete=should_compact or not active_commits,
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        self._unread.clear()
        active_commits = self._live_parts()
        df = self.read_parts(active_commits)
        return (
            df
            if len(active_commits) == 1
            else get_latest_per_key(df, self.key, self.order)
        )

    def _add(self, df: DataFrame, complete: bool) -> None:
        staged = self.draft(df)
        self.commit(staged, complete=complete)
        while complete and self._unread:
            self._unread.pop().remove()
        self._unread.append(staged.folder)

    def _live_parts(self) -> list[Commit]:
        """Return the latest full snapshot commit and the delta commits after it."""
        active_commits: list[Commit] = []
        for name in reversed(self._notes.names()):
            active_commits.insert(0, self._note(name))
            if active_commits[0].details["complete"]:
                break
        return active_commits
