"""The workspace catalog: dataset versions with their name, kind, description and lineage.

A version's catalog entry is stored in its commit metadata, so neither exists without the other.
Together the commit files form a JSON table that `operators.catalog` can query like any other.
"""

from __future__ import annotations

import secrets
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightrate.schema import CATALOG_SCHEMA
from nightrate.session import records_to_df
from nightrate.settings import Output
from nightrate.storage.files import Folder
from nightrate.storage.tables import StagedWrite, Commit, VersionedTable
from nightrate.storage.workspace import Workspace


@dataclass(frozen=True)
class DatasetVersion:
    """A pinned dataset version, unaffected by versions published later."""

    name: str
    table: VersionedTable
    part: Commit

    @property
    def tag(self) -> str:
        """The tag that identifies this exact version."""
        return f"{self.name}:v{self.part.number}"

    def read(self) -> DataFrame:
        """Read this version as a DataFrame."""
        return self.table.read_parts([self.part])


class Catalog:
    """Publishes dataset versions in one file format and resolves versions stored in any format."""

    def __init__(self, workspace: Workspace, file_format: str = "parquet") -> None:
        self.workspace = workspace
        self.file_format = file_format

    def resolve(self, tag: str) -> DatasetVersion:
        """Return the version a tag currently points to, or raise `FileNotFoundError`."""
        name, separator, alias = tag.partition(":")
        table = self._table(name)
        return DatasetVersion(
            name, table, table.version(alias if separator else "latest")
        )

    def publish(self, output: Output, df: DataFrame, **metadata: Any) -> DatasetVersion:
        """Publish external data as the next version of the output, with no parent."""
        return self.enter(output, self.draft(output, df), None, **metadata)

    def draft(self, output: Output, df: DataFrame) -> StagedWrite:
        """Stage the data for a new version without committing it."""
        return self._table(output.name).draft(df)

    def draft_per_week(
        self, output: Output, df: DataFrame
    ) -> dict[str | None, StagedWrite]:
        """Stage one uncommitted version per `drop_date` in a single write."""
        return self._table(output.name).draft_per_date(df, "drop_date")

    def enter(
        self,
        output: Output,
        staged_write: StagedWrite,
        parent: DatasetVersion | None,
        **metadata: Any,
    ) -> DatasetVersion:
        """Commit a staged write as the next version, inheriting `drop_date` from its parent."""
        parent_metadata = parent.part.details if parent else {}
        entry = {
            "artifact_id": secrets.randbits(63),
            "dataset_name": output.name,
            "kind": output.kind,
            "description": output.description,
            "parent_id": parent_metadata.get("artifact_id"),
            "parent_tag": parent and parent.tag,
            "drop_date": parent_metadata.get("drop_date"),
            "created_at": datetime.now(UTC).isoformat(),
        }
        table = self._table(output.name)
        return DatasetVersion(
            output.name, table, table.commit(staged_write, **entry | metadata)
        )

    def entries(self) -> DataFrame:
        """Return one row per version, with the columns of `schema.CATALOG_SCHEMA`."""
        spark = self.workspace.spark
        datasets_dir = self.workspace.path("datasets")
        if not any(
            self._table(name).exists() for name in Folder(spark, datasets_dir).names()
        ):
            return records_to_df(spark, [], CATALOG_SCHEMA)
        commit_schema = StructType.fromDDL("number int, n_rows bigint").add(
            "details", CATALOG_SCHEMA
        )
        commit_columns = {"version_no": F.col("number"), "n_rows": F.col("n_rows")}
        return (
            spark.read.schema(commit_schema)
            .json(f"{datasets_dir}/*/notes")
            .filter(F.col("details.artifact_id").isNotNull())
            .select(
                *(
                    commit_columns.get(name, F.col("details")[name]).alias(name)
                    for name in CATALOG_SCHEMA.names
                )
            )
        )

    def _table(self, name: str) -> VersionedTable:
        return self.workspace.dataset(name, self.file_format)
