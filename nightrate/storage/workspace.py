"""The work directory where jobs write their outputs and read those of upstream jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nightrate.storage.scratch import new_work_dir
from nightrate.storage.tables import AppendOnlyTable, VersionedTable

logger = logging.getLogger(__name__)


class Workspace:
    """A work directory. Defaults to a new path under the cluster's shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_work_dir(spark)
        logger.info("work folder: %s", self.root)

    def path(self, *segments: str) -> str:
        """Build a path under the workspace root."""
        return "/".join((self.root, *segments))

    def dataset(
        self, name: str, file_format: str = "parquet", partition_by: Sequence[str] = ()
    ) -> VersionedTable:
        """Return a versioned dataset. Writes use `file_format`; reads use each version's format."""
        return VersionedTable(
            self.spark, self.path("datasets", name), file_format, partition_by
        )

    def read(self, tag: str) -> DataFrame:
        """Read a dataset version by tag, such as `clean`, `clean:latest` or `clean:v3`."""
        name, separator, alias = tag.partition(":")
        return self.dataset(name).read(alias if separator else "latest")

    def report(self, name: str) -> VersionedTable:
        """Return a versioned report stored as JSON records."""
        return VersionedTable(self.spark, self.path("reports", name), "json")

    def log(self, name: str, partition_by: Sequence[str] = ()) -> AppendOnlyTable:
        """Return an append-only Parquet table."""
        return AppendOnlyTable(
            self.spark, self.path("logs", name), partition_by=partition_by
        )
