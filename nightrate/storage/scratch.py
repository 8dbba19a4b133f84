"""Intermediate results, materialized in the cluster's shared directory (`spark.checkpoint.dir`)."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nightrate.storage.files import Folder, ManagedFolder

_SCRATCH_SCOPE: ContextVar[list[ManagedFolder]] = ContextVar("scratch_scope")


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    n_rows: int
    figures: dict[str, Any]
    folder: ManagedFolder

    def discard(self) -> None:
        """Delete the backing files immediately. `rows` must not be read afterwards."""
        self.folder.remove()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.getCheckpointDir():
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="nightrate-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique output path for a job that has no work directory configured."""
    return f"{get_shared_dir(spark)}/nightrate-work/{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    scratch_root = Folder(spark, f"{get_shared_dir(spark)}/nightrate-scratch")
    return scratch_root.new_subfolder().create_until_exit()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's intermediate results on exit. Final outputs must be written elsewhere."""
    folders: list[ManagedFolder] = []
    token = _SCRATCH_SCOPE.set(folders)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as Parquet, retained until the scratch scope or application ends.

    The result survives executor loss and has no lineage. Unlike a checkpoint, it also has accurate
    size statistics, so a join broadcasts it when it is below Spark's broadcast threshold and
    shuffles it otherwise.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession), partition_by)


def materialize_with_stats(df: DataFrame, **aggregates: Column) -> MaterializedResult:
    """Like `materialize`, but also compute the row count and any `aggregates` in the same pass."""
    folder = create_scratch_folder(df.sparkSession)
    observation = Observation()
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    materialized_df = _write_and_reload(
        df.observe(observation, F.count("*").alias("n_rows"), *agg_exprs), folder
    )
    metrics = observation.get
    return MaterializedResult(materialized_df, metrics.pop("n_rows"), metrics, folder)


def _write_and_reload(
    df: DataFrame, folder: ManagedFolder, partition_by: Sequence[str] = ()
) -> DataFrame:
    _SCRATCH_SCOPE.get([]).append(folder)
    path = f"{folder.path}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    reloaded_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return reloaded_df.select(*df.columns) if partition_by else reloaded_df
