"""Streaming sources backed by Parquet files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightrate.sources.files import table_path
from nightrate.storage.files import Folder
from nightrate.storage.tables import VersionedTable
from nightrate.storage.workspace import Workspace

# Limits how much data is reprocessed after a restart.
MAX_FILES_PER_TRIGGER = 1000


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream Parquet files from a folder, reading up to `max_files` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(path)
    )


def replay_table(
    workspace: Workspace,
    data_dir: str,
    name: str,
    schema: StructType,
    n_batches: int = 3,
) -> DataFrame:
    """Replay a stored table as several micro-batches to backfill a streaming job.

    The stream always has the same two sources, regardless of the table's file count. One is a copy
    of the first file, split into chunks in the workspace so that even a single-file table yields
    several micro-batches. The other is the table itself, read in place and excluding that file.
    As with any file source, files may be added but not modified.
    """
    spark = workspace.spark
    path = table_path(data_dir, name)
    source_df = spark.read.schema(schema).parquet(path)
    file_path_col = F.regexp_replace(F.col("_metadata.file_path"), r"\A[^:]+:/+", "")
    location = Folder(spark, path)
    single_file_bytes = location.n_bytes() if location.is_file() else None

    replay_path = workspace.path("replays", name)
    if not VersionedTable(spark, replay_path).exists():
        [first_file] = source_df.select(file_path_col).first() or [""]
        first_file_df = source_df.filter(file_path_col == first_file)
        n_chunks = n_batches * spark.sparkContext.defaultParallelism
        chunked_table = VersionedTable(
            spark,
            replay_path,
            rows_per_file=math.ceil(first_file_df.count() / n_chunks),
        )
        chunked_table.publish(
            first_file_df, file=first_file, lone_file_bytes=single_file_bytes
        )
    replay_copy = VersionedTable(spark, replay_path)
    replay_commit = replay_copy.version()

    if single_file_bytes != replay_commit.details["lone_file_bytes"]:
        raise ValueError(
            f"{path} has changed since it was streamed; only a folder can gain rows"
        )
    if location.is_file():
        # Spark treats a plain path as a directory, but a glob pattern can match a single file.
        path = table_path(data_dir, f"{{{name}}}")

    def read_stream(source_path: str, static_df: DataFrame) -> DataFrame:
        files_per_batch = max(math.ceil(len(static_df.inputFiles()) / n_batches), 1)
        return read_parquet_stream(
            spark, source_path, schema, min(files_per_batch, MAX_FILES_PER_TRIGGER)
        )

    remaining_df = read_stream(path, source_df).filter(
        file_path_col != replay_commit.details["file"]
    )
    return read_stream(
        replay_copy.location(replay_commit), replay_copy.read()
    ).unionByName(remaining_df.select(*schema.names))
