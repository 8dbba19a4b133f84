"""Read and write Parquet, CSV and JSON folders with round-trip-safe options."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from nightrate.functions.csv_text import null_if_missing
from nightrate.schema import LISTINGS_SCHEMA
from nightrate.storage.files import Folder

FORMATS = ("parquet", "csv", "json")

# RFC 4180: quotes are doubled, not escaped with a backslash, and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's default timestamp format truncates to milliseconds.
_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": False},
    # Multiline CSV files are not splittable across tasks, so cap their size.
    "csv": {**_CSV_DIALECT, **_TIMESTAMP_OPTIONS, "maxRecordsPerFile": 1_000_000},
}
_READ_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {
        **_CSV_DIALECT,
        "multiLine": True,
        "pathGlobFilter": "*.csv",
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `NAME.parquet` from `data_dir`, either a single file or a folder."""
    return spark.read.parquet(table_path(data_dir, name))


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan only if it has few partitions, so costly per-row work uses all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def write_files(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int | None = None,
) -> None:
    """Write a DataFrame to a new folder, failing if the path already exists."""
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    writer = df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.partitionBy(*partition_by).save(path)


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    schema: StructType,
    base_path: str | None = None,
) -> DataFrame:
    """Read the output of `write_files` using an explicit schema that includes partition columns.

    For CSV, only `*.csv` files are read, and NaN and missing-value markers become null.
    Reading fails if a header differs from the schema or a value doesn't match its type.
    """
    reader = spark.read.format(file_format).options(**_READ_OPTIONS[file_format])
    if base_path:
        reader = reader.option("basePath", base_path)
    df = reader.schema(schema).load(list(paths))
    return df.select(
        *(
            map(_nullify_missing_markers, schema.fields)
            if file_format == "csv"
            else schema.names
        )
    )


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read listings from a Parquet table (`*.parquet`), a CSV file or a folder of CSV files.

    CSV column order is preserved so that the data checks see what was delivered. Known columns
    are cast to their schema types and any others remain strings. Missing-value markers become
    null in every column; any other value that cannot be cast raises an error.
    """
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"{path} does not exist")
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    if (
        not spark.read.format("binaryFile")
        .load(path, pathGlobFilter="*.csv")
        .inputFiles()
    ):
        raise FileNotFoundError(f"no CSV file in {path}")
    raw_df = spark.read.options(**_READ_OPTIONS["csv"]).csv(path)
    numeric_fields = (
        field for field in LISTINGS_SCHEMA if isinstance(field.dataType, NumericType)
    )
    parsed_columns = {
        field.name: _parse_number(field)
        for field in numeric_fields
        if field.name in raw_df.columns
    }
    return raw_df.select(*map(_nullify_missing_markers, raw_df.schema)).withColumns(
        parsed_columns
    )


def _nullify_missing_markers(field: StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if field.dataType == StringType():
        value = null_if_missing(value)
    elif field.dataType == DoubleType():
        value = F.nanvl(value, F.lit(None))
    return value.alias(field.name)


def _parse_number(field: StructField) -> Column:
    text = F.col(field.name)
    data_type = field.dataType
    # pandas writes 3 as "3.0" in any column that contains nulls.
    cleaned_text = (
        F.regexp_replace(text, r"\.0\z", "")
        if isinstance(data_type, IntegralType)
        else text
    )
    error_message = F.concat(
        F.lit(f"{field.name} is not of type {data_type.simpleString()}: "), text
    )
    return F.when(
        text.isNotNull(),
        F.coalesce(cleaned_text.try_cast(data_type), F.raise_error(error_message)),
    )
