"""Parse uploaded CSV exports, stored one per row as `file_id`, `file_name` and `file_text`.

Files are independent rows, so parsing works the same on a stream, and a malformed file cannot
affect other files. File contents are scanned once, with no shuffle unless the caller requests one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, NumericType, StructType

from nightrate.functions.csv_text import csv_header, split_csv_records, csv_values
from nightrate.functions.numbers import is_decimal, parse_number
from nightrate.schema import LISTINGS_SCHEMA

# Records are repartitioned in chunks of 2^12: small enough to distribute evenly, and large enough
# to avoid fragmenting an upload's output into one file per task.
_RUN_BITS = 12


def read_upload_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in a folder as uploads. `file_id` is a hash of the file's path."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(
        F.xxhash64("path").alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("uploaded_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("file_text"),
    )


def is_csv_file() -> Column:
    """Check whether `file_name` has a `.csv` extension (case-sensitive)."""
    return F.col("file_name").endswith(".csv")


def with_header(files_df: DataFrame) -> DataFrame:
    """Filter uploads to CSV files and add a `header` array of column names."""
    return files_df.filter(is_csv_file()).withColumn(
        "header", csv_header(F.col("file_text"))
    )


def has_each_column_once(header: Column, columns: Sequence[str]) -> Column:
    """Check whether each of `columns` appears exactly once in the header."""
    return reduce(
        and_, (F.size(header) - F.size(F.array_remove(header, c)) == 1 for c in columns)
    )


def check_headers(
    files_df: DataFrame,
    expected_columns: Sequence[str],
    required_columns: Sequence[str],
) -> DataFrame:
    """Validate each CSV file's header against the expected column names and order.

    `can_clean` indicates whether a job that reads only `required_columns` can still use the file.
    """
    header = F.col("header")
    expected_header = F.lit(list(expected_columns))
    extra_columns = F.filter(
        header, lambda name: ~F.array_contains(expected_header, name)
    )
    return with_header(files_df).select(
        "file_id",
        F.size(header).alias("n_columns"),
        (header == expected_header).alias("passed"),
        F.array_join(F.array_except(expected_header, header), ",").alias(
            "missing_columns"
        ),
        F.array_join(extra_columns, ",").alias("extra_columns"),
        has_each_column_once(header, required_columns).alias("can_clean"),
    )


def parse_complete_records(files_df: DataFrame, first_record: int = 1) -> DataFrame:
    """Parse the output of `with_header`, keeping records whose field count matches the header.

    Each row has a `record_no` and a `fields` array in which missing values are null. With
    `first_record=0`, every file, even an empty one, also yields a row for its header.
    """
    passthrough_columns = [name for name in files_df.columns if name != "file_text"]
    with_width_df = files_df.withColumn("width", F.size("header"))
    records_df = _explode_records(with_width_df, split_csv_records(F.col("file_text")))
    # A generator is evaluated once; a projection would be inlined into the filter and recomputed.
    fields = F.explode(F.array(csv_values(F.col("record_text"))))
    return (
        records_df.filter(F.col("record_no") >= first_record)
        .withColumn("fields", fields)
        .filter((F.col("record_no") == 0) | (F.size("fields") == F.col("width")))
        .select(*passthrough_columns, "record_no", "fields")
    )


def select_fields_by_name(
    files_df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    first_record: int = 1,
) -> DataFrame:
    """Select `parse_complete_records` fields by name as string columns; missing ones are null."""
    column_indices = F.array(
        *((F.array_position("header", name) - 1).cast("int") for name in columns)
    )
    records_df = parse_complete_records(
        files_df.withColumn("places", column_indices), first_record
    )
    fields = (
        F.get("fields", F.col("places")[i]).alias(name)
        for i, name in enumerate(columns)
    )
    return records_df.select(*keep, "record_no", *fields)


def infer_types(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) for each column of each CSV file.

    A bigint column cannot hold missing values, so integer columns with nulls are typed as double.
    """
    exploded_df = parse_complete_records(with_header(files_df)).select(
        "file_id", "header", F.posexplode("fields").alias("position", "value")
    )
    values_df = exploded_df.select(
        "file_id",
        (F.col("position") + 1).alias("column_no"),
        F.get("header", F.col("position")).alias("column_name"),
        "value",
    )
    value = F.col("value")
    return values_df.groupBy("file_id", "column_no", "column_name").agg(
        F.when(F.bool_and(parse_number(value, LongType()).isNotNull()), "bigint")
        .when(F.bool_and(value.isNull() | is_decimal(value)), "double")
        .otherwise("string")
        .alias("inferred_type"),
        F.count_if(value.isNull()).alias("n_missing"),
    )


def parse_uploads(
    files_df: DataFrame,
    schema: StructType = LISTINGS_SCHEMA,
    keep: Sequence[str] = ("file_id",),
    share_out: bool = False,
) -> DataFrame:
    """Parse uploads against a schema, flagging invalid files and records instead of dropping them.

    Each file yields one row with `record_no` 0, whose `problem` is `not_csv`, `bad_header` or null.
    An accepted file also yields one row per record, whose `problem` is `bad_length`, `bad_number`
    or null. Rows include their file's `keep` columns, their `record_text` and the schema's columns;
    the schema's columns are only meaningful for records with a null `problem`.

    With `share_out`, records are repartitioned before their fields are parsed. This mitigates skew
    when a few very large uploads would otherwise cause straggler tasks.
    """
    text = F.col("file_text")
    record_no = F.col("record_no")
    has_bad_header = csv_header(text) != F.lit(schema.names)
    rejection_reason = F.when(~is_csv_file(), "not_csv").when(
        has_bad_header, "bad_header"
    )
    records = F.when(F.col("refusal").isNull(), split_csv_records(text)).otherwise(
        F.array(F.lit(None))
    )
    records_df = _explode_records(
        files_df.withColumn("refusal", rejection_reason), records
    )
    if share_out:
        records_df = records_df.repartition(
            "file_id", F.shiftright("record_no", _RUN_BITS)
        )
    records_df = records_df.withColumn("fields", csv_values(F.col("record_text")))

    parsed_columns, parse_failures = {}, []
    for index, field in enumerate(schema.fields):
        raw_value = parsed_columns[field.name] = F.get("fields", index)
        if isinstance(field.dataType, NumericType):
            parsed_columns[field.name] = parse_number(raw_value, field.dataType)
            parse_failures.append(F.col(field.name).isNull() & raw_value.isNotNull())
    error_code = (
        F.when(record_no == 0, F.col("refusal"))
        .when(F.size("fields") != len(schema), "bad_length")
        .when(reduce(or_, parse_failures, F.lit(False)), "bad_number")
    )
    return records_df.withColumns(parsed_columns).select(
        *keep, "record_no", error_code.alias("problem"), "record_text", *schema.names
    )


def _explode_records(files_df: DataFrame, records: Column) -> DataFrame:
    """Replace `file_text` with `record_no` and `record_text`. Every file has a record 0."""
    exploded_df = files_df.select(
        "*", F.posexplode_outer(records).alias("record_no", "record_text")
    )
    return exploded_df.drop("file_text").fillna(0, "record_no")
