"""Parse and build scoring service prediction files, stored as `batch_id` and `file_text`."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.functions.csv_text import csv_fields, csv_header, split_csv_records
from nightrate.functions.json_text import is_json, extract_json_array
from nightrate.functions.numbers import parse_number


def parse_prediction_files(files_df: DataFrame) -> DataFrame:
    """Return one row per value: `batch_id`, zero-based `row_no`, `file_format` and `prediction`.

    A JSON file is an object with a `predictions` array of numbers or single-number arrays. Any
    other text is parsed as CSV with a header, using its `predictions` column or else its only
    column. Values that are not finite numbers become null and keep their position.

    A file without values yields one row with a null `row_no`. Its `problem` is `no_predictions`
    if the file is blank, `bad_format` if the array or column is missing, and null if that is empty.
    """
    text = F.col("text")
    item = F.col("item")
    is_json_file = F.col("as_json")
    header = F.col("header")
    column_index = F.col("column")
    items = F.col("items")
    parsed_df = (
        files_df.select(
            "batch_id", F.btrim("file_text", F.lit(string.whitespace)).alias("text")
        )
        .withColumn("as_json", is_json(text))
        .withColumn("header", F.when(~is_json_file, csv_header(text)))
        .withColumn("records", F.when(~is_json_file, split_csv_records(text)))
    )

    header_position = F.array_position(header, "predictions").cast("int")
    items_df = parsed_df.withColumn(
        "column",
        F.when(header_position > 0, header_position - 1).when(F.size(header) == 1, 0),
    ).withColumn(
        "items",
        F.when(is_json_file, extract_json_array(text, "predictions")).when(
            column_index.isNotNull(), F.slice("records", 2, F.size("records"))
        ),
    )

    error_code = F.when(text.isNull() | (text == ""), "no_predictions").when(
        items.isNull(), "bad_format"
    )
    indexed_items = F.posexplode_outer(items).alias("row_no", "item")
    exploded_df = items_df.withColumn("problem", error_code).select(
        "batch_id", "as_json", "column", "problem", indexed_items
    )
    unwrapped_item = F.regexp_replace(item, r"\A\[\s*+([^\s\]]*+)\s*+\]\z", "$1")
    raw_value = F.when(is_json_file, unwrapped_item).otherwise(
        F.trim(F.get(csv_fields(item), column_index))
    )
    return exploded_df.withColumn("written", raw_value).select(
        "batch_id",
        "row_no",
        F.when(is_json_file, "json").otherwise("csv").alias("file_format"),
        parse_number(F.col("written")).alias("prediction"),
        "problem",
    )


def to_prediction_files(predictions_df: DataFrame) -> DataFrame:
    """Encode each `batch_id` as JSON in `row_no` order; the inverse of `parse_prediction_files`.

    Each file is a single column value, far smaller than the one holding its request records.
    """
    sorted_predictions = F.sort_array(F.collect_list(F.struct("row_no", "prediction")))[
        "prediction"
    ]
    return predictions_df.groupBy("batch_id").agg(
        F.current_timestamp().alias("written_at"),
        F.to_json(F.struct(sorted_predictions.alias("predictions"))).alias("file_text"),
    )
