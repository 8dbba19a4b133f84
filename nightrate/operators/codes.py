"""Ordinal encoding backed by a lookup table, for columns of any cardinality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.operators.ordering import with_row_index
from nightrate.storage.scratch import MaterializedResult, materialize_with_stats


def fit_category_dictionary(df: DataFrame, column: str) -> MaterializedResult:
    """Assign each distinct `value` a zero-based `code` in code point order, with null last.

    The statistics cover non-null values: their distinct count (`n_named`), total size
    (`value_bytes`) and mode (`commonest`, with ties broken by smallest value).
    """
    value = F.col("value")
    counts = df.groupBy(F.col(column).alias("value")).count()
    indexed = with_row_index(counts, [], [value.asc_nulls_last()], "code")
    return materialize_with_stats(
        indexed.withColumn("code", F.col("code").cast("int")),
        n_named=F.count(value),
        value_bytes=F.coalesce(F.sum(F.octet_length(value.cast("string"))), F.lit(0)),
        commonest=F.min(F.when(value.isNotNull(), F.struct(-F.col("count"), value)))[
            "value"
        ],
    )


def fit_category_codes(df: DataFrame, column: str, code_column: str) -> DataFrame:
    """Map a column's distinct non-null values to zero-based codes in code point order."""
    return (
        fit_category_dictionary(df, column)
        .rows.select("value", "code")
        .dropna()
        .toDF(column, code_column)
    )


def encode_categories(
    df: DataFrame, codes: DataFrame, strict: bool = False
) -> DataFrame:
    """Add the code and a `status` (`ok`, `missing` or `unseen`). Unseen values raise if `strict`."""
    column, code_column = codes.columns
    status = (
        F.when(F.col(code_column).isNotNull(), "ok")
        .when(F.col(column).isNull(), "missing")
        .otherwise(raise_unseen_category(column) if strict else "unseen")
    )
    return df.join(codes, column, "left").select(
        *df.columns, code_column, status.alias("status")
    )


def raise_unseen_category(column: str) -> Column:
    """Build an expression that fails the job and reports the value not seen during fitting."""
    return F.raise_error(F.concat_ws(": ", F.lit(f"unseen {column}"), column))
