"""Exact data profiling: types, completeness, summary statistics, histograms and previews."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from nightrate.functions.numbers import finite_or_null
from nightrate.operators.ordering import with_running_aggregates
from nightrate.operators.quantiles import QUARTILES, quantile, rank_values
from nightrate.session import records_to_df


def preview(df: DataFrame, key: Sequence[str], n_rows: int = 5) -> DataFrame:
    """Return the first rows by `key`. DataFrames are unordered, so determinism needs a sort key."""
    return df.orderBy(*key).limit(n_rows)


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the same named aggregates for several columns in one pass, with a row per column."""

    def build_summary(column: str) -> Column:
        aggregates = (
            expr.alias(name) for name, expr in build_aggregates(column).items()
        )
        return F.struct(F.lit(column).alias("column_name"), *aggregates)

    summaries = df.groupBy(*by).agg(
        F.array(*map(build_summary, columns)).alias("_summaries")
    )
    return summaries.select(*by, F.inline("_summaries"))


def select_finite_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Select the columns as doubles, replacing NaN and infinite values with null."""
    return df.select(
        *by, *(finite_or_null(F.col(name)).alias(name) for name in columns)
    )


def get_column_info(df: DataFrame) -> DataFrame:
    """Return each column's position, type and count of values that are neither null nor NaN."""
    names, types = df.columns, dict(df.dtypes)

    def build_aggregates(name: str) -> dict[str, Column]:
        n_nan = F.count_if(F.isnan(name)) if types[name] in ("float", "double") else 0
        return {
            "column_no": F.lit(names.index(name) + 1),
            "data_type": F.lit(types[name]),
            "n_rows": F.count("*"),
            "n_present": F.count(name) - n_nan,
        }

    return aggregate_per_column(df, names, build_aggregates)


def describe(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quantiles in one scan.

    Null, NaN and infinite values count as missing. By default all numeric columns are described.
    """
    if columns is None:
        numeric_cols = (
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        )
        columns = [name for name in numeric_cols if name not in by]
    keys = [*by, "column_name"]
    value = F.col("value")
    n_rows = F.col("n_rows")
    counts = value_counts(select_finite_values(df, columns, by), columns, by, "value")
    if not by:
        # Add zero-count rows so that every column is reported even if the input is empty.
        placeholders = ({"column_name": name, "n_rows": 0} for name in columns)
        counts = counts.union(
            records_to_df(df.sparkSession, placeholders, counts.schema).coalesce(1)
        )

    n_values = F.max("n_values")
    mean = F.try_divide("total", "n_values")
    sum_of_squares = F.sum((value - mean) * (value - mean) * n_rows)
    # A constant column must have zero standard deviation despite rounding error in the mean.
    std = F.when(F.min(value) == F.max(value), 0.0).otherwise(
        F.sqrt(sum_of_squares / (n_values - 1))
    )
    ranked = rank_values(counts, keys, total=value * n_rows)
    return ranked.groupBy(*keys).agg(
        n_values.alias("n_values"),
        (F.sum(n_rows) - n_values).alias("n_missing"),
        F.max(mean).alias("mean"),
        F.when(n_values > 1, std).alias("std"),
        F.min(value).alias("min_value"),
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
        F.max(value).alias("max_value"),
    )


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    value_col: str = "category",
) -> DataFrame:
    """Count `n_rows` per `column_name` and value, including null, in one scan of all `columns`."""
    unpivoted = df.unpivot(list(by), list(columns), "column_name", value_col)
    return unpivoted.groupBy(*by, "column_name", value_col).agg(
        F.count("*").alias("n_rows")
    )


def histogram(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null `value_counts` with their `share` and a `sort_no` in code point order."""
    counts = value_counts(df, columns, by).dropna(subset="category")
    ranked = with_running_aggregates(
        counts,
        [*by, "column_name"],
        ["category"],
        sums={"sort_no": F.lit(1)},
        totals={"n_present": F.col("n_rows")},
    )
    return ranked.select(
        *counts.columns,
        (F.col("n_rows") / F.col("n_present")).alias("share"),
        F.col("sort_no").cast("int"),
    )
