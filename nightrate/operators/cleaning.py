"""Filters that remove listings unsuitable for training a price model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.settings import BoundingBox, CleaningRules

# Columns referenced by the cleaning rules.
RULE_COLUMNS = ("price", "longitude", "latitude")

# Strict cleaning drops personal and free-text columns, and rows priced at or above the threshold.
SENSITIVE_COLUMNS = ("host_name", "name", "last_review")
PRICE_OUTLIER_THRESHOLD = 1000.0


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise `ValueError` if any column is missing from the schema, without reading data."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def in_price_range(rules: CleaningRules) -> Column:
    """Return whether the price is in range, using a plain comparison to allow predicate pushdown."""
    return F.col("price").between(rules.min_price, rules.max_price)


def in_bounding_box(box: BoundingBox) -> Column:
    """Return whether the coordinates are in the box. As with prices, null and NaN never match."""
    longitude_in_range = F.col("longitude").between(
        box.min_longitude, box.max_longitude
    )
    latitude_in_range = F.col("latitude").between(box.min_latitude, box.max_latitude)
    return longitude_in_range & latitude_in_range


def is_clean(rules: CleaningRules) -> Column:
    """Return whether a row is within both the price range and the bounding box."""
    return in_price_range(rules) & in_bounding_box(rules.box)


def clean(df: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Filter to rows within the price range and bounding box, leaving values unchanged."""
    require_columns(df, RULE_COLUMNS)
    return df.filter(is_clean(rules))


def funnel_counts(rules: CleaningRules) -> list[Column]:
    """Build row count aggregates: raw, after the price filter, and after both filters."""
    return [
        F.count("*").alias("rows_raw"),
        F.count(F.when(in_price_range(rules), True)).alias("rows_price_filtered"),
        F.count(F.when(is_clean(rules), True)).alias("rows_bbox_filtered"),
    ]


def compute_cleaning_funnel(
    df: DataFrame, rules: CleaningRules, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count after each cleaning rule and the final price range in one pass."""
    require_columns(df, RULE_COLUMNS)
    clean_price = F.when(is_clean(rules), F.col("price"))
    return df.groupBy(*by).agg(
        *funnel_counts(rules),
        F.min(clean_price).alias("lowest_price"),
        F.max(clean_price).alias("highest_price"),
    )


def clean_strictly(
    df: DataFrame,
    drop_columns: Sequence[str] = SENSITIVE_COLUMNS,
    price_threshold: float = PRICE_OUTLIER_THRESHOLD,
) -> DataFrame:
    """Remove rows with missing values or outlier prices, and drop any `drop_columns` present.

    Missing values are checked first, so a null in a dropped column still removes its row.
    """
    require_columns(df, ["price"])
    return (
        df.dropna(how="any")
        .drop(*drop_columns)
        .filter(F.col("price") < price_threshold)
    )
