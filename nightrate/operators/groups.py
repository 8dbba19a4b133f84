"""Helpers for per-group deduplication, modes, and joins to lookup tables and group statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightrate.storage.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# Per-row memory overhead in a broadcast table, excluding the values.
ROW_OVERHEAD_BYTES = 64


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_by` values. Nulls sort lowest.

    Spark plans the first-row filter as a window group limit before and after the shuffle, so a
    hot key shuffles only one row per input task.
    """
    window = Window.partitionBy(*key_columns).orderBy(*map(F.desc_nulls_last, order_by))
    ranked = df.withColumn("_place", F.row_number().over(window))
    return ranked.filter(F.col("_place") == 1).drop("_place")


def get_mode_per_group(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    output_column: str,
    weight: Column | int = 1,
) -> DataFrame:
    """Return each group's non-null mode, weighted by `weight`. Ties go to the smallest value."""
    non_null = df.filter(F.col(column).isNotNull())
    counts = non_null.groupBy(*by, column).agg(F.sum(F.lit(weight)).alias("count"))
    mode = F.min(F.struct(-F.col("count"), F.col(column).alias("value")))
    return counts.groupBy(*by).agg(mode["value"].alias(output_column))


def broadcast_if_small(df: DataFrame, n_rows: int, value_bytes: int) -> DataFrame:
    """Add a broadcast hint if the estimated uncompressed size is within `MAX_BROADCAST_BYTES`."""
    is_small = n_rows * ROW_OVERHEAD_BYTES + value_bytes <= MAX_BROADCAST_BYTES
    return F.broadcast(df) if is_small else df


def join_lookup_table(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a derived lookup table with unique keys.

    The lookup table is materialized first for two reasons. Spark then knows its actual size, so
    a small table is broadcast and `df` is not shuffled. A large table feeds the join directly
    from a shuffle, the only plan shape in which adaptive query execution splits skewed partitions.
    """
    return df.join(materialize(lookup), list(on), how)


def join_null_safe(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with null-safe equality, so null keys match each other as they do in `groupBy`."""
    join_key = F.struct(*by)
    keyed_right = right.withColumn("_group", join_key).drop(*by)
    return (
        left.withColumn("_group", join_key)
        .join(keyed_right, "_group", how)
        .drop("_group")
    )


def join_group_stats(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join group statistics to each row, like `join_lookup_table` but with null-safe keys.

    If `by` is empty, the statistics are global and are added as scalar subqueries.
    """
    materialized = materialize(stats)
    if by:
        return join_null_safe(df, materialized, by)
    return df.withColumns(
        {name: materialized.select(name).scalar() for name in materialized.columns}
    )
