"""Slowly changing dimension (SCD) Type 2 history built from periodic snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_scd2_history(
    snapshots: DataFrame, key: str, time_column: str, tracked: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive snapshots with identical `tracked` values into one row.

    `snapshots` has one row per key and time, so window partition size is bounded by the number
    of snapshot times. Null equals only null, NaN equals only NaN, and a missing snapshot does not
    close an interval. Each row has `valid_from`, `valid_to` (null for the current interval), the
    snapshot count `n_states`, and the `changed_columns` relative to the previous interval.
    """
    window = Window.partitionBy(key).orderBy(time_column)
    changes = (
        F.when(
            (F.col("_state_no") > 1) & ~F.col(name).eqNullSafe(F.col("_before")[name]),
            name,
        )
        for name in tracked
    )
    with_changes = snapshots.withColumns(
        {
            "_before": F.lag(F.struct(*tracked)).over(window),
            "_state_no": F.row_number().over(window),
            "_n_states": F.count("*").over(Window.partitionBy(key)),
        }
    ).withColumn("changed_columns", F.array_compact(F.array(*changes)))

    next_start = F.coalesce(F.lead("_state_no").over(window), F.col("_n_states") + 1)
    return with_changes.filter(
        (F.col("_state_no") == 1) | (F.size("changed_columns") > 0)
    ).select(
        key,
        *tracked,
        F.col(time_column).alias("valid_from"),
        F.lead(time_column).over(window).alias("valid_to"),
        (next_start - F.col("_state_no")).cast("int").alias("n_states"),
        "changed_columns",
    )
