"""Running aggregates, row indexes and as-of joins that scale to groups of any size.

A window function sorts an entire group in one task. To avoid that, large groups are first split
into contiguous slices. Windows then run only within a slice, or over one summary row per slice
to compute the offsets carried over from preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nightrate.storage.scratch import materialize_with_stats

type Named = Mapping[str, Column]
type Order = Sequence[Column | str]


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    sums: Named | None = None,
    maxima: Named | None = None,
    totals: Named | None = None,
    slice_no: Column | None = None,
) -> DataFrame:
    """Add running `sums` and `maxima` up to each row, and `totals` over its entire group.

    Pass `slice_no` if the slice can be derived from the row itself; it must be non-decreasing in
    `order`. Otherwise slices come from range partitioning. Tied rows stay in the same slice, so
    the sort key should be nearly unique.
    """
    aggregates = sums or {}, maxima or {}, totals or {}
    if slice_no is not None:
        return _accumulate_across_slices(
            df.withColumn("_slice_no", slice_no), by, order, *aggregates
        )
    # Range boundaries are sampled, so materialize the rows to keep slices stable across retries.
    sliced = df.repartitionByRange(*by, *order).withColumn(
        "_slice_no", F.spark_partition_id()
    )
    materialized = materialize_with_stats(sliced, last_slice_no=F.max("_slice_no"))
    accumulate = (
        _accumulate_across_slices
        if materialized.figures["last_slice_no"]
        else _accumulate_single_slice
    )
    return accumulate(materialized.rows, by, order, *aggregates)


def with_row_index(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    output_col: str,
    slice_no: Column | None = None,
) -> DataFrame:
    """Add a zero-based row index within each group."""
    numbered = with_running_aggregates(
        df, by, order, sums={output_col: F.lit(1)}, slice_no=slice_no
    )
    return numbered.withColumn(output_col, F.col(output_col) - 1)


def join_max_as_of(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    time_col: str,
    value_col: str,
    left_key: str,
) -> DataFrame:
    """Add to each left row its group's maximum `value_col` in `right` at or before its `time_col`.

    Both sides are unioned into one timeline, so this costs a sort rather than a many-to-many join.
    """
    right_maxima = right.groupBy(*by, time_col).agg(F.max(value_col).alias("_offer"))
    timeline = left.withColumn("_asks", F.lit(True)).unionByName(
        right_maxima.withColumn("_asks", F.lit(False)), allowMissingColumns=True
    )
    with_running_max = with_running_aggregates(
        timeline, by, [time_col, "_asks", left_key], maxima={value_col: F.col("_offer")}
    )
    return with_running_max.filter("_asks").select(*left.columns, value_col)


def _cumulative_window(window: WindowSpec, order: Order) -> WindowSpec:
    return window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _accumulate_single_slice(
    sliced: DataFrame,
    by: Sequence[str],
    order: Order,
    sums: Named,
    maxima: Named,
    totals: Named,
) -> DataFrame:
    """Aggregate a single slice directly. It needs no offsets, which saves shuffles and a join."""
    group_window = Window.partitionBy("_slice_no", *by)
    running_window = _cumulative_window(group_window, order)
    return sliced.select(
        *sliced.drop("_slice_no").columns,
        *(
            F.sum(value).over(running_window).alias(name)
            for name, value in sums.items()
        ),
        *(
            F.max(value).over(running_window).alias(name)
            for name, value in maxima.items()
        ),
        *(
            F.sum(value).over(group_window).alias(name)
            for name, value in totals.items()
        ),
    )


def _accumulate_across_slices(
    sliced: DataFrame,
    by: Sequence[str],
    order: Order,
    sums: Named,
    maxima: Named,
    totals: Named,
) -> DataFrame:
    """Aggregate within each `_slice_no`, then apply offsets from the group's preceding slices."""
    rows = sliced.withColumn("_slice", F.struct(*by, "_slice_no"))
    group_window = Window.partitionBy(*(F.col("_slice")[name] for name in by))
    preceding_window = group_window.orderBy("_slice._slice_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = _cumulative_window(Window.partitionBy("_slice"), order)

    slice_aggs, offset_cols, output_cols = [], [], []
    for name, value in sums.items():
        slice_aggs.append(F.sum(value).alias(name))
        offset_cols.append(F.sum(name).over(preceding_window).alias(name))
        local_sum = F.sum(value).over(running_window)
        output_cols.append(
            F.coalesce(F.col(name) + local_sum, F.col(name), local_sum).alias(name)
        )
    for name, value in maxima.items():
        slice_aggs.append(F.max(value).alias(name))
        offset_cols.append(F.max(name).over(preceding_window).alias(name))
        output_cols.append(
            F.greatest(F.col(name), F.max(value).over(running_window)).alias(name)
        )
    for name, value in totals.items():
        slice_aggs.append(F.sum(value).alias(name))
        offset_cols.append(F.sum(name).over(group_window).alias(name))
        output_cols.append(F.col(name))

    summaries = rows.groupBy("_slice").agg(*slice_aggs).select("_slice", *offset_cols)
    return rows.join(summaries, "_slice").select(
        *sliced.drop("_slice_no").columns, *output_cols
    )
