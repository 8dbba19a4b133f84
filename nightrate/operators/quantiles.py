"""Exact quantiles that, unlike Spark's `percentile`, don't collect a group's values in one task.

Values are pre-aggregated into counts, so only distinct values are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.operators.ordering import with_running_aggregates

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: Column,
    probabilities: Mapping[str, float],
    frequency: Column | int = 1,
) -> DataFrame:
    """Compute `n_values` and one quantile column per probability for each group.

    Nulls are ignored, and groups with only nulls are omitted. For pre-aggregated rows,
    `frequency` is the number of times the value occurs.
    """
    values = df.select(
        *by, value.cast("double").alias("value"), F.lit(frequency).alias("n_rows")
    )
    non_null = values.filter("value IS NOT NULL")
    ranked = rank_values(
        non_null.groupBy(*by, "value").agg(F.sum("n_rows").alias("n_rows")), by
    )
    return ranked.groupBy(*by).agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_values"),
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )


def rank_values(counts: DataFrame, by: Sequence[str], **totals: Column) -> DataFrame:
    """Prepare value counts (`n_rows` per `value`) for `quantile`.

    Adds the group's non-null count (`n_values`), the cumulative count up to and including each
    value (`n_reached`), and any additional group `totals`.
    """
    n_non_null = F.when(F.isnotnull("value"), F.col("n_rows")).otherwise(0)
    return with_running_aggregates(
        counts,
        by,
        ["value"],
        {"n_reached": n_non_null},
        totals={"n_values": n_non_null, **totals},
    )


def quantile(probability: float) -> Column:
    """Aggregate `rank_values` output to the value interpolated at index probability * (n - 1)."""
    cumulative_count = F.col("n_reached")

    def value_at(index: Column) -> Column:
        return F.max(
            F.when(
                index.between(cumulative_count - F.col("n_rows"), cumulative_count - 1),
                F.col("value"),
            )
        )

    position = (F.col("n_values") - 1) * probability
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    weight = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )
