"""Drift detection for categorical distributions relative to a baseline."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightrate.functions.numbers import is_true
from nightrate.operators.profiling import value_counts
from nightrate.settings import CheckThresholds
from nightrate.storage.scratch import materialize


def kl_divergence(
    count: Column, base_count: Column, base_total: Column | None = None
) -> Column:
    """Build an aggregate for the KL divergence, in bits, of a histogram from its baseline.

    Each input row holds both counts for one category, so categories are matched by value. The
    result is infinite if the baseline lacks an observed category, and null if there are no
    observations. Pass the aggregate `base_total` if the rows cover only part of the baseline.
    """
    total = F.sum(count)
    base_total = F.sum(base_count) if base_total is None else base_total
    in_both = (count > 0) & (base_count > 0)
    # Factor the totals out of the logarithm to avoid a separate pass to compute them.
    mean_log_ratio = F.sum(F.when(in_both, count * F.log2(count / base_count))) / total
    divergence = F.greatest(mean_log_ratio + F.log2(base_total / total), F.lit(0.0))
    has_new_category = F.bool_or((count > 0) & ~is_true(in_both))
    return F.when(total > 0, F.when(has_new_category, math.inf).otherwise(divergence))


def kl_divergence_from_baseline(counts: Column, base_counts: Sequence[int]) -> Column:
    """Compute row-wise `kl_divergence` of a count array from fixed counts in the same order."""
    total = F.aggregate(counts, F.lit(0.0), lambda acc, count: acc + count)
    divergence = F.lit(0.0)
    for index, base_count in enumerate(base_counts):
        prob = counts[index] / total
        term = (
            prob * F.log2(prob / (base_count / sum(base_counts)))
            if base_count
            else math.inf
        )
        divergence += F.when(counts[index] > 0, term).otherwise(0.0)
    return F.when(total > 0, divergence)


def is_distribution_stable(kl: Column, limits: CheckThresholds) -> Column:
    """Return whether the KL divergence is strictly below the threshold, or false if null."""
    return is_true(kl < limits.kl_threshold)


def is_row_count_stable(row_ratio: Column, limits: CheckThresholds) -> Column:
    """Return whether the row count ratio is within the allowed range, or false if null."""
    return is_true(row_ratio.between(limits.min_row_ratio, limits.max_row_ratio))


def compute_drift_by_period(
    df: DataFrame,
    snapshot: DataFrame,
    period: str,
    columns: Sequence[str],
    limits: CheckThresholds,
) -> DataFrame:
    """Compute drift per period and column against the `snapshot` and the `previous` period.

    Each input is scanned once to build histograms, which all later steps reuse.
    """
    histograms = materialize(
        value_counts(df, columns, [period])
        .withColumn("source", F.col(period).cast("string"))
        .unionByName(
            value_counts(snapshot, columns).withColumn("source", F.lit("snapshot")),
            allowMissingColumns=True,
        )
        .withColumn("n_present", F.when(F.col("category").isNotNull(), F.col("n_rows")))
    )
    observed = histograms.filter(F.col(period).isNotNull())

    # An unpartitioned window is safe here because there is only one row per period.
    previous = F.lag(F.col(period).cast("string")).over(Window.orderBy(period))
    periods = observed.select(period).distinct().withColumn("previous", previous)
    baselines = F.create_map(
        F.lit("snapshot"), F.lit("snapshot"), F.lit("previous"), "previous"
    )
    comparisons = periods.select(
        period, F.explode(baselines).alias("baseline", "source")
    ).dropna()

    base_counts = histograms.select(
        "source", "column_name", "category", F.col("n_present").alias("base_count")
    )
    base_totals = histograms.groupBy("source", "column_name").agg(
        F.sum("n_rows").alias("base_rows"), F.sum("n_present").alias("base_present")
    )
    joined = (
        observed.drop("source")
        .join(comparisons, period)
        .join(base_counts, ["source", "column_name", "category"], "left")
        .join(base_totals, ["source", "column_name"], "left")
    )
    count = F.col("n_present")
    base_count = F.col("base_count")
    kl = kl_divergence(count, base_count, F.max("base_present"))
    row_ratio = F.sum("n_rows") / F.max("base_rows")
    return joined.groupBy(period, "baseline", "column_name").agg(
        kl.alias("kl"),
        F.count_if(count.isNotNull() & base_count.isNull()).alias("n_new"),
        is_distribution_stable(kl, limits).alias("drift_ok"),
        row_ratio.alias("row_ratio"),
        is_row_count_stable(row_ratio, limits).alias("size_ok"),
    )
