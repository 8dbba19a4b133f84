"""Approximate profiling in a single scan, shuffling fixed-size sketches instead of raw values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.functions.text import terms
from nightrate.operators.profiling import select_finite_values, aggregate_per_column
from nightrate.operators.quantiles import QUARTILES
from nightrate.operators.terms import StopWords, get_top_terms, remove_stop_words
from nightrate.session import records_to_df
from nightrate.storage.scratch import materialize

# Each task builds its own sketch, so capping partitions bounds the final merge at any table size.
_MAX_SKETCHES = 8192

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
_HLL_BITS = 14

# A frequent-items sketch with k counters has an error of at most 3.5 / k of all occurrences.
_FREQUENT_ITEMS_ERROR = 3.5


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate quantiles and exact count, min and max of each column's finite values.

    An estimate's rank is off by at most `rank_error` times the number of values.
    """
    accuracy = math.ceil(2 / rank_error)

    def build_aggregates(name: str) -> dict[str, Column]:
        return {
            "n_values": F.count(name),
            "min_value": F.min(name),
            "estimates": F.percentile_approx(
                name, list(probabilities.values()), accuracy
            ),
            "max_value": F.max(name),
        }

    summaries = aggregate_per_column(
        select_finite_values(df, columns).coalesce(_MAX_SKETCHES),
        columns,
        build_aggregates,
    )
    estimates = (
        F.get("estimates", index).alias(name)
        for index, name in enumerate(probabilities)
    )
    return summaries.select(
        "column_name", "n_values", "min_value", *estimates, "max_value"
    )


def approximate_distinct(
    df: DataFrame, columns: Sequence[str], period_col: str
) -> DataFrame:
    """Compute each column's non-null and approximate distinct counts, per period and for `all`.

    The overall estimate merges the per-period sketches, so the table is scanned once.
    """

    def build_aggregates(name: str) -> dict[str, Column]:
        # Hash first to handle all types uniformly and to count empty strings, which sketches skip.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return {
            "n_present": F.count(name),
            "sketch": F.hll_sketch_agg(hashed, _HLL_BITS),
        }

    sketches = aggregate_per_column(
        df.coalesce(_MAX_SKETCHES), columns, build_aggregates, [period_col]
    )
    labels = F.explode(F.array(F.col(period_col).cast("string"), F.lit("all")))
    labelled = sketches.select(
        labels.alias("period"), "column_name", "n_present", "sketch"
    )
    # Add zero-count rows so that overall counts are reported even if the input is empty.
    placeholders = (
        {"period": "all", "column_name": name, "n_present": 0} for name in columns
    )
    return (
        labelled.union(
            records_to_df(df.sparkSession, placeholders, labelled.schema.toNullable())
        )
        .groupBy("period", "column_name")
        .agg(
            F.sum("n_present").alias("n_present"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_distinct"),
        )
    )


def approximate_top_terms(
    df: DataFrame,
    column: str,
    stop_words: StopWords,
    n_terms: int,
    count_error: float = 0.0005,
) -> DataFrame:
    """Return the most frequent terms, with counts off by at most `count_error` of all occurrences.

    The sketch only reports terms whose frequency exceeds its error bound. If too few do, as with
    a uniformly distributed or tiny vocabulary, this falls back to exact counts.
    """
    occurrences = remove_stop_words(
        df.select(F.explode(terms(F.col(column))).alias("term")), stop_words
    )
    n_counters = max(n_terms, math.ceil(_FREQUENT_ITEMS_ERROR / count_error))
    top_k = F.call_function(
        "approx_top_k", F.col("term"), F.lit(n_terms), F.lit(n_counters)
    )
    estimates = materialize(
        occurrences.coalesce(_MAX_SKETCHES)
        .agg(top_k.alias("top"))
        .select(F.inline("top"))
        .toDF("term", "n_occurrences")
    )
    if estimates.count() == n_terms:
        return estimates
    return get_top_terms(
        occurrences.groupBy("term").agg(F.count("*").alias("n_occurrences")), n_terms
    )
