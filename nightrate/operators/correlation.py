"""Exact Pearson and Spearman correlations for all column pairs, using pairwise-complete rows.

Ranks depend on the column pair because each pair has its own set of complete rows. To avoid
sorting the input, each distinct value is counted once per paired column. Cumulative sums convert
these counts to ranks, which are joined back to the rows. The same counts provide all means and
spreads, so the row-level aggregation only sums two cross products per pair.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.functions.numbers import finite_or_null
from nightrate.operators.groups import broadcast_if_small
from nightrate.operators.ordering import with_running_aggregates
from nightrate.session import records_to_df
from nightrate.storage.scratch import MaterializedResult, materialize_with_stats


class _MarginalStats(NamedTuple):
    """Column statistics over a pair's complete rows. Spread is sqrt(sum of squared deviations)."""

    n_rows: int = 0
    mean: float = 0.0
    value_spread: float = 0.0
    rank_spread: float = 0.0


type _Margins = Mapping[tuple[int, int], _MarginalStats]

_PAIRS_SCHEMA = (
    "pair_no int, column_a string, column_b string, n_rows bigint, "
    "value_scale double, rank_scale double"
)


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `pearson` and `spearman` for each `column_a` and each subsequent `column_b`.

    `n_rows` counts the rows where both values are finite. Ties receive their average rank. Both
    coefficients are null if either column has fewer than two distinct values in those rows.
    """
    indices = range(len(columns))
    rows = df.select(
        *(
            finite_or_null(F.col(name)).alias(f"value_{i}")
            for i, name in enumerate(columns)
        )
    )
    ranks = _compute_pairwise_ranks(rows, indices)
    for i in indices:
        rank_lookup = ranks.rows.filter(F.col("column_no") == i).select(
            "value", "ranks"
        )
        n_values = ranks.figures[f"n_values_{i}"]
        rank_lookup = broadcast_if_small(
            rank_lookup, n_values, n_values * 8 * (1 + len(columns))
        )
        rows = rows.join(
            rank_lookup.toDF(f"value_{i}", f"ranks_{i}"), f"value_{i}", "left"
        )

    pairs = list(combinations(indices, 2))
    marginals = _compute_marginal_stats(ranks.rows)
    stack_args = ", ".join(
        f"{pair_no}, {_build_cross_product_sql(a, b, marginals)}"
        for pair_no, (a, b) in enumerate(pairs)
    )
    # Unpivot the single aggregated row; unpivoting first would duplicate every row once per pair.
    pair_sums = rows.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (pair_no, value_sum, rank_sum)"
    )
    pair_records = (
        {
            "pair_no": pair_no,
            "column_a": columns[a],
            "column_b": columns[b],
            "n_rows": marginals[a, b].n_rows,
            "value_scale": marginals[a, b].value_spread * marginals[b, a].value_spread,
            "rank_scale": marginals[a, b].rank_spread * marginals[b, a].rank_spread,
        }
        for pair_no, (a, b) in enumerate(pairs)
    )
    pair_stats = records_to_df(df.sparkSession, pair_records, _PAIRS_SCHEMA)
    return pair_stats.join(pair_sums, "pair_no", "left").select(
        "column_a",
        "column_b",
        "n_rows",
        _pearson("value_sum", "value_scale").alias("pearson"),
        _pearson("rank_sum", "rank_scale").alias("spearman"),
    )


def _compute_pairwise_ranks(df: DataFrame, indices: range) -> MaterializedResult:
    """Compute `counts` and `ranks` per `column_no` and `value` over each pair's complete rows."""
    unpivoted = df.select(
        F.posexplode(F.array(*(f"value_{i}" for i in indices))).alias(
            "column_no", "value"
        ),
        *(F.isnotnull(f"value_{i}").alias(f"has_{i}") for i in indices),
    )
    counts = (
        unpivoted.filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .agg(*(F.count_if(f"has_{i}").alias(f"n_{i}") for i in indices))
    )
    running_sums = {f"reached_{i}": F.col(f"n_{i}") for i in indices}
    ranks = F.array(
        *(F.col(f"reached_{i}") - (F.col(f"n_{i}") - 1) / 2 for i in indices)
    )
    ranked = with_running_aggregates(counts, ["column_no"], ["value"], running_sums)
    frequencies = F.array(*running_sums.values())
    return materialize_with_stats(
        ranked.select(
            "column_no", "value", frequencies.alias("counts"), ranks.alias("ranks")
        ),
        **{
            f"n_values_{i}": F.count(F.when(F.col("column_no") == i, True))
            for i in indices
        },
    )


def _compute_marginal_stats(ranks: DataFrame) -> _Margins:
    """Compute marginal statistics for each ordered column pair from the distinct value counts."""
    pair_key = ["column_no", "partner_no"]
    n = F.col("n")
    counts = ranks.select("*", F.posexplode("counts").alias("partner_no", "n")).filter(
        n > 0
    )
    initial_means = counts.groupBy(*pair_key).agg(
        F.sum(n).alias("n_rows"), (F.sum(n * F.col("value")) / F.sum(n)).alias("centre")
    )
    deviation = F.expr("value - centre")
    rank_deviation = F.expr("ranks[partner_no] - (n_rows + 1) / 2")
    # Summing large values loses precision. The mean deviation corrects the initial mean for this.
    correction = F.sum(n * deviation) / F.col("n_rows")
    marginals = (
        counts.join(F.broadcast(initial_means), pair_key)
        .groupBy(*initial_means.columns)
        .agg(
            (F.col("centre") + correction).alias("mean"),
            F.sqrt(
                F.sum(n * deviation * deviation)
                - F.col("n_rows") * correction * correction
            ).alias("value_spread"),
            F.sqrt(F.sum(n * rank_deviation * rank_deviation)).alias("rank_spread"),
        )
        .select(*pair_key, *_MarginalStats._fields)
    )
    return defaultdict(
        _MarginalStats,
        {(a, b): _MarginalStats(*stats) for a, b, *stats in marginals.collect()},
    )


def _build_cross_product_sql(a: int, b: int, marginals: _Margins) -> str:
    """Build SQL that sums a pair's cross products of deviations, for both values and ranks."""
    mean_a = marginals[a, b].mean
    mean_b = marginals[b, a].mean
    mean_rank = f"double('{(marginals[a, b].n_rows + 1) / 2}')"
    return (
        f"sum((value_{a} - double('{mean_a}')) * (value_{b} - double('{mean_b}'))), "
        f"sum((ranks_{a}[{b}] - {mean_rank}) * (ranks_{b}[{a}] - {mean_rank}))"
    )


def _pearson(sum_column: str, scale_column: str) -> Column:
    # Rounding error can give a constant column a nonzero spread, so test its exact ranks instead.
    both_vary = F.col("rank_scale") > 0
    coefficient = F.try_divide(sum_column, finite_or_null(F.col(scale_column)))
    clamped = F.least(F.greatest(coefficient, F.lit(-1.0)), F.lit(1.0))
    return F.when(both_vary & finite_or_null(coefficient).isNotNull(), clamped)
