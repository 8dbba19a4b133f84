"""Split rows into training and held-out sets.

An exact split computes a seeded hash of each row's key and keeps the rows with the smallest hashes
in each stratum, without sorting the stratum. A histogram of the hashes identifies the narrow
bucket containing the last row to keep, and only that bucket is ranked. The row found there becomes
a threshold that all rows are compared against within their existing partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightrate.functions.draws import draw, uniform
from nightrate.operators.ordering import with_row_index, with_running_aggregates
from nightrate.settings import SplitSettings
from nightrate.storage.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_stats,
)

# Each bucket holds 1/16384 of a stratum's keys, so a stratum's histogram has at most 16384 rows.
_BUCKET_BITS = 14

# The product of two row counts overflows 64 bits at about three billion rows.
_WIDE_DECIMAL_TYPE = "decimal(19,0)"


class Split(NamedTuple):
    """The `rows` labelled with their `side`, plus `n_rows` per `stratum` without an extra scan."""

    rows: DataFrame
    strata: DataFrame


def parse_stratify_column(setting: str | None) -> str | None:
    """Return the column to stratify by, or None if unset or "none" (case-insensitive)."""
    return None if setting is None or setting.lower() == "none" else setting


def count_remaining_rows(n_rows: Column, holdout_size: float | int) -> Column:
    """Return the number of rows left after holding out a row count or a fraction (rounded up).

    Uses integer arithmetic throughout, because 0.07 * 100 exceeds 7 in floating point.
    """
    if isinstance(holdout_size, int) and holdout_size > 0:
        return F.greatest(n_rows - holdout_size, F.lit(0))
    if not 0 < holdout_size < 1:
        raise ValueError(
            f"a split size is a share below 1 or a whole number of rows: {holdout_size}"
        )
    keep_fraction = 1 - Fraction(str(holdout_size))
    return _integer_divide(
        n_rows.cast(_WIDE_DECIMAL_TYPE) * keep_fraction.numerator,
        F.lit(keep_fraction.denominator),
    )


def allocate_stratum_quotas(
    counts: DataFrame, holdout_size: float | int, by: Sequence[str] = ()
) -> DataFrame:
    """Allocate a split's row quotas across strata, given as `stratum` and `n_rows`.

    `holdout_size` is a fraction (rounded up to whole rows) or a row count. Each stratum keeps its
    proportional quota, rounded down. Leftover rows go to the largest remainders, with ties broken
    by the lowest `stratum` value. Adds `n_kept`, `n_held_out` and `splittable`, which is false for
    an entire `by` group if a stratum has a single row or a split has fewer rows than there are
    strata.
    """
    strata = counts.withColumn("_plan", F.struct(F.lit(0).alias("_"), *by))
    n_total = F.col("_n_all")
    n_to_keep = F.col("_n_places")
    n_strata = F.col("_n_strata")
    group_totals = strata.groupBy("_plan").agg(
        F.sum("n_rows").alias("_n_all"),
        count_remaining_rows(F.sum("n_rows"), holdout_size).alias("_n_places"),
        F.count("*").alias("_n_strata"),
        F.min("n_rows").alias("_smallest"),
    )
    is_splittable = (F.col("_smallest") >= 2) & (
        F.least(n_to_keep, n_total - n_to_keep) >= n_strata
    )
    return _allocate_largest_remainder(
        strata.join(group_totals, "_plan"), ["_plan"], n_total, n_to_keep
    ).select(
        *counts.columns,
        "n_kept",
        (F.col("n_rows") - F.col("n_kept")).alias("n_held_out"),
        is_splittable.alias("splittable"),
    )


def stratified_split(
    df: DataFrame,
    key: Sequence[str],
    holdout_sizes: Mapping[str, float | int],
    remainder_label: str,
    seed: int,
    stratify_by: str | None = None,
) -> Split:
    """Label each row with its split in `side`, matching `allocate_stratum_quotas` exactly.

    `holdout_sizes` maps each held-out split's name to its size. Each split is taken from the rows
    left by the previous one, and the remaining rows are labelled `remainder_label`. Splitting in
    one call or in several gives the same assignments.

    The result depends only on the keys, the strata and the seed. Rows with the same key stay in
    the same split unless they must be separated to reach an exact size.
    """
    stratify_col = parse_stratify_column(stratify_by)
    # Wrap the stratum in a struct to make joins on it null-safe.
    stratum = F.struct(
        (F.col(stratify_col) if stratify_col else F.lit(0)).alias("value")
    )
    rows = df.withColumns(
        {
            "_stratum": stratum,
            "_ticket": F.struct(draw(seed, *key).alias("_draw"), *key),
        }
    )
    bucket = F.shiftright("_ticket._draw", 64 - _BUCKET_BITS).alias("_bucket")
    sort_keys = rows.select("_stratum", "_ticket", bucket)
    bucket_counts = materialize_with_stats(
        sort_keys.groupBy("_stratum", "_bucket").agg(F.count("*").alias("_n_rows")),
        n_all=F.sum("_n_rows"),
    )
    strata = bucket_counts.rows.groupBy(F.col("_stratum.value").alias("stratum")).agg(
        F.sum("_n_rows").alias("n_rows")
    )
    stratum_boundaries, needs_tiebreak = _find_split_boundaries(
        sort_keys, bucket_counts, list(holdout_sizes.values())
    )
    with_boundaries = rows.join(stratum_boundaries, "_stratum", "left")
    sort_key = F.col("_ticket")
    boundaries = {
        split_name: F.col(f"_cut_{index}")
        for index, split_name in enumerate(holdout_sizes)
    }

    def assign_splits(subset: DataFrame, duplicate_index: Column) -> DataFrame:
        label = F.lit(remainder_label)
        for split_name, boundary in reversed(boundaries.items()):
            within_quota = (sort_key == boundary["_ticket"]) & (
                duplicate_index < boundary["_places"]
            )
            label = F.when(
                (sort_key < boundary["_ticket"]) | within_quota, label
            ).otherwise(split_name)
        return subset.select(*df.columns, label.alias("side"))

    if not needs_tiebreak:
        return Split(assign_splits(with_boundaries, F.lit(0)), strata)

    tied_keys = [
        F.when(boundary["_places"] < boundary["_n_rows"], boundary["_ticket"])
        for boundary in boundaries.values()
    ]
    is_tied = reduce(or_, map(sort_key.eqNullSafe, tied_keys))
    # `_serial` only distinguishes identical rows, so that many duplicates can span several slices.
    tied_rows = with_boundaries.filter(is_tied).withColumn(
        "_serial", F.monotonically_increasing_id()
    )
    order = [draw(seed, *df.columns), "_serial"]
    numbered = with_row_index(tied_rows, ["_stratum", "_ticket"], order, "_copy_no")
    untied_rows = assign_splits(with_boundaries.filter(~is_tied), F.lit(0))
    return Split(untied_rows.union(assign_splits(numbered, F.col("_copy_no"))), strata)


def exact_split(
    df: DataFrame,
    key: Sequence[str],
    holdout_sizes: Mapping[str, float | int],
    remainder_label: str,
    seed: int,
    stratify_by: str | None = None,
) -> DataFrame:
    """Run `stratified_split` and return only the labelled rows."""
    return stratified_split(
        df, key, holdout_sizes, remainder_label, seed, stratify_by
    ).rows


def hold_out_test(
    df: DataFrame, settings: SplitSettings, key: Sequence[str] = ("id",)
) -> DataFrame:
    """Apply the first split, into `trainval` and `test`."""
    sizes = {"test": settings.test_size}
    return exact_split(df, key, sizes, "trainval", settings.seed, settings.stratify_by)


def hold_out_validation(
    df: DataFrame, settings: SplitSettings, key: Sequence[str] = ("id",)
) -> DataFrame:
    """Apply the second split, into `train` and `val`."""
    return exact_split(
        df,
        key,
        {"val": settings.val_size},
        "train",
        settings.seed,
        settings.stratify_by,
    )


def split_train_val_test(
    df: DataFrame, settings: SplitSettings, key: Sequence[str] = ("id",)
) -> DataFrame:
    """Split into `train`, `val` and `test` at the cost of a single split."""
    sizes = {"test": settings.test_size, "val": settings.val_size}
    return exact_split(df, key, sizes, "train", settings.seed, settings.stratify_by)


def select_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows of one split, without the `side` column."""
    return df.filter(F.col("side") == split_name).drop("side")


def move_target_last(df: DataFrame, target: str = "price") -> DataFrame:
    """Move the target column to the end, preserving the order of the feature columns."""
    return df.select(*(name for name in df.columns if name != target), target)


def assign_split_by_hash(key: Sequence[str], test_fraction: float, seed: int) -> Column:
    """Assign a split from the key's hash alone. Sizes are approximate, but assignments are stable."""
    return F.when(uniform(seed, *key) < test_fraction, "test").otherwise("trainval")


def audit_split(
    source: DataFrame, trainval: DataFrame, test: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Check that the splits are disjoint and cover exactly the keys of `source`, without duplicates.

    Uses one shuffle and no join.
    """
    datasets = {"whole": source, "trainval": trainval, "test": test}
    tagged = [
        df.select(*key, F.lit(name).alias("_part")) for name, df in datasets.items()
    ]
    key_counts = (
        reduce(DataFrame.unionByName, tagged)
        .groupBy(*key)
        .agg(*(F.count_if(F.col("_part") == name).alias(name) for name in datasets))
    )
    in_source, in_trainval, in_test = (F.col(name) > 0 for name in datasets)
    violations = {
        "n_overlap": in_trainval & in_test,
        "n_lost": in_source & ~in_trainval & ~in_test,
        "n_foreign": ~in_source,
        "n_repeated": F.greatest("trainval", "test") > 1,
    }
    return key_counts.agg(
        *(F.count_if(F.col(name) > 0).alias(f"n_{name}") for name in datasets),
        *(F.count_if(condition).alias(name) for name, condition in violations.items()),
    ).withColumn("passed", F.greatest(*violations) == 0)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _allocate_largest_remainder(
    strata: DataFrame, by: Sequence[str], n_total: Column, n_to_keep: Column
) -> DataFrame:
    """Add `n_kept`, each stratum's quota of `n_to_keep` under the largest remainder method."""
    dividend = F.col("n_rows").cast(_WIDE_DECIMAL_TYPE) * n_to_keep
    divisor = F.greatest(n_total, F.lit(1))
    ranked = with_running_aggregates(
        strata.withColumns(
            {"_floor": _integer_divide(dividend, divisor), "_rest": dividend % divisor}
        ),
        by,
        [F.desc("_rest"), "stratum"],
        sums={"_rank": F.lit(1)},
        totals={"_given": F.col("_floor")},
    )
    gets_extra_row = F.col("_rank") <= n_to_keep - F.col("_given")
    return ranked.withColumn("n_kept", F.col("_floor") + gets_extra_row.cast("long"))


def _find_split_boundaries(
    sort_keys: DataFrame,
    bucket_counts: MaterializedResult,
    sizes: Sequence[float | int],
) -> tuple[DataFrame, bool]:
    """Return each stratum's split boundaries, and whether any boundary separates duplicate keys.

    There is one row per stratum, with a `_cut_N` struct for each size. The struct holds the last
    sort key to keep (`_ticket`), the number of rows with that key (`_n_rows`) and how many of them
    to keep (`_places`). It is null if no rows are kept.
    """
    bucket_quotas = bucket_counts.rows.join(
        _compute_quotas_per_split(bucket_counts, sizes), "_stratum"
    )
    boundary_buckets = materialize(
        _find_quota_cutoff(bucket_quotas, "_bucket").drop("_n_rows")
    )

    candidates = sort_keys.join(boundary_buckets, ["_stratum", "_bucket"])
    key_counts = candidates.groupBy("_stratum", "_cut_no", "_places", "_ticket").agg(
        F.count("*").alias("_n_rows")
    )
    boundary = F.struct("_ticket", "_n_rows", "_places")
    boundaries = (
        F.max(F.when(F.col("_cut_no") == n, boundary)).alias(f"_cut_{n}")
        for n in range(len(sizes))
    )
    needs_tiebreak = F.max(F.col("_places") < F.col("_n_rows")).alias("_parts")
    stratum_boundaries = (
        _find_quota_cutoff(key_counts, "_ticket")
        .groupBy("_stratum")
        .agg(*boundaries, needs_tiebreak)
    )
    materialized = materialize_with_stats(
        stratum_boundaries, parts_copies=F.max("_parts")
    )
    return materialized.rows.drop("_parts"), bool(materialized.figures["parts_copies"])


def _compute_quotas_per_split(
    bucket_counts: MaterializedResult, sizes: Sequence[float | int]
) -> DataFrame:
    """Compute how many rows (`_places`) each stratum keeps after each split (`_cut_no`)."""
    strata = bucket_counts.rows.groupBy(F.col("_stratum").alias("stratum")).agg(
        F.sum("_n_rows").alias("n_rows"),
        F.array().cast("array<bigint>").alias("places"),
    )
    n_remaining = F.lit(bucket_counts.figures["n_all"]).cast("long")
    for size in sizes:
        n_total = n_remaining
        n_remaining = count_remaining_rows(n_remaining, size)
        strata = _allocate_largest_remainder(strata, [], n_total, n_remaining).select(
            "stratum",
            F.col("n_kept").alias("n_rows"),
            F.array_append("places", F.col("n_kept")).alias("places"),
        )
    return strata.select(
        F.col("stratum").alias("_stratum"),
        F.posexplode("places").alias("_cut_no", "_places"),
    )


def _find_quota_cutoff(counts: DataFrame, order_col: str) -> DataFrame:
    """Return the entry where the cumulative row count reaches the quota, per stratum and split.

    The quota in `_places` is replaced with the number of that entry's rows to keep.
    """
    window = Window.partitionBy("_stratum", "_cut_no").orderBy(order_col)
    cumulative_count = F.sum("_n_rows").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    remaining_quotas = counts.withColumn(
        "_places", F.col("_places") - cumulative_count + F.col("_n_rows")
    )
    return remaining_quotas.filter(F.col("_places").between(1, F.col("_n_rows")))
