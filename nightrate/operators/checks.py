"""Six data quality checks that must pass before model training.

    column_names   columns match the documented names and order
    group_names    neighbourhood groups match the known set exactly
    boundaries     all coordinates are within the bounding box
    price_range    all prices are within the allowed range
    group_drift    the group distribution is close to the baseline's
    row_count      the row count is close to the baseline's

All checks are computed in one aggregation, so one failure never masks another. A missing value
fails the check that tests it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import zip_longest
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.functions.numbers import is_true
from nightrate.operators.cleaning import (
    RULE_COLUMNS,
    in_price_range,
    in_bounding_box,
    is_clean,
)
from nightrate.operators.drift import (
    kl_divergence,
    is_distribution_stable,
    is_row_count_stable,
)
from nightrate.schema import LISTING_COLUMNS, LISTINGS_SCHEMA
from nightrate.settings import CheckThresholds, CleaningRules
from nightrate.storage.scratch import materialize

GROUP_COLUMN = "neighbourhood_group"

_ZERO_TOLERANCE_CHECKS = ("column_names", "group_names", "boundaries", "price_range")


def compute_check_metrics(
    data: DataFrame, baseline: DataFrame, rules: CleaningRules, limits: CheckThresholds
) -> DataFrame:
    """Return one row with each check's metric for `data` and an overall `passed` flag."""
    _require_arguments(data=data, baseline=baseline, rules=rules, limits=limits)
    combined = (
        _select_check_columns(data)
        .withColumn("_is_data", F.lit(True))
        .unionByName(
            _select_check_columns(baseline).select(
                GROUP_COLUMN, F.lit(False).alias("_is_data")
            ),
            allowMissingColumns=True,
        )
    )
    is_data = F.col("_is_data")
    return _aggregate_check_metrics(
        combined, data.columns, is_data, ~is_data, rules, limits, by=()
    )


def compute_cleaning_metrics(
    raw: DataFrame,
    rules: CleaningRules,
    limits: CheckThresholds,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute per-group check metrics for cleaned rows against the raw baseline in a single scan.

    `n_outside_without_box` counts the rows that would fail the boundary check if cleaning
    filtered on price only.
    """
    _require_arguments(raw=raw, rules=rules, limits=limits)
    columns = [name for name in raw.columns if name not in by]
    fails_box_only = in_price_range(rules) & ~is_true(in_bounding_box(limits.box))
    df = _select_check_columns(raw, by)
    return _aggregate_check_metrics(
        df,
        columns,
        is_clean(rules),
        F.lit(True),
        rules,
        limits,
        by,
        n_outside_without_box=fails_box_only,
    )


def compute_upload_metrics(
    parsed: DataFrame, rules: CleaningRules, limits: CheckThresholds, by: Sequence[str]
) -> DataFrame:
    """Compute cleaning metrics for the output of `parse_uploads`, with one row per file group.

    Like `compute_cleaning_metrics`, but adds `n_csv_files`, `n_other_files`, `n_bad_headers`,
    `n_bad_records` and `columns_ok`. A group fails if it has no CSV file or any bad header.
    Malformed records count as raw rows removed by cleaning, so too many fail the row count check.
    """
    is_file = F.col("record_no") == 0
    problem = F.col("problem")
    is_valid_record = ~is_file & problem.isNull()
    metrics = _aggregate_check_metrics(
        parsed.withColumn(GROUP_COLUMN, F.when(is_valid_record, F.col(GROUP_COLUMN))),
        LISTING_COLUMNS,
        is_valid_record & is_clean(rules),
        ~is_file,
        rules,
        limits,
        by,
        n_csv_files=is_file & ~problem.eqNullSafe("not_csv"),
        n_other_files=problem == "not_csv",
        n_bad_headers=problem == "bad_header",
        n_bad_records=~is_file & ~is_valid_record,
    )
    columns_ok = (F.col("n_csv_files") > 0) & (F.col("n_bad_headers") == 0)
    return metrics.withColumns(
        {"columns_ok": columns_ok, "passed": columns_ok & F.col("passed")}
    )


def build_check_report(
    metrics: DataFrame, limits: CheckThresholds, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot check metrics into one row per check with `check_name`, `observed` and `passed`."""
    checks = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.col(name).cast("double").alias("observed"),
            passed.alias("passed"),
        )
        for name, passed in _build_pass_conditions(limits).items()
    ]
    return metrics.select(*by, F.inline(F.array(*checks)))


def all_passed(report: DataFrame) -> bool:
    """Return whether all checks in a report or metrics DataFrame passed, allowing training."""
    return report.filter(~F.col("passed")).isEmpty()


def count_column_mismatches(
    actual: Sequence[str], expected: Sequence[str] = LISTING_COLUMNS
) -> int:
    """Count the positions at which two lists of column names differ."""
    return sum(
        name != expected_name for name, expected_name in zip_longest(actual, expected)
    )


def compare_categories(
    df: DataFrame, column: str, known: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return a column's `unexpected` values (including null) and `missing` known values per group."""
    counts = materialize(df.groupBy(*by, column).agg(F.count("*").alias("n_rows")))
    is_known = is_true(F.col(column).isin(*known))
    unexpected = counts.filter(~is_known).select(
        *by, column, F.lit("unexpected").alias("problem"), "n_rows"
    )
    # Collect only known values so that the array size is bounded by the length of `known`.
    observed = counts.groupBy(*by).agg(
        F.collect_set(F.when(is_known, F.col(column))).alias("seen")
    )
    missing = observed.select(
        *by,
        F.explode(F.array_except(F.lit(list(known)), "seen")).alias(column),
        F.lit("missing").alias("problem"),
        F.lit(0).cast("long").alias("n_rows"),
    )
    return unexpected.unionByName(missing)


def find_range_violations(
    df: DataFrame,
    key_columns: Sequence[str],
    rules: CleaningRules,
    limits: CheckThresholds,
) -> DataFrame:
    """Return the distinct range check failures for each key, with the failure `reason`."""

    def build_check_result(check_name: str, in_range: Column, *columns: str) -> Column:
        is_missing = reduce(or_, (F.isnull(name) | F.isnan(name) for name in columns))
        reason = F.when(is_missing, "missing").when(~in_range, "out_of_range")
        return F.struct(F.lit(check_name).alias("check_name"), reason.alias("reason"))

    results = F.array(
        build_check_result(
            "boundaries", in_bounding_box(limits.box), "longitude", "latitude"
        ),
        build_check_result("price_range", in_price_range(rules), "price"),
    )
    invalid_rows = df.filter(
        ~is_true(in_bounding_box(limits.box) & in_price_range(rules))
    )
    return (
        invalid_rows.select(*key_columns, F.inline(results))
        .dropna(subset="reason")
        .distinct()
    )


def _require_arguments(**arguments: object) -> None:
    missing = [name for name, value in arguments.items() if value is None]
    if missing:
        raise ValueError(f"the data checks cannot start without: {', '.join(missing)}")


def _select_check_columns(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the checked columns, null-filling missing ones so they fail without aborting other checks."""
    required = (GROUP_COLUMN, *RULE_COLUMNS)
    missing = [name for name in required if name not in df.columns]
    filled = df.withColumns(
        {name: F.lit(None).cast(LISTINGS_SCHEMA[name].dataType) for name in missing}
    )
    return filled.select(*by, *required)


def _aggregate_check_metrics(
    df: DataFrame,
    columns: Sequence[str],
    in_data: Column,
    in_baseline: Column,
    rules: CleaningRules,
    limits: CheckThresholds,
    by: Sequence[str],
    **extra_conditions: Column,
) -> DataFrame:
    count_conditions = {
        "n_rows": in_data,
        "n_baseline_rows": in_baseline,
        "boundaries": in_data & ~is_true(in_bounding_box(limits.box)),
        "price_range": in_data & ~is_true(in_price_range(rules)),
        **extra_conditions,
    }
    group_counts = df.groupBy(*by, GROUP_COLUMN).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    n_rows = F.col("n_rows")
    n_baseline = F.col("n_baseline_rows")
    has_group = F.col(GROUP_COLUMN).isNotNull()
    is_known = is_true(F.col(GROUP_COLUMN).isin(*limits.known_groups))
    n_unexpected = F.count_if((n_rows > 0) & ~is_known)
    n_missing = len(set(limits.known_groups)) - F.count_if((n_rows > 0) & is_known)
    metrics = group_counts.groupBy(*by).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_conditions),
        F.lit(count_column_mismatches(columns)).alias("column_names"),
        (n_unexpected + n_missing).alias("group_names"),
        kl_divergence(F.when(has_group, n_rows), F.when(has_group, n_baseline)).alias(
            "group_drift"
        ),
        F.try_divide(F.sum(n_rows), F.sum(n_baseline)).alias("row_count"),
    )
    return metrics.withColumn(
        "passed", reduce(and_, _build_pass_conditions(limits).values())
    )


def _build_pass_conditions(limits: CheckThresholds) -> dict[str, Column]:
    return {
        **{name: F.col(name) == 0 for name in _ZERO_TOLERANCE_CHECKS},
        "group_drift": is_distribution_stable(F.col("group_drift"), limits),
        "row_count": is_row_count_stable(F.col("row_count"), limits),
    }
