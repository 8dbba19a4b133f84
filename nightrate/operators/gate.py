"""The release gate. It fails closed: a metric that is missing, NaN or infinite never passes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.functions.numbers import finite_or_null
from nightrate.operators.metrics import build_error_aggregates
from nightrate.operators.ordering import with_row_index
from nightrate.settings import GateThresholds

# Process exit code for each gate status.
EXIT_CODES = {
    "passed": 0,
    "failed": 1,
    "bad_values": 1,
    "count_mismatch": 1,
    "no_test_data": 2,
    "no_predictions": 3,
    "bad_format": 4,
}

# Row numbers are 32-bit and unique per batch, so slice size and slice count are at most 65,536.
_SLICE_BITS = 16


def gate_verdict(limits: GateThresholds) -> Column:
    """Map `r2` and `mae` to `passed`, `failed_r2`, `failed_mae`, `failed_both` or `no_metrics`."""
    r2_too_low = finite_or_null(F.col("r2")) < limits.min_r2
    mae_too_high = finite_or_null(F.col("mae")) > limits.max_mae
    return (
        F.when(r2_too_low.isNull() | mae_too_high.isNull(), "no_metrics")
        .when(r2_too_low & mae_too_high, "failed_both")
        .when(r2_too_low, "failed_r2")
        .when(mae_too_high, "failed_mae")
        .otherwise("passed")
    )


def passes_gate(limits: GateThresholds) -> Column:
    """Return whether `r2` and `mae` both meet their thresholds. The result is never null."""
    return gate_verdict(limits) == "passed"


def build_gate_records(
    metrics: DataFrame, id_columns: Sequence[str], limits: GateThresholds
) -> DataFrame:
    """Build gate report rows with the `id_columns`, both metrics, their thresholds and the verdict."""
    return metrics.select(
        *id_columns,
        "r2",
        "mae",
        F.lit(float(limits.min_r2)).alias("min_r2_gate"),
        F.lit(float(limits.max_mae)).alias("max_mae_gate"),
        gate_verdict(limits).alias("verdict"),
        passes_gate(limits).alias("passed"),
    )


def evaluate_batches(
    holdout: DataFrame, predictions: DataFrame, target: str, limits: GateThresholds
) -> DataFrame:
    """Evaluate the gate for each `batch_id`, matching unkeyed predictions to rows by position.

    `predictions` is the output of `parse_prediction_files`. The k-th prediction is matched to the
    batch's k-th row by `row_no`, which may have gaps. Joining on batch and position distributes a
    large batch across all tasks. Returns `status`, `exit_code`, `n_rows`, `r2` and `mae`.
    """
    labels = with_row_index(
        holdout.select(
            "batch_id", "row_no", finite_or_null(F.col(target)).alias("truth")
        ),
        ["batch_id"],
        ["row_no"],
        "position",
        slice_no=F.shiftright("row_no", _SLICE_BITS),
    )
    indexed_predictions = predictions.select(
        "batch_id",
        F.col("row_no").cast("long").alias("position"),
        F.col("row_no").alias("value_no"),
        "prediction",
        F.coalesce("problem", F.lit("readable")).alias("file_state"),
    )
    batch_metrics = (
        labels.join(indexed_predictions, ["batch_id", "position"], "full")
        .groupBy("batch_id")
        .agg(
            F.count("row_no").alias("n_rows"),
            F.count("value_no").alias("n_values"),
            F.bool_or(F.col("file_state").eqNullSafe("readable")).alias("readable"),
            F.bool_or(F.col("file_state").eqNullSafe("bad_format")).alias("bad_format"),
            *build_error_aggregates("truth").values(),
        )
    )
    status = (
        F.when(F.col("n_rows") == 0, "no_test_data")
        .when(F.col("bad_format"), "bad_format")
        .when(~F.col("readable"), "no_predictions")
        .when(F.col("n_values") != F.col("n_rows"), "count_mismatch")
        .when(F.col("n_pairs") != F.col("n_rows"), "bad_values")
        .when(passes_gate(limits), "passed")
        .otherwise("failed")
    )
    exit_codes = F.create_map(*map(F.lit, chain(*EXIT_CODES.items())))
    is_evaluated = F.col("status").isin("passed", "failed")
    return batch_metrics.withColumn("status", status).select(
        "batch_id",
        "status",
        exit_codes[F.col("status")].alias("exit_code"),
        "n_rows",
        F.when(is_evaluated, F.col("r2")).alias("r2"),
        F.when(is_evaluated, F.col("mae")).alias("mae"),
    )


def evaluate_scored_batches(
    scored: DataFrame, by: str, target: str, limits: GateThresholds
) -> DataFrame:
    """Return the gate `status`, `r2` and `mae` for batches that already have a `prediction` column.

    If any row lacks a prediction or a finite target, its batch is rejected regardless of metrics.
    """
    metrics = build_error_aggregates(target)
    status = (
        F.when(F.col("n_unpriced") > 0, "no_predictions")
        .when(F.col("n_bad_targets") > 0, "bad_values")
        .when(passes_gate(limits), "passed")
        .otherwise("failed")
    )
    batch_metrics = scored.groupBy(by).agg(
        F.count_if(F.isnull("prediction")).alias("n_unpriced"),
        F.count_if(finite_or_null(F.col(target)).isNull()).alias("n_bad_targets"),
        metrics["r2"],
        metrics["mae"],
    )
    return batch_metrics.select(by, status.alias("status"), "r2", "mae")
