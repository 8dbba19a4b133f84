"""Regression metrics for evaluating predictions against actual prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.functions.numbers import finite_or_null
from nightrate.operators.cleaning import in_price_range
from nightrate.schema import VERSION_KEY
from nightrate.settings import CleaningRules
from nightrate.storage.scratch import materialize

METRIC_NAMES = ("r2", "mae", "rmse")

# R2 digits beyond this precision depend on summation order and must not affect the gate verdict.
_R2_DIGITS = 14


def build_error_aggregates(
    label: str = "price", prediction: str = "prediction"
) -> dict[str, Column]:
    """Build named error aggregates over rows that have both a label and a prediction.

    Returns `n_pairs`, `price_variance` (label variance), `r2`, `mae` and `rmse`, all of which
    support partial aggregation. R2 is 0 for constant labels, as there is no variance to explain.
    """
    error = F.col(prediction) - F.col(label)
    scored_label = F.when(error.isNotNull(), F.col(label))
    mse = F.avg(error * error)
    variance = F.var_pop(scored_label)
    r2 = F.round(1 - F.try_divide(mse, variance), _R2_DIGITS)
    metrics = {
        "n_pairs": F.count(error),
        "price_variance": variance,
        "r2": F.when(F.min(scored_label) == F.max(scored_label), 0.0).otherwise(r2),
        "mae": F.avg(F.abs(error)),
        "rmse": F.sqrt(mse),
    }
    return {name: metric.alias(name) for name, metric in metrics.items()}


def compute_error_metrics(
    scored: DataFrame,
    by: Sequence[str] = (),
    label: str = "price",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute `n_rows` and error metrics per group. Error metrics skip rows without a prediction."""
    metrics = build_error_aggregates(label, prediction).values()
    return scored.groupBy(*by).agg(F.count("*").alias("n_rows"), *metrics)


def get_latest_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the latest finite prediction (highest on ties) per model version and listing, or null."""
    candidate = F.when(
        finite_or_null(F.col("prediction")).isNotNull(),
        F.struct("scored_at", "prediction"),
    )
    return prediction_log.groupBy(*VERSION_KEY, "id").agg(
        F.max(candidate)["prediction"].alias("prediction")
    )


def get_ground_truth_prices(
    listings: DataFrame, rules: CleaningRules, *extra_columns: str
) -> DataFrame:
    """Return the `id` and `price` of listings within the valid price range, for model evaluation."""
    return listings.filter(in_price_range(rules)).select("id", "price", *extra_columns)


def compute_error_by_version(prediction_log: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute error metrics per logged model version and count predictions with no matching price."""
    metrics = build_error_aggregates()
    joined = get_latest_predictions(prediction_log).join(prices, "id", "left")
    return joined.groupBy(*VERSION_KEY).agg(
        metrics["n_pairs"],
        F.count_if(F.isnotnull("prediction") & F.isnull("price")).alias("n_unmatched"),
        *(metrics[name] for name in METRIC_NAMES),
    )


def compute_error_by_segment(
    prediction_log: DataFrame,
    versions: DataFrame,
    prices: DataFrame,
    segment_columns: Sequence[str],
) -> DataFrame:
    """Compute error metrics pooled across `versions`, grouped by the `segment_columns` of `prices`."""
    # Aggregate the log before joining. After a shuffle join, the aggregation would inherit the
    # join's partitioning and a single task would process all rows of a heavily used version.
    predictions = get_latest_predictions(prediction_log).join(
        versions, list(VERSION_KEY), "left_semi"
    )
    joined = predictions.dropna(subset="prediction").join(prices, "id")
    metrics = build_error_aggregates()
    return joined.groupBy(*segment_columns).agg(
        metrics["n_pairs"],
        F.avg("price").alias("mean_price"),
        F.avg("prediction").alias("mean_prediction"),
        metrics["mae"],
        metrics["rmse"],
    )


def compare_versions(
    prediction_log: DataFrame, prices: DataFrame, version_pairs: DataFrame
) -> DataFrame:
    """Compare the per-listing errors of each model's `staging_version` and `production_version`.

    Only listings scored by both versions are included, so neither benefits from easier rows. As
    in `get_latest_predictions`, each version's latest finite prediction per listing is used.
    """
    version_pairs = materialize(version_pairs)
    roles = ["staging_version", "production_version"]
    version_roles = version_pairs.unpivot("model_name", roles, "role", "model_version")

    def get_latest_for_role(role: str) -> Column:
        candidate = F.struct("scored_at", "prediction")
        return F.max(F.when(F.col("role") == role, candidate))["prediction"]

    paired_predictions = (
        prediction_log.filter(finite_or_null(F.col("prediction")).isNotNull())
        .join(version_roles, list(VERSION_KEY))
        .groupBy("model_name", "id")
        .agg(
            get_latest_for_role("staging_version").alias("staging"),
            get_latest_for_role("production_version").alias("production"),
        )
        .dropna()
        .join(prices, "id")
    )
    staging_error = F.abs(F.col("staging") - F.col("price"))
    production_error = F.abs(F.col("production") - F.col("price"))
    results = paired_predictions.groupBy("model_name").agg(
        F.count("*").alias("n_common"),
        F.avg(staging_error).alias("staging_mae"),
        F.avg(production_error).alias("production_mae"),
        F.count_if(staging_error < production_error).alias("n_staging_closer"),
    )
    return version_pairs.join(results, "model_name", "left").fillna(
        0, ["n_common", "n_staging_closer"]
    )
