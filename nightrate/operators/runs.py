"""Queries over training runs: settings, latest metrics and best-run selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from nightrate.functions.dates import format_utc_timestamp
from nightrate.functions.json_text import parse_json_fields
from nightrate.functions.numbers import finite_or_null, is_true, parse_number
from nightrate.settings import DEFAULT_STAGES, STAGES


def finished(runs: DataFrame) -> DataFrame:
    """Return the runs that completed successfully."""
    return runs.filter(F.col("run_status") == "FINISHED")


def get_latest_metrics(
    metric_log: DataFrame, metric_names: Sequence[str] = ("r2", "mae")
) -> DataFrame:
    """Return one row per run with each metric's latest value, breaking ties by greatest value.

    If the latest value is NaN or infinite, the result is null rather than an earlier value.
    """
    metric_name = F.col("metric_name")
    entry = F.struct("logged_at", "metric_value")
    latest = (
        finite_or_null(F.max(F.when(metric_name == n, entry))["metric_value"]).alias(n)
        for n in metric_names
    )
    return (
        metric_log.filter(metric_name.isin(*metric_names))
        .groupBy("run_id")
        .agg(*latest)
    )


def get_best_runs(runs: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Return each model's lowest-MAE finished run, breaking ties by highest R2, then run ID."""
    candidates = finished(runs).join(get_latest_metrics(metric_log).dropna(), "run_id")
    sort_key = F.struct(
        "mae", (-F.col("r2")).alias("shortfall"), "run_id", "r2", "rf_config"
    )
    best_runs = candidates.groupBy("model_name").agg(
        F.count("*").alias("n_candidates"), F.min(sort_key).alias("best")
    )
    return best_runs.select(
        "model_name",
        "n_candidates",
        "best.run_id",
        "best.mae",
        "best.r2",
        "best.rf_config",
    )


def flatten_settings(runs: DataFrame) -> DataFrame:
    """Parse each run's free-form settings into typed columns, with null for unparseable values."""
    rf_config = parse_json_fields(
        F.col("rf_config"), "n_estimators string, max_depth string, max_features string"
    )
    steps = F.coalesce("steps", F.lit("all"))
    stages = F.when(steps == "all", F.lit(list(DEFAULT_STAGES))).otherwise(
        F.array_intersect(F.lit(list(STAGES)), F.split(steps, ","))
    )
    return runs.withColumn("forest", rf_config).select(
        "run_id",
        parse_number(F.col("forest.n_estimators"), IntegerType()).alias("n_estimators"),
        parse_number(F.col("forest.max_depth"), IntegerType()).alias("max_depth"),
        parse_number(F.col("forest.max_features")).alias("max_features"),
        is_true(F.lower("stratify_by") != "none").alias("stratified"),
        F.array_join(stages, ",").alias("active_steps"),
        format_utc_timestamp(F.col("started_at")).alias("started_label"),
    )
