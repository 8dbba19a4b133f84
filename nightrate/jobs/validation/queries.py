"""Jobs that validate data before training and diagnose failed checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.operators.checks import (
    GROUP_COLUMN,
    find_range_violations,
    compare_categories,
    build_check_report,
    compute_cleaning_metrics,
    compute_upload_metrics,
)
from nightrate.operators.drift import compute_drift_by_period
from nightrate.schema import CATEGORY_COLUMNS, DELIVERY_KEY
from nightrate.settings import Settings
from nightrate.sources.files import read_table, repartition_if_needed
from nightrate.sources.uploads import parse_uploads


def data_check_report(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Run the six data quality checks on the cleaned snapshot, with the raw one as the baseline.

    `operators.checks.all_passed` reduces the report to the pass/fail result that gates training.
    """
    raw = read_table(spark, data_dir, "listings")
    return build_check_report(
        compute_cleaning_metrics(raw, settings.cleaning, settings.checks),
        settings.checks,
    )


def weekly_check_report(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Clean and validate all delivery weeks in one scan.

    Also counts the rows that are rejected only by the bounding box filter.
    """
    deliveries = read_table(spark, data_dir, "listing_drops").drop("received_at")
    return compute_cleaning_metrics(
        deliveries, settings.cleaning, settings.checks, ["drop_date"]
    ).select(
        "drop_date",
        (F.col("group_names") == 0).alias("groups_ok"),
        F.col("group_drift").alias("kl"),
        F.col("row_count").alias("row_ratio"),
        "passed",
        "n_outside_without_box",
    )


def upload_check_report(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Clean and validate each uploaded dataset version directly from its CSV files.

    Returns one row per uploaded version, indicating whether it is valid for training. A version
    fails if it has no CSV files, or if any has columns that differ from the documented schema.
    `rows_raw` counts all records in the readable files, including malformed records.
    """
    files = repartition_if_needed(read_table(spark, data_dir, "upload_files"))
    parsed = parse_uploads(files, keep=["artifact_id"])
    return compute_upload_metrics(
        parsed, settings.cleaning, settings.checks, ["artifact_id"]
    ).select(
        "artifact_id",
        "n_csv_files",
        "n_other_files",
        "n_bad_headers",
        "n_bad_records",
        F.col("n_baseline_rows").alias("rows_raw"),
        F.col("n_rows").alias("rows_clean"),
        "columns_ok",
        (F.col("group_names") == 0).alias("groups_ok"),
        F.col("group_drift").alias("kl"),
        "passed",
    )


def weekly_drift_vs_reference(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Compute weekly category and row count drift against the snapshot and the previous week."""
    deliveries = read_table(spark, data_dir, "listing_drops")
    snapshot = read_table(spark, data_dir, "listings")
    return compute_drift_by_period(
        deliveries, snapshot, "drop_date", CATEGORY_COLUMNS, settings.checks
    )


def category_set_diff(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """List each week's unexpected and missing groups to diagnose a failed group-name check."""
    deliveries = read_table(spark, data_dir, "listing_drops")
    return compare_categories(
        deliveries, GROUP_COLUMN, settings.checks.known_groups, ["drop_date"]
    )


def range_violations(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """List the delivered rows that would fail the boundary or price check, with the reason."""
    deliveries = read_table(spark, data_dir, "listing_drops")
    return find_range_violations(
        deliveries, DELIVERY_KEY, settings.cleaning, settings.checks
    )
