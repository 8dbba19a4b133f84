"""Data profiling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.functions.dates import parse_day
from nightrate.jobs.inputs import load_clean_snapshot
from nightrate.operators.cleaning import in_price_range
from nightrate.operators.correlation import compute_correlations
from nightrate.operators.profiling import get_column_info, describe, histogram, preview
from nightrate.operators.sketches import (
    approximate_distinct,
    approximate_quantiles,
    approximate_top_terms,
)
from nightrate.operators.typical_prices import build_price_profile, with_median_price
from nightrate.schema import CATEGORY_COLUMNS, MEASURE_COLUMNS
from nightrate.session import run_concurrently
from nightrate.settings import Settings
from nightrate.sources.files import read_table
from nightrate.storage.workspace import Workspace


def eda_session(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Report each snapshot column's type and completeness in the `raw` and `fixed` phases.

    The `fixed` phase drops price outliers and parses `last_review` as a date. Raw statistics and a
    five-row preview are written to the `raw_statistics` and `raw_preview` reports, and the cleaned
    rows to the `fixed` dataset.
    """
    workspace = Workspace(spark, work_dir)
    raw = read_table(spark, data_dir, "listings")
    parsed = raw.withColumn("last_review", parse_day(F.col("last_review")))
    run_concurrently(
        spark,
        lambda: workspace.report("raw_statistics").publish(describe(raw)),
        lambda: workspace.report("raw_preview").publish(preview(raw, ["id"])),
        lambda: workspace.dataset("fixed").publish(
            parsed.filter(in_price_range(settings.cleaning))
        ),
    )
    fixed = workspace.read("fixed")
    raw_info = get_column_info(raw).select(F.lit("raw").alias("phase"), "*")
    return raw_info.unionByName(
        get_column_info(fixed).withColumn("phase", F.lit("fixed"))
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of numeric snapshot columns."""
    return describe(read_table(spark, data_dir, "listings")).drop("n_missing")


def weekly_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile measures by week to detect missing values or unit changes before retraining."""
    deliveries = read_table(spark, data_dir, "listing_drops")
    return describe(deliveries, MEASURE_COLUMNS, ["drop_date"], {"p50": 0.5})


def column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear and rank correlations between delivered measures for feature selection."""
    return compute_correlations(
        read_table(spark, data_dir, "listing_drops"), MEASURE_COLUMNS
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sorted weekly histograms of neighbourhood groups, neighbourhoods and room types."""
    return histogram(
        read_table(spark, data_dir, "listing_drops"), CATEGORY_COLUMNS, ["drop_date"]
    )


def host_price_profile(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Profile delivered rows by host to find hosts with missing or out-of-range prices."""
    return build_price_profile(
        read_table(spark, data_dir, "listing_drops"), "host_id", settings.cleaning
    )


def typical_price_baseline(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Predict each listing's price as the median of similar clean listings, as a model baseline."""
    listings = read_table(spark, data_dir, "listings")
    baseline = with_median_price(
        listings, load_clean_snapshot(spark, data_dir, settings)
    )
    return baseline.select("id", "basis", "n_similar", "typical_price")


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the measures across all deliveries, with at most 0.1% rank error."""
    return approximate_quantiles(
        read_table(spark, data_dir, "listing_drops"), MEASURE_COLUMNS
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the key and text columns, by week and overall."""
    columns = ("id", "host_id", "name", "host_name", "neighbourhood", "last_review")
    return approximate_distinct(
        read_table(spark, data_dir, "listing_drops"), columns, "drop_date"
    )


def approx_top_terms(
    spark: SparkSession, data_dir: str, *, n_terms: int = 50
) -> DataFrame:
    """Estimate the most frequent title terms across deliveries, as new vocabulary candidates."""
    deliveries = read_table(spark, data_dir, "listing_drops")
    stop_words = read_table(spark, data_dir, "stop_words")
    return approximate_top_terms(deliveries, "name", stop_words, n_terms)
