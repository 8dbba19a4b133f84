"""Jobs that split data into training, validation and test sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.jobs.inputs import load_clean_snapshot
from nightrate.operators.profiling import value_counts
from nightrate.operators.splitting import (
    audit_split,
    split_train_val_test,
    hold_out_test,
    hold_out_validation,
    allocate_stratum_quotas,
    assign_split_by_hash,
    parse_stratify_column,
)
from nightrate.plans.splitting import StagedSplit
from nightrate.schema import DELIVERY_KEY
from nightrate.settings import Settings
from nightrate.sources.files import read_table
from nightrate.storage.catalog import Catalog
from nightrate.storage.workspace import Workspace


def trainval_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Hold out an exactly stratified test set from the clean snapshot; write both splits as CSV."""
    cleaned = load_clean_snapshot(spark, data_dir, settings)
    split = StagedSplit(cleaned, settings, Catalog(Workspace(spark, work_dir), "csv"))
    split.publish()
    return split.rows.select("id", "neighbourhood_group", "price", "side")


def three_way_split(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Assign each clean listing to `train`, `val` or `test`, stratifying both holdout sets."""
    split = split_train_val_test(
        load_clean_snapshot(spark, data_dir, settings), settings.split
    )
    return split.select("id", "neighbourhood_group", "side")


def fixed_count_split(
    spark: SparkSession,
    data_dir: str,
    *,
    val_size: float | int = 100,
    stratify_by: str = "room_type",
    settings: Settings = Settings(),
) -> DataFrame:
    """Hold out a given number or fraction of the clean listings as a validation set."""
    split_settings = replace(settings.split, val_size=val_size, stratify_by=stratify_by)
    split = hold_out_validation(
        load_clean_snapshot(spark, data_dir, settings), split_settings
    )
    return split.select(
        "id", *filter(None, [parse_stratify_column(stratify_by)]), "side"
    )


def random_split(
    spark: SparkSession,
    data_dir: str,
    *,
    stratify_by: str = "None",
    settings: Settings = Settings(),
) -> DataFrame:
    """Split delivered rows, including duplicates, into exact-size sets, unstratified by default."""
    deliveries = read_table(spark, data_dir, "listing_drops")
    split_settings = replace(settings.split, stratify_by=stratify_by)
    return hold_out_test(deliveries, split_settings, DELIVERY_KEY).select(
        "id", "drop_date", "side"
    )


def stable_weekly_split(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Assign splits by listing ID hash, keeping them stable across weeks to prevent leakage."""
    listing_weeks = (
        read_table(spark, data_dir, "listing_drops")
        .select("id", "drop_date")
        .distinct()
    )
    split_label = assign_split_by_hash(
        ["id"], settings.split.test_size, settings.split.seed
    )
    return listing_weeks.withColumn("side", split_label)


def stratum_quotas(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("neighbourhood_group", "neighbourhood"),
    settings: Settings = Settings(),
) -> DataFrame:
    """Compute stratum quotas per week and column, and check that the strata are large enough."""
    counts = value_counts(
        read_table(spark, data_dir, "listing_drops"), columns, ["drop_date"]
    )
    strata = counts.withColumnsRenamed(
        {"column_name": "stratify_by", "category": "stratum"}
    )
    quotas = allocate_stratum_quotas(
        strata, settings.split.test_size, ["drop_date", "stratify_by"]
    )
    return quotas.withColumnsRenamed({"n_kept": "n_trainval", "n_held_out": "n_test"})


def split_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a temporal split (train on earlier weeks, test on the latest) against the snapshot.

    Counts listings that are in both splits, in neither, duplicated or absent from the snapshot.
    """
    deliveries = read_table(spark, data_dir, "listing_drops")
    is_latest = F.col("drop_date") == deliveries.select(F.max("drop_date")).scalar()
    snapshot = read_table(spark, data_dir, "listings")
    return audit_split(
        snapshot, deliveries.filter(~is_latest), deliveries.filter(is_latest), ["id"]
    )
