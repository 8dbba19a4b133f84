"""Jobs that filter out listings unsuitable for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.operators.cleaning import clean, clean_strictly, compute_cleaning_funnel
from nightrate.plans.cleaning import (
    clean_uploaded_datasets,
    publish_clean,
    flatten_rules,
)
from nightrate.settings import Settings
from nightrate.sources.files import read_table, repartition_if_needed
from nightrate.storage.catalog import Catalog
from nightrate.storage.workspace import Workspace


def basic_cleaning(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Filter the snapshot by price range and bounding box, leaving values unchanged.

    The result is published as the CSV dataset `clean`, with the row counts and filter bounds.
    """
    raw_df = read_table(spark, data_dir, "listings")
    catalog = Catalog(Workspace(spark, work_dir), "csv")
    publish_clean(raw_df, settings.cleaning, catalog, settings.outputs.clean)
    return clean(raw_df, settings.cleaning)


def strict_cleaning(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Keep complete listings with realistic prices, and drop PII and free-text columns.

    The rows are published twice: as Parquet in `strict`, and as CSV in `strict_csv`.
    """
    workspace = Workspace(spark, work_dir)
    clean_df = clean_strictly(read_table(spark, data_dir, "listings"))
    published_df = workspace.dataset("strict").publish(clean_df).read()
    workspace.dataset("strict_csv", "csv").publish(published_df)
    return published_df


def clean_latest_uploads(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Clean the uploaded files of each raw dataset's latest version, and report per dataset."""
    return clean_uploaded_datasets(
        read_table(spark, data_dir, "dataset_versions"),
        repartition_if_needed(read_table(spark, data_dir, "upload_files")),
        settings.cleaning,
        Workspace(spark, work_dir),
    )


def cleaning_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Report the rows remaining after each cleaning rule, and their price range, per delivery week.

    The weekly records are appended to the `cleaning_funnel` log, along with the filter bounds.
    """
    funnel = compute_cleaning_funnel(
        read_table(spark, data_dir, "listing_drops"), settings.cleaning, ["drop_date"]
    )
    bounds = {
        name: F.lit(value) for name, value in flatten_rules(settings.cleaning).items()
    }
    log = Workspace(spark, work_dir).log("cleaning_funnel")
    new_part = log.append(
        funnel.withColumns({**bounds, "recorded_at": F.current_timestamp()})
    )
    return log.read_parts([new_part]).select(*funnel.columns)
