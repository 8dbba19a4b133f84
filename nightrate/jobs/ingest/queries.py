"""Jobs that ingest uploads and deliveries into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightrate.operators.cleaning import RULE_COLUMNS
from nightrate.operators.history import build_scd2_history
from nightrate.plans.landing import (
    DeliveryHistory,
    UploadLanding,
    current_listings,
    get_weekly_states,
)
from nightrate.schema import DELIVERIES_SCHEMA, LISTING_COLUMNS
from nightrate.sources.files import read_table, repartition_if_needed
from nightrate.sources.uploads import check_headers, infer_types
from nightrate.storage.workspace import Workspace


def raw_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    share_out: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Ingest uploaded CSV exports into one typed listings table, and quarantine malformed input.

    Files already ingested into the workspace are skipped. If a few files are very large,
    `share_out` distributes their records across all tasks.
    """
    landing = UploadLanding(Workspace(spark, work_dir))
    landing.ingest(
        repartition_if_needed(read_table(spark, data_dir, "upload_files")),
        share_out=share_out,
    )
    return landing.listings()


def csv_reject_report(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Report each upload's ingestion status and its valid and malformed record counts.

    Each malformed record is quarantined in the workspace with its raw text, file and reject reason.
    """
    landing = UploadLanding(Workspace(spark, work_dir))
    landing.ingest(
        repartition_if_needed(read_table(spark, data_dir, "upload_files")),
        require_csv=False,
    )
    return landing.account()


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded CSV's column names and order, reporting missing and extra columns."""
    return check_headers(
        read_table(spark, data_dir, "upload_files"), LISTING_COLUMNS, RULE_COLUMNS
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded CSV file's column types to detect schema drift between files."""
    return infer_types(
        repartition_if_needed(read_table(spark, data_dir, "upload_files"))
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Export the deliveries as CSV partitioned by week, and read them back.

    All values are preserved, except that NaN and missing-value markers are read back as null.
    """
    deliveries = read_table(spark, data_dir, "listing_drops").select(
        *LISTING_COLUMNS, "drop_date"
    )
    export = Workspace(spark, work_dir).dataset(
        "weekly_export", "csv", partition_by=["drop_date"]
    )
    return export.publish(deliveries).read()


def incremental_drop_load(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Incrementally load new arrival weeks into the raw history, and return the load ledger.

    Late-arriving rows are stored under their own delivery week, and exact duplicates are removed.
    """
    history = DeliveryHistory(Workspace(spark, work_dir))
    history.load(read_table(spark, data_dir, "listing_drops"))
    return history.ledger()


def listing_upsert(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert the deliveries into the stored snapshot, keeping one current row per listing.

    `drop_date` comes from the retained delivery, and is null for a listing with no deliveries.
    """
    target_table = current_listings(Workspace(spark, work_dir))
    target_table.start_from(
        read_table(spark, data_dir, "listings").to(DELIVERIES_SCHEMA)
    )
    target_table.merge(read_table(spark, data_dir, "listing_drops"))
    return target_table.read().select(*LISTING_COLUMNS, "drop_date")


def listing_change_history(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each listing from the deliveries, for point-in-time lookups.

    Each period runs from `valid_from` (inclusive) to `valid_to` (exclusive). The periods are
    published as the dataset `listing_history`.
    """
    states = get_weekly_states(read_table(spark, data_dir, "listing_drops"))
    periods = build_scd2_history(states, "id", "drop_date", LISTING_COLUMNS[1:])
    history = Workspace(spark, work_dir).dataset("listing_history")
    return history.publish(periods.withColumnRenamed("n_states", "n_weeks")).read()
