"""Entry points that run the streaming jobs over all available input in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightrate.jobs.inputs import SMALL_FOREST_SETTINGS, load_staged_model
from nightrate.ml.registry import ModelRegistry
from nightrate.operators.registry import PRODUCTION
from nightrate.schema import DELIVERIES_SCHEMA, PREDICTION_LOG_SCHEMA, UPLOADS_SCHEMA
from nightrate.settings import Settings
from nightrate.sources.files import read_table
from nightrate.storage.workspace import Workspace
from nightrate.streaming.feeds import replay_table
from nightrate.streaming.flows import (
    DeliveryCleaning,
    DeliveryScoring,
    DriftMonitor,
    ListingUpsert,
    PredictionErrorTracker,
    UploadIngest,
)


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Parse each uploaded file once on arrival and return clean listings with their source file."""
    workspace = Workspace(spark, work_dir)
    uploads_df = replay_table(workspace, data_dir, "upload_files", UPLOADS_SCHEMA)
    return UploadIngest(workspace, settings).run(uploads_df)


def stream_clean_drops(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Incrementally build the cleaned, deduplicated delivery history."""
    workspace = Workspace(spark, work_dir)
    return DeliveryCleaning(workspace, settings).run(
        _replay_deliveries(workspace, data_dir)
    )


def stream_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compare each day's rows with the baseline snapshot to detect bad deliveries on arrival."""
    workspace = Workspace(spark, work_dir)
    monitor = DriftMonitor(workspace, read_table(spark, data_dir, "listings"), settings)
    return monitor.run(_replay_deliveries(workspace, data_dir))


def stream_listing_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Upsert each delivered listing's latest state and flag whether it is valid for training."""
    workspace = Workspace(spark, work_dir)
    return ListingUpsert(workspace, settings).run(
        _replay_deliveries(workspace, data_dir)
    )


def stream_prediction_error(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Track error metrics per model version and scoring day as predictions arrive."""
    workspace = Workspace(spark, work_dir)
    tracker = PredictionErrorTracker(
        workspace, read_table(spark, data_dir, "listings"), settings
    )
    return tracker.run(
        replay_table(workspace, data_dir, "prediction_log", PREDICTION_LOG_SCHEMA)
    )


def stream_score_drops(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = SMALL_FOREST_SETTINGS,
) -> DataFrame:
    """Score clean delivery rows as they arrive, using the workspace's Production model."""
    workspace = Workspace(spark, work_dir)
    model = load_staged_model(
        ModelRegistry(workspace), data_dir, PRODUCTION, settings
    ).model
    return DeliveryScoring(workspace, model, settings).run(
        _replay_deliveries(workspace, data_dir)
    )


def _replay_deliveries(workspace: Workspace, data_dir: str) -> DataFrame:
    return replay_table(workspace, data_dir, "listing_drops", DELIVERIES_SCHEMA)
