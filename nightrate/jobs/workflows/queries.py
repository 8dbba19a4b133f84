"""Multi-stage workflow jobs."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.plans.cleaning import clean_version
from nightrate.plans.retraining import WeeklyRetraining, retrain_until_released
from nightrate.plans.stages import StageJournal, RunFailed, run_stages, summarize_stages
from nightrate.plans.versioning import (
    get_model_origins,
    publish_deliveries,
    retrain_on_alias,
)
from nightrate.schema import VERSION_KEY
from nightrate.session import records_to_df
from nightrate.settings import STAGES, ForestSettings, Output, Settings
from nightrate.sources.files import read_table
from nightrate.storage.catalog import Catalog
from nightrate.storage.workspace import Workspace

# Dataset names used when publishing deliveries for downstream training.
PUBLISH_SETTINGS = Settings().override(
    {
        "outputs.raw.name": "sample.csv",
        "outputs.clean.name": "clean_sample.csv",
        "outputs.trainval.name": "trainval_data.csv",
        "outputs.test.name": "test_data.csv",
    }
)
UPMARKET_OUTPUT = Output("upmarket.csv", "trial_data", "From 50 a night")

_RETRAIN_REPORT_SCHEMA = (
    "requested string, data_version int, n_clean bigint, kl double, row_ratio double, "
    "checks_passed boolean, model_name string, model_version int, raw_tag string, n_test bigint, "
    "r2 double, mae double, gate_passed boolean"
)

# Ordered by cost, from a constant predictor to a forest four times the default size.
ESCALATING_FOREST_SETTINGS = (
    ForestSettings(1, 0),
    ForestSettings(100, 15),
    ForestSettings(400, 15),
)


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run all seven stages on the snapshot and return one summary row per stage.

    A failed check or gate stops the run and sets `passed` to false; later stages have `ran` false.
    """
    try:
        results = run_stages(
            Workspace(spark, work_dir),
            ",".join(STAGES),
            read_table(spark, data_dir, "listings"),
            settings,
            stop_words=read_table(spark, data_dir, "stop_words"),
        )
    except RunFailed as exc:
        results = exc.results
    return summarize_stages(spark, results).select(
        "stage",
        "ran",
        F.coalesce("rows_out", "rows_in").alias("n_rows"),
        "passed",
        "r2",
        "mae",
    )


def selected_steps_run(
    spark: SparkSession,
    data_dir: str,
    *,
    calls: Sequence[str] = ("basic_cleaning,download", "data_check,segregate"),
    min_price: float = 50.0,
    work_dir: str | None = None,
) -> DataFrame:
    """Run selected stages with a higher minimum price, then resume from their persisted outputs.

    Each entry in `calls` is one invocation of the main entry point; a failed check or gate doesn't
    block the next. Returns the call number and row counts for each executed stage.
    """
    workspace = Workspace(spark, work_dir)
    snapshot = read_table(spark, data_dir, "listings")
    for steps in calls:
        with suppress(RunFailed):
            run_stages(
                workspace, steps, snapshot, overrides={"cleaning.min_price": min_price}
            )
    summary = summarize_stages(spark, StageJournal(workspace).entries())
    return summary.select("stage", "stage_no", "call_no", "rows_in", "rows_out")


def resume_after_failed_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    attempts: Sequence[ForestSettings] = ESCALATING_FOREST_SETTINGS,
    work_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Clean and split once, then retrain progressively larger forests until one passes the gate."""
    workspace = Workspace(spark, work_dir)
    split_outputs = settings.outputs.trainval, settings.outputs.test
    if not all(workspace.dataset(output.name).exists() for output in split_outputs):
        snapshot = read_table(spark, data_dir, "listings")
        run_stages(workspace, "download,basic_cleaning,segregate", snapshot, settings)
    stop_words = read_table(spark, data_dir, "stop_words")
    return retrain_until_released(workspace, attempts, settings, stop_words)


def weekly_retrain(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train, register and gate one model per delivery week, skipping weeks that fail validation."""
    stop_words = read_table(spark, data_dir, "stop_words")
    retraining = WeeklyRetraining(Workspace(spark, work_dir), stop_words, settings)
    retraining.run(read_table(spark, data_dir, "listing_drops"))
    return retraining.ledger()


def publish_dataset_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    trial: Output = UPMARKET_OUTPUT,
    trial_min_price: float = 50.0,
    work_dir: str | None = None,
    settings: Settings = PUBLISH_SETTINGS,
) -> DataFrame:
    """Publish raw, cleaned and split versions of the snapshot and each week; return the catalog.

    The first raw version is also cleaned with a higher minimum price and published as the `trial`
    dataset. Reruns are incremental and only add new weeks.
    """
    catalog = _get_published_catalog(spark, data_dir, work_dir, settings)
    if not catalog.workspace.dataset(trial.name).exists():
        rules = replace(settings.cleaning, min_price=trial_min_price)
        clean_version(catalog, f"{settings.outputs.raw.name}:v0", rules, trial)
    return catalog.entries().select(
        "dataset_name",
        "version_no",
        "kind",
        "description",
        "parent_tag",
        "n_rows",
        "drop_date",
    )


def retrain_from_tags(
    spark: SparkSession,
    data_dir: str,
    *,
    aliases: Sequence[str] = ("latest", "v0"),
    baseline: str | None = None,
    work_dir: str | None = None,
    settings: Settings = PUBLISH_SETTINGS,
) -> DataFrame:
    """Validate, train, register and gate for each published dataset alias; report model lineage.

    Validation compares against the `baseline` tag, which defaults to the first raw version.
    `raw_tag` identifies the source delivery of each model's training data.
    """
    workspace = _get_published_catalog(spark, data_dir, work_dir, settings).workspace
    baseline = baseline or f"{settings.outputs.raw.name}:v0"
    stop_words = read_table(spark, data_dir, "stop_words")
    results = (
        retrain_on_alias(workspace, alias, baseline, settings, stop_words)
        for alias in aliases
    )
    runs = records_to_df(spark, results, _RETRAIN_REPORT_SCHEMA)
    runs_with_lineage = runs.drop("raw_tag").join(
        get_model_origins(workspace), list(VERSION_KEY), "left"
    )
    return runs_with_lineage.select(*runs.columns).drop("model_name")


def _get_published_catalog(
    spark: SparkSession, data_dir: str, work_dir: str | None, settings: Settings
) -> Catalog:
    catalog = Catalog(Workspace(spark, work_dir), settings.dataset_format)
    snapshot = read_table(spark, data_dir, "listings")
    publish_deliveries(
        catalog, snapshot, read_table(spark, data_dir, "listing_drops"), settings
    )
    return catalog
