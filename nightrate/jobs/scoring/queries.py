"""Model scoring and evaluation jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.jobs.inputs import (
    SMALL_FOREST_SETTINGS,
    load_clean_snapshot,
    ensure_staged,
    fit_on_snapshot,
    build_model_preprocessor,
    load_staged_model,
)
from nightrate.ml.price_model import PriceModel
from nightrate.ml.registry import ModelRegistry, model_uri
from nightrate.ml.tracking import Run, RunStore
from nightrate.operators.cleaning import clean
from nightrate.operators.gate import evaluate_batches, build_gate_records, passes_gate
from nightrate.operators.metrics import (
    METRIC_NAMES,
    compare_versions,
    compute_error_metrics,
    compute_error_by_segment,
    compute_error_by_version,
    get_ground_truth_prices,
)
from nightrate.operators.registry import (
    PRODUCTION,
    STAGING,
    get_staging_production_pairs,
)
from nightrate.operators.splitting import select_split
from nightrate.plans.releasing import evaluate_model, run_upload_gate
from nightrate.plans.splitting import StagedSplit
from nightrate.schema import DELIVERY_KEY
from nightrate.session import map_concurrently, run_concurrently
from nightrate.settings import Settings
from nightrate.sources.files import read_table, repartition_if_needed
from nightrate.sources.predictions import parse_prediction_files
from nightrate.storage.catalog import Catalog
from nightrate.storage.scratch import materialize, materialize_with_stats
from nightrate.storage.workspace import Workspace


def batch_score_drops(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = SMALL_FOREST_SETTINGS,
) -> DataFrame:
    """Score each distinct delivered row with the Production model, in weekly batches.

    Keyed predictions are published to the `predictions` CSV dataset. Rows with an unseen category
    get no prediction; their keys and categories are written to the `unscored` dataset.
    """
    workspace = Workspace(spark, work_dir)
    model = load_staged_model(
        ModelRegistry(workspace), data_dir, PRODUCTION, settings
    ).model
    scored = model.score(read_table(spark, data_dir, "listing_drops"), ["drop_date"])

    # Duplicates get identical predictions, so deduplicate after projecting to fewer columns.
    is_unseen = F.col("status") == "unseen_category"
    categories = F.when(is_unseen, F.struct("neighbourhood_group", "room_type")).alias(
        "categories"
    )
    results = materialize_with_stats(
        scored.select(*DELIVERY_KEY, "status", "prediction", categories).distinct()
    )
    unscored = results.rows.filter(is_unseen).select(*DELIVERY_KEY, "categories.*")
    run_concurrently(
        spark,
        lambda: workspace.dataset("predictions", "csv").publish(
            results.rows.drop("categories")
        ),
        lambda: workspace.dataset("unscored").publish(unscored),
    )
    results.discard()
    return workspace.read("predictions")


def evaluate_staged_model(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = SMALL_FOREST_SETTINGS,
) -> DataFrame:
    """Evaluate the Staging model on cleaned deliveries of listings absent from the snapshot."""
    workspace = Workspace(spark, work_dir)
    registry = ModelRegistry(workspace)
    staged = load_staged_model(registry, data_dir, STAGING, settings)
    deliveries = clean(read_table(spark, data_dir, "listing_drops"), settings.cleaning)
    snapshot = read_table(spark, data_dir, "listings")
    new_listings = staged.model.scorable(deliveries).join(snapshot, "id", "left_anti")
    test_df = workspace.dataset("newcomers").publish(new_listings).read()
    metrics = evaluate_model(staged, test_df, registry.runs)
    return metrics.select("n_rows", "price_variance", "r2", "mae", "rmse")


def score_model_version(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = SMALL_FOREST_SETTINGS,
) -> DataFrame:
    """Register two forest versions and evaluate both on the same CSV test set.

    The first has a third of the trees and is loaded by version number. The second is full size
    and is loaded as `latest`.
    """
    workspace = Workspace(spark, work_dir)
    registry = ModelRegistry(workspace)
    name = settings.model_name
    cleaned = load_clean_snapshot(spark, data_dir, settings)
    split = StagedSplit(cleaned, settings, Catalog(workspace, "csv"))
    _, test = split.publish()
    trainval = select_split(split.rows, "trainval")
    preprocessor = build_model_preprocessor(spark, data_dir, settings).fit(trainval)
    small_forest = replace(
        settings.forest, n_trees=max(settings.forest.n_trees // 3, 1), n_groves=None
    )
    runs = [Run(name, small_forest), Run(name, settings.forest)]
    models = map_concurrently(
        spark, lambda run: PriceModel.grow(trainval, preprocessor, run.forest), runs
    )
    first_version, _ = (
        registry.add(run, model) for run, model in zip(runs, models, strict=True)
    )

    def evaluate(selector: str | int) -> DataFrame:
        return evaluate_model(
            registry.load(model_uri(name, selector)), test.read(), registry.runs
        )

    first_metrics, latest_metrics = map_concurrently(
        spark, evaluate, [first_version, "latest"]
    )
    return first_metrics.union(latest_metrics).select(
        "requested", "model_version", "n_rows", "r2", "mae"
    )


def model_decay_by_week(
    spark: SparkSession, data_dir: str, *, settings: Settings = SMALL_FOREST_SETTINGS
) -> DataFrame:
    """Evaluate a snapshot-trained model on each later week, for the `known` and `new` cohorts."""
    model = fit_on_snapshot(spark, data_dir, settings)
    deliveries = repartition_if_needed(
        clean(read_table(spark, data_dir, "listing_drops"), settings.cleaning)
    )
    scored = model.score(model.scorable(deliveries), ["drop_date"])

    known_ids = load_clean_snapshot(spark, data_dir, settings).select(
        "id", F.lit("known").alias("cohort")
    )
    cohorts = scored.join(known_ids, "id", "left").fillna("new", "cohort")
    metrics = compute_error_metrics(cohorts, ["drop_date", "cohort"]).filter(
        F.col("n_pairs") > 0
    )
    return metrics.drop("n_pairs")


def prediction_file_read(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Parse returned JSON and CSV prediction files into one table of row numbers and predictions.

    Unreadable files and their errors are listed in the `unreadable_predictions` report.
    """
    files = repartition_if_needed(read_table(spark, data_dir, "prediction_files"))
    parsed = materialize(parse_prediction_files(files))
    unreadable = parsed.select("batch_id", "problem").dropna()
    Workspace(spark, work_dir).report("unreadable_predictions").publish(unreadable)
    return parsed.dropna(subset="row_no").drop("problem")


def prediction_file_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = "price",
    work_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Gate each prediction file against its holdout rows, or report why it can't be evaluated.

    Each evaluated batch is recorded in the `batch_gate` report.
    """
    predictions = parse_prediction_files(
        repartition_if_needed(read_table(spark, data_dir, "prediction_files"))
    )
    holdout = read_table(spark, data_dir, "holdout_rows")
    batches = materialize(evaluate_batches(holdout, predictions, target, settings.gate))
    evaluated = batches.filter(F.col("status").isin("passed", "failed"))
    report = Workspace(spark, work_dir).report("batch_gate")
    report.publish(build_gate_records(evaluated, ["batch_id"], settings.gate))
    return batches


def score_and_gate_files(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    target: str = "price",
    work_dir: str | None = None,
    settings: Settings = SMALL_FOREST_SETTINGS,
) -> DataFrame:
    """Score each uploaded CSV file as a test batch and apply the gate to it.

    `model` is a model URI in the workspace registry. It defaults to the Staging model, which is
    first fitted on the snapshot if none exists. See `plans.releasing.run_upload_gate` for the
    persisted outputs.
    """
    registry = ModelRegistry(Workspace(spark, work_dir))
    uri = model or ensure_staged(registry, data_dir, STAGING, settings)
    files = repartition_if_needed(read_table(spark, data_dir, "upload_files"))
    return run_upload_gate(registry, uri, files, target, settings.gate)


def keyed_prediction_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Evaluate and gate each model version on its logged predictions, and log the metrics once."""
    prices = get_ground_truth_prices(
        read_table(spark, data_dir, "listings"), settings.cleaning
    )
    metrics = materialize(
        compute_error_by_version(read_table(spark, data_dir, "prediction_log"), prices)
    )
    RunStore(Workspace(spark, work_dir)).log_version_metrics(metrics, METRIC_NAMES)
    return metrics.withColumn("passed", passes_gate(settings.gate))


def error_by_segment(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Compute the Production models' prediction error by neighbourhood group and room type."""
    segment_cols = ("neighbourhood_group", "room_type")
    production_versions = read_table(spark, data_dir, "model_versions").filter(
        F.col("stage") == PRODUCTION
    )
    prices = get_ground_truth_prices(
        read_table(spark, data_dir, "listings"), settings.cleaning, *segment_cols
    )
    prediction_log = read_table(spark, data_dir, "prediction_log")
    return compute_error_by_segment(
        prediction_log, production_versions, prices, segment_cols
    )


def staging_vs_production(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Compare each model's Staging and Production versions on the listings that both scored."""
    return compare_versions(
        read_table(spark, data_dir, "prediction_log"),
        get_ground_truth_prices(
            read_table(spark, data_dir, "listings"), settings.cleaning
        ),
        get_staging_production_pairs(read_table(spark, data_dir, "model_versions")),
    )
