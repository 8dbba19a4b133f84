"""Release gates that evaluate registered models and prediction files against holdout data."""

from __future__ import annotations

import math
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from nightrate.functions.numbers import parse_number
from nightrate.ml.registry import ModelRegistry, RegisteredModel
from nightrate.ml.tracking import RunStore, new_run_id
from nightrate.operators.cleaning import require_columns
from nightrate.operators.gate import (
    evaluate_batches,
    build_gate_records,
    evaluate_scored_batches,
)
from nightrate.operators.metrics import METRIC_NAMES, compute_error_metrics
from nightrate.plans.landing import UploadLanding
from nightrate.schema import UPLOADS_SCHEMA
from nightrate.session import records_to_df, run_concurrently
from nightrate.settings import GateThresholds
from nightrate.sources.files import repartition_if_needed
from nightrate.sources.predictions import to_prediction_files, parse_prediction_files
from nightrate.sources.uploads import (
    select_fields_by_name,
    read_upload_folder,
    with_header,
)
from nightrate.storage.files import Folder
from nightrate.storage.scratch import materialize


def evaluate_model(
    registered_model: RegisteredModel,
    test_df: DataFrame,
    store: RunStore,
    target_col: str = "price",
) -> DataFrame:
    """Evaluate a registered model on a stored test set and log the metrics.

    Returns one row: `model_name`, `requested`, `model_version` and the columns produced by
    `compute_error_metrics`.
    """
    scored_df = registered_model.model.score(
        repartition_if_needed(_with_ground_truth(test_df, target_col))
    )
    metrics_df = compute_error_metrics(scored_df, label="_truth").select(
        F.lit(registered_model.model_name).alias("model_name"),
        F.lit(registered_model.requested).alias("requested"),
        F.lit(registered_model.model_version).alias("model_version"),
        "*",
    )
    result = metrics_df.first().asDict()
    metrics = {name: result[name] for name in METRIC_NAMES}
    store.log_metrics(
        new_run_id(), registered_model.model_name, metrics, registered_model.requested
    )
    return records_to_df(store.spark, [result], metrics_df.schema)


def run_model_gate(
    registry: ModelRegistry,
    uri: str,
    test_df: DataFrame,
    thresholds: GateThresholds,
    target_col: str = "price",
    **metadata: Any,
) -> Row:
    """Run the release gate on a registered model and write a JSON report, pass or fail.

    `target_col` holds the actual prices. Any `metadata` is added to the report as extra columns.
    """
    metrics_df = evaluate_model(registry.load(uri), test_df, registry.runs, target_col)
    metrics_df = metrics_df.withColumns(
        {name: F.lit(value) for name, value in metadata.items()}
    )
    report_df = build_gate_records(
        metrics_df, ["model_name", "model_version", *metadata, "n_rows"], thresholds
    )
    registry.workspace.report("gate").publish(report_df, model_uri=uri)
    return report_df.first()


def run_upload_gate(
    registry: ModelRegistry,
    uri: str,
    files_df: DataFrame,
    target_col: str,
    thresholds: GateThresholds,
) -> DataFrame:
    """Score the valid records of uploaded CSV files with a registered model and gate each file.

    Rejected files and invalid records are quarantined in the workspace. Files with a prediction for
    every record get a row in the `prediction_files` dataset, and files that could be evaluated get
    one in the `file_gate` report. Returns each record's prediction with its file's `verdict`.
    """
    workspace = registry.workspace
    model = registry.load(uri).model
    landing = UploadLanding(workspace)
    landing.ingest(files_df, require_csv=False)
    records_df = _with_ground_truth(landing.numbered_listings(), target_col)
    scored_df = materialize(
        model.score(records_df, ["file_id"]).select(
            "file_id", "row_no", "id", F.col("_truth").alias("target"), "prediction"
        )
    )
    batches_df = materialize(
        evaluate_scored_batches(scored_df, "file_id", "target", thresholds)
    )
    verdicts_df = batches_df.select("file_id", F.col("status").alias("verdict"))
    results_df = scored_df.join(verdicts_df, "file_id")

    complete_df = results_df.filter("verdict <> 'no_predictions'").withColumnRenamed(
        "file_id", "batch_id"
    )
    metrics_df = batches_df.filter(F.col("status").isin("passed", "failed"))
    run_concurrently(
        workspace.spark,
        lambda: workspace.dataset("prediction_files").publish(
            to_prediction_files(complete_df)
        ),
        lambda: workspace.report("file_gate").publish(
            build_gate_records(metrics_df, ["file_id"], thresholds)
        ),
    )
    return results_df


def run_prediction_file_gate(
    spark: SparkSession,
    test_file: str,
    prediction_file: str,
    target_col: str,
    thresholds: GateThresholds,
) -> Row:
    """Run `evaluate_batches` on one test CSV file and its corresponding prediction file."""
    labels_df = select_fields_by_name(
        with_header(_read_file_as_batch(spark, test_file)), [target_col], ["batch_id"]
    )
    holdout_df = labels_df.select(
        "batch_id",
        F.col("record_no").alias("row_no"),
        parse_number(F.col(target_col)).alias(target_col),
    )
    predictions_df = parse_prediction_files(_read_file_as_batch(spark, prediction_file))
    return (
        evaluate_batches(holdout_df, predictions_df, target_col, thresholds)
        .drop("batch_id")
        .first()
    )


def _with_ground_truth(df: DataFrame, target_col: str) -> DataFrame:
    """Add the target as the double column `_truth`. Non-numeric text becomes NaN, failing the gate."""
    require_columns(df, [target_col])
    raw_label = df[target_col]
    label = F.coalesce(
        raw_label.try_cast("double"), F.when(raw_label.isNotNull(), math.nan)
    )
    return df.withColumn("_truth", label)


def _read_file_as_batch(spark: SparkSession, path: str) -> DataFrame:
    """Read a file as one batch. A missing or empty file has null text, which the gate reports."""
    location = Folder(spark, path)
    if not location.exists() or location.n_bytes() == 0:
        file_df = records_to_df(spark, [{}], UPLOADS_SCHEMA)
    elif location.is_file():
        file_df = read_upload_folder(spark, path)
    else:
        raise ValueError(
            f"{path} is a folder, and only the rows of one file have an order"
        )
    return file_df.withColumn("batch_id", F.lit(0))
