"""Price model training jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.jobs.inputs import (
    SMALL_FOREST_SETTINGS,
    load_clean_snapshot,
    fit_on_snapshot,
    build_model_preprocessor,
)
from nightrate.ml.features import build_baseline_preprocessor
from nightrate.ml.forest import predict_out_of_bag
from nightrate.ml.price_model import PriceModel
from nightrate.ml.tracking import Run, RunStore, new_run_id
from nightrate.operators.metrics import compute_error_metrics
from nightrate.operators.splitting import (
    split_train_val_test,
    hold_out_validation,
    select_split,
)
from nightrate.plans.training import tune_hyperparameters, train_and_validate
from nightrate.settings import ForestSettings, Settings
from nightrate.sources.files import repartition_if_needed
from nightrate.storage.scratch import materialize
from nightrate.storage.workspace import Workspace

logger = logging.getLogger(__name__)

BASELINE_SETTINGS = Settings(model_name="baseline_forest")
SEARCH_GRID = tuple(ForestSettings(n, depth) for n in (10, 100) for depth in (5, 15))


def train_price_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train, validate and save the price model; return each clean listing's split and prediction.

    Test rows are not scored because they are reserved for the release gate.
    """
    split = split_train_val_test(
        load_clean_snapshot(spark, data_dir, settings), settings.split
    )
    training_result = train_and_validate(
        split,
        build_model_preprocessor(spark, data_dir, settings),
        Run(settings.model_name, settings.forest),
        RunStore(Workspace(spark, work_dir)),
        score_sides=("train", "val"),
    )
    test_df = split.filter(F.col("side") == "test").select("id", "price", "side")
    return training_result.scored.unionByName(test_df, allowMissingColumns=True)


def train_baseline_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = BASELINE_SETTINGS,
) -> DataFrame:
    """Train, validate and save the four-column baseline that the full model must outperform."""
    return train_and_validate(
        hold_out_validation(
            load_clean_snapshot(spark, data_dir, settings), settings.split
        ),
        build_baseline_preprocessor(),
        Run(settings.model_name, settings.forest),
        RunStore(Workspace(spark, work_dir)),
        score_sides=("train", "val"),
    ).scored


def forest_param_search(
    spark: SparkSession,
    data_dir: str,
    *,
    candidates: Sequence[ForestSettings] = SEARCH_GRID,
    work_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Tune forest hyperparameters on one validation split, log each run and save the best model."""
    return tune_hyperparameters(
        split_train_val_test(
            load_clean_snapshot(spark, data_dir, settings), settings.split
        ),
        build_model_preprocessor(spark, data_dir, settings),
        candidates,
        settings.model_name,
        RunStore(Workspace(spark, work_dir)),
    )


def feature_importances(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Train the price model and return normalized feature importances by source column."""
    split = split_train_val_test(
        load_clean_snapshot(spark, data_dir, settings), settings.split
    )
    preprocessor = build_model_preprocessor(spark, data_dir, settings)
    return PriceModel.fit(
        select_split(split, "train"), preprocessor, settings.forest
    ).importances(spark)


def model_reload_check(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = SMALL_FOREST_SETTINGS,
) -> DataFrame:
    """Compare each listing's prediction before and after a model save/load round trip."""
    model = fit_on_snapshot(spark, data_dir, settings)
    path = Workspace(spark, work_dir).path("reload_checks", new_run_id())
    model.save(path)

    cleaned = repartition_if_needed(load_clean_snapshot(spark, data_dir, settings))
    scored = (
        model.score(cleaned)
        .drop("status")
        .withColumnRenamed("prediction", "prediction_before")
    )
    rescored = (
        PriceModel.load(path)
        .score(scored)
        .withColumnRenamed("prediction", "prediction_after")
    )
    before = F.col("prediction_before")
    after = F.col("prediction_after")
    matches = F.abs(after - before) <= 1e-12 * F.abs(before)
    return rescored.select("id", "price", before, after, matches.alias("matches"))


def forest_out_of_bag(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compute out-of-bag predictions for the clean listings to validate without a holdout set.

    The resulting R2 and MAE are written to the metric log as `oob_r2` and `oob_mae`.
    """
    cleaned = load_clean_snapshot(spark, data_dir, settings)
    preprocessor = build_model_preprocessor(spark, data_dir, settings).fit(cleaned)
    encoded = (
        preprocessor.in_batches(None)
        .transform(repartition_if_needed(cleaned))
        .select("id", "price", "features")
    )
    predictions = materialize(
        predict_out_of_bag(encoded, ["id"], settings.forest).drop("features")
    )

    error_metrics = compute_error_metrics(predictions).first()
    logger.info("out-of-bag R2: %s", error_metrics["r2"])
    oob_metrics = {"oob_r2": error_metrics["r2"], "oob_mae": error_metrics["mae"]}
    RunStore(Workspace(spark, work_dir)).log_metrics(
        new_run_id(), settings.model_name, oob_metrics
    )
    return predictions
