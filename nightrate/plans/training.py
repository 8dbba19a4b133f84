"""Model training with run tracking, and random forest hyperparameter tuning."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from contextlib import closing
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from nightrate.ml.features import Preprocessor
from nightrate.ml.forest import BinningCache, Forest, ForestModel
from nightrate.ml.price_model import PriceModel
from nightrate.ml.tracking import Run, RunStore
from nightrate.operators.metrics import compute_error_metrics
from nightrate.operators.profiling import preview
from nightrate.operators.splitting import select_split
from nightrate.session import map_concurrently, records_to_df, run_concurrently
from nightrate.settings import ForestSettings
from nightrate.sources.files import repartition_if_needed
from nightrate.storage.scratch import materialize

logger = logging.getLogger(__name__)

_TRIALS_SCHEMA = (
    "n_trees int, max_depth int, n_train bigint, n_val bigint, r2 double, mae double, "
    "is_best boolean"
)


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model with its predictions and validation metrics."""

    model: PriceModel
    scored: DataFrame
    validation: Row


@dataclass(frozen=True)
class _Trial:
    forest: ForestSettings
    n_train: int
    n_val: int
    r2: float | None
    mae: float | None

    @property
    def rank(self) -> tuple[float, int, int]:
        mae = math.inf if self.mae is None else self.mae
        return mae, self.forest.n_trees, self.forest.max_depth


def train_and_validate(
    split_df: DataFrame,
    preprocessor: Preprocessor,
    run: Run,
    store: RunStore,
    score_sides: Sequence[str] = ("val",),
) -> TrainingResult:
    """Fit on the `train` split, evaluate on the `val` split, and log the run with its model.

    Each split in `score_sides` is scored as a separate batch.
    """
    # Materialize the input: training makes multiple passes and each must see the same rows.
    trainval_df = materialize(split_df.filter(F.col("side").isin("train", "val")))
    train_df = select_split(trainval_df, "train")
    model = PriceModel.fit(train_df, preprocessor, run.forest)
    min_price, max_price = model.forest.label_range
    logger.info(
        "run %s learned from prices between %s and %s", run.run_id, min_price, max_price
    )

    def score_and_evaluate() -> tuple[DataFrame, Row]:
        scored_df = model.score(
            repartition_if_needed(trainval_df.filter(F.col("side").isin(*score_sides))),
            ["side"],
        )
        scored_df = materialize(scored_df.select("id", "price", "side", "prediction"))
        return scored_df, compute_error_metrics(select_split(scored_df, "val")).first()

    input_example = preview(train_df.drop("price"), ["id"])
    (scored_df, val_metrics), _ = run_concurrently(
        store.spark,
        score_and_evaluate,
        lambda: store.save_model(run, model, input_example),
    )
    metrics = {
        "r2": val_metrics["r2"],
        "mae": val_metrics["mae"],
        "min_price": min_price,
        "max_price": max_price,
    }
    store.finish(run, metrics)
    return TrainingResult(model, scored_df, val_metrics)


def tune_hyperparameters(
    split_df: DataFrame,
    preprocessor: Preprocessor,
    candidates: Sequence[ForestSettings],
    model_name: str,
    store: RunStore,
    parallelism: int = 3,
) -> DataFrame:
    """Select the candidate with the lowest validation MAE, preferring the smaller forest on ties.

    All trials share one split, and features are fitted, computed and binned once. Each trial is
    logged as a run. The best is logged last and with its model, so registering the latest run
    registers the best model.
    """
    train_df = select_split(split_df, "train")
    n_train = train_df.count()
    if n_train == 0:
        return records_to_df(store.spark, [], _TRIALS_SCHEMA)
    fitted_preprocessor = preprocessor.fit(train_df)
    trainval_df = split_df.filter(F.col("side").isin("train", "val"))
    encoded_df = fitted_preprocessor.in_batches(["side"]).transform(trainval_df)
    encoded_df = materialize(
        encoded_df.select("id", "side", "features", "unseen", "price")
    )
    encoded_train_df = select_split(encoded_df, "train")
    binning_cache = BinningCache()

    def run_trial(settings: ForestSettings) -> tuple[_Trial, ForestModel]:
        forest = Forest(settings, binning=binning_cache).fit(encoded_train_df)
        metrics = compute_error_metrics(
            forest.transform(repartition_if_needed(select_split(encoded_df, "val")))
        ).first()
        return (
            _Trial(settings, n_train, metrics["n_rows"], metrics["r2"], metrics["mae"]),
            forest,
        )

    trials, best_trial, best_forest = [], None, None
    with binning_cache, closing(
        map_concurrently(store.spark, run_trial, candidates, parallelism)
    ) as results:
        for trial, forest in results:
            trials.append(trial)
            if best_trial is None or trial.rank < best_trial.rank:
                best_trial, best_forest = trial, forest

    for trial in sorted(trials, key=lambda trial: trial is best_trial):
        run = Run(model_name, trial.forest)
        if trial is best_trial:
            store.save_model(run, PriceModel(fitted_preprocessor, best_forest))
        store.finish(run, {"r2": trial.r2, "mae": trial.mae})
    records = (
        {**asdict(t.forest), **asdict(t), "is_best": t is best_trial} for t in trials
    )
    return records_to_df(store.spark, records, _TRIALS_SCHEMA)
