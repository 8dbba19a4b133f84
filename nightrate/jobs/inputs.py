"""Shared helpers that build job inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightrate.ml.features import Preprocessor, build_price_preprocessor
from nightrate.ml.price_model import PriceModel
from nightrate.ml.registry import ModelRegistry, RegisteredModel, model_uri
from nightrate.ml.tracking import Run
from nightrate.operators.cleaning import clean
from nightrate.settings import ForestSettings, Settings
from nightrate.sources.files import read_table
from nightrate.storage.scratch import scratch_scope

# For jobs that score far more rows than they train on. Trees of this depth have at most 256
# leaves, so the model sent to the executors stays small regardless of data size.
SMALL_FOREST_SETTINGS = Settings(forest=ForestSettings(n_trees=20, max_depth=8))


def load_clean_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the base snapshot and keep the listings that are suitable for training."""
    return clean(read_table(spark, data_dir, "listings"), settings.cleaning)


def build_model_preprocessor(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Preprocessor:
    """Build the price model's preprocessor using the stop words in `data_dir`."""
    return build_price_preprocessor(
        read_table(spark, data_dir, "stop_words"), settings.n_terms
    )


def fit_on_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings
) -> PriceModel:
    """Fit a price model on the entire clean snapshot."""
    preprocessor = build_model_preprocessor(spark, data_dir, settings)
    return PriceModel.fit(
        load_clean_snapshot(spark, data_dir, settings), preprocessor, settings.forest
    )


def ensure_staged(
    registry: ModelRegistry, data_dir: str, stage: str, settings: Settings
) -> str:
    """Return the URI of the model in `stage`, first training and promoting one if there is none."""
    name = settings.model_name
    if registry.find(model_uri(name, stage)) is None:
        with scratch_scope():
            model = fit_on_snapshot(registry.workspace.spark, data_dir, settings)
            registry.transition(
                name, registry.add(Run(name, settings.forest), model), stage
            )
    return model_uri(name, stage)


def load_staged_model(
    registry: ModelRegistry, data_dir: str, stage: str, settings: Settings
) -> RegisteredModel:
    """Load the model at the URI returned by `ensure_staged`."""
    return registry.load(ensure_staged(registry, data_dir, stage, settings))
