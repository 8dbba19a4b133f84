"""Configuration shared by all pipeline stages, with overrides by dotted key."""

from __future__ import annotations

import math
import tomllib
import warnings
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any

# Pipeline stages in their fixed execution order.
STAGES = (
    "download",
    "basic_cleaning",
    "segregate",
    "data_check",
    "train_random_forest",
    "register_model",
    "test_regression_model",
)
# Stages selected by "all". The release gate reads the held-out test set, so it is opt-in.
DEFAULT_STAGES = STAGES[:-1]

# Node IDs double with each tree level and must fit in 32 bits.
MAX_TREE_DEPTH = 30

# Maps the keys of a run record's `rf_config` to `ForestSettings` fields.
_RF_CONFIG_NAMES = {
    "n_estimators": "n_trees",
    "max_depth": "max_depth",
    "min_samples_leaf": "min_rows_per_leaf",
    "max_features": "max_features",
    "max_bins": "max_bins",
    "random_state": "seed",
    "n_groves": "n_groves",
    "rows_per_task": "rows_per_task",
    "max_memory_mb": "max_memory_mb",
}
# Keys that are accepted but have no corresponding field.
_RF_CONFIG_EXTRAS = ("criterion", "min_samples_split", "n_jobs", "oob_score")


@dataclass(frozen=True)
class BoundingBox:
    """A geographic bounding box with inclusive bounds."""

    min_longitude: float
    max_longitude: float
    min_latitude: float
    max_latitude: float


@dataclass(frozen=True)
class CleaningRules:
    """The price range and bounding box used to filter listings for training."""

    min_price: float = 10.0
    max_price: float = 350.0
    box: BoundingBox = BoundingBox(-74.25, -73.5, 40.5, 41.0)

    def __post_init__(self) -> None:
        if self.min_price is None or self.max_price is None:
            raise ValueError("both price limits are required")
        if not self.min_price <= self.max_price:
            raise ValueError(
                f"the price band {self.min_price}..{self.max_price} is empty"
            )


@dataclass(frozen=True)
class CheckThresholds:
    """Data quality thresholds. The bounding box extends further north than in `CleaningRules`."""

    kl_threshold: float = 0.2
    min_row_ratio: float = 0.5
    max_row_ratio: float = 1.5
    box: BoundingBox = BoundingBox(-74.25, -73.5, 40.5, 41.2)
    known_groups: tuple[str, ...] = (
        "Bronx",
        "Brooklyn",
        "Manhattan",
        "Queens",
        "Staten Island",
    )

    def __post_init__(self) -> None:
        if self.kl_threshold is None:
            raise ValueError("the drift limit is required")


@dataclass(frozen=True)
class SplitSettings:
    """Holdout sizes (a float is a fraction, an int a row count) and sampling options."""

    test_size: float | int = 0.2
    val_size: float | int = 0.2
    seed: int = 42
    stratify_by: str | None = "neighbourhood_group"


@dataclass(frozen=True)
class ForestSettings:
    """Settings for a random forest regressor that minimises squared error.

    `max_features` is the number of features considered per split: a fraction, a count, "sqrt" or
    "log2". `max_bins` is the maximum number of bins used to discretise a feature.
    """

    n_trees: int = 100
    max_depth: int = 15
    min_rows_per_leaf: int = 3
    max_features: float | int | str = 0.5
    max_bins: int = 32
    seed: int = 42
    # Execution settings, which do not affect the trained trees.
    # Number of sub-forests, trained two at a time; `None` derives it from tree count and depth.
    n_groves: int | None = None
    # One task builds the subtree of a node up to this row count; larger nodes use all tasks.
    rows_per_task: int = 250_000
    # Per-task memory budget for histograms or rows.
    max_memory_mb: int = 512
    # Every executor receives the whole forest, so training won't start if it could exceed this.
    max_nodes: int = 50_000_000

    def __post_init__(self) -> None:
        if self.n_trees < 1:
            raise ValueError("a forest needs at least one tree")
        if self.n_groves is not None and not 1 <= self.n_groves <= self.n_trees:
            raise ValueError(
                "the number of groves must be between 1 and that of the trees"
            )
        if min(self.rows_per_task, self.max_memory_mb) < 1:
            raise ValueError("rows_per_task and max_memory_mb must be positive")
        if not 0 <= self.max_depth <= MAX_TREE_DEPTH:
            raise ValueError(
                f"the depth of a tree must be between 0 and {MAX_TREE_DEPTH}"
            )

    @classmethod
    def from_rf_config(cls, config: Mapping[str, Any]) -> ForestSettings:
        """Build settings from the parameter names used by run records and scikit-learn.

        There is no minimum node size for splitting, so `min_samples_split` is enforced by requiring
        leaves of at least half that size. A `max_depth` of `None` maps to `MAX_TREE_DEPTH`.
        """
        unknown_keys = config.keys() - {*_RF_CONFIG_NAMES, *_RF_CONFIG_EXTRAS}
        if unknown_keys:
            raise ValueError(
                f"unknown forest settings: {', '.join(sorted(unknown_keys))}"
            )
        if config.get("criterion", "squared_error") != "squared_error":
            raise ValueError("squared_error is the only criterion")
        if config.get("oob_score"):
            message = "oob_score has no effect on training; the job forest_out_of_bag measures it"
            warnings.warn(message, stacklevel=2)
        kwargs = {
            field: config[key]
            for key, field in _RF_CONFIG_NAMES.items()
            if key in config
        }
        if kwargs.get("max_depth", 0) is None:
            kwargs["max_depth"] = MAX_TREE_DEPTH
        settings = cls(**kwargs)
        min_leaf_size = math.ceil(config.get("min_samples_split", 2) / 2)
        return replace(
            settings, min_rows_per_leaf=max(settings.min_rows_per_leaf, min_leaf_size)
        )

    def as_rf_config(self) -> dict[str, Any]:
        """Return the settings as an `rf_config` dict; the inverse of `from_rf_config`."""
        return {key: getattr(self, field) for key, field in _RF_CONFIG_NAMES.items()}


@dataclass(frozen=True)
class GateThresholds:
    """Test set metrics a model must meet to be released. Both thresholds are inclusive."""

    min_r2: float = 0.5
    max_mae: float = 40.0


@dataclass(frozen=True)
class Output:
    """Catalog metadata for a stage's output dataset."""

    name: str
    kind: str
    description: str


@dataclass(frozen=True)
class Outputs:
    """The datasets that the stages publish."""

    raw: Output = Output("raw", "raw_data", "Listings as delivered")
    clean: Output = Output(
        "clean", "clean_data", "Listings within the price band and the map box"
    )
    trainval: Output = Output("trainval", "split_data", "Rows to train and validate on")
    test: Output = Output("test", "test_data", "Rows held out for the release gate")


@dataclass(frozen=True)
class Inputs:
    """Input dataset tags, such as `clean:v3`; `None` selects that output's latest version."""

    raw: str | None = None
    clean: str | None = None
    # Reference data for the data checks. Refers to a raw dataset.
    baseline: str | None = None
    trainval: str | None = None
    test: str | None = None


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a pipeline run."""

    model_name: str = "price_forest"
    n_terms: int = 5
    dataset_format: str = "parquet"
    cleaning: CleaningRules = CleaningRules()
    checks: CheckThresholds = CheckThresholds()
    split: SplitSettings = SplitSettings()
    forest: ForestSettings = ForestSettings()
    gate: GateThresholds = GateThresholds()
    inputs: Inputs = Inputs()
    outputs: Outputs = Outputs()

    def input_tag(self, role: str) -> str:
        """Return the tag to read for the given `Inputs` field."""
        output = getattr(self.outputs, "raw" if role == "baseline" else role)
        return getattr(self.inputs, role) or f"{output.name}:latest"

    def with_toml(self, text: str) -> Settings:
        """Return a copy with overrides from a TOML document applied."""
        return self.override(tomllib.loads(text))

    def override(self, overrides: Mapping[str, Any]) -> Settings:
        """A copy with some values replaced, as in `{"cleaning.min_price": 50}`."""
        return _apply_overrides(self, overrides, prefix="")


def _apply_overrides(section: Any, overrides: Mapping[str, Any], prefix: str) -> Any:
    """Apply all of a section's overrides at once, so that it is validated as a whole."""
    field_names = {field.name for field in fields(section)}
    updates: dict[str, Any] = {}
    nested_overrides: dict[str, dict[str, Any]] = {}
    for key, value in overrides.items():
        name, _, subkey = key.partition(".")
        is_section = bool(subkey) or isinstance(value, Mapping)
        if name not in field_names or is_section != is_dataclass(
            getattr(section, name)
        ):
            raise ValueError(f"unknown setting {prefix + key!r}")
        if is_section:
            nested_overrides.setdefault(name, {}).update(
                {subkey: value} if subkey else value
            )
        else:
            updates[name] = tuple(value) if isinstance(value, list) else value
    for name, child_overrides in nested_overrides.items():
        updates[name] = _apply_overrides(
            getattr(section, name), child_overrides, f"{prefix}{name}."
        )
    return replace(section, **updates)
