"""Random forest regression, implemented as Spark ML pipeline stages.

Rows are binned once. Trees are then trained in subforests (`groves`), which bounds shuffle disk
usage and the amount of data passing through the driver. The subforests and their seeds depend only
on the settings. A trained tree is stored as two flat arrays, using 12 bytes per node.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import replace

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightrate.functions.draws import draw
from nightrate.functions.numbers import finite_or_null
from nightrate.ml.binning import find_thresholds, label_quantisation_step, to_blocks
from nightrate.ml.groves import Subforest, aggregate_tree_predictions
from nightrate.ml.growing import TrainingSet, grow_trees
from nightrate.ml.persistence import StageWriter
from nightrate.ml.trees import MAX_ROWS, TreeParams
from nightrate.session import map_concurrently
from nightrate.settings import ForestSettings
from nightrate.shipping import ship_package
from nightrate.storage.scratch import materialize_with_stats

# Unless `n_groves` is set, use one subforest per this many potential leaves, up to a maximum.
# For smaller subforests, the Spark job overhead outweighs the savings.
_LEAVES_PER_GROVE, _MAX_GROVES = 8_000, 8
# A second subforest keeps the cores busy between the first one's jobs.
_MAX_CONCURRENT_SUBFORESTS = 2
# Each tree in a subforest scans a block in turn, so the block should fit in the CPU cache.
_ROWS_PER_BLOCK = 50_000


class BinningCache(ExitStack):
    """Context manager sharing binned data between forests with the same input and bin settings."""

    def __init__(self) -> None:
        super().__init__()
        self._lock = threading.Lock()
        self._made: dict[tuple, TrainingSet | None] = {}

    def training_set(
        self, dataset: DataFrame, label: str, settings: ForestSettings
    ) -> TrainingSet | None:
        """Return the binned training set with tree params from `settings`, or `None` if empty."""
        bin_settings = (
            settings.max_bins,
            settings.seed,
            settings.rows_per_task,
            settings.max_memory_mb,
        )
        with self._lock:
            if (cache_key := (dataset, label, bin_settings)) not in self._made:
                key_cols = [name for name in dataset.columns if name == "id"]
                sampling_key = draw(
                    "row", *key_cols, vector_to_array(F.col("features")), label
                )
                training_context = _prepare_training_set(
                    dataset, sampling_key, label, settings
                )
                self._made[cache_key] = self.enter_context(training_context)
        if (training := self._made[cache_key]) is None:
            return None
        _validate_forest_size(settings, training.n_rows)
        return replace(
            training, rules=_rules(settings, training.thresholds, repeats_count=True)
        )


class Forest(Estimator):
    """Fits a random forest that predicts `label` from the `features` vector.

    Training is deterministic for given data and settings, regardless of row order or cluster.
    """

    def __init__(
        self,
        settings: ForestSettings = ForestSettings(),
        label: str = "price",
        binning: BinningCache | None = None,
    ) -> None:
        super().__init__()
        self.settings = settings
        self.label = label
        self.binning = binning

    def _fit(self, dataset: DataFrame) -> ForestModel:
        with BinningCache() as local_cache:
            training = (self.binning or local_cache).training_set(
                dataset, self.label, self.settings
            )
            if training is None:
                return ForestModel()
            return ForestModel(
                _train_subforests(training, self.settings), training.label_range
            )


class ForestModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a `prediction` column with the mean prediction of all trees.

    The prediction is null for rows flagged `unseen` during preprocessing, and for all rows if the
    training set was empty.
    """

    labelRange = Param(
        Params._dummy(), "labelRange", "the least and greatest training label"
    )
    groveSizes = Param(
        Params._dummy(), "groveSizes", "the number of trees in each grove"
    )

    def __init__(
        self,
        subforests: Sequence[Subforest] = (),
        label_range: tuple[float | None, float | None] = (None, None),
    ) -> None:
        super().__init__()
        self.groves = list(subforests)
        self._set(
            labelRange=list(label_range), groveSizes=[s.getNumTrees for s in subforests]
        )

    @property
    def n_trees(self) -> int:
        """The total number of trees across all subforests."""
        return sum(self.getOrDefault(self.groveSizes))

    @property
    def label_range(self) -> tuple[float | None, float | None]:
        """The minimum and maximum training labels, which bound all predictions."""
        return tuple(self.getOrDefault(self.labelRange))

    def importances(self, n_features: int) -> np.ndarray:
        """Return each feature's share of a tree's gain, averaged over trees that have a split."""
        total = np.zeros(n_features)
        for gains in (
            gains
            for subforest in self.groves
            for gains in subforest.gains
            if gains.any()
        ):
            total += gains / gains.sum()
        return total / total.sum() if total.any() else total

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not self.groves:
            return dataset.withColumn("prediction", F.lit(None).cast("double"))
        scored_df = dataset.withColumn(
            "_votes", aggregate_tree_predictions(self.groves, F.col("features"))
        )
        min_label, max_label = map(F.lit, self.label_range)
        # With very few training rows, every tree's bootstrap sample may be empty.
        mean = F.coalesce(F.col("_votes.mean"), (min_label + max_label) / 2)
        # Floating-point rounding can push the mean just outside the label range.
        prediction = F.least(F.greatest(mean, min_label), max_label)
        if "unseen" in dataset.columns:
            prediction = F.when(~F.col("unseen"), prediction)
        return scored_df.withColumn("prediction", prediction).drop("_votes")

    def write(self) -> _ForestWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> _ForestReader:
        return _ForestReader(cls)


class _ForestWriter(StageWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        subforests = self.instance.groves

        def save_subforest(index: int) -> None:
            subforests[index].save(self.sparkSession, f"{path}/groves/{index}")

        list(
            map_concurrently(
                self.sparkSession,
                save_subforest,
                range(len(subforests)),
                _MAX_CONCURRENT_SUBFORESTS,
            )
        )


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> ForestModel:
        spark, model = self.sparkSession, super().load(path)
        paths = (
            f"{path}/groves/{i}"
            for i in range(len(model.getOrDefault(model.groveSizes)))
        )
        model.groves += map_concurrently(
            spark, lambda p: Subforest.load(spark, p), paths, _MAX_CONCURRENT_SUBFORESTS
        )
        return model


def split_into_subforests(settings: ForestSettings) -> list[ForestSettings]:
    """Distribute the requested trees across subforests and return the settings for each."""
    target_count = math.ceil(
        settings.n_trees * 2**settings.max_depth / _LEAVES_PER_GROVE
    )
    n_subforests = settings.n_groves or min(target_count, settings.n_trees, _MAX_GROVES)
    base_size, remainder = divmod(settings.n_trees, n_subforests)
    return [
        replace(
            settings, n_trees=base_size + (index < remainder), seed=seed, n_groves=1
        )
        for index, seed in enumerate(_independent_seeds(settings.seed, n_subforests))
    ]


def predict_out_of_bag(
    df: DataFrame,
    key_cols: Sequence[str],
    settings: ForestSettings,
    label: str = "price",
) -> DataFrame:
    """Train a forest and predict each row using only the trees for which it is out-of-bag.

    Bootstrap counts are derived from the row key and tree seed, so samples don't need to be
    stored. Adds `n_trees_out` and `prediction`, which is null if a row is in-bag for every tree.
    """
    is_bigint = [dtype for _, dtype in df.select(*key_cols).dtypes] == ["bigint"]
    sampling_key = F.coalesce(*(key_cols if is_bigint else ()), draw("row", *key_cols))
    with _prepare_training_set(
        df, sampling_key, label, settings, copies_apart=False
    ) as training:
        if training is None:
            return ForestModel().transform(df.withColumn("n_trees_out", F.lit(0)))
        subforests = _train_subforests(training, settings)

    return df.withColumn(
        "_votes",
        aggregate_tree_predictions(subforests, F.col("features"), sampling_key),
    ).select(
        *df.columns,
        F.col("_votes.n_trees").alias("n_trees_out"),
        F.col("_votes.mean").alias("prediction"),
    )


def node_count_upper_bound(settings: ForestSettings, n_rows: int) -> int:
    """Return an upper bound on the forest's node count, given max depth and minimum leaf size."""
    n_leaves = min(2**settings.max_depth, max(n_rows // settings.min_rows_per_leaf, 1))
    return settings.n_trees * (2 * n_leaves - 1)


def _independent_seeds(seed: int, count: int) -> list[int]:
    """Derive child seeds that, unlike consecutive ones, don't overlap for adjacent base seeds."""
    return np.random.SeedSequence(abs(seed)).generate_state(count).tolist()


def _train_subforests(
    training: TrainingSet, settings: ForestSettings
) -> list[Subforest]:
    spark = training.blocks.sparkSession
    raw_seeds = F.lit(
        np.array(_independent_seeds(settings.seed, settings.n_trees), np.int64)
    )
    hashed_seeds = F.transform(raw_seeds, lambda seed: F.xxhash64(seed.cast("string")))
    seeds = iter(spark.range(1, numPartitions=1).select(hashed_seeds).first()[0])
    seed_groups = [
        (
            subforest_settings.seed,
            [next(seeds) for _ in range(subforest_settings.n_trees)],
        )
        for subforest_settings in split_into_subforests(settings)
    ]

    def train_subforest(seed_group: tuple[int, list[int]]) -> Subforest:
        subforest_seed, tree_seeds = seed_group
        trees, gains = zip(*grow_trees(training, tree_seeds))
        return Subforest(subforest_seed, trees, np.array(gains))

    return list(
        map_concurrently(
            spark, train_subforest, seed_groups, _MAX_CONCURRENT_SUBFORESTS
        )
    )


@contextmanager
def _prepare_training_set(
    dataset: DataFrame,
    ticket: Column,
    label: str,
    settings: ForestSettings,
    copies_apart: bool = True,
) -> Iterator[TrainingSet | None]:
    """Yield the binned training set, materialized until the context exits, or `None` if empty.

    Bootstrap samples depend on the sampling key (`ticket`) rather than row position, so task
    retries are deterministic. With `copies_apart`, rows with duplicate keys are sampled
    independently, and repeated draws of a row count towards the leaf size.
    """
    ship_package(dataset.sparkSession)
    input_df = dataset.select(
        ticket.alias("ticket"),
        vector_to_array(F.col("features")).alias("features"),
        F.col(label).cast("double").alias("label"),
    )
    with ExitStack() as cleanup:
        materialized = materialize_with_stats(
            input_df,
            lowest=F.min("label"),
            highest=F.max("label"),
            n_usable=F.count(finite_or_null(F.col("label"))),
        )
        cleanup.callback(materialized.discard)
        n_rows = materialized.n_rows
        stats = materialized.figures
        if n_rows == 0:
            yield None
            return
        if stats["n_usable"] < n_rows:
            raise ValueError(
                f"a forest cannot learn from a {label} that is null, NaN or infinite"
            )
        _validate_forest_size(settings, n_rows)

        thresholds = find_thresholds(
            materialized.rows, n_rows, settings.max_bins, settings.seed
        )
        tree_params = _rules(settings, thresholds, repeats_count=copies_apart)
        # A task holds up to four copies of its data in memory.
        max_bytes = settings.max_memory_mb * 2**20 // 4
        row_bytes = tree_params.n_slots * tree_params.bin_type.itemsize + 16
        max_task_rows = min(
            settings.rows_per_task, math.ceil(max_bytes / row_bytes), MAX_ROWS
        )

        n_blocks = math.ceil(n_rows / min(max_task_rows, _ROWS_PER_BLOCK))
        df = materialized.rows.repartition(n_blocks, "ticket")
        if copies_apart:
            duplicate_rank = F.row_number().over(
                Window.partitionBy("ticket").orderBy("label")
            )
            df = df.withColumn("ticket", draw("copy", "ticket", duplicate_rank))
        label_range = stats["lowest"], stats["highest"]
        step = label_quantisation_step(n_rows, max(map(abs, label_range)))
        blocks = materialize_with_stats(to_blocks(df, thresholds, step, tree_params))
        cleanup.callback(blocks.discard)
        materialized.discard()
        yield TrainingSet(
            blocks.rows,
            n_rows,
            label_range,
            thresholds,
            tree_params,
            max_task_rows,
            max_bytes,
        )


def _validate_forest_size(settings: ForestSettings, n_rows: int) -> None:
    if settings.max_bins < 2 or settings.min_rows_per_leaf < 1:
        raise ValueError(
            "a forest needs at least two bins, and at least one row per leaf"
        )
    if node_count_upper_bound(settings, n_rows) > settings.max_nodes:
        raise ValueError(
            f"this forest could reach {node_count_upper_bound(settings, n_rows)} nodes; choose fewer or "
            "shallower trees, or raise max_nodes if the executors have the memory"
        )


def _rules(
    settings: ForestSettings, thresholds: list[np.ndarray], repeats_count: bool
) -> TreeParams:
    return TreeParams(
        n_slots=len(thresholds),
        n_candidates=_n_candidate_features(settings, len(thresholds)),
        n_bins=max(map(len, thresholds)) + 1,
        max_depth=settings.max_depth,
        min_rows_per_leaf=settings.min_rows_per_leaf,
        repeats_count=repeats_count,
    )


def _n_candidate_features(settings: ForestSettings, n_features: int) -> int:
    """Return the number of features to consider at each split."""
    subset_sizes = {
        "sqrt": math.sqrt(n_features),
        "log2": max(math.log2(n_features), 1),
    }
    subset_sizes |= {"all": n_features, "onethird": n_features / 3}
    subset_sizes["auto"] = subset_sizes["all" if settings.n_trees == 1 else "onethird"]
    max_features = str(settings.max_features).lower()
    if max_features in subset_sizes:
        return math.ceil(subset_sizes[max_features])
    if max_features.isdigit() and int(max_features) > 0:
        return min(int(max_features), n_features)
    if not 0 < float(max_features) <= 1:
        raise ValueError(f"max_features is neither a share nor a count: {max_features}")
    return math.ceil(float(max_features) * n_features)
