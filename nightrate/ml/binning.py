"""Bin training rows once and pack them into blocks of bin indices for tree training."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.functions.draws import is_in_bag_numpy, bootstrap_count_numpy, uniform
from nightrate.ml.trees import TreeParams, BootstrapSample

# As in Spark ML, thresholds are computed from about this many rows, or n_bins**2 if that is larger.
_THRESHOLD_SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class BinnedBlock:
    """Binned rows. `tickets` holds the sampling keys that determine per-tree bootstrap counts."""

    tickets: np.ndarray
    bins: np.ndarray
    labels: np.ndarray

    def rows_drawn(self, seed: int) -> np.ndarray:
        """Return the indices of a tree's in-bag rows."""
        return np.flatnonzero(is_in_bag_numpy(seed, self.tickets))

    def drawn_by(self, seed: int, rows: np.ndarray) -> BootstrapSample:
        """Return the tree's bootstrap sample restricted to `rows`, a subset of `rows_drawn`."""
        counts = bootstrap_count_numpy(seed, self.tickets.take(rows))
        return BootstrapSample(
            self.bins.take(rows, axis=0), self.labels.take(rows), counts
        )


def find_thresholds(
    rows: DataFrame, n_rows: int, n_bins: int, seed: int
) -> list[np.ndarray]:
    """Return the ascending thresholds that split each feature into at most `n_bins` bins."""

    def compute_feature_thresholds(counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("value")
        values = counts["value"].to_numpy()
        cum_counts = np.cumsum(counts["count"].to_numpy())
        split_indices = np.arange(min(len(values), n_bins) - 1)
        if len(values) > n_bins:
            # Assign each quantile the nearest split point not used by an earlier quantile.
            nearest = np.searchsorted(
                (cum_counts[:-1] + cum_counts[1:]) / 2,
                cum_counts[-1] * (split_indices + 1) / n_bins,
            )
            split_indices += np.maximum.accumulate(nearest - split_indices)
            split_indices = np.unique(np.minimum(split_indices, len(values) - 2))
        thresholds = pa.array(
            [values[split_indices] / 2 + values[split_indices + 1] / 2],
            pa.list_(pa.float64()),
        )
        return pa.table({"slot": counts["slot"][:1], "cuts": thresholds})

    sample_df = rows.filter(
        uniform(seed, "ticket") < max(n_bins**2, _THRESHOLD_SAMPLE_ROWS) / n_rows
    )
    exploded_df = sample_df.select(F.posexplode("features").alias("slot", "value"))
    counts_df = exploded_df.groupBy("slot", "value").count()
    thresholds_df = counts_df.groupBy("slot").applyInArrow(
        compute_feature_thresholds, "slot int, cuts array<double>"
    )
    return [np.array(thresholds) for _, thresholds in sorted(thresholds_df.collect())]


def label_quantisation_step(n_rows: int, max_abs_label: float) -> float:
    """Return a power of two whose multiples up to `max_abs_label` sum exactly in any tree's sample.

    Exact sums are independent of task completion order. For a million prices of up to 500, the
    step is about 2.4e-7.
    """
    max_sample_size = 2 * n_rows + 100
    return math.ulp(2 * max_sample_size * max_abs_label)


def to_blocks(
    rows: DataFrame, thresholds: list[np.ndarray], step: float, rules: TreeParams
) -> DataFrame:
    """Bin features, round labels to multiples of `step`, and pack each partition into a block."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = {"tickets": [], "bins": [], "labels": []}
        for batch in batches:
            features = to_feature_matrix(batch["features"], rules.n_slots)
            if not np.isfinite(features).all():
                raise ValueError(
                    "a forest cannot learn from features that are NaN or infinite"
                )
            bins = np.empty(features.shape, rules.bin_type)
            for feature_index, bin_edges in enumerate(thresholds):
                bins[:, feature_index] = np.searchsorted(
                    bin_edges, features[:, feature_index]
                )
            buffers["tickets"].append(batch["ticket"].to_numpy().tobytes())
            buffers["bins"].append(bins.tobytes())
            buffers["labels"].append(
                (np.rint(batch["label"].to_numpy() / step) * step).tobytes()
            )
        if buffers["tickets"]:
            yield pa.record_batch(
                {name: [b"".join(chunks)] for name, chunks in buffers.items()}
            )

    return rows.mapInArrow(pack_partition, "tickets binary, bins binary, labels binary")


def read_blocks(
    batches: Iterator[pa.RecordBatch], rules: TreeParams
) -> Iterator[BinnedBlock]:
    """Deserialize the output of `to_blocks` inside a Spark task."""
    for batch in batches:
        for sampling_keys, bins, labels in zip(
            batch["tickets"], batch["bins"], batch["labels"]
        ):
            yield BinnedBlock(
                np.frombuffer(sampling_keys.as_py(), np.int64),
                np.frombuffer(bins.as_py(), rules.bin_type).reshape(-1, rules.n_slots),
                np.frombuffer(labels.as_py()),
            )


def to_feature_matrix(features: pa.Array, n_features: int) -> np.ndarray:
    """Convert an Arrow array of feature vectors to a NumPy matrix with one row per vector."""
    if features.null_count or (features.value_lengths().to_numpy() != n_features).any():
        raise ValueError(f"every row needs a vector of {n_features} features")
    return features.flatten().to_numpy().reshape(len(features), n_features)
