"""NumPy routines that run within a task: histogram building, split finding and tree traversal.

A tree's root is node 1, and the children of node i are 2i and 2i + 1. A slot is an index into the
feature vector.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from nightrate.functions.draws import draw_numpy

LEAF = -1
# `value` is a leaf's mean label, or the highest bin that a split routes to the left child.
NODE_DTYPE = np.dtype([("node", "i8"), ("slot", "i4"), ("value", "f8"), ("gain", "f8")])
# Batch sizes, in histogram cells and in rows, that fit in the CPU cache.
_CELLS_AT_ONCE, _ROWS_AT_ONCE = 100_000, 8_000
# Histogram subtraction needs histograms for all features. It pays off with at most this many features
# per candidate and at least this many rows per node and bin, which also bounds histogram memory.
_SLOTS_PER_CANDIDATE, _ROWS_PER_BIN = 3, 3
# Maximum rows that one `histograms` call counts exactly. Larger inputs are split across calls.
MAX_ROWS = 2**22
_ROW_COUNT_UNIT = 0.5 / MAX_ROWS


@dataclass(frozen=True)
class TreeParams:
    """Training parameters shared by all trees in a forest."""

    n_slots: int
    n_candidates: int
    n_bins: int
    max_depth: int
    min_rows_per_leaf: int
    # Whether a row that was sampled twice counts twice towards the leaf size.
    repeats_count: bool

    @property
    def bin_type(self) -> np.dtype:
        """The smallest dtype that can hold a bin index."""
        return np.min_scalar_type(self.n_bins - 1)

    def candidates(self, seed: int, node_ids: np.ndarray) -> np.ndarray:
        """Sample each node's candidate features deterministically from its ID and the seed."""
        random_keys = draw_numpy(
            seed, node_ids[:, None] * self.n_slots + np.arange(self.n_slots)
        )
        return np.argsort(random_keys, axis=1)[:, : self.n_candidates].copy()


@dataclass(frozen=True)
class BootstrapSample:
    """Rows from a tree's bootstrap sample: binned features, labels and weights (times sampled)."""

    bins: np.ndarray
    labels: np.ndarray
    times: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> BootstrapSample:
        return BootstrapSample(
            self.bins.take(rows, axis=0), self.labels[rows], self.times[rows]
        )

    @cached_property
    def summands(self) -> np.ndarray:
        """Per-row statistics packed into complex numbers so one addition accumulates them all.

        The real part is the weighted label. The imaginary part is the weight, with the row count
        encoded in its fractional part.
        """
        packed = np.empty(len(self.times), complex)
        packed.real, packed.imag = (
            self.times * self.labels,
            self.times + _ROW_COUNT_UNIT,
        )
        return packed


@dataclass(frozen=True, eq=False)
class Tree:
    """A regression tree stored in node ID order; empty if its bootstrap sample was empty.

    A row goes left if its feature at the node's slot is less than or equal to the node's value.
    """

    seed: int
    slots: np.ndarray
    values: np.ndarray

    @cached_property
    def _lefts(self) -> np.ndarray:
        """The index of each node's left child; a leaf points to itself."""
        is_split = self.slots != LEAF
        return np.where(
            is_split, 2 * np.cumsum(is_split) - 1, np.arange(len(is_split))
        ).astype(np.int32)

    def descend(self, features: np.ndarray) -> np.ndarray:
        """Traverse the tree and return each row's leaf index."""
        flat_features = features.ravel()
        row_starts = np.arange(len(features)) * features.shape[1]
        node_idx = np.zeros(len(features), np.intp)
        while (is_split := (slots := self.slots.take(node_idx)) != LEAF).any():
            goes_left = flat_features.take(row_starts + slots) <= self.values.take(
                node_idx
            )
            node_idx = np.add(
                self._lefts.take(node_idx), is_split & ~goes_left, dtype=np.intp
            )
        return node_idx


def make_leaf_nodes(
    node_ids: np.ndarray, means: np.ndarray | float = np.nan
) -> np.ndarray:
    """Create `NODE_DTYPE` records for leaf nodes."""
    records = np.zeros(len(node_ids), NODE_DTYPE)
    records["node"], records["slot"], records["value"] = node_ids, LEAF, means
    return records


def get_child_ids(records: np.ndarray) -> np.ndarray:
    """Return the child node IDs of all non-leaf records."""
    return (2 * records["node"][records["slot"] != LEAF, None] + np.arange(2)).ravel()


def group_rows_by_node(
    node_idx: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices grouped by node, and the group offsets, for nodes in the `wanted` mask."""
    rows = np.flatnonzero(wanted[node_idx])
    order = np.argsort(
        node_idx[rows].astype(np.min_scalar_type(len(wanted))), kind="stable"
    )
    return rows[order], np.append(
        0, np.cumsum(np.bincount(node_idx, minlength=len(wanted))[wanted])
    )


def histograms(
    sample: BootstrapSample,
    rows: np.ndarray,
    offsets: np.ndarray,
    n_bins: int,
    candidates: np.ndarray | None = None,
) -> np.ndarray:
    """Sum `BootstrapSample.summands` by node, candidate feature (all by default) and bin.

    The rows of the i-th node are `rows[offsets[i]:offsets[i + 1]]`.
    """
    n_nodes = len(offsets) - 1
    n_features = sample.bins.shape[1]
    n_candidates = n_features if candidates is None else candidates.shape[1]
    sums = np.zeros(n_nodes * n_candidates * n_bins, complex)
    node_starts = np.arange(n_nodes) * n_candidates * n_bins
    for start in range(offsets[0], offsets[-1], _ROWS_AT_ONCE):
        bounds = np.clip(offsets, start, start + _ROWS_AT_ONCE)
        batch_rows, sizes = rows[start : bounds[-1]], np.diff(bounds)
        bins, summands = sample.bins.take(batch_rows, axis=0), sample.summands.take(
            batch_rows
        )
        row_starts, hist_offsets = np.arange(
            0, bins.size, n_features
        ), node_starts.repeat(sizes)
        columns = bins.T
        if candidates is not None:
            columns = (
                bins.take(row_starts + c.repeat(sizes), mode="wrap")
                for c in candidates.T
            )
        for i, column in enumerate(columns):
            np.add.at(sums[i * n_bins :], hist_offsets + column, summands)
    return sums.reshape(n_nodes, n_candidates, n_bins)


def unpack_sums(sums: np.ndarray) -> np.ndarray:
    """Unpack sums of `BootstrapSample.summands` along a new first axis.

    The statistics are the row count, total weight and weighted label sum, in that order.
    """
    weight = np.floor(sums.imag)
    return np.stack([(sums.imag - weight) / _ROW_COUNT_UNIT, weight, sums.real])


def find_best_splits(
    nonempty_bins: np.ndarray,
    sums: np.ndarray,
    node_ids: np.ndarray,
    candidates: np.ndarray,
    rules: TreeParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split by squared error reduction, if any, and its children's sums.

    `nonempty_bins` holds the flat indices of non-empty histogram bins, and `sums` their unpacked
    sums. Empty bins, the majority in deep nodes, give the same split as the preceding bin.
    The children's sums are indexed by statistic, side and node.
    """
    feature_starts = np.flatnonzero(
        np.diff(nonempty_bins // rules.n_bins, prepend=-1) != 0
    )
    node_starts = feature_starts[:: rules.n_candidates]
    n_nonempty = np.diff(node_starts, append=len(nonempty_bins))
    feature_sums = np.add.reduceat(sums, feature_starts, axis=1)
    left_sums = sums.copy()
    # Subtract the previous feature's total to reset the cumulative sums, which keeps them exact.
    left_sums[:, feature_starts[1:]] -= feature_sums[:, :-1]
    np.cumsum(left_sums, axis=1, out=left_sums)
    node_sums = feature_sums[:, :: rules.n_candidates]
    gains = _compute_split_gains(left_sums, node_sums.repeat(n_nonempty, axis=1), rules)
    max_gains = np.maximum.reduceat(gains, node_starts)
    max_gain_idx = np.flatnonzero(~(gains < max_gains.repeat(n_nonempty)))
    best_idx = max_gain_idx[np.searchsorted(max_gain_idx, node_starts)]
    is_split = (max_gains > 0) & (node_ids < 2**rules.max_depth)

    records = make_leaf_nodes(node_ids, node_sums[2] / node_sums[1])
    candidate_idx, records["value"][is_split] = np.divmod(
        nonempty_bins[best_idx[is_split]], rules.n_bins
    )
    records["slot"][is_split], records["gain"][is_split] = (
        candidates.take(candidate_idx),
        max_gains[is_split],
    )
    return records, np.stack(
        [left_sums[:, best_idx], node_sums - left_sums[:, best_idx]], axis=1
    )


def send_down(
    bins: np.ndarray,
    rows: np.ndarray,
    offsets: np.ndarray,
    level: np.ndarray,
    wanted: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Route rows down one level and return the rows and offsets of the selected children.

    The `wanted` mask is indexed by side and parent. All left children come first, which keeps rows
    grouped by node without sorting.
    """
    sizes = np.diff(offsets)
    split_bins = np.where(level["slot"] == LEAF, 0, level["value"])
    flat_idx = rows * bins.shape[1]
    flat_idx += level["slot"].astype(np.intp).repeat(sizes)
    goes_right = bins.take(flat_idx, mode="wrap") > split_bins.astype(
        bins.dtype
    ).repeat(sizes)
    selected_idx = np.flatnonzero(
        np.stack([~goes_right, goes_right]) & wanted.repeat(sizes, axis=1)
    )
    ends = np.stack([offsets[1:], offsets[1:] + len(rows)])[wanted]
    return rows.take(selected_idx, mode="wrap"), np.append(
        0, np.searchsorted(selected_idx, ends)
    )


def grow_subtree(
    sample: BootstrapSample, seed: int, root: int, rules: TreeParams
) -> np.ndarray:
    """Grow the subtree at `root` from all rows that reach it and return its `NODE_DTYPE` records."""
    rows, offsets = np.arange(len(sample.labels)), np.array([0, len(sample.labels)])
    node_ids, records = np.array([root]), []
    batch_size = max(_CELLS_AT_ONCE // (rules.n_candidates * rules.n_bins), 1)
    # The current level's histograms for all features, kept while histogram subtraction is in use.
    full_histograms = None
    if _should_subtract_histograms(1, len(rows), rules):
        full_histograms = histograms(sample, rows, offsets, rules.n_bins)

    def find_batch_splits(start: int) -> tuple[np.ndarray, np.ndarray]:
        batch_nodes = node_ids[start : start + batch_size]
        bounds = offsets[start : start + batch_size + 1]
        candidates = rules.candidates(seed, batch_nodes)
        if full_histograms is None:
            sums = histograms(sample, rows, bounds, rules.n_bins, candidates)
        else:
            sums = full_histograms[
                start + np.arange(len(batch_nodes))[:, None], candidates
            ]
        nonempty_bins = np.flatnonzero(sums.imag > 0)
        return find_best_splits(
            nonempty_bins,
            unpack_sums(sums.take(nonempty_bins)),
            batch_nodes,
            candidates,
            rules,
        )

    while True:
        results = zip(*map(find_batch_splits, range(0, len(node_ids), batch_size)))
        level, (n_rows, weight, label_sum) = (
            np.concatenate(parts, axis=-1) for parts in results
        )
        child_ids = 2 * node_ids + np.arange(2)[:, None]
        is_split = level["slot"] != LEAF
        size = weight if rules.repeats_count else n_rows
        child_mask = (
            is_split
            & (size >= 2 * rules.min_rows_per_leaf)
            & (child_ids < 2**rules.max_depth)
        )
        parent_mask = child_mask.any(axis=0)
        if full_histograms is not None and _should_subtract_histograms(
            2 * parent_mask.sum(), len(rows), rules
        ):
            child_mask[:] = parent_mask
        else:
            full_histograms = None
        is_leaf = is_split & ~child_mask
        records += [
            level,
            make_leaf_nodes(child_ids[is_leaf], label_sum[is_leaf] / weight[is_leaf]),
        ]
        if not len(node_ids := child_ids[child_mask]):
            return np.concatenate(records)
        rows, offsets = send_down(sample.bins, rows, offsets, level, child_mask)
        if full_histograms is not None:
            full_histograms = _build_child_histograms(
                full_histograms[parent_mask], sample, rows, offsets
            )


def _should_subtract_histograms(n_nodes: int, n_rows: int, rules: TreeParams) -> bool:
    has_few_features = rules.n_slots <= _SLOTS_PER_CANDIDATE * rules.n_candidates
    return has_few_features and n_rows >= _ROWS_PER_BIN * n_nodes * rules.n_bins


def _build_child_histograms(
    parents: np.ndarray, sample: BootstrapSample, rows: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Build each smaller child's histogram and subtract it from the parent's to get its sibling's."""
    sizes = np.diff(offsets)
    parent_idx = np.arange(len(parents))
    smaller_side = sizes.reshape(2, -1).argmin(axis=0)
    is_smaller = (smaller_side == np.arange(2)[:, None]).ravel()
    bounds = np.append(0, np.cumsum(sizes * is_smaller))
    sums = histograms(sample, rows[is_smaller.repeat(sizes)], bounds, parents.shape[2])
    by_side = sums.reshape(2, *parents.shape)
    by_side[1 - smaller_side, parent_idx] = parents - by_side[smaller_side, parent_idx]
    return sums


def _compute_split_gains(
    left_sums: np.ndarray, whole: np.ndarray, rules: TreeParams
) -> np.ndarray:
    """Return each split's squared error reduction, or 0 if a child is below the minimum leaf size."""
    (n_left, weight_left, label_sum_left), (n_rows, weight, label_sum) = (
        left_sums,
        whole,
    )
    size_left, size = (weight_left, weight) if rules.repeats_count else (n_left, n_rows)
    is_valid = np.minimum(size_left, size - size_left) >= rules.min_rows_per_leaf
    # This formulation gives a gain of exactly zero when both children have the same mean.
    scaled_mean_diff = label_sum_left * weight - label_sum * weight_left
    return (
        is_valid
        * scaled_mean_diff**2
        / np.maximum(weight_left * (weight - weight_left) * weight, 1)
    )
