"""Distributed tree training over blocks of binned rows.

Near the root, a tree has few nodes with many rows each, so Spark aggregates one histogram per node,
level by level, without shuffling the rows. At deeper levels the histograms would be larger than the
data. Once a node's rows fit in one task, they are therefore shuffled to a single group, which grows
the entire subtree locally. Both strategies choose the same splits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from nightrate.ml.binning import BinnedBlock, read_blocks
from nightrate.ml.trees import (
    LEAF,
    NODE_DTYPE,
    TreeParams,
    BootstrapSample,
    Tree,
    find_best_splits,
    get_child_ids,
    grow_subtree,
    histograms,
    make_leaf_nodes,
    group_rows_by_node,
    send_down,
    unpack_sums,
)


@dataclass(frozen=True)
class TrainingSet:
    """Materialized row blocks with their binning metadata and per-task size limits."""

    blocks: DataFrame
    n_rows: int
    label_range: tuple[float, float]
    thresholds: list[np.ndarray]
    rules: TreeParams
    rows_per_branch: int
    histogram_bytes: int


@dataclass(frozen=True)
class _RoutingPlan:
    """The `send_down` steps that route rows from the root to the target `nodes` on one level."""

    seed: int
    steps: list[tuple[np.ndarray, np.ndarray]]
    nodes: np.ndarray

    def follow(self, block: BinnedBlock) -> tuple[BootstrapSample, np.ndarray]:
        """Return the target nodes' rows and offsets, filtering out other rows at each level."""
        rows = block.rows_drawn(self.seed)
        offsets = np.array([0, len(rows)])
        for level, child_mask in self.steps:
            rows, offsets = send_down(block.bins, rows, offsets, level, child_mask)
        return block.drawn_by(self.seed, rows), offsets


@dataclass(frozen=True)
class _PartialTree:
    """The upper levels of a tree. `waiting` holds row counts for pending nodes, otherwise 0."""

    seed: int
    records: np.ndarray
    waiting: np.ndarray

    @cached_property
    def tree(self) -> Tree:
        return Tree(
            self.seed, self.records["slot"].copy(), self.records["value"].copy()
        )

    def route_to(self, targets: np.ndarray) -> _RoutingPlan:
        """Build a routing plan to nodes on one level. The order of `targets` is not preserved."""
        node_ids, steps = np.array([1]), []
        for levels_left in reversed(range(int(targets[0]).bit_length() - 1)):
            child_ids = 2 * node_ids + np.arange(2)[:, None]
            child_mask = np.isin(child_ids, targets >> levels_left)
            steps.append(
                (
                    self.records[np.searchsorted(self.records["node"], node_ids)],
                    child_mask,
                )
            )
            node_ids = child_ids[child_mask]
        return _RoutingPlan(self.seed, steps, node_ids)

    def extended(self, splits: Sequence[Row], is_evaluated: np.ndarray) -> _PartialTree:
        """Return a copy with one level's splits and children added. Expects node ID order."""
        split_records = np.frombuffer(
            b"".join(row["record"] for row in splits), NODE_DTYPE
        )
        child_sizes = np.array(
            [(row["n_left"], row["n_right"]) for row in splits], np.int64
        )
        records = np.append(self.records, make_leaf_nodes(get_child_ids(split_records)))
        records[np.searchsorted(records["node"], split_records["node"])] = split_records
        pending_counts = np.append(
            np.where(is_evaluated, 0, self.waiting),
            child_sizes[split_records["slot"] != LEAF],
        )
        return _PartialTree(self.seed, records, pending_counts)


def grow_trees(
    training: TrainingSet, seeds: Sequence[int]
) -> list[tuple[Tree, np.ndarray]]:
    """Train one tree per seed and return each with its squared error reduction per feature."""
    partial_trees = [
        _PartialTree(seed, make_leaf_nodes(np.array([1])), np.array([training.n_rows]))
        for seed in seeds
    ]
    max_rows = training.rows_per_branch
    while any(partial_tree.waiting.max() > max_rows for partial_tree in partial_trees):
        splits = _collect_by_tree(
            _split_large_nodes(training, partial_trees), len(partial_trees)
        )
        partial_trees = [
            t.extended(rows, t.waiting > max_rows)
            for t, rows in zip(partial_trees, splits)
        ]
    subtrees = _collect_by_tree(
        _grow_subtrees(training, partial_trees), len(partial_trees)
    )
    return [
        _assemble_tree(t, rows, training.thresholds)
        for t, rows in zip(partial_trees, subtrees)
    ]


def _split_large_nodes(
    training: TrainingSet, partial_trees: Sequence[_PartialTree]
) -> DataFrame:
    """Use aggregated histograms to find splits for nodes with too many rows for one task."""
    params = training.rules
    max_bytes = training.histogram_bytes
    large_nodes = [
        t.records["node"][t.waiting > training.rows_per_branch] for t in partial_trees
    ]
    routes = {
        i: partial_trees[i].route_to(nodes)
        for i, nodes in enumerate(large_nodes)
        if len(nodes)
    }

    def flush_histograms(buffer: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while buffer:
            tree_id, sums = buffer.popitem()
            if len(nonempty := np.flatnonzero(sums[0, :, 0].any(axis=1))):
                serialized = [sums[:, node_idx].tobytes() for node_idx in nonempty]
                keys = {
                    "tree": [tree_id] * len(serialized),
                    "node": routes[tree_id].nodes[nonempty],
                }
                yield pa.record_batch({**keys, "sums": serialized})

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        candidates = {
            tree_id: params.candidates(r.seed, r.nodes) for tree_id, r in routes.items()
        }
        buffer = {}
        for block in read_blocks(batches, params):
            for tree_id, route in routes.items():
                sample, offsets = route.follow(block)
                rows = np.arange(offsets[-1])
                sums = histograms(
                    sample, rows, offsets, params.n_bins, candidates[tree_id]
                )
                buffer[tree_id] = buffer.get(tree_id, 0) + unpack_sums(sums)
                if sum(part.nbytes for part in buffer.values()) > max_bytes:
                    yield from flush_histograms(buffer)
        yield from flush_histograms(buffer)

    def find_split(group: pa.Table) -> pa.Table:
        tree_id = group["tree"][0].as_py()
        node = group["node"][:1].to_numpy()
        sums = sum(np.frombuffer(part.as_py()) for part in group["sums"]).reshape(3, -1)
        nonempty_bins = np.flatnonzero(sums[0])
        candidates = params.candidates(partial_trees[tree_id].seed, node)
        record, (n_rows, _, _) = find_best_splits(
            nonempty_bins, sums[:, nonempty_bins], node, candidates, params
        )
        child_sizes = dict(zip(("n_left", "n_right"), n_rows.astype(np.int64)))
        return pa.table(
            {
                "tree": [tree_id],
                "node": node,
                "record": [record.tobytes()],
                **child_sizes,
            }
        )

    # Use one task per core so the number of histograms shuffled per node doesn't grow with the data.
    blocks_df = training.blocks.coalesce(
        training.blocks.sparkSession.sparkContext.defaultParallelism
    )
    return (
        blocks_df.mapInArrow(
            build_partial_histograms, "tree long, node long, sums binary"
        )
        .groupBy("tree", "node")
        .applyInArrow(
            find_split, "tree long, node long, record binary, n_left long, n_right long"
        )
    )


def _grow_subtrees(
    training: TrainingSet, partial_trees: Sequence[_PartialTree]
) -> DataFrame:
    """Shuffle each pending node's rows to one group and grow its subtree locally."""
    params = training.rules
    roots = [t.records["node"][t.waiting > 0] for t in partial_trees]
    tree_offsets = np.cumsum([0, *map(len, roots)])

    def key_by_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches, params):
            for tree_offset, partial_tree in zip(tree_offsets, partial_trees):
                sample = block.drawn_by(
                    partial_tree.seed, block.rows_drawn(partial_tree.seed)
                )
                rows, offsets = group_rows_by_node(
                    partial_tree.tree.descend(sample.bins), partial_tree.waiting > 0
                )
                nonempty = np.flatnonzero(np.diff(offsets))
                if parts := [
                    sample[rows[offsets[i] : offsets[i + 1]]] for i in nonempty
                ]:
                    yield pa.record_batch(
                        {
                            "branch": (tree_offset + nonempty).astype(np.int32),
                            # Bins compress better in column-major than in row-major order.
                            "bins": [part.bins.T.copy().tobytes() for part in parts],
                            "labels": [part.labels.tobytes() for part in parts],
                            "times": [part.times.tobytes() for part in parts],
                        }
                    )

    def fit_subtree(group: pa.Table) -> pa.Table:
        def deserialize_column(
            name: str, dtype: np.dtype, height: int = 1
        ) -> np.ndarray:
            arrays = [np.frombuffer(part.as_py(), dtype) for part in group[name]]
            return np.hstack([array.reshape(height, -1) for array in arrays])

        subtree_id = group["branch"][0].as_py()
        tree_id = int(np.searchsorted(tree_offsets, subtree_id, side="right")) - 1
        root = int(roots[tree_id][subtree_id - tree_offsets[tree_id]])
        bins = deserialize_column("bins", params.bin_type, params.n_slots).T.copy()
        sample = BootstrapSample(
            bins,
            deserialize_column("labels", np.float64)[0],
            deserialize_column("times", np.uint8)[0],
        )
        records = grow_subtree(sample, partial_trees[tree_id].seed, root, params)
        return pa.table(
            {"tree": [tree_id], "node": [root], "records": [records.tobytes()]}
        )

    n_cores = training.blocks.sparkSession.sparkContext.defaultParallelism
    min_tasks = math.ceil(
        sum(t.waiting.sum() for t in partial_trees) / training.rows_per_branch
    )
    n_tasks = min(max(min_tasks, n_cores), max(int(tree_offsets[-1]), 1))
    return (
        training.blocks.mapInArrow(
            key_by_subtree, "branch int, bins binary, labels binary, times binary"
        )
        .repartitionById(n_tasks, "branch")
        .groupBy("branch")
        .applyInArrow(fit_subtree, "tree long, node long, records binary")
    )


def _collect_by_tree(nodes_df: DataFrame, n_trees: int) -> list[list[Row]]:
    """Collect each tree's new nodes in ID order, then eagerly clean up the shuffle files."""
    nodes_rdd = nodes_df.rdd
    by_tree = [[] for _ in range(n_trees)]
    for row in sorted(nodes_rdd.collect(), key=lambda row: row["node"]):
        by_tree[row["tree"]].append(row)
    nodes_rdd.cleanShuffleDependencies()
    return by_tree


def _assemble_tree(
    partial_tree: _PartialTree, subtrees: Sequence[Row], thresholds: list[np.ndarray]
) -> tuple[Tree, np.ndarray]:
    """Merge a partial tree with its subtrees and convert split bins to feature thresholds."""
    finalized = partial_tree.records[~np.isnan(partial_tree.records["value"])]
    records = np.append(
        finalized,
        np.frombuffer(b"".join(row["records"] for row in subtrees), NODE_DTYPE),
    )
    records = records[np.argsort(records["node"])]
    slots = records["slot"].copy()
    values = records["value"].copy()
    is_split = slots != LEAF
    offsets = np.cumsum([0, *map(len, thresholds)])
    values[is_split] = np.concatenate(thresholds)[
        offsets[slots[is_split]] + values[is_split].astype(int)
    ]
    gains = np.bincount(slots[is_split], records["gain"][is_split], len(thresholds))
    return Tree(partial_tree.seed, slots, values), gains.astype(float)
