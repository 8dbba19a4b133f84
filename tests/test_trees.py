"""Tests that task-local tree building finds the same splits as brute force, with far less work."""

from unittest.mock import patch

import numpy as np
import pytest

from nightrate.functions.draws import bootstrap_count_numpy
from nightrate.ml import growing, trees
from nightrate.ml.binning import BinnedBlock
from nightrate.ml.trees import (
    LEAF,
    TreeParams,
    BootstrapSample,
    grow_subtree,
    make_leaf_nodes,
)


def make_binned_sample(n_rows):
    rng = np.random.default_rng(5)
    bins = rng.integers(0, [1, 2, 2, 5, 16, 16], (n_rows, 6)).astype(np.uint8)
    labels = bins @ np.array([0, 40, 0, 9, 2, 1]) + rng.integers(0, 200, n_rows) / 8
    return BootstrapSample(bins, labels, rng.integers(1, 4, n_rows).astype(np.uint8))


def grow_tree_brute_force(sample, seed, node, params):
    weights = sample.times.astype(float)
    row_counts = weights if params.repeats_count else np.ones(len(weights))
    weight_sum = weights.sum()
    label_sum = weights @ sample.labels
    best_split = (node, LEAF, label_sum / weight_sum, 0.0)
    best_left = None
    for feature in (
        params.candidates(seed, np.array([node]))[0]
        if node < 2**params.max_depth
        else ()
    ):
        for split_bin in range(params.n_bins):
            left = sample.bins[:, feature] <= split_bin
            if min(row_counts @ left, row_counts @ ~left) >= params.min_rows_per_leaf:
                deviation = (
                    weights * sample.labels
                ) @ left * weight_sum - label_sum * (weights @ left)
                gain = (
                    deviation
                    * deviation
                    / ((weights @ left) * (weights @ ~left) * weight_sum)
                )
                if gain > best_split[3]:
                    best_split = (node, feature, split_bin, gain)
                    best_left = left
    yield best_split
    for child, mask in enumerate(() if best_left is None else (best_left, ~best_left)):
        yield from grow_tree_brute_force(
            sample[np.flatnonzero(mask)], seed, 2 * node + child, params
        )


@pytest.mark.parametrize("repeats_count", [True, False])
@pytest.mark.parametrize(
    ("n_rows", "n_candidates", "root"),
    [(1, 3, 1), (1500, 1, 1), (1500, 3, 1), (1500, 6, 37)],
)
def test_subtree_splits_match_brute_force(n_rows, n_candidates, root, repeats_count):
    sample = make_binned_sample(n_rows)
    params = TreeParams(6, n_candidates, 16, 10, 3, repeats_count)
    expected = sorted(grow_tree_brute_force(sample, 7, root, params))
    assert sorted(grow_subtree(sample, 7, root, params).tolist()) == expected


def test_histograms_scan_at_most_half_of_rows_below_root(monkeypatch):
    row_counts = []
    original_histograms = trees.histograms

    def histograms_spy(sample, rows, *args):
        row_counts.append(len(rows))
        return original_histograms(sample, rows, *args)

    monkeypatch.setattr(trees, "histograms", histograms_spy)
    records = grow_subtree(
        make_binned_sample(20_000), 7, 1, TreeParams(6, 4, 16, 6, 3, True)
    )
    assert records["node"].max() >= 2**6
    assert 20_000 < sum(row_counts) <= 20_000 + 5 * 10_000


def test_routes_only_rows_on_paths_to_large_nodes():
    row_keys = np.arange(8000)
    bits = (row_keys[:, None] >> np.arange(6)[::-1] & 1).astype(np.uint8)
    # Level n splits on bit n, so each row is routed to node 64 + row_key % 64.
    records = make_leaf_nodes(np.arange(1, 128), 0)
    records["slot"][:63] = np.log2(records["node"][:63])
    route = growing._PartialTree(7, records, np.zeros(127)).route_to(
        np.array([68, 69, 70])
    )
    with patch.object(growing, "send_down", wraps=trees.send_down) as send_down_spy:
        sample, offsets = route.follow(
            BinnedBlock(row_keys, bits, row_keys.astype(float))
        )

    weights = bootstrap_count_numpy(7, row_keys)
    expected = [
        row_keys[(64 + row_keys % 64 == node) & (weights > 0)] for node in route.nodes
    ]
    assert sorted(route.nodes) == [68, 69, 70]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert sample.labels.tolist() == np.concatenate(expected).tolist()
    assert sample.times.tolist() == weights[np.concatenate(expected)].tolist()
    assert sum(
        len(call.args[1]) for call in send_down_spy.call_args_list
    ) < 2.1 * np.count_nonzero(weights)
