"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64

from nightrate.llm.bk_trees import BKForest
from nightrate.llm.components import connected_components, compute_star_edges
from nightrate.llm.queries import near_duplicates
from nightrate.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    cluster_fingerprints,
    shard_masks,
)
from tests.llm.corpus import (
    index_by_id,
    make_docs_df,
    make_document,
    make_documents,
    generate_text,
    read_texts,
)
from tests.support.compare import to_sorted_tuples
from tests.support.tables import make_df


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        words[i : i + 4] for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(members) for node, members in components.items()}


def brute_force_components(fingerprints, radius=4):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= radius
    ]
    return reference_connected_components(fingerprints, edges)


def make_similar_fingerprints(rng, n_values, flip_counts):
    """Generate signed 64-bit fingerprints, each derived by flipping random bits of an earlier one."""
    values = [rng.getrandbits(64)]
    for _ in range(n_values):
        flipped_bits = rng.sample(range(64), rng.choice(flip_counts))
        values.append(rng.choice(values[-3:]) ^ sum(1 << bit for bit in flipped_bits))
    return sorted({value - (value >> 63 << 64) for value in values})


def test_near_duplicates_job_matches_brute_force(spark, mixed_corpus):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_texts(mixed_corpus).items()
    }
    component_ids = brute_force_components(fingerprints)
    assert index_by_id(near_duplicates(spark, mixed_corpus)) == {
        doc_id: {"fingerprint": f"{value:016x}", "component_id": component_ids[doc_id]}
        for doc_id, value in fingerprints.items()
    }


@pytest.mark.parametrize(
    "shape",
    [
        SimHashSettings(),
        SimHashSettings(key_blocks=1, tree_size=4, max_broadcast_bytes=0),
        SimHashSettings(max_distance=2, key_blocks=3, tree_size=1),
    ],
)
def test_clusters_stay_connected_across_trees_batches_and_tasks(
    spark, many_tasks, set_conf, shape
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(1)
    values = [*make_similar_fingerprints(rng, 150, (2, 4, 4, 4, 5)), *range(40)]
    fingerprints_df = make_df(spark, "fingerprint long", zip(values))
    labels = dict(cluster_fingerprints(fingerprints_df, shape).collect())
    expected = brute_force_components(dict(zip(values, values)), shape.max_distance)
    assert reference_connected_components(values, labels.items()) == expected


def test_deduplication_keeps_one_row_per_cluster_and_shuffles_text_once(
    spark, many_tasks, capsys
):
    original = generate_text(1, 3000)
    texts = [
        generate_text(2),
        original + " the end",
        original,
        original.upper(),
        None,
        " ",
    ]
    rows = [
        *make_documents(texts),
        make_document(1, texts[1]),
        make_document(None, generate_text(3)),
    ]
    assert len({reference_fingerprint(text) for text in texts[1:4]}) == 2
    deduplicated_df = drop_near_duplicates(make_docs_df(spark, rows))
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == [
        (None,),
        (0,),
        (1,),
        (4,),
    ]
    deduplicated_df.explain("formatted")
    assert (
        len(re.findall(r"Exchange\nInput .*(row|text)#", capsys.readouterr().out)) == 1
    )


@pytest.mark.parametrize("radius", [0, 4, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    rng = random.Random(radius)
    trees = [
        make_similar_fingerprints(rng, n_values, (1, 3, 9, 64))
        for n_values in (120, 0, 40)
    ]
    values = np.concatenate(trees)
    forest = BKForest.grow(values, np.cumsum([0, *map(len, trees)]))
    for tree_index, tree in enumerate(trees):
        batches = forest.search(values ^ 1, np.full(len(values), tree_index), radius)
        matches = [
            pair
            for queries, neighbors in batches
            for pair in zip(queries.tolist(), neighbors.tolist())
        ]
        probes = (values ^ 1).tolist()
        assert sorted(matches) == sorted(
            (probe, value)
            for probe in probes
            for value in tree
            if distance(probe, value) <= radius
        )


@given(st.sets(st.integers(0, 63), max_size=4), st.integers(1, 5))
def test_fingerprints_within_max_distance_share_a_shard(flipped_bits, key_blocks):
    difference = sum(1 << bit for bit in flipped_bits)
    masks = shard_masks(SimHashSettings(key_blocks=key_blocks))
    assert any(not difference & mask for mask in masks)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_star_edges_connect_each_node_to_component_minimum(edges):
    centers, leaves = compute_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    component_ids = reference_connected_components(range(-20, 21), edges)
    assert dict(zip(leaves, centers)) == {
        node: root for node, root in component_ids.items() if node != root
    }


def test_long_chain_and_large_star_each_form_one_component(spark):
    edges = (
        [(n, n + 1) for n in range(60)] + [(999, n) for n in range(100, 900)] + [(7, 7)]
    )
    labels = dict(
        connected_components(make_df(spark, "a long, b long", edges)).collect()
    )
    assert len(labels) == 862 and len(set(labels.values())) == 2
    assert reference_connected_components(
        labels, labels.items()
    ) == reference_connected_components(labels, edges)


def test_shard_size_stays_bounded_as_corpus_grows():
    corpus_sizes = [0, 10**6, 10**9, 10**11]
    configs = [SimHashSettings().sized_for(size) for size in corpus_sizes]
    assert [config.key_blocks for config in configs] == [2, 2, 3, 4]
    for size, config in zip(corpus_sizes, configs):
        assert size >> min(distance(mask, 0) for mask in shard_masks(config)) < 32
