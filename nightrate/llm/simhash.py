"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

When split into `max_distance + key_blocks` blocks, two fingerprints within Hamming distance
`max_distance` must agree on at least `key_blocks` blocks. Each combination of that many blocks
partitions the distinct fingerprints into shards, so every matching pair shares at least one shard.
Each shard is indexed as size-bounded BK-trees, which are joined to the shard's fingerprints and
probed with them. No match is missed, and each task emits only enough edges to keep its components
connected.

Texts with no words, including nulls, have fingerprint 0 and are matched like any other text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from nightrate.llm.bk_trees import BKForest
from nightrate.llm.components import connected_components, compute_star_edges
from nightrate.llm.joins import select_rows_by_key, compute_salt, salted_left_join
from nightrate.llm.runtime import sizes_to_offsets, map_texts, ship_package, text_of
from nightrate.storage.scratch import materialize, materialize_with_stats

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 32_768
_TREES_SCHEMA = "shard long, root long, values array<long>, parents array<int>, edges array<tinyint>"
# Estimated broadcast size of a tree: per-row overhead and bytes per node.
_TREE_BYTES, _NODE_BYTES = 160, 14
# Assigning a fingerprint to a shard is assumed to cost as much as searching this many fingerprints.
_SHARDING_COST = 32


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash settings. The first two define a near duplicate; the rest only affect performance."""

    shingle_words: int = 4
    max_distance: int = 4
    # At distance 4, two blocks give 15 shard keys of 21 bits, and three give 35 keys of 27 bits.
    # This is a minimum; `sized_for` increases it for a large corpus.
    key_blocks: int = 2
    tree_size: int = 1024
    # Trees are broadcast up to this total size; above it they are shuffle-joined to their probes.
    max_broadcast_bytes: int = 8 * 1024 * 1024

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.key_blocks, self.tree_size) < 1:
            raise ValueError(
                "shingle_words, key_blocks and tree_size must be at least 1"
            )
        if not 0 <= self.max_distance <= 64 - self.key_blocks:
            raise ValueError(f"max_distance must be from 0 to {64 - self.key_blocks}")

    def sized_for(self, n_fingerprints: int) -> SimHashSettings:
        """Return settings with `key_blocks` tuned for the corpus size. Matches are unaffected.

        More key blocks give more shard keys but smaller shards. With a fixed number of blocks,
        shard size would grow linearly with the corpus and search cost quadratically.
        """

        def estimate_cost(key_blocks: int) -> float:
            n_blocks = self.max_distance + key_blocks
            shard_size = n_fingerprints / 2 ** (64 * key_blocks / n_blocks)
            return math.comb(n_blocks, key_blocks) * (_SHARDING_COST + shard_size)

        candidates = range(self.key_blocks, 64 - self.max_distance + 1)
        return replace(self, key_blocks=min(candidates, key=estimate_cost))


def mark_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the minimum id in its component).

    Duplicate rows are preserved. Null ids sort last, so `component_id` is null only if the
    component has no other id. Empty input returns an empty result.
    """
    fingerprints = _compute_fingerprints(docs, settings, id_col, text_col)
    marked = salted_left_join(
        fingerprints,
        _find_representatives(fingerprints, settings),
        "fingerprint",
        compute_salt("key"),
    )
    return marked.select(
        F.col("key.id").alias(id_col),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row with the minimum id from each component, preserving all columns."""
    fingerprints = _compute_fingerprints(docs, settings, id_col, text_col)
    # Spark reuses one shuffle for a window and a join on a plain column, but not on a struct.
    keyed_docs = docs.select(
        F.struct("*").alias("row"), F.to_json(_row_key(id_col, text_col)).alias("key")
    )
    all_keys = fingerprints.select(F.to_json("key").alias("key"))
    representatives = _find_representatives(fingerprints, settings).filter("leads")
    selected_keys = materialize(
        representatives.select(F.to_json("leader").alias("key"))
    )
    # Use a sort-merge join: these keys compress so well that stored size understates broadcast size.
    return select_rows_by_key(
        keyed_docs, all_keys, selected_keys.hint("merge"), "key"
    ).select("row.*")


def cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return the component `label` of each `fingerprint` with a match. Input must be distinct."""
    ship_package(fingerprints.sparkSession)
    trees = materialize_with_stats(_build_shard_trees(fingerprints, settings))
    edges = _with_probes(trees.rows, settings).mapInArrow(
        partial(_search_tree_batches, radius=settings.max_distance), "a long, b long"
    )
    labels = connected_components(edges)
    trees.discard()
    return labels.withColumnRenamed("node", "fingerprint")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed long, setting each bit set in over half the shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(batch, "<u8").view(np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(bit_votes > 0), "little", signed=True)


def shard_masks(settings: SimHashSettings) -> list[int]:
    """Return signed bit masks such that any two matching fingerprints agree under at least one."""
    n_blocks = settings.max_distance + settings.key_blocks
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = map(sum, combinations(blocks, settings.key_blocks))
    return [mask - (mask >> 63 << 64) for mask in masks]


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a key that sorts by id, with a text hash as tiebreaker for null or duplicate ids."""
    return F.struct(
        F.col(id_col).isNull().alias("lacks_id"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_of(text_col)).alias("spelling"),
    ).alias("key")


def _compute_fingerprints(
    docs: DataFrame, settings: SimHashSettings, id_col: str, text_col: str
) -> DataFrame:
    compute_simhash = partial(fingerprint, shingle_words=settings.shingle_words)
    simhash = map_texts(compute_simhash, "long", docs[text_col])
    return materialize(
        docs.select(_row_key(id_col, text_col), simhash.alias("fingerprint"))
    )


def _find_representatives(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Map each distinct fingerprint to its component's minimum key and flag the one holding it."""
    min_keys = materialize_with_stats(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    distinct_df = min_keys.rows
    labels = cluster_fingerprints(
        distinct_df.select("fingerprint"), settings.sized_for(min_keys.n_rows)
    )
    component_keys = (
        labels.join(distinct_df, "fingerprint")
        .groupBy("label")
        .agg(F.min("first").alias("least"))
    )
    clustered = salted_left_join(
        labels, component_keys, "label", compute_salt("fingerprint")
    )
    representative = F.coalesce("least", "first")
    return distinct_df.join(clustered, "fingerprint", "left").select(
        "fingerprint",
        representative.alias("leader"),
        (representative == F.col("first")).alias("leads"),
    )


def _build_shard_trees(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Build BK-trees per shard. Unlike hashing, range partitioning splits up skewed shards."""
    shards = [
        F.xxhash64(F.lit(mask_index), F.col("fingerprint").bitwiseAND(mask))
        for mask_index, mask in enumerate(shard_masks(settings))
    ]
    return (
        fingerprints.select(F.explode(F.array(*shards)).alias("shard"), "fingerprint")
        .repartitionByRange("shard", "fingerprint")
        .sortWithinPartitions("shard", "fingerprint")
        .mapInArrow(
            partial(_build_tree_batches, tree_size=settings.tree_size), _TREES_SCHEMA
        )
    )


def _build_tree_batches(
    batches: Iterable[pa.RecordBatch], tree_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        shards = batch["shard"].to_numpy()
        values = batch["fingerprint"].to_numpy()
        _, shard_starts, shard_sizes = np.unique(
            shards, return_index=True, return_counts=True
        )
        index_in_shard = np.arange(len(values)) - np.repeat(shard_starts, shard_sizes)
        # A singleton shard has no matches, unless it continues in an adjacent batch.
        is_candidate = np.repeat(shard_sizes > 1, shard_sizes)
        is_candidate[[0, -1]] = True
        shards = shards[is_candidate]
        values = values[is_candidate]
        roots = np.flatnonzero(index_in_shard[is_candidate] % tree_size == 0)
        forest = BKForest.grow(values, np.append(roots, len(values)))
        nodes = {
            "values": forest.values,
            "parents": forest.parents,
            "edges": forest.edges,
        }
        yield pa.record_batch(
            {"shard": shards[roots], "root": values[roots]}
            | {
                name: pa.ListArray.from_arrays(forest.offsets, array)
                for name, array in nodes.items()
            }
        )


def _with_probes(trees: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Join each tree to blocks of `probes`: its own values and those of later trees in its shard.

    The self-join on shard carries only tree keys. Tree contents are then joined by key, which
    spreads the searches of a skewed shard across many tasks.
    """
    probes = trees.select(
        "shard", F.col("root").alias("block"), F.col("values").alias("probes")
    )
    tree_pairs = trees.select("shard", "root").join(probes.drop("probes"), "shard")
    estimated_bytes = (
        trees.agg(F.sum(_TREE_BYTES + _NODE_BYTES * F.size("edges"))).first()[0] or 0
    )
    tree_lookup = (
        F.broadcast(trees) if estimated_bytes <= settings.max_broadcast_bytes else trees
    )
    return (
        tree_pairs.filter("root <= block")
        .join(probes, ["shard", "block"])
        .join(tree_lookup, ["shard", "root"])
    )


def _search_tree_batches(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = sizes_to_offsets(batch["values"].value_lengths().to_numpy())
        values, parents, edges, probes = (
            batch[name].flatten().to_numpy()
            for name in ("values", "parents", "edges", "probes")
        )
        tree_indices = np.repeat(
            np.arange(len(batch)), batch["probes"].value_lengths().to_numpy()
        )
        for matches in BKForest(offsets, values, parents, edges).search(
            probes, tree_indices, radius
        ):
            yield pa.record_batch(list(compute_star_edges(*matches)), names=["a", "b"])
