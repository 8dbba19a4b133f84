"""Exact deduplication that avoids shuffling large duplicate groups.

Misra-Gries summaries identify candidate heavy-hitter digests. The candidates are counted exactly,
and the winning rank of each confirmed heavy hitter is broadcast, so its duplicates are resolved
map-side. The groups that are still shuffled have at most `rows / (n_counters + 1)` rows each.

Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and
whitespace-only texts form one group. The row with the most code points is kept, with ties broken
by smallest id (nulls last).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightrate.llm.joins import top_n_per_key
from nightrate.llm.runtime import ship_package, text_of
from nightrate.storage.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_stats,
)

WHITESPACE = " \t\n\x0b\x0c\r"
N_COUNTERS = 10_000


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_counters: int = N_COUNTERS,
) -> DataFrame:
    """Return the id, `keep_id`, `group_size`, `kept` flag and binary `digest` for each input row.

    Texts are read once and never shuffled. Identical rows each count towards the group size and
    get the same result. Empty input produces an empty DataFrame.
    """
    digests = materialize_with_stats(docs.select(*_digest_and_rank(id_col, text_col)))
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, n_counters))
    digest_window = Window.partitionBy("digest")
    frequent_df = digests.rows.join(heavy_hitters, "digest")
    infrequent_df = digests.rows.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "winner": F.min("rank").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return frequent_df.unionByName(infrequent_df).select(
        F.col("rank.id").alias(id_col),
        F.col("winner.id").alias("keep_id"),
        "group_size",
        (F.col("rank") == F.col("winner")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_counters: int = N_COUNTERS,
) -> DataFrame:
    """Keep exactly one row per group, with all columns, even if the top-ranked row is repeated."""
    key_cols = _digest_and_rank(id_col, text_col)
    digests = materialize_with_stats(docs.select(*key_cols))
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, n_counters))
    digests.discard()
    candidates = (
        docs.select(F.struct("*").alias("row"), *key_cols)
        .join(heavy_hitters, "digest", "left")
        .filter(F.col("winner").isNull() | (F.col("rank") == F.col("winner")))
    )
    return top_n_per_key(candidates, "digest", ["rank"]).select("row.*")


def find_heavy_hitters(digests: MaterializedResult, n_counters: int) -> DataFrame:
    """Return `digest`, `winner` and `group_size` for groups larger than `rows / (n_counters + 1)`.

    The result has at most `n_counters` fixed-width rows, regardless of corpus size.
    """
    if n_counters < 1:
        raise ValueError("n_counters must be at least 1")
    ship_package(digests.rows.sparkSession)
    summaries = digests.rows.select("digest").mapInArrow(
        partial(misra_gries, n_counters=n_counters), "digest binary, n long"
    )
    # Merge the per-partition summaries by summing their counters and keeping the largest.
    merged_df = summaries.groupBy("digest").agg(F.sum("n").alias("n"))
    candidates = merged_df.orderBy(F.desc("n"), "digest").limit(n_counters)
    heavy_hitters = (
        digests.rows.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("rank").alias("winner"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, digests.n_rows // (n_counters + 1)))
    )
    return materialize(heavy_hitters)


def misra_gries(
    batches: Iterable[pa.RecordBatch], n_counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield up to `n_counters` digests, each undercounted by at most `rows / (n_counters + 1)`."""
    counters = pa.schema({"digest": pa.binary(), "n": pa.int64()}).empty_table()
    for batch in batches:
        batch_counts = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], counters.schema
        )
        grouped = pa.concat_tables([counters, batch_counts]).group_by(
            "digest", use_threads=False
        )
        counters = grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
        if len(counters) > n_counters:
            counts = counters["n"].to_numpy()
            decrement = np.partition(counts, -n_counters - 1)[-n_counters - 1]
            decremented = pa.table(
                [counters["digest"], counts - decrement], counters.schema
            )
            counters = decremented.filter(pc.greater(decremented["n"], 0))
    yield from counters.to_batches()


def _digest_and_rank(id_col: str, text_col: str) -> list[Column]:
    """Build the deduplication key `digest` and the sort key `rank`; the lowest rank is kept."""
    text = text_of(text_col)
    normalised_text = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text
    )
    rank = F.struct(
        (-F.length(text)).alias("shortness"),
        F.col(id_col).isNull().alias("lacks_id"),
        F.col(id_col).alias("id"),
        F.xxhash64(text).alias("spelling"),
    )
    return [F.unhex(F.sha2(normalised_text, 256)).alias("digest"), rank.alias("rank")]
