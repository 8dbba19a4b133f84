"""Join and row selection helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightrate.storage.scratch import materialize

# Number of salt buckets. Rows with the same key are spread across at most this many tasks.
N_SALTS = 512
# Maximum Bloom filter size in 64-bit words, enough for about two million keys.
N_FILTER_WORDS = 2**18


def compute_salt(*columns: Column | str) -> Column:
    """Return a deterministic salt in `[0, N_SALTS)` that is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(N_SALTS)).cast("int")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt: Column
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting the join key to avoid skew.

    Lookup rows are replicated only for the salts seen with their key, so rare keys add no overhead.
    """
    salted_df = df.withColumn("_salt", salt)
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"], "left").drop("_salt")


def top_n_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key. Each task applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )


def select_rows_by_key(
    df: DataFrame, all_keys: DataFrame, selected_keys: DataFrame, key: str
) -> DataFrame:
    """Return one row of `df` per selected key, shuffling as few of its large rows as possible.

    `all_keys` is a narrow DataFrame with the key of every row, including duplicates, and
    `selected_keys` is a distinct subset of it. Keys must not be null. Rows that
    `with_bloom_filter_flags` can resolve are kept or dropped map-side, and only the ambiguous rows
    are joined. More rows become ambiguous once there are many millions of both selected and
    unselected rows, but the result remains exact.
    """
    flagged_df = with_bloom_filter_flags(df, all_keys, selected_keys, key)
    confirmed_df = flagged_df.filter("_may_stay AND NOT _may_go")
    ambiguous_df = top_n_per_key(flagged_df.filter("_may_stay AND _may_go"), key, [key])
    return confirmed_df.unionByName(
        ambiguous_df.join(selected_keys, key, "left_semi")
    ).select(*df.columns)


def with_bloom_filter_flags(
    df: DataFrame, all_keys: DataFrame, selected_keys: DataFrame, key: str
) -> DataFrame:
    """Add the `_may_stay` and `_may_go` flags for `select_rows_by_key`, with no false negatives.

    The flags come from two bounded-size Bloom filters: one for the selected keys and one for keys
    with at least one row to drop. Each key sets three bits in a single word.
    """
    key_hash = F.xxhash64(key)
    word_index = F.col("_hash").bitwiseAND(N_FILTER_WORDS - 1)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int((_hash >> {shift}) & 63))" for shift in (46, 52, 58)
        )
    )
    entries = all_keys.select(key_hash.alias("_hash"), F.lit(1).alias("surplus")).union(
        selected_keys.select(key_hash, F.lit(-1))
    )
    flag_conditions = {
        "_may_stay": F.min("surplus") < 0,
        "_may_go": F.sum("surplus") > 0,
    }
    bloom_filters = materialize(
        entries.groupBy("_hash")
        .agg(*(condition.alias(name) for name, condition in flag_conditions.items()))
        .groupBy(word_index.alias("_word"))
        .agg(
            *(
                F.bit_or(F.when(F.col(name), bitmask).otherwise(0)).alias(name)
                for name in flag_conditions
            )
        )
    )
    joined_df = df.withColumn("_hash", key_hash).join(
        F.broadcast(bloom_filters), word_index == F.col("_word")
    )
    flag_cols = (
        (F.col(name).bitwiseAND(bitmask) == bitmask).alias(name)
        for name in flag_conditions
    )
    return joined_df.select(*df.columns, *flag_cols)
