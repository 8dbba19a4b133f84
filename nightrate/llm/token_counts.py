"""Token counting with a persistent cache, so each distinct text is tokenized only once.

Counts are keyed by tokenizer version digest and text digest. Each run joins its documents to the
cache, tokenizes one document per missing digest, and appends the new counts.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.llm.joins import select_rows_by_key, compute_salt, salted_left_join
from nightrate.llm.runtime import map_text_slices, text_of
from nightrate.llm.tokenizing import TokenizerFile
from nightrate.storage.scratch import materialize, scratch_scope, materialize_with_stats
from nightrate.storage.tables import AppendOnlyTable


class TokenCountCache:
    """Persistent token counts for one tokenizer version. Only one application may write at a time."""

    def __init__(
        self, spark: SparkSession, cache_dir: str, tokenizer: TokenizerFile
    ) -> None:
        self.tokenizer = tokenizer
        # Each tokenizer version has its own table, so the version is not needed in the join key.
        self._table = AppendOnlyTable(spark, f"{cache_dir}/{tokenizer.version}")

    def read(self) -> DataFrame:
        """Return `digest` and `n_tokens` for every cached text."""
        return self._table.read(schema_if_new="digest binary, n_tokens long")

    def add(self, texts: DataFrame) -> None:
        """Tokenize uncached (`digest`, `text`) rows and append their counts atomically."""
        tokenizer = self.tokenizer
        n_tokens = map_text_slices(
            lambda batch: tokenizer.encode(batch).value_lengths().cast(pa.int64()),
            "long",
            F.col("text"),
        )
        self._table.append(
            texts.select("digest", n_tokens.alias("n_tokens")).hint("rebalance")
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    cache_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = text_of,
) -> DataFrame:
    """Return each row's id, UTF-8 length `n_bytes` and `n_tokens`, without added special tokens.

    `normalise` produces the content to hash and count. By default it only replaces nulls with
    empty strings, which have no tokens, because any other change could alter a count. Duplicate
    rows and rows with null ids are preserved. Empty input returns an empty result.

    Only digests are shuffled to find cache misses. Texts are re-read only if there are misses, and
    are tokenized without a shuffle wherever `select_rows_by_key` can distinguish them from
    duplicates and cache hits.
    """
    cache = TokenCountCache(
        docs.sparkSession, cache_dir, TokenizerFile.read(tokenizer_file)
    )
    content = text_of(normalise(F.col(text_col)))
    texts = docs.select(F.col(id_col).alias("id"), content.alias("text")).withColumns(
        {"digest": F.unhex(F.sha2("text", 256)), "ticket": F.xxhash64("id")}
    )
    digests = materialize(
        texts.withColumn("n_bytes", F.octet_length("text")).drop("text")
    )

    # Among duplicate texts, tokenize the row with the lowest id hash (`ticket`). Including it in
    # the join key avoids the skew of sending all duplicates to one task.
    cache_misses = materialize_with_stats(
        digests.groupBy("digest")
        .agg(F.min("ticket").alias("ticket"))
        .join(cache.read(), "digest", "left_anti")
    )
    if cache_misses.n_rows:
        join_key = F.concat_ws(":", F.hex("digest"), "ticket")
        keyed_dfs = (
            df.withColumn("key", join_key) for df in (texts, digests, cache_misses.rows)
        )
        with scratch_scope():
            cache.add(select_rows_by_key(*keyed_dfs, "key"))
    cache_misses.discard()

    counts = salted_left_join(digests, cache.read(), "digest", compute_salt("ticket"))
    return counts.select(
        F.col("id").alias(id_col), F.col("n_bytes").cast("long"), "n_tokens"
    )
