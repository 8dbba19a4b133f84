"""Best-fit packing of documents into training sequences, planned from a length histogram.

Chunks of equal length are interchangeable, so best-fit decreasing only needs the count per length.
The plan therefore packs as well as a single-node pass over all documents, while its size depends
only on the sequence length. Each chunk is then assigned a slot in the plan by its rank among chunks
of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.llm.joins import compute_salt
from nightrate.llm.runtime import from_byte_buffer, sizes_to_offsets, map_text_slices
from nightrate.llm.tokenizing import TokenizerFile
from nightrate.operators.ordering import with_row_index
from nightrate.session import records_to_df
from nightrate.storage.scratch import materialize

# Token ids are stored in the format that training data loaders memory-map.
TOKEN_ID_DTYPE = np.dtype("<u4")


class SlotRange(NamedTuple):
    """Slots for a rank range of equal-length chunks, in consecutive sequences sharing a layout."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | Path,
    max_tokens: int,
    eos_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each document, append `eos_id`, and split it only if it exceeds `max_tokens`.

    The first chunk holds the remainder and all others are full. Returns one row per chunk with the
    id, `piece` (zero-based), `start`, `length` and `ids` (`TOKEN_ID_DTYPE` bytes). A null or empty
    text yields one chunk containing only `eos_id`. Input rows are not deduplicated.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    tokenizer = TokenizerFile.read(tokenizer_file)
    chunks = map_text_slices(
        lambda texts: _chunk_token_ids(tokenizer.encode(texts), max_tokens, eos_id),
        "array<struct<piece: int, start: long, length: long, ids: binary>>",
        docs[text_col],
    )
    chunked_df = docs.select(F.col(id_col).alias("id"), chunks.alias("pieces"))
    return chunked_df.select(F.col("id").alias(id_col), F.inline("pieces"))


def pack_chunks(
    chunks_df: DataFrame,
    max_tokens: int,
    key: Sequence[str] = ("doc_id", "piece"),
    length_col: str = "length",
) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset` (contiguous from 0 within it).

    `key` orders chunks of equal length; ties still get distinct slots. Raises `ValueError` if a
    length is null or outside 1 to `max_tokens`. Empty input returns an empty result.
    """
    salted_df = materialize(
        chunks_df.select(
            F.struct("*").alias("row"),
            F.col(length_col).cast("long").alias("length"),
            compute_salt(*key).alias("slice"),
        )
    )
    # Map all invalid lengths to 0 so the histogram stays bounded even for bad input.
    length_bin = F.when(
        F.col("length").between(1, max_tokens), F.col("length")
    ).otherwise(0)
    histogram = dict(salted_df.groupBy(length_bin).count().collect())
    plan_df = records_to_df(
        chunks_df.sparkSession,
        (slot_range._asdict() for slot_range in plan_best_fit(histogram, max_tokens)),
        ", ".join(f"{name} long" for name in SlotRange._fields),
    )

    # Rank per salt bucket to spread a skewed length, such as `max_tokens`, over many tasks.
    order_cols = [F.col("row")[name] for name in key]
    ranked_df = with_row_index(
        salted_df, ["length"], order_cols, "rank", slice_no=F.col("slice")
    )
    slot_idx = F.col("rank") - F.col("first_rank")
    assigned_df = ranked_df.join(F.broadcast(plan_df), "length").filter(
        slot_idx.between(0, F.col("n_pieces") - 1)
    )
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_idx, F.col("per_sequence")
    )
    offset = F.col("first_offset") + slot_idx % F.col("per_sequence") * F.col("length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned_df.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, concatenated `ids` and chunk start `offsets`.

    A sequence has at most one chunk per token, so every group is small.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    ids = F.aggregate(F.col("pieces.ids"), F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
        )
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan best-fit decreasing bin packing, assigning each length to the fullest sequences it fits.

    Sequences with the same layout are tracked as one run. Each length adds at most two runs, and
    a run holds fewer than sqrt(2 * capacity) distinct lengths, which bounds the plan size.
    """
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    plan: list[SlotRange] = []
    # Runs of (free space, first sequence id, sequence count), sorted by ascending free space.
    runs = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        n_assigned = 0
        while n_assigned < count:
            free_space, first_id, n_sequences = runs.pop(bisect_left(runs, (length,)))
            per_sequence = min(free_space // length, count - n_assigned)
            n_filled = min(n_sequences, (count - n_assigned) // per_sequence)
            n_chunks = n_filled * per_sequence
            plan.append(
                SlotRange(
                    length,
                    n_assigned,
                    n_chunks,
                    first_id,
                    per_sequence,
                    capacity - free_space,
                )
            )
            n_assigned += n_chunks
            insort(runs, (free_space - per_sequence * length, first_id, n_filled))
            if n_filled < n_sequences:
                insort(runs, (free_space, first_id + n_filled, n_sequences - n_filled))
    return plan


def _chunk_token_ids(
    encoded: pa.ListArray, max_tokens: int, eos_id: int
) -> pa.ListArray:
    """Append `eos_id` to each document in a batch and split its token ids into chunks."""
    sizes = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(
        encoded.flatten().to_numpy().astype(TOKEN_ID_DTYPE), np.cumsum(sizes), eos_id
    )
    n_chunks = sizes // max_tokens + 1
    doc_offsets = sizes_to_offsets(n_chunks)
    chunk_idx = np.arange(doc_offsets[-1]) - np.repeat(doc_offsets[:-1], n_chunks)
    end = np.repeat(sizes % max_tokens + 1, n_chunks) + chunk_idx * max_tokens
    length = np.minimum(end, max_tokens)
    id_bytes = from_byte_buffer(
        ids.view(np.uint8),
        sizes_to_offsets(length * TOKEN_ID_DTYPE.itemsize),
        pa.binary(),
    )
    fields = [chunk_idx.astype(np.int32), end - length, length, id_bytes]
    chunks = pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids"])
    return pa.ListArray.from_arrays(doc_offsets, chunks)
