"""Tests for sequence packing: each token is placed exactly once and plans match best-fit decreasing."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightrate.llm.packing import (
    TOKEN_ID_DTYPE,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_best_fit,
)
from nightrate.llm.queries import TOKENIZER_FILENAME, packed_sequences
from nightrate.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import make_docs_df, make_documents, read_texts
from tests.support.compare import to_dicts
from tests.support.tables import make_df


def reference_best_fit_lengths(lengths, capacity):
    """Return sorted sequence lengths from best-fit decreasing, placing one chunk at a time."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def contiguous_sequence_lengths(placements):
    """Assert that (sequence, offset, length) placements are contiguous and return sorted sequence lengths."""
    sequences = defaultdict(list)
    for sequence, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence])
        sequences[sequence].append(length)
    assert list(sequences) == list(range(len(sequences)))
    return sorted(map(sum, sequences.values()))


def get_sequence_lengths(rows):
    return contiguous_sequence_lengths(
        (row["sequence_id"], row["offset"], row["length"]) for row in rows
    )


def expected_pieces(texts, library_ids):
    for doc_id, text in texts.items():
        ids = np.array([*library_ids(text), 2], TOKEN_ID_DTYPE)
        ends = range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end])


def test_job_chunks_and_packs_every_document(spark, mixed_corpus, library_ids):
    rows = to_dicts(packed_sequences(spark, mixed_corpus))
    chunks = sorted(tuple(row.values())[:5] for row in rows)
    assert chunks == sorted(expected_pieces(read_texts(mixed_corpus), library_ids))
    assert get_sequence_lengths(rows) == reference_best_fit_lengths(
        [row["length"] for row in rows], 1024
    )


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_per_chunk_best_fit(histogram):
    placements, ranks = [], defaultdict(list)
    for slots in plan_best_fit(histogram, 24):
        for n in range(slots.n_pieces):
            sequence_index, slot_index = divmod(n, slots.per_sequence)
            offset = slots.first_offset + slot_index * slots.length
            placements.append(
                (slots.first_sequence + sequence_index, offset, slots.length)
            )
            ranks[slots.length].append(slots.first_rank + n)
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert contiguous_sequence_lengths(placements) == reference_best_fit_lengths(
        Counter(histogram).elements(), 24
    )


def test_plan_stays_small_for_trillions_of_chunks():
    assert (
        len(plan_best_fit({n: 10**12 // n + n for n in range(1, 1025)}, 1024)) < 10_000
    )


def test_assembled_sequences_preserve_chunk_token_ids(spark, library_ids):
    texts = [" a" * n for n in (0, 3, 4, 7, 8, 1)]
    chunks_df = tokenize_and_chunk(
        make_docs_df(spark, make_documents(texts), 1),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        4,
        9,
    )
    packed_df = pack_chunks(chunks_df, 4)
    sequences = {
        row["sequence_id"]: row for row in to_dicts(assemble_sequences(packed_df))
    }
    restored_ids = defaultdict(list)
    lengths = defaultdict(list)
    for row in to_dicts(packed_df.orderBy("doc_id", "piece")):
        sequence = sequences[row["sequence_id"]]
        assert row["offset"] in sequence["offsets"]
        ids = np.frombuffer(sequence["ids"], TOKEN_ID_DTYPE).tolist()
        restored_ids[row["doc_id"]] += ids[row["offset"] :][: row["length"]]
        lengths[row["doc_id"]].append(row["length"])
    assert list(restored_ids.values()) == [[*library_ids(text), 9] for text in texts]
    assert list(lengths.values()) == [[1], [4], [1, 4], [4, 4], [1, 4, 4], [2]]


def test_skewed_chunk_length_is_ranked_across_multiple_tasks(spark, many_tasks):
    chunks_df = spark.range(9000).selectExpr(
        "id AS doc_id", "0 AS piece", "3 AS length"
    )
    rows = to_dicts(
        pack_chunks(chunks_df, 10).selectExpr("*", "spark_partition_id() AS task")
    )
    assert get_sequence_lengths(rows) == [9] * 3000
    assert max(Counter(row["task"] for row in rows).values()) < 3000


def test_chunks_with_duplicate_keys_get_distinct_slots(spark):
    chunks_df = make_df(spark, "doc_id long, piece int, length int", [(None, 0, 2)] * 5)
    offsets = sorted(row["offset"] for row in to_dicts(pack_chunks(chunks_df, 10)))
    assert offsets == list(accumulate([2] * 4, initial=0))


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_chunks(
            make_df(spark, "doc_id long, piece int, length int", [(1, 0, length)]), 10
        )
