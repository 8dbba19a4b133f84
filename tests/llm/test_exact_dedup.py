"""Tests that exact deduplication gives the same results on the broadcast and shuffle paths."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightrate.jobs.index import load_job_sql
from nightrate.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)
from nightrate.llm.queries import exact_duplicates
from tests.llm.corpus import make_docs_df, make_document, make_documents
from tests.support.compare import query_duckdb, assert_same_rows, to_sorted_tuples


def test_job_matches_reference_sql(spark, mixed_corpus):
    expected = query_duckdb(mixed_corpus, load_job_sql(exact_duplicates))
    assert_same_rows(exact_duplicates(spark, mixed_corpus), expected)


@pytest.mark.parametrize("n_counters", [1, 3, 1000])
def test_keeps_longest_duplicate_on_broadcast_and_shuffle_paths(spark, n_counters):
    texts = [
        "a b",
        "ab",
        "a  b",
        "a\t\nb",
        "ab",
        "AB",
        "a\u00a0b",
        None,
        "",
        " ",
        "c",
        "c",
    ]
    docs = make_docs_df(spark, make_documents(texts))
    canonical_ids = [2, 2, 2, 2, 2, 5, 6, 9, 9, 9, 10, 10]
    expected = [
        (
            doc_id,
            canonical_id,
            canonical_ids.count(canonical_id),
            doc_id == canonical_id,
        )
        for doc_id, canonical_id in enumerate(canonical_ids)
    ]
    assert (
        to_sorted_tuples(
            mark_exact_duplicates(docs, n_counters=n_counters).drop("digest")
        )
        == expected
    )
    deduplicated_df = drop_exact_duplicates(docs, n_counters=n_counters)
    assert_same_rows(deduplicated_df, docs.filter(docs.doc_id.isin(canonical_ids)))


def test_identical_rows_share_flags_and_are_kept_once_and_null_ids_sort_last(spark):
    docs = make_docs_df(
        spark,
        [make_document(1, "a")] * 3
        + [make_document(None, "a"), make_document(None, "b")],
    )
    assert to_sorted_tuples(mark_exact_duplicates(docs).drop("digest")) == [
        (None, None, 1, True),
        (None, 1, 4, False),
        *[(1, 1, 4, True)] * 3,
    ]
    assert to_sorted_tuples(drop_exact_duplicates(docs).select("doc_id", "text")) == [
        (None, "b"),
        (1, "a"),
    ]


def test_skewed_duplicate_group_is_spread_across_partitions(spark, many_tasks):
    docs = spark.range(0, 30_000, 1, 8).selectExpr(
        "id AS doc_id", "string(id * (id % 2)) AS text"
    )
    duplicates_df = mark_exact_duplicates(docs, n_counters=10).filter(
        "group_size = 15000"
    )
    rows_per_partition = Counter(
        row[0] for row in duplicates_df.selectExpr("spark_partition_id()").collect()
    )
    assert (
        rows_per_partition.total() == 15_000
        and max(rows_per_partition.values()) <= 7_500
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 12), min_size=1)), st.integers(1, 6))
def test_misra_gries_respects_size_and_error_bounds(batches, n_counters):
    record_batches = [
        pa.record_batch({"digest": [bytes([n]) for n in batch]}) for batch in batches
    ]
    rows = [
        row
        for batch in misra_gries(record_batches, n_counters)
        for row in batch.to_pylist()
    ]
    estimated_counts = Counter({row["digest"][0]: row["n"] for row in rows})
    exact_counts = Counter(n for batch in batches for n in batch)
    assert len(rows) == len(estimated_counts) <= n_counters
    for value, count in exact_counts.items():
        assert (
            0
            <= count - estimated_counts[value]
            <= exact_counts.total() / (n_counters + 1)
        )
