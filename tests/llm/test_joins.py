"""Tests that selecting wide rows by key is exact at any Bloom filter size and rarely ambiguous."""

import pytest
from pyspark.sql import functions as F

from nightrate.llm import joins
from nightrate.llm.joins import select_rows_by_key, with_bloom_filter_flags

N_KEYS = 20_000


@pytest.fixture
def rows(spark):
    """One row per key, plus duplicates of keys 0 and 1 that make up a third of all rows."""
    row_id = F.col("id")
    key = F.when(row_id < N_KEYS, row_id).otherwise(row_id % 2)
    return spark.range(N_KEYS * 3 // 2).select(
        key.alias("key"), (key * 7).alias("content")
    )


@pytest.fixture
def chosen(spark):
    return spark.range(N_KEYS).filter("id % 5 > 0").toDF("key")


@pytest.mark.parametrize("n_words", [1, 512, joins.N_FILTER_WORDS])
def test_returns_one_row_per_selected_key_for_any_bloom_filter_size(
    rows, chosen, monkeypatch, many_tasks, n_words
):
    monkeypatch.setattr(joins, "N_FILTER_WORDS", n_words)
    selected_df = select_rows_by_key(rows, rows.select("key"), chosen, "key")
    assert sorted(selected_df.collect()) == [
        (key, key * 7) for key in range(N_KEYS) if key % 5
    ]


def test_few_keys_are_ambiguous_besides_selected_duplicates(rows, chosen):
    flagged_df = with_bloom_filter_flags(rows, rows.select("key"), chosen, "key")
    ambiguous_keys = {
        row.key for row in flagged_df.filter("_may_stay AND _may_go").collect()
    }
    assert 1 in ambiguous_keys and 0 not in ambiguous_keys and len(ambiguous_keys) < 10


def test_returns_no_rows_when_no_keys_are_selected(rows, chosen):
    assert (
        select_rows_by_key(rows, rows.select("key"), chosen.limit(0), "key").collect()
        == []
    )
