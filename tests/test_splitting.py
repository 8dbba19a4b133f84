"""Tests that splits have exact sizes, are pseudorandom and are deterministic across runs."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from nightrate.jobs.splitting.queries import (
    fixed_count_split,
    random_split,
    stable_weekly_split,
    three_way_split,
    trainval_test_split,
)
from nightrate.operators.splitting import (
    exact_split,
    split_train_val_test,
    hold_out_test,
    hold_out_validation,
    allocate_stratum_quotas,
    select_split,
)
from nightrate.schema import LISTING_COLUMNS
from nightrate.settings import SplitSettings
from tests.support import awkward
from tests.support.by_hand import expected_holdout_size, is_clean, expected_quotas
from tests.support.compare import to_dicts, to_sorted_tuples
from tests.support.tables import delivery, make_df, listing, write_tables

GROUP_COLUMN = "neighbourhood_group"
CLEAN_ROWS = [row for row in awkward.tables()["listings"] if is_clean(row)]


def sizes(rows, column, *splits):
    return Counter(row[column] for row in rows if not splits or row["side"] in splits)


def ids(rows, split=None):
    return sorted(row["id"] for row in rows if split is None or row["side"] == split)


def test_three_way_split_meets_stratum_quotas(spark, awkward_data, either_size):
    rows = to_dicts(three_way_split(spark, awkward_data))
    assert ids(rows) == ids(CLEAN_ROWS)
    trainval_quotas = expected_quotas(
        sizes(CLEAN_ROWS, GROUP_COLUMN),
        len(CLEAN_ROWS) - expected_holdout_size(len(CLEAN_ROWS)),
    )
    assert sizes(rows, GROUP_COLUMN, "train", "val") == trainval_quotas
    n_train = trainval_quotas.total() - expected_holdout_size(trainval_quotas.total())
    assert sizes(rows, GROUP_COLUMN, "train") == expected_quotas(
        trainval_quotas, n_train
    )


@pytest.mark.parametrize("n_held_out", [100, 10_000])
def test_holds_out_fixed_row_count(spark, awkward_data, n_held_out):
    rows = to_dicts(fixed_count_split(spark, awkward_data, val_size=n_held_out))
    assert ids(rows) == ids(CLEAN_ROWS)
    n_train = max(len(CLEAN_ROWS) - n_held_out, 0)
    assert sizes(rows, "room_type", "train") == expected_quotas(
        sizes(CLEAN_ROWS, "room_type"), n_train
    )


def test_writes_splits_with_price_last_and_reports_small_strata(
    spark, tmp_path, workspace
):
    listings = [*map(listing, range(50)), listing(50, neighbourhood_group=None)]
    data_dir = write_tables(tmp_path / "data", listings=listings)
    rows = to_dicts(trainval_test_split(spark, data_dir, work_dir=workspace.root))
    assert sizes(rows, GROUP_COLUMN, "trainval") == expected_quotas(
        sizes(listings, GROUP_COLUMN), 40
    )

    for split in ("trainval", "test"):
        dataset = workspace.dataset(split)
        csv_df = spark.read.csv(dataset.location(dataset.version()), header=True)
        assert csv_df.columns == [
            *(name for name in LISTING_COLUMNS if name != "price"),
            "price",
        ]
        assert sorted(int(row["id"]) for row in csv_df.collect()) == ids(rows, split)
    assert to_sorted_tuples(workspace.report("thin_strata").read()) == [(None, 1)]


def test_duplicates_span_splits_when_needed_for_exact_size(
    spark, tmp_path, either_size
):
    deliveries = [delivery(1)] * 900 + [delivery(i) for i in range(2, 103)]
    rows = to_dicts(
        random_split(spark, write_tables(tmp_path, listing_drops=deliveries))
    )
    assert ids(rows) == ids(deliveries)
    assert sizes(rows, "side") == {"test": 201, "trainval": 800}


def test_identical_rows_can_span_all_three_splits(spark):
    duplicates_df = make_df(spark, "id int", [(7,)] * 100)
    split_df = split_train_val_test(duplicates_df, SplitSettings(stratify_by="NONE"))
    assert sizes(to_dicts(split_df), "side") == {"train": 64, "val": 16, "test": 20}


@pytest.mark.parametrize(("n_rows", "expected"), [(0, {}), (1, {"test": 1})])
def test_handles_input_too_small_for_validation_split(spark, n_rows, expected):
    split_df = split_train_val_test(
        spark.range(n_rows), SplitSettings(stratify_by=None)
    )
    assert sizes(to_dicts(split_df), "side") == expected


def test_split_depends_on_seed_but_not_on_data_layout_or_call_count(spark):
    settings = SplitSettings(stratify_by="kind")
    rows = [(i, i % 3) for i in range(2000)]
    df = make_df(spark, "id int, kind int", rows)
    one_step_rows = to_dicts(split_train_val_test(df, settings))
    test_ids = ids(one_step_rows, "test")
    assert abs(np.corrcoef(range(2000), np.isin(range(2000), test_ids))[0, 1]) < 0.08

    shuffled_df = make_df(
        spark, "id int, kind int", random.Random(1).sample(rows, len(rows))
    )
    trainval_df = select_split(
        hold_out_test(shuffled_df.repartition(5), settings), "trainval"
    )
    two_step_rows = to_dicts(hold_out_validation(trainval_df, settings))
    assert all(
        ids(two_step_rows, split) == ids(one_step_rows, split)
        for split in ("train", "val")
    )

    reseeded_ids = ids(
        to_dicts(hold_out_test(df, SplitSettings(seed=43, stratify_by="kind"))), "test"
    )
    assert len(reseeded_ids) == len(test_ids)
    assert len(set(reseeded_ids) & set(test_ids)) < len(test_ids) / 3


def test_quotas_are_exact_for_trillions_of_rows(spark):
    counts = Counter({"a": 3 * 10**12 + 1, "b": 10**12 + 7, "c": 92})
    quotas_df = allocate_stratum_quotas(
        make_df(spark, "stratum string, n_rows bigint", counts.items()), 0.07
    )
    n_kept = counts.total() * 93 // 100
    assert dict(quotas_df.select("stratum", "n_kept").collect()) == expected_quotas(
        counts, n_kept
    )


@pytest.mark.parametrize("size", [0, -3, 1.0, 1.5])
def test_split_size_must_be_fraction_or_row_count(spark, size):
    with pytest.raises(ValueError, match="split size"):
        exact_split(spark.range(9), ["id"], {"test": size}, "train", seed=1)


def test_stable_split_never_reassigns_a_listing(spark, tmp_path):
    first_week = [delivery(i) for i in range(1500)]
    second_week = [delivery(i, week=1) for i in range(700, 2500)]
    before = to_dicts(
        stable_weekly_split(
            spark, write_tables(tmp_path / "a", listing_drops=first_week)
        )
    )
    extended_dir = write_tables(
        tmp_path / "b", listing_drops=second_week + first_week + first_week
    )
    after = to_dicts(stable_weekly_split(spark, extended_dir))

    assert len(after) == len(first_week) + len(second_week)
    assignments = {(row["id"], row["side"]) for row in before + after}
    assert len(assignments) == 2500
    assert abs(sum(split == "test" for _, split in assignments) - 500) <= 2 * math.sqrt(
        2500
    )
