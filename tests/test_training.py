"""Tests for the training jobs: holdout accuracy, data leakage, reproducibility and run artifacts."""

import json
import re
from collections import Counter
from dataclasses import replace
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from nightrate.jobs.training.queries import (
    feature_importances,
    forest_out_of_bag,
    forest_param_search,
    model_reload_check,
    train_baseline_forest,
    train_price_forest,
)
from nightrate.ml.forest import Forest, split_into_subforests
from nightrate.ml.price_model import PriceModel
from nightrate.ml.registry import ModelRegistry, model_uri
from nightrate.ml.tracking import RunStore
from nightrate.settings import ForestSettings, Settings
from nightrate.storage.workspace import Workspace
from tests.support import market
from tests.support.by_hand import expected_holdout_size, compute_r2_and_mae, is_clean
from tests.support.compare import to_dicts
from tests.support.market import FAST_SETTINGS
from tests.support.tables import listing, write_tables

N_CLEAN = sum(map(is_clean, market.listings()))
N_TEST = expected_holdout_size(N_CLEAN)
N_VAL = expected_holdout_size(N_CLEAN - N_TEST)
N_TRAIN = N_CLEAN - N_TEST - N_VAL


def side(rows, split):
    return [row for row in rows if row["side"] == split]


def make_labelled_df(spark, n_rows):
    price = F.col("id").cast("double")
    features = array_to_vector(F.array(price))
    return spark.range(n_rows).withColumns({"price": price, "features": features})


@pytest.fixture(scope="module")
def trained(spark, market_data, tmp_path_factory):
    workspace = Workspace(spark, tmp_path_factory.mktemp("trained"))
    result_df = train_price_forest(
        spark, market_data, work_dir=workspace.root, settings=FAST_SETTINGS
    )
    return to_dicts(result_df), workspace


def test_price_model_is_accurate_on_validation_set(trained):
    rows, _ = trained
    assert Counter(row["side"] for row in rows) == {
        "train": N_TRAIN,
        "val": N_VAL,
        "test": N_TEST,
    }
    assert all((row["prediction"] is None) == (row["side"] == "test") for row in rows)
    r2, mae = compute_r2_and_mae(side(rows, "val"))
    assert r2 > 0.8 and mae < 25


def test_run_logs_metrics_model_and_input_example(trained):
    rows, workspace = trained
    store = RunStore(workspace)
    r2, mae = compute_r2_and_mae(side(rows, "val"))
    prices = [row["price"] for row in side(rows, "train")]
    metrics = dict(store.metrics().select("metric_name", "metric_value").collect())
    expected = {
        "r2": r2,
        "mae": mae,
        "min_price": min(prices),
        "max_price": max(prices),
    }
    assert metrics == pytest.approx(expected)

    [run] = store.runs().collect()
    assert (
        ForestSettings.from_rf_config(json.loads(run["rf_config"]))
        == FAST_SETTINGS.forest
    )
    model_dir = Path(workspace.path("runs", run["run_id"], *run["artifact_paths"]))
    assert re.fullmatch(r"random_forest_model_\d{8}_\d{6}", model_dir.name)
    assert (
        PriceModel.load(str(model_dir)).forest.n_trees == FAST_SETTINGS.forest.n_trees
    )
    for name, n_records in {"input_example": 5, "importances": 11}.items():
        [file] = (model_dir / name).glob("*.json")
        assert len(file.read_text().splitlines()) == n_records


def test_model_is_independent_of_holdout_prices_and_row_order(spark, tmp_path, trained):
    rows, _ = trained
    holdout_ids = {row["id"] for row in rows if row["side"] != "train"}
    modified_rows = [
        r | {"price": 349.0} if r["id"] in holdout_ids else r for r in market.listings()
    ]
    data_dir = write_tables(
        tmp_path, **market.tables() | {"listings": modified_rows[::-1]}
    )
    rerun_rows = to_dicts(train_price_forest(spark, data_dir, settings=FAST_SETTINGS))
    assert {r["id"]: r["prediction"] for r in rerun_rows} == {
        r["id"]: r["prediction"] for r in rows
    }


def test_full_size_forest_passes_quality_gate_on_medium_dataset(spark, medium_data):
    r2, mae = compute_r2_and_mae(
        side(to_dicts(train_price_forest(spark, medium_data)), "val")
    )
    assert r2 >= 0.5 and mae <= 40


def test_baseline_scores_all_rows_using_only_four_features(spark, market_data):
    rows = to_dicts(train_baseline_forest(spark, market_data, settings=FAST_SETTINGS))
    assert Counter(row["side"] for row in rows) == {
        "train": N_CLEAN - N_TEST,
        "val": N_TEST,
    }
    assert compute_r2_and_mae(side(rows, "val"))[0] > 0.8

    columns = (
        "neighbourhood_group",
        "room_type",
        "minimum_nights",
        "number_of_reviews",
    )
    features_by_id = {
        row["id"]: tuple(row[name] for name in columns) for row in market.listings()
    }
    predictions = {(features_by_id[row["id"]], row["prediction"]) for row in rows}
    assert len(predictions) == len(dict(predictions))
    assert None not in dict(predictions).values()


def test_param_search_logs_all_trials_and_saves_best_model(
    spark, market_data, workspace
):
    candidates = [ForestSettings(2, 0), ForestSettings(5, 5), ForestSettings(3, 1)]
    trials_df = forest_param_search(
        spark, market_data, candidates=candidates, work_dir=workspace.root
    )
    rows = to_dicts(trials_df)
    assert [row["is_best"] for row in rows] == [False, True, False]
    assert rows[1]["mae"] < rows[2]["mae"] < rows[0]["mae"]
    assert {(row["n_train"], row["n_val"]) for row in rows} == {(N_TRAIN, N_VAL)}

    registry = ModelRegistry(workspace)
    name = Settings().model_name
    assert (registry.runs.runs().count(), registry.runs.metrics().count()) == (3, 6)
    assert (
        registry.load(model_uri(name, registry.register(name))).model.forest.n_trees
        == 5
    )


def test_only_predictive_features_have_nonzero_importance(spark, tmp_path):
    def make_listing(i):
        name = "Luxury loft" if i % 2 else "Plain room"
        return listing(i, name=name, price=20.0 + 100 * (i % 2) + 40 * (i % 5))

    data_dir = write_tables(tmp_path, listings=[make_listing(i) for i in range(300)])
    rows = to_dicts(feature_importances(spark, data_dir, settings=FAST_SETTINGS))
    assert [row["column_no"] for row in rows] == list(range(1, 12))
    importances = {
        row["source_column"]: row["importance"] for row in rows if row["importance"]
    }
    assert importances.keys() == {"neighbourhood_group", "name"}
    assert sum(importances.values()) == pytest.approx(1)


def test_reloaded_model_matches_original_predictions(spark, awkward_data, many_tasks):
    rows = to_dicts(model_reload_check(spark, awkward_data, settings=FAST_SETTINGS))
    assert len({row["prediction_before"] for row in rows}) > 1
    for row in rows:
        assert (
            row["matches"]
            and 10 <= row["prediction_before"] == row["prediction_after"] <= 350
        )


def test_out_of_bag_predictions_are_accurate(spark, market_data, workspace):
    settings = replace(FAST_SETTINGS, forest=ForestSettings(n_trees=8, max_depth=5))
    rows = to_dicts(
        forest_out_of_bag(
            spark, market_data, work_dir=workspace.root, settings=settings
        )
    )
    assert len(rows) == N_CLEAN
    assert fmean(row["n_trees_out"] for row in rows) == pytest.approx(
        8 * 0.368, abs=0.25
    )
    assert all((row["prediction"] is None) == (row["n_trees_out"] == 0) for row in rows)
    metrics = dict(
        RunStore(workspace).metrics().select("metric_name", "metric_value").collect()
    )
    assert (metrics["oob_r2"], metrics["oob_mae"]) == pytest.approx(
        compute_r2_and_mae(rows)
    )
    assert metrics["oob_r2"] > 0.8


def test_out_of_bag_score_is_not_inflated_by_overfitting(spark, tmp_path):
    rows = [
        listing(n, number_of_reviews=n, price=10.0 + n**3 % 331)
        for n in range(100, 130)
    ]
    settings = Settings(
        forest=ForestSettings(8, 8, min_rows_per_leaf=1, max_features=1.0)
    )
    result_df = forest_out_of_bag(
        spark, write_tables(tmp_path, listings=rows), settings=settings
    )
    assert compute_r2_and_mae(to_dicts(result_df))[0] < 0.1


@pytest.mark.parametrize(
    "job",
    [
        train_price_forest,
        train_baseline_forest,
        forest_param_search,
        model_reload_check,
        forest_out_of_bag,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_data, job):
    assert job(spark, empty_data).isEmpty()


@pytest.mark.parametrize(("n_groves", "expected"), [(None, 8), (1, 1), (30, 30)])
def test_subforests_cover_all_trees_and_have_distinct_seeds(n_groves, expected):
    subforests = split_into_subforests(ForestSettings(n_trees=101, n_groves=n_groves))
    assert sum(subforest.n_trees for subforest in subforests) == 101
    assert (
        len({subforest.seed for subforest in subforests}) == len(subforests) == expected
    )


def test_subforest_sizes_and_seeds_are_independent_of_row_count(spark):
    def fit_and_get_subforest_params(n_rows):
        forest = Forest(
            ForestSettings(n_trees=5, max_depth=2, n_groves=2, rows_per_task=1000)
        )
        return [
            (sub.getNumTrees, sub.getSeed())
            for sub in forest.fit(make_labelled_df(spark, n_rows)).groves
        ]

    assert fit_and_get_subforest_params(3) == fit_and_get_subforest_params(3000)


def test_fit_fails_fast_when_forest_could_exceed_max_nodes(spark):
    with pytest.raises(ValueError, match="could reach 1999 nodes"):
        Forest(ForestSettings(1, 30, max_nodes=1000)).fit(make_labelled_df(spark, 3000))
