"""Tests that forests choose the best splits regardless of partitioning and are stored compactly."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from nightrate.functions.draws import draw, bootstrap_count, bootstrap_count_numpy
from nightrate.ml.forest import BinningCache, Forest, ForestModel
from nightrate.ml.groves import Subforest
from nightrate.ml.trees import LEAF, Tree
from nightrate.settings import ForestSettings
from tests.support.forests import counting_jobs, get_nodes, make_noisy_df, get_trees


def predictions(scored_df):
    return [row[0] for row in scored_df.orderBy("id").select("prediction").collect()]


def test_deep_forest_uses_twelve_bytes_per_node_after_fit_and_load(spark, tmp_path):
    model = Forest(ForestSettings(3, n_groves=2)).fit(make_noisy_df(spark, 3000))
    model.save(str(tmp_path / "forest"))
    loaded = ForestModel.load(str(tmp_path / "forest"))
    assert get_nodes(loaded) == get_nodes(model)
    assert loaded.importances(3).tolist() == model.importances(3).tolist()
    for tree in [*get_trees(model), *get_trees(loaded)]:
        assert tree.slots.nbytes + tree.values.nbytes == 12 * len(tree.slots) > 12 * 100


def test_large_tree_is_saved_intact_without_spark_jobs(spark, tmp_path):
    feature_indices = np.repeat(np.array([0, LEAF], np.int32), [2**16 - 1, 2**16])
    tree = Tree(
        -(2**60), feature_indices, np.random.default_rng(1).random(len(feature_indices))
    )
    model = ForestModel([Subforest(1, [tree], np.ones((1, 3)))], (0.0, 1.0))
    job_counts = []
    with counting_jobs(spark, job_counts):
        model.save(str(tmp_path / "forest"))
    assert job_counts == [0]
    assert get_nodes(ForestModel.load(str(tmp_path / "forest"))) == get_nodes(model)


@pytest.mark.parametrize("max_depth", [1, 15])
def test_trees_are_independent_of_partitioning(spark, max_depth):
    df = make_noisy_df(spark, 2000)
    settings = ForestSettings(3, max_depth, n_groves=1)
    distributed_settings = replace(settings, n_groves=2, rows_per_task=200)
    assert get_nodes(Forest(distributed_settings).fit(df.repartition(3))) == get_nodes(
        Forest(settings).fit(df)
    )


def test_binning_cache_produces_same_trees_and_respects_max_nodes(spark):
    df = make_noisy_df(spark, 500)
    shallow_settings = ForestSettings(1, 2)
    deep_settings = ForestSettings(2, 6, min_rows_per_leaf=9, max_features=1.0)
    with BinningCache() as cache:
        for settings in (
            shallow_settings,
            deep_settings,
            replace(deep_settings, max_bins=4),
        ):
            model_with_cache = Forest(settings, binning=cache).fit(df)
            assert get_nodes(model_with_cache) == get_nodes(Forest(settings).fit(df))
        with pytest.raises(ValueError, match="max_nodes"):
            Forest(replace(deep_settings, max_nodes=5), binning=cache).fit(df)


def test_numpy_bootstrap_counts_match_column_expression(spark):
    rows = (
        spark.range(-2000, 2000)
        .select(draw(7), "id", bootstrap_count(7, "id"))
        .collect()
    )
    seeds, keys, counts = zip(*rows)
    assert tuple(bootstrap_count_numpy(seeds[0], np.array(keys))) == counts


def test_duplicate_rows_are_sampled_independently(spark):
    df = make_noisy_df(spark, 1).crossJoin(spark.range(2000).toDF("copy"))
    df = df.withColumn("price", F.col("copy") % 2 * 100.0)
    means = [values[0] for _, values in get_nodes(Forest(ForestSettings(5, 0)).fit(df))]
    assert len(set(means)) == 5 and means == pytest.approx([50] * 5, abs=5)


def test_leaf_size_is_weighted_by_bootstrap_count(spark):
    settings = ForestSettings(40, 1, min_rows_per_leaf=3, max_features=1.0)
    model = Forest(settings).fit(make_noisy_df(spark, 5))
    assert {len(tree.slots) for tree in get_trees(model)} >= {1, 3}


def test_prediction_ignores_trees_with_empty_bootstrap_samples(spark):
    df = make_noisy_df(spark, 1)
    model = Forest(ForestSettings(20, 3)).fit(df)
    assert ([], []) in get_nodes(model)
    assert predictions(model.transform(df)) == [df.first()["price"]]


def test_null_label_raises(spark):
    df = make_noisy_df(spark, 10).withColumn(
        "price", F.when(F.col("id") > 0, F.col("price"))
    )
    with pytest.raises(ValueError, match="null, NaN or infinite"):
        Forest(ForestSettings(1, 1)).fit(df)


def test_subforest_loaded_from_spark_ml_matches_original_predictions(spark, tmp_path):
    df = make_noisy_df(spark, 300)
    original = RandomForestRegressor(
        labelCol="price", numTrees=3, maxDepth=6, seed=1
    ).fit(df)
    original.save(str(tmp_path / "grove"))
    model = ForestModel([Subforest.load(spark, str(tmp_path / "grove"))], (0.0, 1000.0))
    expected = predictions(original.transform(df))
    assert predictions(model.transform(df)) == pytest.approx(expected, rel=1e-12)
    assert model.importances(3) == pytest.approx(original.featureImportances.toArray())
