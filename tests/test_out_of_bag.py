"""Check that out-of-bag predictions use a single forest fit and match individually fitted trees."""

import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from nightrate.functions.draws import is_out_of_bag, bootstrap_count
from nightrate.ml.forest import _independent_seeds, predict_out_of_bag
from nightrate.settings import ForestSettings
from tests.support.forests import counting_jobs, make_noisy_df


def test_runs_fewer_spark_jobs_than_trees(spark):
    job_counts = []
    with counting_jobs(spark, job_counts):
        predict_out_of_bag(
            make_noisy_df(spark, 500), ["id"], ForestSettings(30, 5)
        ).collect()
    assert 0 < job_counts[0] < 30


def test_predictions_match_spark_ml_on_same_bootstrap_samples(spark):
    df = make_noisy_df(spark, 3000)
    settings = ForestSettings(2, 4, max_features=1.0, rows_per_task=700)
    tree_predictions = [[] for _ in range(3000)]
    for seed in _independent_seeds(settings.seed, settings.n_trees):
        is_oob = is_out_of_bag(seed, "id")
        tree = DecisionTreeRegressor(
            labelCol="price", weightCol="times", maxDepth=4, minInstancesPerNode=3
        ).fit(df.filter(~is_oob).withColumn("times", bootstrap_count(seed, "id")))
        for row in tree.transform(df.filter(is_oob)).collect():
            tree_predictions[row["id"]].append(row["prediction"])

    oob_rows = predict_out_of_bag(df, ["id"], settings).orderBy("id").collect()
    assert [row["n_trees_out"] for row in oob_rows] == list(map(len, tree_predictions))
    expected = {
        row_id: sum(preds) / len(preds)
        for row_id, preds in enumerate(tree_predictions)
        if preds
    }
    actual = {
        row["id"]: row["prediction"]
        for row in oob_rows
        if row["prediction"] is not None
    }
    assert actual == pytest.approx(expected, rel=1e-9)
