"""Check that models with default settings meet the quality thresholds on the medium dataset."""

import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from nightrate.jobs.inputs import load_clean_snapshot, build_model_preprocessor
from nightrate.jobs.scoring import queries as scoring
from nightrate.jobs.training import queries as training
from nightrate.jobs.workflows import queries as workflows
from nightrate.ml.price_model import PriceModel
from nightrate.operators.cleaning import clean
from nightrate.schema import DELIVERY_KEY
from nightrate.settings import Settings
from nightrate.sources.files import read_table
from nightrate.streaming.queries import stream_score_drops
from tests.support.by_hand import compute_r2_and_mae
from tests.support.compare import to_dicts

pytestmark = pytest.mark.slow


def assert_releasable(r2, mae):
    assert r2 >= 0.5 and mae <= 40


def test_baseline_meets_thresholds_on_validation_set(spark, medium_data):
    scored_df = training.train_baseline_forest(spark, medium_data)
    assert_releasable(*compute_r2_and_mae(to_dicts(scored_df.filter("side = 'val'"))))


def test_param_search_trials_differ_and_best_meets_thresholds(spark, medium_data):
    trials = to_dicts(training.forest_param_search(spark, medium_data))
    [best] = [trial for trial in trials if trial["is_best"]]
    assert_releasable(best["r2"], best["mae"])
    assert len({trial["mae"] for trial in trials}) == len(trials)


def test_room_type_has_highest_feature_importance(spark, medium_data):
    importances = to_dicts(training.feature_importances(spark, medium_data))
    top_feature = max(importances, key=lambda row: row["importance"])
    assert (
        top_feature["source_column"] == "room_type" and top_feature["importance"] >= 0.3
    )


def test_out_of_bag_r2_is_close_to_cross_validation(spark, medium_data):
    oob_rows = to_dicts(training.forest_out_of_bag(spark, medium_data))
    assert 35 <= fmean(row["n_trees_out"] for row in oob_rows) <= 39

    settings = Settings()
    ids = sorted(row["id"] for row in oob_rows)
    random.Random(1).shuffle(ids)
    cleaned_df = load_clean_snapshot(spark, medium_data, settings)
    cv_rows = []
    features = build_model_preprocessor(spark, medium_data, settings).fit(cleaned_df)
    for fold in range(3):
        in_fold = F.col("id").isin(ids[fold::3])
        model = PriceModel.grow(cleaned_df.filter(~in_fold), features, settings.forest)
        cv_rows += to_dicts(model.score(cleaned_df.filter(in_fold), batch_by=None))
    assert compute_r2_and_mae(oob_rows)[0] >= 0.5
    assert compute_r2_and_mae(oob_rows)[0] == pytest.approx(
        compute_r2_and_mae(cv_rows)[0], abs=0.05
    )


def test_batch_and_streaming_scoring_meet_thresholds(spark, medium_data, work_dir):
    scored_df = scoring.batch_score_drops(spark, medium_data, work_dir=work_dir)
    cleaned_df = clean(read_table(spark, medium_data, "listing_drops")).distinct()
    assert_releasable(
        *compute_r2_and_mae(to_dicts(scored_df.join(cleaned_df, list(DELIVERY_KEY))))
    )
    assert (
        compute_r2_and_mae(
            to_dicts(stream_score_drops(spark, medium_data, work_dir=work_dir))
        )[0]
        >= 0.5
    )


def test_staged_model_meets_thresholds_on_new_listings_and_uploads(
    spark, medium_data, work_dir
):
    [metrics] = to_dicts(
        scoring.evaluate_staged_model(spark, medium_data, work_dir=work_dir)
    )
    assert_releasable(metrics["r2"], metrics["mae"])
    scored_df = scoring.score_and_gate_files(spark, medium_data, work_dir=work_dir)
    in_range_df = scored_df.filter("target BETWEEN 10 AND 350").withColumnRenamed(
        "target", "price"
    )
    assert compute_r2_and_mae(to_dicts(in_range_df))[0] >= 0.5


def test_both_registered_versions_meet_thresholds(spark, medium_data):
    first, second = (
        scoring.score_model_version(spark, medium_data).select("r2", "mae").collect()
    )
    assert_releasable(*first)
    assert_releasable(*second)
    assert first != second


def test_large_weekly_cohorts_meet_thresholds(spark, medium_data):
    cohorts = to_dicts(
        scoring.model_decay_by_week(spark, medium_data).filter("n_rows >= 1000")
    )
    assert_releasable(
        min(row["r2"] for row in cohorts), max(row["mae"] for row in cohorts)
    )


@pytest.mark.parametrize(
    ("job", "which", "verdict"),
    [
        (workflows.end_to_end_run, "stage = 'test_regression_model'", "passed"),
        (workflows.resume_after_failed_gate, "attempt = 2", "passed"),
        (
            workflows.weekly_retrain,
            "checks_passed AND rows_clean >= 1000",
            "gate_passed",
        ),
        (
            workflows.retrain_from_tags,
            "checks_passed AND n_clean >= 1000",
            "gate_passed",
        ),
    ],
)
def test_workflow_passes_release_gate(spark, medium_data, job, which, verdict):
    assert {
        row[verdict] for row in job(spark, medium_data).filter(which).collect()
    } == {True}
