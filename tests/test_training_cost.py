"""Tests that every training job fits a deep forest in fewer Spark jobs than its max depth."""

from dataclasses import replace
from unittest.mock import patch

import pytest

from nightrate.jobs.training import queries as training
from nightrate.jobs.workflows import queries as workflows
from nightrate.ml.binning import to_blocks
from nightrate.ml.forest import Forest
from nightrate.settings import ForestSettings, Settings
from tests.support.compare import to_dicts
from tests.support.forests import counting_jobs

DEEP_FOREST_SETTINGS = ForestSettings(
    n_trees=4, max_depth=15, max_features=1.0, n_groves=2
)


@pytest.fixture
def jobs_per_forest(spark, monkeypatch):
    """Record the number of Spark jobs triggered by each forest fit during the test."""
    job_counts, original_fit = [], Forest._fit

    def fit_and_count_jobs(forest, rows):
        with counting_jobs(spark, job_counts):
            return original_fit(forest, rows)

    monkeypatch.setattr(Forest, "_fit", fit_and_count_jobs)
    return job_counts


def assert_counts_below_max_depth(job_counts):
    assert 0 < min(job_counts) and max(job_counts) < DEEP_FOREST_SETTINGS.max_depth


def test_param_search_job_count(spark, market_data, jobs_per_forest):
    candidates = [replace(DEEP_FOREST_SETTINGS, max_depth=1), DEEP_FOREST_SETTINGS]
    trials = to_dicts(
        training.forest_param_search(spark, market_data, candidates=candidates)
    )
    assert [trial["is_best"] for trial in trials] == [False, True]
    assert_counts_below_max_depth(jobs_per_forest)


def test_param_search_bins_training_data_once(spark, market_data):
    candidates = [ForestSettings(1, 1), ForestSettings(2, 3)]
    with patch("nightrate.ml.forest.to_blocks", wraps=to_blocks) as to_blocks_spy:
        assert (
            training.forest_param_search(
                spark, market_data, candidates=candidates
            ).count()
            == 2
        )
    assert to_blocks_spy.call_count == 1


def test_resume_after_failed_gate_job_count(spark, market_data, jobs_per_forest):
    attempts = [ForestSettings(1, 0), DEEP_FOREST_SETTINGS]
    results = to_dicts(
        workflows.resume_after_failed_gate(spark, market_data, attempts=attempts)
    )
    assert [attempt["passed"] for attempt in results] == [False, True]
    assert_counts_below_max_depth(jobs_per_forest)


def test_retrain_from_tags_job_count(spark, market_data, jobs_per_forest):
    settings = replace(workflows.PUBLISH_SETTINGS, forest=DEEP_FOREST_SETTINGS)
    runs_df = workflows.retrain_from_tags(
        spark, market_data, aliases=["v0"], settings=settings
    )
    assert [run["gate_passed"] for run in to_dicts(runs_df)] == [True]
    assert_counts_below_max_depth(jobs_per_forest)


def test_train_price_forest_job_count(spark, market_data, jobs_per_forest):
    rows = to_dicts(
        training.train_price_forest(
            spark, market_data, settings=Settings(forest=DEEP_FOREST_SETTINGS)
        )
    )
    assert all((row["prediction"] is None) == (row["side"] == "test") for row in rows)
    assert_counts_below_max_depth(jobs_per_forest)


def test_weekly_retrain_job_count(spark, market_data, jobs_per_forest):
    weeks = to_dicts(
        workflows.weekly_retrain(
            spark, market_data, settings=Settings(forest=DEEP_FOREST_SETTINGS)
        )
    )
    assert len(jobs_per_forest) == sum(week["checks_passed"] for week in weeks)
    assert_counts_below_max_depth(jobs_per_forest)


def test_feature_importances_job_count(spark, market_data, jobs_per_forest):
    rows = to_dicts(
        training.feature_importances(
            spark, market_data, settings=Settings(forest=DEEP_FOREST_SETTINGS)
        )
    )
    assert sum(row["importance"] for row in rows) == pytest.approx(1)
    assert_counts_below_max_depth(jobs_per_forest)
