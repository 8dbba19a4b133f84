"""Tests for scoring deliveries with saved models and evaluating the predictions."""

from collections import defaultdict
from statistics import pvariance

import pytest

from nightrate.jobs.scoring.queries import (
    batch_score_drops,
    evaluate_staged_model,
    model_decay_by_week,
    score_and_gate_files,
    score_model_version,
)
from nightrate.ml.features import build_price_preprocessor
from nightrate.ml.price_model import PriceModel
from nightrate.ml.tracking import RunStore
from nightrate.plans.landing import UploadLanding
from nightrate.schema import DELIVERY_KEY
from nightrate.settings import ForestSettings
from nightrate.sources.predictions import parse_prediction_files
from tests.support import market
from tests.support.awkward import to_csv_text
from tests.support.by_hand import expected_holdout_size, compute_r2_and_mae, is_clean
from tests.support.compare import assert_same_rows, to_dicts, to_sorted_tuples
from tests.support.market import FAST_SETTINGS
from tests.support.tables import make_deliveries_df, delivery, listing, write_tables

UNSEEN_IDS = [900, 901]
SCORABLE_ROWS = [
    row
    for row in market.make_deliveries()
    if is_clean(row) and row["id"] not in UNSEEN_IDS
]


def key(row):
    return tuple(row[name] for name in DELIVERY_KEY)


def assert_metrics(metrics, rows):
    variance = pvariance(row["price"] for row in rows)
    assert metrics["n_rows"] == len(rows)
    assert metrics["price_variance"] == pytest.approx(variance)
    assert metrics["r2"] == pytest.approx(1 - metrics["rmse"] ** 2 / variance)
    assert metrics["r2"] > 0.8 and metrics["mae"] <= metrics["rmse"]


def test_every_distinct_delivery_is_scored_or_quarantined(
    spark, market_data, tmp_path, workspace
):
    result_df = batch_score_drops(
        spark, market_data, work_dir=workspace.root, settings=FAST_SETTINGS
    )
    rows = to_dicts(result_df)
    assert sorted(map(key, rows)) == sorted(set(map(key, market.make_deliveries())))
    for row in rows:
        is_unseen = row["id"] in UNSEEN_IDS
        assert row["status"] == ("unseen_category" if is_unseen else "scored")
        assert (row["prediction"] is None) == is_unseen
    predictions = {key(row): row for row in rows}
    assert (
        compute_r2_and_mae([row | predictions[key(row)] for row in SCORABLE_ROWS])[0]
        > 0.8
    )
    assert to_sorted_tuples(workspace.read("unscored").select("id")) == [(900,), (901,)]
    assert workspace.dataset("predictions").version().file_format == "csv"

    # Without a training snapshot or labels, the results can only match if the saved model is reused.
    unlabeled_rows = [
        row | {"price": None, "host_id": 1} for row in market.make_deliveries()
    ]
    data_dir = write_tables(tmp_path / "blind", listing_drops=unlabeled_rows)
    assert_same_rows(
        batch_score_drops(spark, data_dir, work_dir=workspace.root), result_df
    )


def test_staged_model_is_evaluated_on_new_listings_only(spark, market_data, workspace):
    result_df = evaluate_staged_model(
        spark, market_data, work_dir=workspace.root, settings=FAST_SETTINGS
    )
    [metrics] = to_dicts(result_df)
    assert_metrics(
        metrics, [row for row in SCORABLE_ROWS if row["id"] >= len(market.listings())]
    )
    logged_metrics = dict(
        RunStore(workspace).metrics().select("metric_name", "metric_value").collect()
    )
    assert logged_metrics == {name: metrics[name] for name in ("r2", "mae", "rmse")}


def test_scores_model_version_by_number_or_latest(spark, market_data, workspace):
    result_df = score_model_version(
        spark, market_data, work_dir=workspace.root, settings=FAST_SETTINGS
    )
    first, latest = to_sorted_tuples(result_df)
    n_test = expected_holdout_size(sum(map(is_clean, market.listings())))
    assert (first[:3], latest[:3]) == (("1", 1, n_test), ("latest", 2, n_test))
    assert first[3] != latest[3] and min(first[3], latest[3]) > 0.5

    logged_r2_df = RunStore(workspace).metrics().filter("metric_name = 'r2'")
    expected = [("1", first[3]), ("latest", latest[3])]
    assert (
        to_sorted_tuples(logged_r2_df.select("requested_version", "metric_value"))
        == expected
    )


def test_decay_is_measured_per_week_for_known_and_new_listings(
    spark, market_data, many_tasks
):
    training_ids = {row["id"] for row in market.listings() if is_clean(row)}
    cohorts = defaultdict(list)
    for row in SCORABLE_ROWS:
        cohorts[
            row["drop_date"], "known" if row["id"] in training_ids else "new"
        ].append(row)

    result = to_dicts(model_decay_by_week(spark, market_data, settings=FAST_SETTINGS))
    assert len(result) == len(cohorts) == 6
    for metrics in result:
        assert_metrics(metrics, cohorts[metrics["drop_date"], metrics["cohort"]])


def test_review_age_is_relative_to_batch_or_training_data(spark):
    fresh = {"last_review": "2024-12-01", "price": 300.0}
    stale = {"last_review": "2020-01-01", "price": 50.0}
    rows = [delivery(n, week=n % 2, **(stale if n % 2 else fresh)) for n in range(40)]
    deliveries_df = make_deliveries_df(spark, rows)
    model = PriceModel.fit(
        deliveries_df,
        build_price_preprocessor([]),
        ForestSettings(1, 1, max_features=1.0),
    )

    def score_stale_listing(batch_by):
        return (
            model.score(deliveries_df, batch_by).filter("id = 1").first()["prediction"]
        )

    assert score_stale_listing(None) == score_stale_listing([]) == 50
    assert score_stale_listing(["drop_date"]) == 300


def test_each_uploaded_file_is_scored_in_row_order_and_gated(
    spark, tmp_path, workspace
):
    valid_rows = [listing(n, **market.make_listing_values(n)) for n in (5, 3, 4, 3)]
    texts = [
        to_csv_text([*valid_rows[:2], listing(9, price="$120"), *valid_rows[2:]]),
        to_csv_text([row | {"price": 360 - row["price"]} for row in valid_rows]),
        to_csv_text([valid_rows[0], listing(7, price=None)]),
        to_csv_text([listing(8, room_type="Tent", price=None), valid_rows[0]]),
        to_csv_text(valid_rows, ["id", "price"]),
    ]
    files = [
        {"file_id": n, "file_name": "a.csv", "file_text": t}
        for n, t in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path / "data", **market.tables(), upload_files=files)
    result_df = score_and_gate_files(
        spark, data_dir, work_dir=workspace.root, settings=FAST_SETTINGS
    )
    rows = to_sorted_tuples(result_df)

    verdicts = (
        ["passed"] * 4 + ["failed"] * 4 + ["bad_values"] * 2 + ["no_predictions"] * 2
    )
    assert [row[-1] for row in rows] == verdicts
    assert [row[1:4] for row in rows[:4]] == [
        (n, r["id"], r["price"]) for n, r in enumerate(valid_rows)
    ]
    assert [row[4] for row in rows[:4]] == [row[4] for row in rows[4:8]]
    predictions_df = parse_prediction_files(workspace.read("prediction_files"))
    assert to_sorted_tuples(
        predictions_df.select("batch_id", "row_no", "prediction")
    ) == [(row[0], row[1], row[4]) for row in rows[:10]]
    gate_report_df = workspace.report("file_gate").read().select("file_id", "passed")
    assert to_sorted_tuples(gate_report_df) == [(0, True), (1, False)]
    quarantined_df = UploadLanding(workspace).quarantine().select("file_id", "problem")
    assert to_sorted_tuples(quarantined_df) == [(0, "bad_number"), (4, "bad_header")]

    options = {
        "model": "models:/price_forest/1",
        "target": "host_id",
        "work_dir": workspace.root,
    }
    host_target_rows = to_sorted_tuples(
        score_and_gate_files(spark, data_dir, **options)
    )
    assert host_target_rows[0][3:] == (7, rows[0][4], "failed")


def test_scoring_jobs_handle_empty_input(spark, empty_data):
    assert score_and_gate_files(spark, empty_data).isEmpty()
    assert batch_score_drops(spark, empty_data).isEmpty()
    assert model_decay_by_week(spark, empty_data).isEmpty()
    assert to_sorted_tuples(evaluate_staged_model(spark, empty_data)) == [
        (0, None, None, None, None)
    ]
    assert [
        row[2:] for row in to_sorted_tuples(score_model_version(spark, empty_data))
    ] == [(0, None, None)] * 2
