"""Tests for multi-stage workflows: stopping on failed checks and resuming from stored outputs."""

from dataclasses import replace

import pytest

from nightrate.jobs.workflows.queries import (
    end_to_end_run,
    resume_after_failed_gate,
    selected_steps_run,
    weekly_retrain,
)
from nightrate.ml.features import build_baseline_preprocessor
from nightrate.ml.price_model import PriceModel
from nightrate.ml.registry import ModelRegistry
from nightrate.ml.tracking import Run
from nightrate.plans.retraining import WeeklyRetraining
from nightrate.plans.stages import StageJournal, RunFailed, run_stages
from nightrate.plans.versioning import get_model_origins
from nightrate.settings import STAGES, ForestSettings
from nightrate.sources.files import read_table
from nightrate.storage.catalog import Catalog
from tests.support import market
from tests.support.by_hand import expected_holdout_size, is_clean
from tests.support.compare import to_dicts, to_sorted_tuples
from tests.support.market import FAST_SETTINGS
from tests.support.stops import stopped_while_writing
from tests.support.tables import FIRST_MONDAY, write_tables

N_RAW = len(market.listings())
N_CLEAN = sum(map(is_clean, market.listings()))
N_TEST = expected_holdout_size(N_CLEAN)


def column(rows, name):
    return [row[name] for row in rows]


def test_end_to_end_run_registers_model_and_passes_gate(spark, market_data, workspace):
    rows = to_dicts(
        end_to_end_run(
            spark, market_data, work_dir=workspace.root, settings=FAST_SETTINGS
        )
    )
    n_trainval = N_CLEAN - N_TEST
    n_val = expected_holdout_size(n_trainval)
    assert column(rows, "stage") == list(STAGES)
    assert column(rows, "n_rows") == [
        N_RAW,
        N_CLEAN,
        n_trainval,
        N_CLEAN,
        n_val,
        None,
        N_TEST,
    ]
    assert column(rows, "passed") == [None, None, None, True, None, None, True]
    assert [row["stage"] for row in rows if row["r2"]] == [STAGES[4], STAGES[6]]

    [report] = to_dicts(workspace.report("gate").read())
    expected = {
        "model_version": 1,
        "r2": rows[-1]["r2"],
        "mae": rows[-1]["mae"],
        "passed": True,
    }
    assert (
        report.items() >= {**expected, "min_r2_gate": 0.5, "max_mae_gate": 40}.items()
    )
    assert (
        StageJournal(workspace).last_registered(FAST_SETTINGS.model_name)
        == "models:/price_forest/1"
    )
    assert to_sorted_tuples(get_model_origins(workspace)) == [
        ("price_forest", 1, "raw:v0")
    ]


def test_failed_data_checks_block_training_across_runs(spark, awkward_data, workspace):
    rows = to_dicts(end_to_end_run(spark, awkward_data, work_dir=workspace.root))
    assert column(rows, "ran") == [True] * 4 + [False] * 3
    assert column(rows, "passed")[3:] == [False, None, None, None]
    with pytest.raises(RunFailed, match="failed its checks"):
        run_stages(workspace, "train_random_forest")
    assert ModelRegistry(workspace).runs.runs().isEmpty()


def test_second_call_resumes_from_stored_outputs(spark, market_data, workspace):
    rows = to_dicts(selected_steps_run(spark, market_data, work_dir=workspace.root))
    n_clean = sum(is_clean(row, min_price=50) for row in market.listings())
    assert [(row["call_no"], row["rows_in"], row["rows_out"]) for row in rows] == [
        (1, N_RAW, N_RAW),
        (1, N_RAW, n_clean),
        (2, n_clean, n_clean - expected_holdout_size(n_clean)),
        (2, n_clean, None),
        *[(None, None, None)] * 3,
    ]
    entries_df = (
        Catalog(workspace).entries().select("dataset_name", "version_no", "parent_tag")
    )
    assert to_sorted_tuples(entries_df) == [
        ("clean", 0, "raw:v0"),
        ("raw", 0, None),
        ("test", 0, "clean:v0"),
        ("trainval", 0, "clean:v0"),
    ]


def test_stage_raises_when_input_is_missing(workspace):
    with pytest.raises(FileNotFoundError, match="clean"):
        run_stages(workspace, "segregate")
    with pytest.raises(ValueError, match="needs a source"):
        run_stages(workspace, "download")


def test_gate_falls_back_to_staging_without_recorded_model_uri(
    spark, market_data, workspace
):
    settings = replace(FAST_SETTINGS, dataset_format="csv")
    source_df = read_table(spark, market_data, "listings")
    run_stages(workspace, "download,basic_cleaning,segregate", source_df, settings)
    with pytest.raises(LookupError, match="Staging"):
        run_stages(workspace, "test_regression_model")

    registry = ModelRegistry(workspace)
    name = settings.model_name
    model = PriceModel.fit(
        workspace.read("clean"), build_baseline_preprocessor(), settings.forest
    )
    registry.transition(
        name, registry.add(Run(name, settings.forest), model), "Staging"
    )
    [gate] = run_stages(workspace, "test_regression_model")
    assert (gate.model_uri, gate.rows_in, gate.passed) == (
        f"models:/{name}/Staging",
        N_TEST,
        True,
    )


def test_retraining_stops_at_first_passing_model(spark, market_data, workspace):
    attempts = [ForestSettings(1, 0), FAST_SETTINGS.forest, ForestSettings(50, 9)]
    result_df = resume_after_failed_gate(
        spark, market_data, attempts=attempts, work_dir=workspace.root
    )
    outcomes_df = result_df.select(
        "attempt", "n_trees", "model_version", "n_test", "passed"
    )
    assert to_sorted_tuples(outcomes_df) == [
        (1, 1, 1, N_TEST, False),
        (2, 6, 2, N_TEST, True),
    ]
    assert result_df.first()["r2"] <= 0

    stages = [entry.stage for entry in StageJournal(workspace).entries()]
    assert stages == [*STAGES[:3], *STAGES[4:], *STAGES[4:]]
    assert workspace.report("gate").read("v0").first()["verdict"] == "failed_both"
    versions_df = ModelRegistry(workspace).versions().select("model_version", "stage")
    assert to_sorted_tuples(versions_df) == [(1, "None"), (2, "Production")]


def test_rerun_after_failed_gate_resumes_at_training(spark, market_data, workspace):
    for forest, should_pass in (
        (ForestSettings(1, 0), False),
        (FAST_SETTINGS.forest, True),
    ):
        result_df = resume_after_failed_gate(
            spark, market_data, attempts=[forest], work_dir=workspace.root
        )
        assert to_sorted_tuples(result_df.select("n_test", "passed")) == [
            (N_TEST, should_pass)
        ]
    stages = [entry.stage for entry in StageJournal(workspace).entries()]
    assert stages == [*STAGES[:3], *STAGES[4:], *STAGES[4:]]


def test_weekly_retraining_skips_invalid_week_and_recovers_from_interrupted_writes(
    spark, market_data, tmp_path, workspace
):
    def run_retraining(data_dir=market_data):
        summary_df = weekly_retrain(
            spark, data_dir, work_dir=workspace.root, settings=FAST_SETTINGS
        )
        return to_dicts(summary_df.orderBy("drop_date"))

    first_week = [
        row for row in market.make_deliveries() if row["drop_date"] == FIRST_MONDAY
    ]
    assert (
        len(run_retraining(write_tables(tmp_path / "first", listing_drops=first_week)))
        == 1
    )
    with stopped_while_writing("weekly_checks"):
        run_retraining()
    with stopped_while_writing("retrained_weeks", after=1):
        run_retraining()
    weeks = run_retraining()
    assert run_retraining() == weeks

    n_clean = len(
        {
            row["id"]
            for row in market.make_deliveries()
            if is_clean(row) and row["id"] < 900
        }
    )
    assert column(weeks, "rows_raw") == [160, 162, 160]
    assert column(weeks, "rows_clean") == [n_clean, n_clean + 2, n_clean]
    assert column(weeks, "checks_passed") == [True, False, True]
    assert column(weeks, "model_version") == [1, None, 2]
    assert column(weeks, "n_test") == [
        expected_holdout_size(n_clean),
        None,
        expected_holdout_size(n_clean),
    ]
    assert column(weeks, "gate_passed") == [True, None, True]
    registry = ModelRegistry(workspace)
    assert registry.versions().count() == registry.runs.runs().count() == 2

    retraining = WeeklyRetraining(workspace, [])
    dates = column(weeks, "drop_date")
    clean_counts_df = retraining.cleaned().groupBy("drop_date").count()
    assert to_sorted_tuples(clean_counts_df) == list(
        zip(dates, column(weeks, "rows_clean"))
    )
    assert to_sorted_tuples(retraining.checks().groupBy("drop_date").count()) == [
        (day, 6) for day in dates
    ]
    gate_report = workspace.report("gate")
    report_df = (
        gate_report.read_parts(gate_report.parts())
        .select("drop_date", "model_version")
        .distinct()
    )
    assert to_sorted_tuples(report_df) == [(dates[0], 1), (dates[2], 2)]


def test_empty_input_trains_no_model(spark, empty_data):
    assert (
        column(to_dicts(end_to_end_run(spark, empty_data)), "n_rows")
        == [0] * 4 + [None] * 3
    )
    assert resume_after_failed_gate(spark, empty_data).isEmpty()
    assert weekly_retrain(spark, empty_data).isEmpty()
