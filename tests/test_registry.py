"""Tests for the persisted model registry."""

import pytest

from nightrate.jobs.registry.queries import (
    promote_model_versions,
    register_model_versions,
    stage_passing_versions,
)
from nightrate.ml.registry import ModelRegistry
from nightrate.schema import MODEL_VERSIONS_SCHEMA
from nightrate.session import records_to_df
from nightrate.sources.files import read_table
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.tables import make_timestamp, write_tables


def version(number, stage, name="flats"):
    return {
        "model_name": name,
        "model_version": number,
        "stage": stage,
        "run_id": f"{name}{number}",
        "source_uri": f"runs:/{name}{number}/model",
    }


@pytest.fixture
def registry(spark, workspace):
    stages = {2: "Production", 9: "Staging", 10: "Staging", 11: "None"}
    rows = [*map(version, stages, stages.values()), version(1, "Production", "huts")]
    registry = ModelRegistry(workspace)
    registry.start_from(records_to_df(spark, rows, MODEL_VERSIONS_SCHEMA))
    return registry


def test_model_uri_resolves_by_version_stage_or_latest(registry):
    def resolve_version(selector):
        row = registry.find(f"models:/flats/{selector}")
        return row and row["model_version"]

    expected = {
        "9": 9,
        "09": 9,
        "Staging": 10,
        "latest": 11,
        "staging": None,
        "3": None,
    }
    assert {selector: resolve_version(selector) for selector in expected} == expected


@pytest.mark.parametrize("uri", ["models:/flats/3", "models:/flats@champion", "flats"])
def test_load_raises_for_unresolvable_uri(registry, uri):
    with pytest.raises(LookupError):
        registry.load(uri)


def test_promotion_archives_previous_version_and_reassigns_alias_in_one_write(
    registry, workspace
):
    registry.transition("huts", 1, "Production", alias="champion")
    registry.transition(
        "flats", 2, "Production", alias="champion", description="the first"
    )
    n_writes = len(workspace.dataset("model_versions").parts())
    registry.transition(
        "flats", 9, "Production", archive_existing=True, alias="champion"
    )

    assert len(workspace.dataset("model_versions").parts()) == n_writes + 1
    assert to_sorted_tuples(
        registry.versions().select("model_version", "stage", "description")
    ) == [
        (1, "Production", None),
        (2, "Archived", "the first"),
        (9, "Production", None),
        (10, "Staging", None),
        (11, "None", None),
    ]
    champions_df = registry.versions().filter("array_contains(aliases, 'champion')")
    assert to_sorted_tuples(champions_df.select("model_version")) == [(1,), (9,)]
    assert registry.find("models:/flats@champion")["model_version"] == 9


def test_rejects_unknown_versions_stages_and_runs(registry):
    with pytest.raises(LookupError):
        registry.transition("flats", 3, "Staging")
    with pytest.raises(ValueError, match="unknown stage"):
        registry.transition("flats", 2, "Live")
    with pytest.raises(LookupError, match="no finished run"):
        registry.register("flats")


def test_registration_is_append_only_and_idempotent(spark, small_data, workspace):
    outcomes_df = register_model_versions(spark, small_data, work_dir=workspace.root)
    registered_df = outcomes_df.filter("outcome = 'registered'").drop("outcome")
    rerun_df = register_model_versions(spark, small_data, work_dir=workspace.root)
    assert rerun_df.filter("outcome = 'registered'").isEmpty()

    before_df = read_table(spark, small_data, "model_versions")
    after_df = ModelRegistry(workspace).versions().select(before_df.columns)
    assert before_df.exceptAll(after_df).isEmpty()
    assert to_sorted_tuples(after_df.exceptAll(before_df).groupBy("stage").count()) == [
        ("None", registered_df.count())
    ]
    assert_same_rows(workspace.report("registrations").read(), registered_df)


def test_passing_version_is_promoted_through_staging_to_production(
    spark, tmp_path, workspace
):
    metrics = [
        {
            "run_id": "flats2",
            "metric_name": name,
            "metric_value": value,
            "logged_at": make_timestamp(),
        }
        for name, value in {"r2": 0.5, "mae": 40.0}.items()
    ]
    versions = [version(1, "Production"), version(2, "None")]
    data_dir = write_tables(
        tmp_path / "data", model_versions=versions, run_metrics=metrics
    )

    def run_and_get_stages(job):
        job(spark, data_dir, work_dir=workspace.root)
        stages_df = ModelRegistry(workspace).versions().select("model_version", "stage")
        return [stage for _, stage in to_sorted_tuples(stages_df)]

    assert run_and_get_stages(stage_passing_versions) == ["Production", "Staging"]
    for job in (promote_model_versions, promote_model_versions, stage_passing_versions):
        assert run_and_get_stages(job) == ["Archived", "Production"]
    champion = ModelRegistry(workspace).find("models:/flats@champion")
    assert (
        champion["description"] == "Passed the release gate with R2 0.50 and MAE 40.0"
    )


def test_staging_skips_superseded_versions_and_reassigns_existing_aliases(
    spark, tmp_path
):
    versions = [
        version(1, "None", "flats"),
        version(2, "Production", "flats"),
        version(1, "Production", "huts"),
        version(2, "None", "huts"),
        version(3, "Archived", "huts"),
    ]
    metrics = [
        {
            "run_id": row["run_id"],
            "metric_name": name,
            "metric_value": 1.0,
            "logged_at": make_timestamp(),
        }
        for row in versions
        for name in ("r2", "mae")
    ]
    notes = [
        row | {"aliases": ["champion"]}
        for row in versions
        if row["stage"] == "Production"
    ]
    tables = {
        "model_versions": versions,
        "run_metrics": metrics,
        "model_version_notes": notes,
    }
    assert to_sorted_tuples(
        stage_passing_versions(spark, write_tables(tmp_path, **tables))
    ) == [
        ("flats", 1, "None", "None", False),
        ("flats", 2, "Production", "Production", True),
        ("huts", 1, "Production", "Production", False),
        ("huts", 2, "None", "Staging", True),
        ("huts", 3, "Archived", "Archived", False),
    ]
