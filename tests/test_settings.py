"""Tests for settings, including TOML and dotted-key overrides."""

import pytest

from nightrate.plans.stages import select_stages
from nightrate.settings import STAGES, ForestSettings, Settings


def test_override_changes_only_specified_keys():
    settings = Settings().override({"cleaning.box.max_latitude": 41.2, "n_terms": 9})
    assert (settings.cleaning.box.max_latitude, settings.n_terms) == (41.2, 9)
    assert (
        settings.override({"cleaning.box.max_latitude": 41.0, "n_terms": 5})
        == Settings()
    )


def test_section_is_validated_after_all_overrides_are_applied():
    settings = Settings().override(
        {"cleaning.min_price": 400, "cleaning.max_price": 900}
    )
    assert settings.cleaning.min_price == 400
    with pytest.raises(ValueError, match="empty"):
        Settings().override({"cleaning.min_price": 400})


@pytest.mark.parametrize("name", ["cleaning.min_prize", "cleaning", "n_terms.more"])
def test_override_rejects_unknown_setting(name):
    with pytest.raises(ValueError, match="unknown setting"):
        Settings().override({name: 1})


def test_settings_from_toml():
    text = 'model_name = "coast"\n[checks]\nknown_groups = ["North", "South"]'
    settings = Settings().with_toml(text)
    assert (settings.model_name, settings.checks.known_groups) == (
        "coast",
        ("North", "South"),
    )


def test_forest_settings_round_trip_through_rf_config():
    forest = ForestSettings(7, 3, 2, "sqrt", 64, 1)
    assert ForestSettings.from_rf_config(forest.as_rf_config()) == forest


def test_settings_unsupported_by_spark_are_translated_or_rejected():
    config = {
        "max_depth": None,
        "min_samples_split": 9,
        "min_samples_leaf": 2,
        "n_jobs": -1,
    }
    forest = ForestSettings.from_rf_config(config)
    assert (forest.max_depth, forest.min_rows_per_leaf) == (30, 5)
    for unsupported_config in (
        {"criterion": "poisson"},
        {"ccp_alpha": 0.1},
        {"max_depth": 31},
    ):
        with pytest.raises(ValueError):
            ForestSettings.from_rf_config(unsupported_config)


def test_oob_score_option_warns_to_use_out_of_bag_job():
    with pytest.warns(UserWarning, match="forest_out_of_bag"):
        assert ForestSettings.from_rf_config({"oob_score": True}) == ForestSettings()


def test_input_tag_defaults_to_latest_output_unless_pinned():
    settings = Settings().override(
        {"outputs.raw.name": "coast", "inputs.baseline": "coast:v0"}
    )
    assert settings.input_tag("raw") == "coast:latest"
    assert settings.input_tag("baseline") == "coast:v0"


def test_select_stages_uses_pipeline_order_and_excludes_gate_by_default():
    assert select_stages("data_check, download,download") == ["download", "data_check"]
    assert select_stages("all") == list(STAGES[:6])
    with pytest.raises(ValueError, match="unknown stages"):
        select_stages("download,clean")
