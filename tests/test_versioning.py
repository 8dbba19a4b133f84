"""Tests for tagged dataset versions: version metadata, stage inputs and model lineage."""

import math
from dataclasses import replace
from datetime import timedelta

import pytest

from nightrate.jobs.workflows.queries import (
    PUBLISH_SETTINGS,
    publish_dataset_versions,
    retrain_from_tags,
)
from nightrate.ml.tracking import RunStore
from nightrate.operators.catalog import trace_lineage
from nightrate.plans.stages import RunFailed, run_stages
from nightrate.schema import LISTINGS_SCHEMA
from nightrate.storage.catalog import Catalog
from nightrate.storage.files import Folder
from nightrate.storage.workspace import Workspace
from tests.support import market
from tests.support.compare import to_dicts, to_sorted_tuples
from tests.support.tables import (
    FIRST_MONDAY,
    delivery,
    listing,
    make_listings_df,
    write_tables,
)

SECOND_MONDAY = FIRST_MONDAY + timedelta(weeks=1)


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Publish a snapshot with 35 clean listings, a week with an unknown group and a normal week."""
    snapshot = [listing(n, **market.make_listing_values(n)) for n in range(35)] + [
        listing(99, price=None)
    ]
    anomalous_week = [
        delivery(1, price=1.0),
        *[delivery(1, hours=400, neighbourhood_group="Moon")] * 2,
    ]
    normal_week = [
        delivery(n, week=1, **market.make_listing_values(n)) for n in range(30)
    ]
    base_dir = tmp_path_factory.mktemp("published")
    data_dir = write_tables(
        base_dir, listings=snapshot, listing_drops=normal_week + anomalous_week
    )
    workspace = Workspace(spark, base_dir / "work")
    entries = to_sorted_tuples(
        publish_dataset_versions(spark, data_dir, work_dir=workspace.root)
    )
    return data_dir, workspace, entries


def test_versions_record_kind_parent_row_count_and_week(spark, published):
    data_dir, workspace, entries = published
    assert [entry[:3] + entry[4:] for entry in entries] == [
        ("clean_sample.csv", 0, "clean_data", "sample.csv:v0", 35, None),
        ("clean_sample.csv", 1, "clean_data", "sample.csv:v1", 1, FIRST_MONDAY),
        ("clean_sample.csv", 2, "clean_data", "sample.csv:v2", 30, SECOND_MONDAY),
        ("sample.csv", 0, "raw_data", None, 36, None),
        ("sample.csv", 1, "raw_data", None, 1, FIRST_MONDAY),
        ("sample.csv", 2, "raw_data", None, 30, SECOND_MONDAY),
        ("test_data.csv", 0, "test_data", "clean_sample.csv:v0", 7, None),
        ("test_data.csv", 1, "test_data", "clean_sample.csv:v1", 1, FIRST_MONDAY),
        ("test_data.csv", 2, "test_data", "clean_sample.csv:v2", 6, SECOND_MONDAY),
        ("trainval_data.csv", 0, "split_data", "clean_sample.csv:v0", 28, None),
        ("trainval_data.csv", 1, "split_data", "clean_sample.csv:v1", 0, FIRST_MONDAY),
        (
            "trainval_data.csv",
            2,
            "split_data",
            "clean_sample.csv:v2",
            24,
            SECOND_MONDAY,
        ),
        ("upmarket.csv", 0, "trial_data", "sample.csv:v0", 26, None),
    ]
    assert entries[-1][3] == "From 50 a night"
    assert workspace.read("sample.csv:v0").count() == 36
    lineage_df = (
        trace_lineage(Catalog(workspace).entries())
        .select("status", "origin_kind")
        .distinct()
    )
    assert to_sorted_tuples(lineage_df) == [("complete", "raw_data")]
    assert (
        to_sorted_tuples(
            publish_dataset_versions(spark, data_dir, work_dir=workspace.root)
        )
        == entries
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_raw_version_stores_one_week_in_its_own_directory(
    spark, tmp_path, workspace, file_format
):
    null_fields = {"name": None, "price": None, "neighbourhood_group": None}
    first_week = [
        delivery(1, price=1.0),
        *[delivery(1, hours=400)] * 2,
        delivery(2, **null_fields),
    ]
    second_week = [
        delivery(3, week=1, id=None, price=1.0),
        delivery(3, week=1, hours=9, id=None),
    ]
    data_dir = write_tables(tmp_path / "data", listing_drops=second_week + first_week)
    settings = replace(PUBLISH_SETTINGS, dataset_format=file_format)
    publish_dataset_versions(
        spark, data_dir, work_dir=workspace.root, settings=settings
    )

    raw_dataset = workspace.dataset("sample.csv")
    assert [part.n_rows for part in raw_dataset.parts()] == [0, 2, 1]
    assert to_dicts(raw_dataset.read("v1").orderBy("id")) == [
        listing(1),
        listing(2, **null_fields),
    ]
    assert to_dicts(raw_dataset.read("v2")) == [listing(3, id=None)]
    assert raw_dataset.read("v2").schema == LISTINGS_SCHEMA
    assert set(Folder(spark, raw_dataset.path).names()) == {
        "notes",
        *(p.folder for p in raw_dataset.parts()),
    }


def test_rows_with_null_drop_date_are_excluded_from_weekly_versions(spark, tmp_path):
    data_dir = write_tables(tmp_path, listing_drops=[delivery(1) | {"drop_date": None}])
    raw_versions_df = publish_dataset_versions(spark, data_dir).filter(
        "kind = 'raw_data'"
    )
    assert to_sorted_tuples(
        raw_versions_df.select("version_no", "n_rows", "drop_date")
    ) == [(0, 0, None), (1, 0, None)]


def test_retraining_reads_requested_versions_and_records_lineage(spark, published):
    data_dir, workspace, entries = published
    settings = replace(
        PUBLISH_SETTINGS, forest=replace(market.FAST_SETTINGS.forest, max_features=1.0)
    )
    result_df = retrain_from_tags(
        spark,
        data_dir,
        aliases=["latest", "v1", "v0"],
        work_dir=workspace.root,
        settings=settings,
    )
    assert to_sorted_tuples(result_df.drop("kl", "r2", "mae")) == [
        ("latest", 2, 30, 30 / 36, True, 1, "sample.csv:v2", 6, True),
        ("v0", 0, 35, 35 / 36, True, 2, "sample.csv:v0", 7, True),
        ("v1", 1, 1, 1 / 36, False, None, None, None, None),
    ]
    assert {row["requested"]: row["kl"] for row in to_dicts(result_df)}[
        "v1"
    ] == math.inf
    runs_df = (
        RunStore(workspace).runs().select("input_tag", "input_version", "stratify_by")
    )
    assert to_sorted_tuples(runs_df) == [
        ("trainval_data.csv:latest", "trainval_data.csv:v2", "neighbourhood_group"),
        ("trainval_data.csv:v0", "trainval_data.csv:v0", "neighbourhood_group"),
    ]
    assert Catalog(workspace).entries().count() == len(entries)


def test_data_check_supports_pinned_baseline_version(spark, workspace):
    for n_rows in (100, 10):
        source_df = make_listings_df(spark, map(listing, range(n_rows)))
        run_stages(workspace, "download,basic_cleaning,data_check", source_df)
    with pytest.raises(RunFailed, match="data_check"):
        run_stages(workspace, "data_check", overrides={"inputs.baseline": "raw:v0"})
    metadata = workspace.report("data_check").version().details
    assert metadata == {"passed": False, "data": "clean:v1", "baseline": "raw:v0"}


def test_unknown_tag_raises_and_publishes_nothing(spark, workspace):
    assert Catalog(workspace).entries().isEmpty()
    run_stages(workspace, "download", make_listings_df(spark, [listing(1)]))
    with pytest.raises(FileNotFoundError, match="v7"):
        run_stages(workspace, "basic_cleaning", overrides={"inputs.raw": "raw:v7"})
    assert to_sorted_tuples(Catalog(workspace).entries().select("dataset_name")) == [
        ("raw",)
    ]


def test_empty_snapshot_is_published_but_skips_training(spark, empty_data):
    assert to_sorted_tuples(retrain_from_tags(spark, empty_data)) == [
        (alias, 0, 0, None, None, False, *[None] * 6) for alias in ("latest", "v0")
    ]
