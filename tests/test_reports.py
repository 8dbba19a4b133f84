"""Tests for the reports and other side outputs that jobs write to their work directory."""

import json
from pathlib import Path

import pytest

from nightrate.jobs.cleaning.queries import (
    basic_cleaning,
    clean_latest_uploads,
    cleaning_funnel,
    strict_cleaning,
)
from nightrate.jobs.features.queries import days_since_last_review
from nightrate.jobs.profiling.queries import eda_session
from nightrate.jobs.registry.queries import metrics_log_gate
from nightrate.jobs.scoring.queries import (
    keyed_prediction_metrics,
    prediction_file_gate,
    prediction_file_read,
)
from nightrate.ml.tracking import RunStore
from nightrate.operators.cleaning import clean, clean_strictly
from nightrate.settings import Settings
from tests.support.awkward import to_csv_text
from tests.support.compare import assert_same_rows, to_dicts, to_sorted_tuples
from tests.support.tables import (
    delivery,
    listing,
    make_listings_df,
    make_timestamp,
    write_tables,
)


def read_json_records(report):
    files = Path(report.location(report.version())).glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_clean_dataset_records_row_counts_price_range_and_bounding_box(
    spark, tmp_path, workspace
):
    rows = [listing(1), listing(2, price=20.0), listing(3, latitude=41.1)]
    data_dir = write_tables(tmp_path / "data", listings=rows)
    settings = Settings().override({"cleaning.min_price": 50})
    cleaned_df = basic_cleaning(
        spark, data_dir, work_dir=workspace.root, settings=settings
    )

    assert_same_rows(workspace.read("clean"), cleaned_df)
    version = workspace.dataset("clean").version()
    counts = {"rows_raw": 3, "rows_price_filtered": 2, "rows_bbox_filtered": 1}
    assert version.file_format == "csv"
    assert (
        version.details.items()
        >= {**counts, "min_price": 50, "max_latitude": 41}.items()
    )


def test_cleaning_requires_filter_columns_but_not_dropped_columns(spark):
    listings_df = make_listings_df(spark, [listing(1)])
    with pytest.raises(ValueError, match="missing columns: longitude"):
        clean(listings_df.drop("longitude"))
    assert len(clean_strictly(listings_df.drop("host_name")).columns) == 13


def test_strict_cleaning_writes_same_rows_in_both_formats(
    spark, market_data, workspace
):
    strict_cleaning(spark, market_data, work_dir=workspace.root)
    assert_same_rows(workspace.read("strict_csv"), workspace.read("strict"))


def test_funnel_log_appends_one_record_per_week(spark, market_data, workspace):
    for _ in range(2):
        cleaning_funnel(spark, market_data, work_dir=workspace.root)
    log_df = workspace.log("cleaning_funnel").read()
    assert (
        to_sorted_tuples(log_df.select("max_price", "min_longitude"))
        == [(350.0, -74.25)] * 6
    )


def test_cleaned_uploads_become_new_dataset_versions(spark, tmp_path, workspace):
    def make_raw_version(artifact_id, name):
        return {
            "artifact_id": artifact_id,
            "dataset_name": name,
            "version_no": 0,
            "kind": "raw_data",
        }

    def make_upload(file_id, text):
        return {
            "file_id": file_id,
            "artifact_id": file_id,
            "file_name": "a.csv",
            "file_text": text,
        }

    reordered_columns = ["latitude", "price", "id", "longitude"]
    files = [
        make_upload(
            1, to_csv_text([listing(7), listing(8, price=5.0)], reordered_columns)
        ),
        make_upload(2, to_csv_text([listing(9)], ["id", "price"])),
    ]
    catalog = [make_raw_version(1, "coast"), make_raw_version(2, "hills")]
    data_dir = write_tables(
        tmp_path / "data", dataset_versions=catalog, upload_files=files
    )
    for _ in range(2):
        clean_latest_uploads(spark, data_dir, work_dir=workspace.root)

    versions_df = workspace.log("dataset_versions").read()
    lineage_df = versions_df.select(
        "artifact_id", "dataset_name", "version_no", "parent_id", "rows_raw"
    )
    assert to_sorted_tuples(lineage_df) == [
        (3, "clean_coast", 0, 1, 2),
        (4, "clean_coast", 1, 1, 2),
    ]
    written_df = spark.read.csv(versions_df.first()["path"], header=True)
    assert to_sorted_tuples(written_df.select("id", "name", "price")) == [
        ("7", None, "100.0")
    ]
    assert workspace.read("clean_uploads").count() == 1


def test_eda_session_writes_statistics_preview_and_fixed_dataset(
    spark, market_data, workspace
):
    eda_session(spark, market_data, work_dir=workspace.root)
    assert len(read_json_records(workspace.report("raw_statistics"))) == 10
    assert [
        row["id"] for row in read_json_records(workspace.report("raw_preview"))
    ] == [0, 1, 2, 3, 4]
    assert dict(workspace.read("fixed").dtypes)["last_review"] == "date"


def test_counts_unparseable_review_dates(spark, tmp_path, workspace):
    date_strings = ["2024-01-31", "2024-02-31", "", None]
    rows = [
        delivery(listing_id, last_review=text)
        for listing_id, text in enumerate(date_strings)
    ]
    data_dir = write_tables(tmp_path / "data", listing_drops=rows)
    days_since_last_review(spark, data_dir, work_dir=workspace.root)
    records = read_json_records(workspace.report("unreadable_reviews"))
    assert records == [{"drop_date": "2025-01-06", "n_unreadable": 2}]


def test_writes_gate_record_for_every_run(spark, awkward_data, workspace):
    runs = to_dicts(metrics_log_gate(spark, awkward_data, work_dir=workspace.root))
    records = {
        record["run_id"]: record
        for record in read_json_records(workspace.report("run_gate"))
    }
    assert len(records) == len(runs)
    for run in runs:
        del run["rmse"]
        gate_fields = {
            "min_r2_gate": 0.5,
            "max_mae_gate": 40.0,
            "passed": run["verdict"] == "passed",
        }
        assert records[run["run_id"]] == run | gate_fields


def test_reports_metrics_or_parse_errors_for_prediction_files(
    spark, tmp_path, workspace
):
    # The second and third files are intentionally malformed.
    texts = ['{"predictions": [1, 5]}', "a,b\n1,2", " "]
    files = [
        {"batch_id": n, "written_at": make_timestamp(), "file_text": t}
        for n, t in enumerate(texts)
    ]
    holdout = [
        {"batch_id": n, "row_no": row, "id": 4 * row}
        for n in range(3)
        for row in (0, 1)
    ]
    data_dir = write_tables(
        tmp_path / "data", prediction_files=files, holdout_rows=holdout
    )

    prediction_file_read(spark, data_dir, work_dir=workspace.root)
    unreadable_df = workspace.report("unreadable_predictions").read()
    assert to_sorted_tuples(unreadable_df) == [(1, "bad_format"), (2, "no_predictions")]

    strict_settings = Settings().override({"gate.max_mae": 0.5})
    prediction_file_gate(
        spark, data_dir, target="id", work_dir=workspace.root, settings=strict_settings
    )
    [record] = read_json_records(workspace.report("batch_gate"))
    assert (record["r2"], record["mae"], record["verdict"]) == (0.75, 1.0, "failed_mae")


def test_version_metrics_logging_is_idempotent(spark, awkward_data, workspace):
    for _ in range(2):
        metrics_df = keyed_prediction_metrics(
            spark, awkward_data, work_dir=workspace.root
        )
    assert (
        RunStore(workspace).metrics().count()
        == 3 * metrics_df.filter("n_pairs > 0").count()
        > 0
    )
