"""Tests for exactly-once ingestion of uploads and deliveries across reruns and failures."""

import pytest

from nightrate.jobs.ingest.queries import csv_round_trip, listing_upsert
from nightrate.plans.landing import DeliveryHistory, UploadLanding, current_listings
from nightrate.sources.uploads import read_upload_folder
from tests.support.awkward import to_csv_text
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.stops import stopped_while_writing
from tests.support.tables import make_deliveries_df, delivery, listing, write_tables


def test_ingests_uploads_once_and_quarantines_malformed_input(
    spark, tmp_path, workspace
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    landing = UploadLanding(workspace)

    (inbox / "notes.txt").write_text("no table")
    with pytest.raises(FileNotFoundError):
        landing.ingest(read_upload_folder(spark, str(inbox)))

    # The malformed records are synthetic test data.
    (inbox / "a.csv").write_text(
        to_csv_text([listing(1), listing(2, price="two")]) + "3,short\n"
    )
    landing.ingest(read_upload_folder(spark, str(inbox)))
    (inbox / "b.csv").write_text(to_csv_text([listing(1), listing(4)]))
    (inbox / "c.csv").write_text("id,cost\n5,80\n")
    for _ in range(2):
        landing.ingest(read_upload_folder(spark, str(inbox)))

    assert to_sorted_tuples(landing.listings().select("id")) == [(1,), (1,), (4,)]
    assert to_sorted_tuples(
        landing.quarantine().select("problem", "record_no", "record_text")
    ) == [
        ("bad_header", 0, None),
        ("bad_length", 3, "3,short"),
        ("bad_number", 2, to_csv_text([listing(2, price="two")]).splitlines()[1]),
        ("not_csv", 0, None),
    ]


@pytest.mark.parametrize("stopped_table", ["delivery_history", "load_ledger"])
def test_interrupted_load_does_not_lose_or_duplicate_rows(
    spark, workspace, stopped_table
):
    first_load = [delivery(1), delivery(1), delivery(2)]
    late_delivery = delivery(3, week=0, hours=170)
    both_loads_df = make_deliveries_df(
        spark, [*first_load, late_delivery, delivery(1, week=1)]
    )
    history = DeliveryHistory(workspace)

    history.load(make_deliveries_df(spark, first_load))
    with stopped_while_writing(stopped_table):
        history.load(both_loads_df)
    for _ in range(2):
        history.load(both_loads_df)

    assert_same_rows(history.rows(), both_loads_df.distinct())
    assert [row[2:] for row in to_sorted_tuples(history.ledger())] == [
        (3, 2, 2),
        (1, 1, 3),
        (1, 1, 1),
    ]


def test_interrupted_upsert_preserves_existing_listings_and_can_be_retried(
    spark, tmp_path, workspace
):
    def run_upsert(dir_name, deliveries):
        snapshot = [listing(1), listing(2)]
        data_dir = write_tables(
            tmp_path / dir_name, listings=snapshot, listing_drops=deliveries
        )
        current_df = listing_upsert(spark, data_dir, work_dir=workspace.root)
        return to_sorted_tuples(current_df.select("id", "price"))

    committed_rows = run_upsert("newer", [delivery(1, week=1, price=None)])
    older_week = [delivery(1, week=0, hours=900, price=50.0), delivery(3, price=70.0)]
    with stopped_while_writing("current_listings"):
        run_upsert("stopped", older_week)
    assert (
        to_sorted_tuples(current_listings(workspace).read().select("id", "price"))
        == committed_rows
    )
    assert run_upsert("older", older_week) == [(1, None), (2, 100.0), (3, 70.0)]


def test_export_ignores_non_csv_files_and_round_trips_twice(
    spark, awkward_data, workspace
):
    first_df = csv_round_trip(spark, awkward_data, work_dir=workspace.root)
    export = workspace.dataset("weekly_export")
    with open(
        f"{export.location(export.version())}/drop_date=2025-01-06/notes.txt", "w"
    ) as notes:
        notes.write("no,table\n")
    second_df = (
        workspace.dataset("again", "csv", ["drop_date"]).publish(export.read()).read()
    )
    assert_same_rows(second_df, first_df)
