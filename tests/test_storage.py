"""Tests for table storage, CSV directory reads and materialized intermediate results."""

import math
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from nightrate.session import run_concurrently
from nightrate.sources.files import FORMATS, read_listings
from nightrate.storage.files import Folder
from nightrate.storage.scratch import (
    materialize,
    scratch_scope,
    get_shared_dir,
    materialize_with_stats,
)
from nightrate.storage.tables import UpsertTable
from tests.support.awkward import to_csv_text
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.stops import stopped_while_writing
from tests.support.tables import (
    make_deliveries_df,
    delivery,
    make_df,
    listing,
    make_listings_df,
)


def test_all_dataset_versions_remain_readable(spark, workspace):
    for n_rows in (1, 2, 3):
        workspace.dataset("numbers").publish(spark.range(n_rows), note=n_rows)
    counts = {
        tag: workspace.read(f"numbers{tag}").count()
        for tag in ("", ":latest", ":v0", ":v1")
    }
    assert counts == {"": 3, ":latest": 3, ":v0": 1, ":v1": 2}
    assert workspace.dataset("numbers").version("v1").details == {"note": 2}
    for tag in ("numbers:v3", "numbers:newest", "letters"):
        with pytest.raises(FileNotFoundError):
            workspace.read(tag)


def test_interrupted_write_is_not_visible_to_readers(spark, workspace):
    log = workspace.log("numbers")
    log.append(spark.range(2))
    with stopped_while_writing("numbers"):
        log.append(spark.range(10, 20))
    log.append(spark.range(2, 3))
    assert to_sorted_tuples(log.read()) == [(0,), (1,), (2,)]


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(spark, work_dir):
    table = UpsertTable(spark, work_dir, ["id"], ["week"], max_parts=2)
    expected = {}
    for updates in (
        [(1, 5), (2, 1)],
        [(1, 3), (2, 2)],
        [(3, 0), (1, 4)],
        [(3, 0), (1, 6)],
    ):
        table.merge(make_df(spark, "id int, week int", updates))
        expected |= {key: max(week, expected.get(key, week)) for key, week in updates}
        assert to_sorted_tuples(table.read()) == sorted(expected.items())
    assert [part.details["complete"] for part in table.parts()] == [
        True,
        False,
        True,
        False,
    ]


def test_compaction_deletes_only_unreferenced_parts_from_current_run(spark, work_dir):
    def merge(table, week):
        table.merge(make_df(spark, "id int, week int", [(1, week)]))

    previous_run_table, table = (
        UpsertTable(spark, work_dir, ["id"], ["week"], 1) for _ in range(2)
    )
    merge(previous_run_table, 0)
    merge(table, 1)
    snapshot_df = table.read()
    merge(table, 2)
    merge(table, 3)
    parts_exist = [Path(table.location(part)).exists() for part in table.parts()]
    assert parts_exist == [True, True, False, True]
    assert to_sorted_tuples(snapshot_df) + to_sorted_tuples(table.read()) == [
        (1, 1),
        (1, 3),
    ]


@pytest.mark.parametrize("file_format", FORMATS)
def test_all_formats_round_trip_strings_numbers_and_timestamps(
    spark, workspace, file_format
):
    titles = [' say "when", \\ then\n\tgo ', '\\"', "#first", "🌿 安静", '"', " ", None]
    rows = [
        delivery(n, hours=1 / 7, name=name, price=math.pi**n)
        for n, name in enumerate(titles)
    ]
    deliveries_df = make_deliveries_df(spark, rows)
    published = workspace.dataset("export", file_format, ["drop_date"]).publish(
        deliveries_df
    )
    assert_same_rows(published.read(), deliveries_df)


def test_reads_listings_from_csv_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not,a,table")
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        read_listings(spark, str(tmp_path))

    (tmp_path / "a.csv").write_text(to_csv_text([listing(1, name='A "flat",\nreally')]))
    (tmp_path / "b.csv").write_text(
        to_csv_text([listing(2, name="NA", price="n/a", host_id=7.0)])
    )
    expected = [listing(1, name='A "flat",\nreally'), listing(2, name=None, price=None)]
    assert_same_rows(
        read_listings(spark, str(tmp_path)), make_listings_df(spark, expected)
    )


def test_read_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text(to_csv_text([listing(1, price="$120")]))
    with pytest.raises(PySparkException, match=r"price is not of type double: \$120"):
        read_listings(spark, str(tmp_path)).collect()


def test_create_json_does_not_overwrite_existing_file(spark, work_dir):
    folder = Folder(spark, work_dir)
    folder.create_json("note.json", {"first": True})
    with pytest.raises(FileExistsError):
        folder.create_json("note.json", {"first": False})
    assert (folder.names(), folder.read_json("note.json")) == (
        ["note.json"],
        {"first": True},
    )


def test_materialize_writes_files_to_shared_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files
    assert all(get_shared_dir(spark).removeprefix("file:") in file for file in files)


def test_materialized_result_reports_row_count_and_can_be_discarded(spark):
    result = materialize_with_stats(
        spark.range(0, 1_000_000, 1, 4).selectExpr("0 AS compressible")
    )
    assert result.n_rows == 1_000_000 and result.rows.rdd.getNumPartitions() > 1
    assert materialize_with_stats(spark.range(10).filter("id < 0")).n_rows == 0
    result.discard()
    assert not Folder(spark, result.folder.path).exists()


def test_scratch_scope_cleans_up_only_its_own_results_across_threads(spark):
    unscoped = materialize_with_stats(spark.range(1))
    with scratch_scope():
        scoped = run_concurrently(
            spark,
            lambda: materialize_with_stats(spark.range(2)),
            lambda: materialize_with_stats(spark.range(3)),
        )
    dirs_exist = [
        Folder(spark, result.folder.path).exists() for result in (unscoped, *scoped)
    ]
    assert dirs_exist == [True, False, False]
