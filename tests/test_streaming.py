"""Tests that streams match batch results for any micro-batching and resume from checkpoints."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from nightrate.ml.registry import ModelRegistry
from nightrate.operators.cleaning import clean
from nightrate.sources.files import read_table
from nightrate.storage.workspace import Workspace
from nightrate.streaming import flows, queries
from nightrate.streaming.feeds import read_parquet_stream
from tests.support.by_hand import compute_r2_and_mae
from tests.support.compare import assert_same_rows, to_dicts
from tests.support.market import FAST_SETTINGS
from tests.support.tables import delivery, write_tables

# Maps each job to (flow class, source table, whether it also needs the snapshot).
FLOWS = {
    queries.stream_csv_ingest: (flows.UploadIngest, "upload_files", False),
    queries.stream_clean_drops: (flows.DeliveryCleaning, "listing_drops", False),
    queries.stream_listing_upsert: (flows.ListingUpsert, "listing_drops", False),
    queries.stream_drift_monitor: (flows.DriftMonitor, "listing_drops", True),
    queries.stream_prediction_error: (
        flows.PredictionErrorTracker,
        "prediction_log",
        True,
    ),
}


def commits(flow):
    return sorted(
        Path(flow.checkpoint, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )


def run_with_a_crash(spark, flow, data_dir, table_name, input_dir):
    """Stream a shuffled table in two halves, deleting the first commit to simulate a crash."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
    input_dir.mkdir()

    def run_batch(batch_index):
        pq.write_table(
            table.take(shuffled_indices[batch_index::2]),
            input_dir / f"{batch_index}.parquet",
        )
        return flow.run(
            read_parquet_stream(
                spark, str(input_dir), read_table(spark, data_dir, table_name).schema
            )
        )

    run_batch(0)
    [commit] = commits(flow)
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)
    return run_batch(1)


def add_files_incrementally(data_dir, table_name, target_dir):
    """Copy a data directory, yielding the copy's path after each file is added to the given table."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    shutil.copytree(
        data_dir, target_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    (target_dir / f"{table_name}.parquet").mkdir()
    for part_index in (2, 0, 3, 1):
        rows = table.take(list(range(part_index, len(table), 4)))
        pq.write_table(
            rows, target_dir / f"{table_name}.parquet" / f"part {part_index}.parquet"
        )
        yield str(target_dir)


def test_rows_are_scored_exactly_once_as_files_arrive(
    spark, market_data, tmp_path, work_dir
):
    for data_dir in add_files_incrementally(
        market_data, "listing_drops", tmp_path / "data"
    ):
        scored_df = queries.stream_score_drops(
            spark, data_dir, work_dir=work_dir, settings=FAST_SETTINGS
        )
        deliveries_df = clean(read_table(spark, data_dir, "listing_drops"))
        assert_same_rows(
            scored_df.select("id", "drop_date"), deliveries_df.select("id", "drop_date")
        )


def test_rewritten_source_file_raises_error(spark, tmp_path, work_dir):
    def run_upsert(n_rows):
        data_dir = write_tables(
            tmp_path / "data", listing_drops=list(map(delivery, range(n_rows)))
        )
        return queries.stream_listing_upsert(spark, data_dir, work_dir=work_dir)

    assert run_upsert(1).count() == 1
    with pytest.raises(ValueError, match="has changed"):
        run_upsert(50)


def test_replay_uses_multiple_micro_batches_and_is_idempotent(
    spark, market_data, workspace
):
    monitor = flows.DriftMonitor(workspace, read_table(spark, market_data, "listings"))
    for _ in range(2):
        queries.stream_drift_monitor(spark, market_data, work_dir=workspace.root)
        assert len(commits(monitor)) == len(monitor.table.parts()) == 3


def test_streaming_predictions_match_batch_scoring(
    spark, market_data, tmp_path, workspace
):
    result_df = queries.stream_score_drops(
        spark, market_data, work_dir=workspace.root, settings=FAST_SETTINGS
    )
    model = ModelRegistry(workspace).load("models:/price_forest/Production").model
    deliveries_df = clean(read_table(spark, market_data, "listing_drops"))
    expected_df = model.score(deliveries_df, batch_by=None).select(result_df.columns)
    assert_same_rows(result_df, expected_df)
    assert compute_r2_and_mae(to_dicts(result_df))[0] > 0.8

    flow = flows.DeliveryScoring(Workspace(spark, tmp_path / "other"), model)
    resumed_df = run_with_a_crash(
        spark, flow, market_data, "listing_drops", tmp_path / "inbox"
    )
    assert_same_rows(resumed_df, expected_df)


def test_empty_stream_produces_no_predictions(spark, empty_data):
    assert queries.stream_score_drops(spark, empty_data).isEmpty()
