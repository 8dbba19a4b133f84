"""Check physical plans for scalability: pushdown, column pruning, shuffles and skew handling."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from nightrate.jobs.cleaning.queries import basic_cleaning, clean_latest_uploads
from nightrate.jobs.features.queries import feature_matrix
from nightrate.jobs.ingest.queries import csv_header_check
from nightrate.jobs.profiling.queries import host_price_profile, typical_price_baseline
from nightrate.jobs.scoring.queries import batch_score_drops
from nightrate.jobs.splitting.queries import three_way_split
from nightrate.jobs.validation.queries import weekly_check_report
from nightrate.jobs.workflows.queries import publish_dataset_versions
from nightrate.ml.encoders import Encoder
from nightrate.ml.features import Preprocessor
from nightrate.ml.price_model import PriceModel
from nightrate.operators.cleaning import clean
from nightrate.operators.groups import join_group_stats, get_latest_per_key
from nightrate.operators.metrics import (
    compare_versions,
    compute_error_by_segment,
    compute_error_by_version,
)
from nightrate.operators.ordering import with_row_index, with_running_aggregates
from nightrate.operators.registry import (
    resolve_model_uris,
    get_staging_production_pairs,
)
from nightrate.settings import ForestSettings
from nightrate.sources.files import read_table
from nightrate.sources.uploads import parse_uploads
from nightrate.streaming.queries import stream_clean_drops, stream_prediction_error
from tests.support.awkward import to_csv_text
from tests.support.market import FAST_SETTINGS
from tests.support.tables import delivery, make_df, listing, write_tables

N_ROWS = 30_000


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        plans.append(explain(df._jdf.queryExecution(), "formatted"))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_cleaning_filters_are_pushed_down(spark, small_data, plan_of):
    [filters] = re.findall(
        "PushedFilters: .*", plan_of(basic_cleaning(spark, small_data))
    )
    assert (
        "GreaterThanOrEqual(price,10.0)" in filters
        and "LessThanOrEqual(latitude,41.0)" in filters
    )


def test_weekly_checks_read_five_columns_in_one_scan(spark, small_data, plan_of):
    [read_schema] = re.findall(
        "ReadSchema: (.*)", plan_of(weekly_check_report(spark, small_data))
    )
    assert read_schema.count(":") == 5


@pytest.mark.parametrize("job", [feature_matrix, three_way_split, csv_header_check])
def test_row_level_jobs_avoid_shuffles_sorts_and_python_udfs(
    spark, small_data, plan_of, job
):
    plan = plan_of(job(spark, small_data))
    assert count_plan_nodes(plan, "Scan") >= 1
    assert count_plan_nodes(plan, "Exchange") == count_plan_nodes(plan, "Sort") == 0
    assert "Python" not in plan


def test_scoring_reads_only_model_input_columns(spark, market_data, plan_of):
    listings_df = clean(read_table(spark, market_data, "listings"))
    model = PriceModel.fit(
        listings_df, Preprocessor([Encoder("latitude")]), ForestSettings(1, 0)
    )
    predictions_df = model.score(
        read_table(spark, market_data, "listing_drops")
    ).select("prediction")
    assert re.findall("ReadSchema: (.*)", plan_of(predictions_df)) == [
        "struct<latitude:double>"
    ]


def test_uploads_are_parsed_in_one_scan(spark, small_data, plan_of, written_plans):
    plan = plan_of(parse_uploads(read_table(spark, small_data, "upload_files")))
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        0,
    )
    clean_latest_uploads(spark, small_data)
    assert len(re.findall("ReadSchema: .*file_text", "".join(written_plans))) == 1


def test_raw_weekly_data_is_published_without_intermediate_copy(
    spark, tmp_path, written_plans
):
    deliveries = [delivery(1, week=week) for week in range(2)]
    publish_dataset_versions(spark, write_tables(tmp_path, listing_drops=deliveries))
    scan_locations = re.findall(
        r"Location: (.*)\n(?:.+\n)*?ReadSchema: .*host_name", "".join(written_plans)
    )
    assert (
        len([location for location in scan_locations if "listing_drops" in location])
        == 1
    )
    assert not [
        location for location in scan_locations if "nightrate-scratch" in location
    ]


def test_batch_scoring_does_not_shuffle_name_column(spark, market_data, written_plans):
    batch_score_drops(spark, market_data, settings=FAST_SETTINGS)
    delivery_plans = [plan for plan in written_plans if "listing_drops" in plan]
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", "".join(delivery_plans))
    assert len(delivery_plans) == 2 and shuffle_inputs
    assert not [columns for columns in shuffle_inputs if "name#" in columns]


def test_typical_price_baseline_avoids_nested_loop_joins_and_shuffles(
    spark, small_data, many_tasks, plan_of
):
    plan = plan_of(typical_price_baseline(spark, small_data))
    assert "NestedLoop" not in plan and count_plan_nodes(plan, "Exchange") == 0


def test_host_profile_scans_deliveries_once(spark, small_data, plan_of, written_plans):
    final_plan = plan_of(host_price_profile(spark, small_data))
    assert (
        len(
            re.findall(
                "Location: .*listing_drops", "".join([*written_plans, final_plan])
            )
        )
        == 1
    )


@pytest.mark.parametrize("job", [stream_clean_drops, stream_prediction_error])
def test_stream_partially_deduplicates_before_shuffle(
    spark, small_data, written_plans, job
):
    job(spark, small_data)
    micro_batch_plans = [plan for plan in written_plans if "Scan ExistingRDD" in plan]
    assert len(micro_batch_plans) > 1
    for plan in micro_batch_plans:
        assert count_plan_nodes(plan, "Exchange") == 1
        assert re.search(r"Exchange \(\d+\)\n.*HashAggregate", plan)


def test_latest_per_key_applies_partial_window_limit_before_shuffle(spark, plan_of):
    df = spark.range(N_ROWS).withColumn("key", F.col("id") % 2)
    assert re.search(
        r"row_number\(\), 1, Partial", plan_of(get_latest_per_key(df, ["key"], ["id"]))
    )


def test_row_index_splits_large_group_across_partitions(spark, many_tasks):
    df = spark.range(N_ROWS).withColumn("key", F.lit("hot"))
    indexed_df = with_row_index(df, ["key"], ["id"], "position")
    partition_counts_df = indexed_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.expr("id = position"))
    )
    n_correct = [row[1] for row in partition_counts_df.collect()]
    assert sum(n_correct) == N_ROWS and max(n_correct) < 0.6 * N_ROWS


def test_single_slice_aggregates_match_multi_slice_without_join(spark, plan_of):
    key = F.nullif(F.col("id") % 3, F.lit(0))
    value = F.nullif(F.col("id") % 7, F.lit(0))
    df = spark.range(60).withColumn("key", key)
    aggregates = {"sum": value}, {"most": value}, {"total": value}
    single_slice_df = with_running_aggregates(df, ["key"], ["id"], *aggregates)
    multi_slice_df = with_running_aggregates(
        df, ["key"], ["id"], *aggregates, slice_no=F.floor(F.col("id") / 10)
    )
    plan = plan_of(single_slice_df)
    assert "Join" not in plan and count_plan_nodes(plan, "Exchange") == 1
    assert single_slice_df.dtypes == multi_slice_df.dtypes
    assert sorted(single_slice_df.collect()) == sorted(multi_slice_df.collect())


def test_large_upload_is_parsed_across_partitions(spark, many_tasks):
    header, record = to_csv_text([listing(1)]).splitlines(keepends=True)
    upload = (1, "large.csv", header + record * 80_000)
    files_df = make_df(
        spark, "file_id bigint, file_name string, file_text string", [upload]
    )
    parsed_df = parse_uploads(files_df, share_out=True)
    validity_df = parsed_df.selectExpr("record_no > 0 AND isnull(problem) AS ok")
    partition_counts_df = validity_df.groupBy(F.spark_partition_id()).agg(
        F.count_if("ok").alias("count")
    )
    n_parsed = [row["count"] for row in partition_counts_df.collect()]
    assert sum(n_parsed) == 80_000 and len(n_parsed) > 2
    assert max(n_parsed) < 0.4 * 80_000


def build_skewed_joins(spark):
    """Return named join builders over inputs where one model or listing has half of the rows."""
    base_df = spark.range(0, N_ROWS, 1, 8)
    skewed_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    scored_df = base_df.selectExpr(
        "id",
        "explode(array(1, 2)) AS model_version",
        "id / 7 AS prediction",
        "now() AS scored_at",
    )
    hot_model_df = scored_df.withColumn("model_name", skewed_key.cast("string"))
    hot_listing_df = scored_df.withColumns(
        {"model_name": F.col("id").cast("string"), "id": skewed_key}
    )
    prices_df = base_df.withColumns(
        {"price": F.col("id") % 300 + 10.0, "area": F.col("id") % 5}
    )
    versions_df = base_df.selectExpr(
        "string(id) AS model_name",
        "stack(2, 1, 'Production', 2, 'Staging') AS (model_version, stage)",
        "string(id) AS source_uri",
    )
    requests_df = hot_model_df.selectExpr(
        "id", "concat('models:/', model_name, '/Staging') AS model_uri"
    )
    return {
        "addresses": lambda: resolve_model_uris(requests_df, versions_df),
        "contests": lambda: compare_versions(
            hot_model_df, prices_df, get_staging_production_pairs(versions_df)
        ),
        "segments": lambda: compute_error_by_segment(
            hot_model_df, versions_df, prices_df, ["area"]
        ),
        "versions": lambda: compute_error_by_version(hot_listing_df, prices_df),
        "figures": lambda: join_group_stats(
            hot_listing_df, hot_listing_df.groupBy("id").count(), ["id"]
        ),
    }


@pytest.mark.parametrize(
    "name", ["addresses", "contests", "segments", "versions", "figures"]
)
def test_aqe_splits_skewed_join_when_broadcast_is_disabled(
    spark, many_tasks, set_conf, plan_of, name
):
    set_conf(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    result_df = build_skewed_joins(spark)[name]()
    result_df.collect()
    assert "skew=true" in plan_of(result_df)
