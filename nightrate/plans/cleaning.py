"""Cleaning stage: clean and publish a single table or every uploaded dataset in a catalog."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from nightrate.functions.numbers import parse_number
from nightrate.operators.catalog import get_latest_versions, build_catalog_entries
from nightrate.operators.cleaning import (
    RULE_COLUMNS,
    clean,
    compute_cleaning_funnel,
    funnel_counts,
    require_columns,
)
from nightrate.schema import LISTING_COLUMNS
from nightrate.settings import CleaningRules, Output
from nightrate.sources.uploads import (
    select_fields_by_name,
    has_each_column_once,
    with_header,
)
from nightrate.storage.catalog import Catalog, DatasetVersion
from nightrate.storage.scratch import materialize, materialize_with_stats
from nightrate.storage.workspace import Workspace

FUNNEL_COUNT_COLUMNS = ("rows_raw", "rows_price_filtered", "rows_bbox_filtered")


def flatten_rules(rules: CleaningRules) -> dict[str, float]:
    """Flatten the price range and bounding box into a dict to store as output metadata."""
    values = {
        "min_price": rules.min_price,
        "max_price": rules.max_price,
        **asdict(rules.box),
    }
    return {name: float(value) for name, value in values.items()}


def publish_clean(
    raw_df: DataFrame,
    rules: CleaningRules,
    catalog: Catalog,
    output: Output,
    parent: DatasetVersion | None = None,
) -> DatasetVersion:
    """Publish the cleaned rows as a new version, with the rules and row counts as metadata."""
    require_columns(raw_df, RULE_COLUMNS)
    observation = Observation()
    draft = catalog.draft(
        output, clean(raw_df.observe(observation, *funnel_counts(rules)), rules)
    )
    return catalog.enter(
        output, draft, parent, **observation.get, **flatten_rules(rules)
    )


def clean_version(
    catalog: Catalog, tag: str, rules: CleaningRules, output: Output
) -> DatasetVersion:
    """Run `publish_clean` on the dataset version identified by `tag`."""
    raw_version = catalog.resolve(tag)
    return publish_clean(raw_version.read(), rules, catalog, output, raw_version)


def clean_uploaded_datasets(
    catalog_df: DataFrame,
    files_df: DataFrame,
    rules: CleaningRules,
    workspace: Workspace,
) -> DataFrame:
    """Clean the latest version of every raw dataset from its CSV files in a single job.

    A dataset is rejected, without affecting the others, if it has no CSV file (`no_csv`) or a file
    fails header validation (`missing_columns`). Cleaned rows are written to `clean_uploads` as CSV
    partitioned by `parent_id`, and registered in the `dataset_versions` log as `clean_NAME`.
    Returns each dataset's status and row counts.
    """
    latest_df = materialize(
        get_latest_versions(catalog_df.filter(F.col("kind") == "raw_data")).select(
            F.col("artifact_id").alias("parent_id"), "dataset_name", "version_no"
        )
    )
    parsed = materialize_with_stats(_parse_version_files(latest_df, files_df))
    headers_df = parsed.rows.filter("record_no = 0")
    records_df = parsed.rows.filter("record_no > 0")
    status_df = headers_df.groupBy("parent_id").agg(
        F.when(F.bool_and("usable"), "ok").otherwise("missing_columns").alias("status")
    )
    is_ok = F.col("status") == "ok"
    counts = (
        F.when(is_ok, F.coalesce(name, F.lit(0))).alias(name)
        for name in FUNNEL_COUNT_COLUMNS
    )
    report_df = materialize(
        latest_df.join(status_df, "parent_id", "left")
        .join(
            compute_cleaning_funnel(records_df, rules, ["parent_id"]),
            "parent_id",
            "left",
        )
        .fillna("no_csv", "status")
        .select(*latest_df.columns, "status", *counts)
    )

    # Few datasets are rejected, so the anti join rarely shuffles records, and neither does the write.
    rejected_df = report_df.filter(F.col("status") == "missing_columns")
    accepted_df = clean(records_df, rules).join(rejected_df, "parent_id", "left_anti")
    output = workspace.dataset("clean_uploads", "csv", partition_by=["parent_id"])
    output.publish(
        accepted_df.select("parent_id", *LISTING_COLUMNS), **flatten_rules(rules)
    )
    parsed.discard()
    _register_in_catalog(
        report_df.filter(is_ok),
        output.location(output.version()),
        catalog_df,
        workspace,
    )
    return report_df.drop("parent_id")


def _parse_version_files(versions_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Parse the versions' CSV files. Record 0 of each file flags whether its header is `usable`."""
    matched_df = files_df.withColumnRenamed("artifact_id", "parent_id").join(
        versions_df, "parent_id", "semi"
    )
    validated_df = with_header(matched_df).withColumn(
        "usable", has_each_column_once(F.col("header"), RULE_COLUMNS)
    )
    records_df = select_fields_by_name(
        validated_df, LISTING_COLUMNS, ["parent_id", "usable"], first_record=0
    )
    # Only the columns used by the rules must be numeric. Other fields pass through unchanged.
    return records_df.withColumns(
        {name: parse_number(F.col(name)) for name in RULE_COLUMNS}
    )


def _register_in_catalog(
    report_df: DataFrame, output_dir: str, catalog_df: DataFrame, workspace: Workspace
) -> None:
    version_log = workspace.log("dataset_versions")
    existing_df = catalog_df.unionByName(
        version_log.read(catalog_df.schema), allowMissingColumns=True
    )
    outputs_df = report_df.select(
        F.concat(F.lit("clean_"), "dataset_name").alias("dataset_name"),
        F.lit("clean_data").alias("kind"),
        "parent_id",
        F.concat(
            F.lit(f"{output_dir}/parent_id="), F.col("parent_id").cast("string")
        ).alias("path"),
        *FUNNEL_COUNT_COLUMNS,
    )
    version_log.append(build_catalog_entries(outputs_df, existing_df))
