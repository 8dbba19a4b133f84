"""Dataset version catalog: latest versions, tag resolution, lineage and new entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.functions.addresses import parse_tag_alias, parse_tag_name
from nightrate.operators.groups import get_latest_per_key
from nightrate.operators.ordering import join_max_as_of, with_row_index
from nightrate.schema import VERSION_KEY
from nightrate.storage.scratch import materialize_with_stats


def get_latest_versions(catalog: DataFrame) -> DataFrame:
    """Return the catalog entry with the highest version number for each dataset."""
    return get_latest_per_key(catalog, ["dataset_name"], ["version_no", "artifact_id"])


def resolve_tags(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve each run's `input_tag` to a `version_no` and `artifact_id` as of the run's start.

    Once created, a version is a candidate for the aliases `latest` and `v<version_no>`. A single
    as-of join then resolves both kinds of tag to the highest version available under the alias.
    """
    tag = F.col("input_tag")
    version_no = F.col("version_no")
    run_tags = runs.select(
        "run_id",
        parse_tag_name(tag).alias("dataset_name"),
        parse_tag_alias(tag).alias("alias"),
        F.col("started_at").alias("time"),
    )
    version_alias = F.when(
        version_no >= 0, F.concat(F.lit("v"), version_no.cast("string"))
    )
    candidates = catalog.select(
        "dataset_name",
        F.explode(F.array(F.lit("latest"), version_alias)).alias("alias"),
        F.col("created_at").alias("time"),
        F.struct("version_no", "artifact_id").alias("version"),
    )
    resolved = join_max_as_of(
        run_tags, candidates, ["dataset_name", "alias"], "time", "version", "run_id"
    )
    return resolved.select("run_id", "dataset_name", "version.*")


def trace_lineage(catalog: DataFrame) -> DataFrame:
    """Follow each version's `parent_id` chain to its origin, the earliest existing ancestor.

    `status` is `complete` if the origin has no parent, `broken` if its parent is missing, and
    `cycle` if the chain never terminates. Uses pointer jumping, so a chain of n links takes
    log2(n) iterations. Chain depths are contiguous, so once an iteration resolves no versions,
    all remaining versions are in a cycle or descend from one.
    """
    parents = catalog.select(
        F.col("artifact_id").alias("parent_id"), F.lit(True).alias("exists")
    )
    is_origin = F.isnull("exists")
    origin = F.struct(
        F.when(F.isnull("parent_id"), "complete").otherwise("broken").alias("status"),
        F.col("artifact_id").alias("origin_id"),
        F.col("kind").alias("origin_kind"),
    )
    is_unresolved = F.isnull("origin")
    current = materialize_with_stats(
        catalog.join(parents, "parent_id", "left").select(
            "artifact_id",
            F.col("parent_id").alias("ancestor_id"),
            (~is_origin).cast("long").alias("n_links"),
            F.when(is_origin, origin).alias("origin"),
        ),
        n_arrived=F.count("origin"),
    )

    # Each iteration writes only previously unresolved versions; resolved ones are not rewritten.
    resolved = current.rows.filter(~is_unresolved)
    while 0 < current.figures["n_arrived"] < current.n_rows:
        pending = current.rows.filter(is_unresolved)
        ancestors = resolved.union(pending).toDF(
            "ancestor_id", "next_id", "more_links", "found"
        )
        updated = pending.join(ancestors, "ancestor_id").select(
            "artifact_id", "next_id", F.col("n_links") + F.col("more_links"), "found"
        )
        current = materialize_with_stats(
            updated.toDF(*pending.columns), n_arrived=F.count("origin")
        )
        resolved = resolved.union(current.rows.filter(~is_unresolved))

    return resolved.union(current.rows.filter(is_unresolved)).select(
        "artifact_id",
        F.coalesce("origin.status", F.lit("cycle")).alias("status"),
        "origin.origin_id",
        "origin.origin_kind",
        F.when(~is_unresolved, F.col("n_links")).cast("int").alias("n_links"),
    )


def trace_model_lineage(
    versions: DataFrame, runs: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Trace each model version to its run's input dataset version and that dataset's origin.

    `status` is `no_run` or `no_dataset` if the run or dataset is missing. Otherwise it is the
    status from `trace_lineage`.
    """
    registered_runs = runs.join(versions, "run_id", "left_semi")
    inputs = resolve_tags(registered_runs, catalog).withColumn("has_run", F.lit(True))
    status = F.coalesce(
        "status", F.when(F.col("has_run"), "no_dataset").otherwise("no_run")
    )
    return (
        versions.join(inputs, "run_id", "left")
        .join(trace_lineage(catalog), "artifact_id", "left")
        .withColumn("status", status)
        .select(*VERSION_KEY, "stage", "status", "artifact_id", "origin_id", "n_links")
    )


def build_catalog_entries(outputs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Assign a new `artifact_id` and the next `version_no` to each output (one per `dataset_name`)."""
    max_versions = catalog.groupBy("dataset_name").agg(
        F.max("version_no").alias("_highest")
    )
    next_artifact_id = F.coalesce(
        catalog.select(F.max("artifact_id") + 1).scalar(), F.lit(0)
    )
    indexed = with_row_index(outputs, [], ["dataset_name"], "_position")
    return indexed.join(max_versions, "dataset_name", "left").select(
        (next_artifact_id + F.col("_position")).alias("artifact_id"),
        F.coalesce(F.col("_highest") + 1, F.lit(0)).alias("version_no"),
        F.current_timestamp().alias("created_at"),
        *outputs.columns,
    )
