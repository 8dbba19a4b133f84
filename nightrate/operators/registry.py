"""Model registry operations, applied to all models in one batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.functions.addresses import (
    MODEL_FOLDER_PREFIX,
    build_model_uri,
    parse_model_uri,
    build_run_uri,
)
from nightrate.functions.json_text import is_json, extract_json_string
from nightrate.operators.gate import passes_gate
from nightrate.operators.groups import get_latest_per_key, join_lookup_table
from nightrate.operators.runs import get_latest_metrics, finished
from nightrate.settings import GateThresholds

# Lifecycle stages. A model version starts as UNSTAGED and is retired once ARCHIVED.
UNSTAGED = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
LIVE_STAGES = (UNSTAGED, STAGING, PRODUCTION)
ALL_STAGES = (*LIVE_STAGES, ARCHIVED)

# Fields of a run's handoff JSON that may pin a model URI, in order of precedence.
_PINNED_URI_FIELDS = ("model_uri", "MODEL_URI")


def plan_registrations(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Decide whether to register each model's latest finished run as its next version.

    `outcome` is `no_config`, `same_run` (the run is already the latest live version), `no_model`
    (the run saved no model artifact) or `registered`. Only `registered` rows get a version number
    and URIs.
    """
    model_folders = F.filter(
        "artifact_paths", lambda path: path.startswith(MODEL_FOLDER_PREFIX)
    )
    candidates = finished(runs).select(
        "model_name",
        "run_id",
        "started_at",
        F.isnull("rf_config").alias("lacks_config"),
        F.get(model_folders, 0).alias("folder"),
    )
    registry_state = versions.groupBy("model_name").agg(
        F.max("model_version").alias("highest"),
        _latest_live_version()["run_id"].alias("live_run_id"),
    )
    outcome = (
        F.when(F.col("lacks_config"), "no_config")
        .when(F.col("run_id") == F.col("live_run_id"), "same_run")
        .when(F.isnull("folder"), "no_model")
        .otherwise("registered")
    )
    is_registered = F.col("outcome") == "registered"
    next_version = F.when(is_registered, F.coalesce(F.col("highest") + 1, F.lit(1)))
    return (
        get_latest_per_key(candidates, ["model_name"], ["started_at", "run_id"])
        .join(registry_state, "model_name", "left")
        .withColumn("outcome", outcome)
        .select(
            "model_name",
            "run_id",
            "outcome",
            next_version.alias("model_version"),
            F.when(
                is_registered, build_run_uri(F.col("run_id"), F.col("folder"))
            ).alias("source_uri"),
            build_model_uri(F.col("model_name"), next_version).alias("model_uri"),
        )
    )


def get_passing_candidates(
    versions: DataFrame, metric_log: DataFrame, thresholds: GateThresholds
) -> DataFrame:
    """Return each model's latest live version if its run's latest metrics pass the release gate.

    Each row includes the version's `stage`, its metrics and a `description` summarizing them.
    """
    latest_versions = versions.groupBy("model_name").agg(
        _latest_live_version().alias("newest")
    )
    candidates = latest_versions.select("model_name", "newest.*").join(
        get_latest_metrics(metric_log), "run_id"
    )
    description = F.format_string(
        "Passed the release gate with R2 %.2f and MAE %.1f", "r2", "mae"
    )
    return candidates.filter(passes_gate(thresholds)).withColumn(
        "description", description
    )


def plan_transitions(
    registry: DataFrame,
    selected_versions: DataFrame,
    stage: str,
    archive_existing: bool,
    alias: str | None = None,
) -> DataFrame:
    """Return the registry after transitioning `selected_versions` (one per model) to `stage`.

    A selected version's `description` is updated unless the new one is null, and `alias` is
    reassigned to it from any other version of the model. Adds `old_stage` to every version.
    """
    transitions = selected_versions.select(
        "model_name", F.struct("model_version", "description").alias("move")
    )
    has_transition = F.isnotnull("move")
    is_selected = F.col("move.model_version") == F.col("model_version")
    should_archive = (
        F.lit(archive_existing) & has_transition & (F.col("stage") == stage)
    )
    updates = {
        "old_stage": F.col("stage"),
        "stage": F.when(is_selected, stage)
        .when(should_archive, ARCHIVED)
        .otherwise(F.col("stage")),
        "description": F.coalesce(
            F.when(is_selected, F.col("move.description")), "description"
        ),
    }
    if alias:
        other_aliases = F.array_remove(F.coalesce("aliases", F.array()), alias)
        updates["aliases"] = (
            F.when(is_selected, F.array_append(other_aliases, alias))
            .when(has_transition, other_aliases)
            .otherwise(F.col("aliases"))
        )
    return (
        registry.join(transitions, "model_name", "left")
        .withColumns(updates)
        .drop("move")
    )


def with_gate_model_uri(runs: DataFrame) -> DataFrame:
    """Add the `model_uri` pinned in a run's handoff JSON, defaulting to its model's Staging URI."""
    candidate_uris = (
        F.nullif(extract_json_string(F.col("handoff_json"), name), F.lit(""))
        for name in _PINNED_URI_FIELDS
    )
    staging_uri = build_model_uri(F.col("model_name"), F.lit(STAGING))
    pinned_uri = F.when(is_json(F.col("handoff_json")), F.coalesce(*candidate_uris))
    return runs.withColumn("pinned", pinned_uri).select(
        *runs.columns,
        F.coalesce("pinned", staging_uri).alias("model_uri"),
        F.isnull("pinned").alias("used_fallback"),
    )


def version_selectors() -> Column:
    """Return the URI selectors that match a version: its number, `latest` and its stage.

    A selector that matches several versions resolves to the highest one.
    """
    version = F.col("model_version")
    stage = F.col("stage")
    return F.array(
        F.when(version >= 0, version.cast("string")),
        F.lit("latest"),
        F.when(~stage.rlike(r"\A[0-9]+\z"), stage),
    )


def resolve_model_uris(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the `model_version`, `stage` and `source_uri` of each `model_uri`, or nulls if unmatched.

    Precomputing the highest version for each of the `version_selectors` reduces this to a single
    equi-join that cannot fan out.
    """
    version_lookup = (
        versions.withColumn("_selector", F.explode(version_selectors()))
        .groupBy(F.col("model_name").alias("_name"), "_selector")
        .agg(F.max(F.struct("model_version", "stage", "source_uri")).alias("_picked"))
    )
    name, selector = parse_model_uri(F.col("model_uri"))
    parsed = requests.withColumns({"_name": name, "_selector": selector})
    resolved = join_lookup_table(parsed, version_lookup, ["_name", "_selector"])
    return resolved.select(*requests.columns, "_picked.*")


def get_staging_production_pairs(versions: DataFrame) -> DataFrame:
    """Return the highest Staging and Production versions of each model that has both."""

    def max_version_in(stage: str) -> Column:
        return F.max(F.when(F.col("stage") == stage, F.col("model_version")))

    return (
        versions.groupBy("model_name")
        .agg(
            max_version_in(STAGING).alias("staging_version"),
            max_version_in(PRODUCTION).alias("production_version"),
        )
        .dropna()
    )


def _latest_live_version() -> Column:
    """Build an aggregate for the number, run ID and stage of the highest live version."""
    version = F.struct("model_version", "run_id", "stage")
    return F.max(F.when(F.col("stage").isin(*LIVE_STAGES), version))
