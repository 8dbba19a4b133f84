"""A model registry persisted in a workspace."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from nightrate.functions.addresses import MODEL_URI_SCHEME
from nightrate.ml.price_model import PriceModel
from nightrate.ml.tracking import Run, RunStore
from nightrate.operators.registry import (
    ALL_STAGES,
    UNSTAGED,
    plan_registrations,
    plan_transitions,
    version_selectors,
)
from nightrate.schema import REGISTRY_SCHEMA
from nightrate.storage.scratch import materialize
from nightrate.storage.workspace import Workspace


def model_uri(model_name: str, selector: str | int = "latest") -> str:
    """Build the model URI for a version number, a stage or `latest`."""
    return f"{MODEL_URI_SCHEME}{model_name}/{selector}"


@dataclass(frozen=True)
class RegisteredModel:
    """A loaded model with the requested selector and the version it resolved to."""

    model_name: str
    requested: str
    model_version: int
    model: PriceModel


class ModelRegistry:
    """Manages model versions. Every change republishes the whole table, so updates are atomic."""

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace
        self.runs = RunStore(workspace)
        self._table = workspace.dataset("model_versions")

    def start_from(self, versions_df: DataFrame) -> None:
        """Initialize the registry from an existing table, unless it is already initialized."""
        if not self._table.exists():
            self._table.publish(versions_df.to(REGISTRY_SCHEMA))

    def versions(self) -> DataFrame:
        """Return one row per model and version."""
        return self._table.read(schema_if_new=REGISTRY_SCHEMA)

    def register_latest(self, runs_df: DataFrame) -> DataFrame:
        """Apply `plan_registrations` and return the plan. New versions get a JSON record."""
        versions_df = self.versions()
        plan_df = materialize(plan_registrations(runs_df, versions_df))
        registrations_df = plan_df.filter(F.col("outcome") == "registered").drop(
            "outcome"
        )
        if not registrations_df.isEmpty():
            self.workspace.report("registrations").publish(registrations_df)
            new_versions_df = registrations_df.withColumns(
                {"stage": F.lit(UNSTAGED), "created_at": F.current_timestamp()}
            )
            self._table.publish(
                versions_df.unionByName(new_versions_df.to(REGISTRY_SCHEMA))
            )
        return plan_df

    def register(self, model_name: str, run_id: str | None = None) -> int:
        """Register a run from this workspace (the latest by default) and return its version number.

        If the run is already the latest version, return the existing version number.
        """
        runs_df = self.runs.runs().filter(F.col("model_name") == model_name)
        if run_id is not None:
            runs_df = runs_df.filter(F.col("run_id") == run_id)
        plan_row = self.register_latest(runs_df).first()
        outcome = plan_row["outcome"] if plan_row else "no finished run"
        if outcome == "registered":
            return plan_row["model_version"]
        if outcome == "same_run":
            existing_df = self._versions_of(model_name).filter(
                F.col("run_id") == plan_row["run_id"]
            )
            return existing_df.agg(F.max("model_version")).first()[0]
        raise LookupError(f"cannot register {model_name}: {outcome}")

    def add(self, run: Run, model: PriceModel) -> int:
        """Save a run's model, register it and return its version number."""
        self.runs.save_model(run, model)
        self.runs.finish(run)
        return self.register(run.model_name, run.run_id)

    def move(
        self,
        selected_df: DataFrame,
        stage: str,
        archive_existing: bool,
        alias: str | None = None,
    ) -> DataFrame:
        """Apply `plan_transitions` and return the plan."""
        if stage not in ALL_STAGES:
            raise ValueError(f"unknown stage {stage!r}")
        plan_df = plan_transitions(
            self.versions(), selected_df, stage, archive_existing, alias
        )
        plan_df = materialize(plan_df)
        self._table.publish(plan_df.drop("old_stage"))
        return plan_df

    def transition(
        self,
        model_name: str,
        version: int,
        stage: str,
        archive_existing: bool = False,
        alias: str | None = None,
        description: str | None = None,
    ) -> None:
        """Transition a version to a stage, optionally archiving the versions already in it."""
        selected_df = self._versions_of(model_name).filter(
            F.col("model_version") == version
        )
        if selected_df.isEmpty():
            raise LookupError(f"no model at {model_uri(model_name, version)}")
        updated_df = selected_df.withColumn(
            "description", F.lit(description).cast("string")
        )
        self.move(updated_df, stage, archive_existing, alias)

    def find(self, uri: str) -> Row | None:
        """Return the highest version matching a URI, or None if it is missing or has no artifacts."""
        if not self._table.exists():
            return None
        name, selector = _parse_model_uri(uri)
        if selector.startswith("@"):
            matches_df = self._versions_of(name).filter(
                F.array_contains("aliases", selector[1:])
            )
        else:
            matches_df = self._versions_of(name).filter(
                F.array_contains(version_selectors(), selector)
            )
        latest = matches_df.orderBy(F.desc("model_version")).first()
        return latest if latest and latest["source_uri"] else None

    def load(self, uri: str) -> RegisteredModel:
        """Load the model at `models:/NAME/SELECTOR` or `models:/NAME@ALIAS` from its artifacts."""
        version_row = self.find(uri)
        if version_row is None:
            raise LookupError(f"no model at {uri}")
        model = self.runs.load_model(version_row["source_uri"])
        return RegisteredModel(
            *_parse_model_uri(uri), version_row["model_version"], model
        )

    def _versions_of(self, model_name: str) -> DataFrame:
        return self.versions().filter(F.col("model_name") == model_name)


def _parse_model_uri(uri: str) -> tuple[str, str]:
    """Return the model name and selector, stripping leading zeros and keeping an alias's `@`."""
    match = re.fullmatch(rf"{MODEL_URI_SCHEME}(.+)(?:/0*([^/@]+)|(@[^/@]+))", uri)
    if not match:
        raise LookupError(f"{uri} is not a model address")
    return match[1], match[2] or match[3]
