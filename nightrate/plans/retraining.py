"""Model retraining, with new hyperparameters after a failed gate or on each weekly delivery."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from contextlib import closing
from dataclasses import asdict, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.ml.features import build_price_preprocessor
from nightrate.ml.registry import ModelRegistry, model_uri
from nightrate.ml.tracking import Run
from nightrate.operators.checks import build_check_report, compute_cleaning_metrics
from nightrate.operators.cleaning import clean
from nightrate.operators.registry import PRODUCTION
from nightrate.operators.splitting import (
    split_train_val_test,
    count_remaining_rows,
    select_split,
)
from nightrate.operators.terms import StopWords
from nightrate.plans.landing import get_weekly_states
from nightrate.plans.releasing import run_model_gate
from nightrate.plans.stages import RunFailed, run_stages
from nightrate.plans.training import train_and_validate
from nightrate.session import map_concurrently, records_to_df, run_concurrently
from nightrate.settings import ForestSettings, Settings
from nightrate.storage.scratch import materialize, scratch_scope, materialize_with_stats
from nightrate.storage.tables import AppendOnlyTable
from nightrate.storage.workspace import Workspace

_ATTEMPTS_SCHEMA = (
    "attempt int, n_trees int, max_depth int, model_version int, n_test bigint, r2 double, "
    "mae double, passed boolean"
)
_WEEKLY_LEDGER_SCHEMA = (
    "drop_date date, rows_raw bigint, rows_clean bigint, checks_passed boolean, "
    "model_version int, n_test bigint, r2 double, mae double, gate_passed boolean"
)


def retrain_until_released(
    workspace: Workspace,
    candidates: Sequence[ForestSettings],
    settings: Settings = Settings(),
    stop_words: StopWords | None = None,
) -> DataFrame:
    """Train, register and gate each candidate in order, and promote the first one that passes.

    Every attempt uses the split stored in the workspace, so all are evaluated on the same test set.
    Returns one row per attempt, or an empty DataFrame if the training split is empty.
    """
    trainval_df = workspace.read(settings.input_tag("trainval"))
    n_train = trainval_df.agg(
        count_remaining_rows(F.count("*"), settings.split.val_size)
    ).first()[0]
    attempts: list[dict[str, Any]] = []
    for attempt_no, forest_settings in enumerate(candidates if n_train else (), 1):
        try:
            results = run_stages(
                workspace,
                "train_random_forest,register_model,test_regression_model",
                settings=replace(settings, forest=forest_settings),
                stop_words=stop_words,
            )
        except RunFailed as exc:
            if not exc.results:
                raise
            results = exc.results
        gate_result = results[-1]
        attempts.append(
            {
                **asdict(forest_settings),
                **asdict(gate_result),
                "attempt": attempt_no,
                "n_test": gate_result.rows_in,
            }
        )
        if gate_result.passed:
            ModelRegistry(workspace).transition(
                settings.model_name,
                gate_result.model_version,
                PRODUCTION,
                archive_existing=True,
            )
            break
    return records_to_df(workspace.spark, attempts, _ATTEMPTS_SCHEMA)


class WeeklyRetraining:
    """Cleans and checks each delivery week, then trains, registers and gates a model if it passes.

    A week is complete once it is in the ledger. A restart skips completed weeks and resumes an
    interrupted week by reusing its cleaned rows, check results, training run and model version.
    """

    def __init__(
        self,
        workspace: Workspace,
        stop_words: StopWords,
        settings: Settings = Settings(),
        parallelism: int = 2,
    ) -> None:
        self.workspace = workspace
        self.stop_words = stop_words
        self.settings = settings
        self.weeks_at_once = parallelism
        self.registry = ModelRegistry(workspace)
        self._ledger = workspace.log("retrained_weeks")
        self._cleaned = workspace.log("weekly_clean", partition_by=["drop_date"])
        self._checks = workspace.log("weekly_checks")

    def ledger(self) -> DataFrame:
        """Return one row per completed week with its counts, check status and any model metrics."""
        return self._ledger.read(_WEEKLY_LEDGER_SCHEMA)

    def cleaned(self) -> DataFrame:
        """Return the cleaned rows of all processed weeks. Each week is stored only once."""
        return self._cleaned.read()

    def checks(self) -> DataFrame:
        """Return the six check results per processed week, with `rows_raw` and `rows_clean`."""
        return self._checks.read()

    def run(self, deliveries_df: DataFrame) -> None:
        """Process the weeks not yet in the ledger. Collects one row per week to the driver."""
        completed_weeks = [
            row["drop_date"] for row in self.ledger().select("drop_date").collect()
        ]
        is_pending = ~F.col("drop_date").isin(completed_weeks)
        if deliveries_df.filter(is_pending).isEmpty():
            return
        with scratch_scope():
            self._clean_and_check(deliveries_df.filter(is_pending))
        weekly_checks = (
            self.checks()
            .filter(is_pending)
            .groupBy("drop_date", "rows_raw", "rows_clean")
        )
        weekly_checks = weekly_checks.agg(F.bool_and("passed").alias("checks_passed"))
        weeks = [row.asDict() for row in sorted(weekly_checks.collect())]

        def train_if_passed(week: dict[str, Any]) -> DataFrame | None:
            return self._train(week["drop_date"]) if week["checks_passed"] else None

        # Train the weekly models concurrently, but register them sequentially in date order.
        test_dfs = map_concurrently(
            self.workspace.spark, train_if_passed, weeks, self.weeks_at_once
        )
        with scratch_scope(), closing(test_dfs):
            for week, test_df in zip(weeks, test_dfs, strict=True):
                if test_df is not None:
                    week |= self._release(week["drop_date"], test_df)
                self._ledger.append(
                    records_to_df(self.workspace.spark, [week], _WEEKLY_LEDGER_SCHEMA)
                )

    def _clean_and_check(self, deliveries_df: DataFrame) -> None:
        """Append missing weeks to the cleaned-data and check tables, in one write per table."""
        rules = self.settings.cleaning
        thresholds = self.settings.checks
        drop_date = F.col("drop_date")
        raw = materialize_with_stats(
            get_weekly_states(deliveries_df),
            weeks=F.collect_set(drop_date.cast("string")),
        )
        metrics_df = compute_cleaning_metrics(
            raw.rows, rules, thresholds, ["drop_date"]
        ).withColumnsRenamed({"n_baseline_rows": "rows_raw", "n_rows": "rows_clean"})

        def append_missing_weeks(table: AppendOnlyTable, df: DataFrame) -> None:
            stored_weeks = {
                week for part in table.parts() for week in part.details["weeks"]
            }
            if missing_weeks := sorted(set(raw.figures["weeks"]) - stored_weeks):
                table.append(
                    df.filter(drop_date.cast("string").isin(missing_weeks)),
                    weeks=missing_weeks,
                )

        report_df = build_check_report(
            metrics_df, thresholds, ["drop_date", "rows_raw", "rows_clean"]
        )
        run_concurrently(
            self.workspace.spark,
            lambda: append_missing_weeks(self._cleaned, clean(raw.rows, rules)),
            lambda: append_missing_weeks(self._checks, report_df),
        )

    def _run_id(self, week: date) -> str:
        run_key = f"{self.settings.model_name}/{week}"
        return hashlib.md5(run_key.encode(), usedforsecurity=False).hexdigest()

    def _train(self, week: date) -> DataFrame:
        """Train on one week's rows unless its run already finished, and return its test split."""
        settings = self.settings
        week_df = self.cleaned().filter(F.col("drop_date") == week).drop("drop_date")
        split_df = split_train_val_test(week_df, settings.split)
        run = Run(settings.model_name, settings.forest, self._run_id(week))
        if not self.registry.runs.has_finished(run.run_id):
            preprocessor = build_price_preprocessor(self.stop_words, settings.n_terms)
            train_and_validate(split_df, preprocessor, run, self.registry.runs)
        return materialize(select_split(split_df, "test"))

    def _release(self, week: date, test_df: DataFrame) -> dict[str, Any]:
        model_name = self.settings.model_name
        version = self.registry.register(model_name, self._run_id(week))
        uri = model_uri(model_name, version)
        report = run_model_gate(
            self.registry, uri, test_df, self.settings.gate, drop_date=week
        )
        return {
            **report.asDict(),
            "n_test": report["n_rows"],
            "gate_passed": report["passed"],
        }
