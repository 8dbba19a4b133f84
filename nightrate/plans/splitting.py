"""Splitting stage: split the cleaned data and publish the trainval and test datasets."""

from __future__ import annotations

import logging
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.operators.splitting import (
    select_split,
    stratified_split,
    parse_stratify_column,
    move_target_last,
)
from nightrate.session import run_concurrently
from nightrate.settings import Settings
from nightrate.storage.catalog import Catalog, DatasetVersion

logger = logging.getLogger(__name__)


class StagedSplit:
    """Splits data into trainval and test sets and stages both with price as the last column.

    Neither split is visible until `publish` registers both, so a job that fails mid-write cannot
    leave a test set without its training set. Strata too small to appear in both splits are written
    to the `thin_strata` report. `rows` holds the rows labelled with their split.
    """

    def __init__(
        self,
        cleaned_df: DataFrame,
        settings: Settings,
        catalog: Catalog,
        parent: DatasetVersion | None = None,
    ) -> None:
        self._settings = settings
        self._catalog = catalog
        self._parent = parent
        split_settings = settings.split
        outputs = settings.outputs
        self.rows, strata_df = stratified_split(
            move_target_last(cleaned_df),
            ["id"],
            {"test": split_settings.test_size},
            "trainval",
            split_settings.seed,
            split_settings.stratify_by,
        )
        self._trainval, self._test, _ = run_concurrently(
            cleaned_df.sparkSession,
            lambda: catalog.draft(
                outputs.trainval, select_split(self.rows, "trainval")
            ),
            lambda: catalog.draft(outputs.test, select_split(self.rows, "test")),
            lambda: self._report_thin(strata_df),
        )

    @classmethod
    def of_version(cls, catalog: Catalog, tag: str, settings: Settings) -> Self:
        """Split the dataset version identified by `tag`."""
        cleaned_version = catalog.resolve(tag)
        return cls(cleaned_version.read(), settings, catalog, cleaned_version)

    def publish(self) -> tuple[DatasetVersion, DatasetVersion]:
        """Register the trainval and test splits as new versions of their datasets."""
        outputs = self._settings.outputs
        return (
            self._catalog.enter(outputs.trainval, self._trainval, self._parent),
            self._catalog.enter(outputs.test, self._test, self._parent),
        )

    def _report_thin(self, strata_df: DataFrame) -> None:
        if stratify_col := parse_stratify_column(self._settings.split.stratify_by):
            report = self._catalog.workspace.report("thin_strata")
            draft = report.draft(strata_df.filter(F.col("n_rows") < 2))
            report.commit(draft, parent_tag=self._parent and self._parent.tag)
            if draft.n_rows:
                logger.warning(
                    "%d values of %s have fewer than two rows",
                    draft.n_rows,
                    stratify_col,
                )
