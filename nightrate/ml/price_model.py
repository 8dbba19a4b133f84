"""A price model that bundles a fitted preprocessor with the forest trained on its output."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.ml.features import Preprocessor, PreprocessorModel
from nightrate.ml.forest import Forest, ForestModel
from nightrate.session import records_to_df, run_concurrently
from nightrate.settings import ForestSettings

_IMPORTANCES_SCHEMA = "source_column string, column_no int, importance double"


@dataclass(frozen=True)
class PriceModel:
    """Two Spark ML stages, saved in one folder and loadable without the training data."""

    preprocessor: PreprocessorModel
    forest: ForestModel

    @classmethod
    def fit(
        cls, df: DataFrame, preprocessor: Preprocessor, settings: ForestSettings
    ) -> PriceModel:
        """Fit imputation values, category encodings, vocabulary and trees using only `df`."""
        return cls.grow(df, preprocessor.fit(df), settings)

    @classmethod
    def grow(
        cls, df: DataFrame, preprocessor: PreprocessorModel, settings: ForestSettings
    ) -> PriceModel:
        """Train a forest using a preprocessor that is already fitted on the same data."""
        encoded_df = preprocessor.in_batches(None).transform(df)
        return cls(preprocessor, Forest(settings).fit(encoded_df))

    @classmethod
    def load(cls, path: str) -> PriceModel:
        """Load a model written by `save`."""
        return cls(
            PreprocessorModel.load(f"{path}/features"),
            ForestModel.load(f"{path}/forest"),
        )

    def save(self, path: str) -> None:
        """Save both stages. Fails if `path` already contains a model."""
        run_concurrently(
            SparkSession.active(),
            lambda: self.preprocessor.save(f"{path}/features"),
            lambda: self.forest.save(f"{path}/forest"),
        )

    def as_pipeline(self) -> PipelineModel:
        """Return a Spark ML `PipelineModel` whose `transform` adds features and `prediction`."""
        return PipelineModel([self.preprocessor, self.forest])

    def score(self, df: DataFrame, batch_by: Sequence[str] | None = ()) -> DataFrame:
        """Return the original rows with `status` and `prediction` columns added.

        Rows with a category not seen in training get status `unseen_category` and no prediction.
        Review age is relative to the latest review in the row's batch: all rows by default, or its
        `batch_by` group. With `None`, it is relative to the latest review seen in training.
        """
        encoded_df, original_cols = self._encode(df, batch_by)
        status = F.when(F.col("unseen"), "unseen_category").otherwise("scored")
        return self.forest.transform(encoded_df).select(
            *original_cols, status.alias("status"), "prediction"
        )

    def scorable(self, df: DataFrame) -> DataFrame:
        """Return the original rows, excluding those with a category not seen in training."""
        encoded_df, original_cols = self._encode(df, batch_by=None)
        return encoded_df.filter(~F.col("unseen")).select(*original_cols)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return feature importances (share of error reduction) summed by `source_column`."""
        sources = self.preprocessor.slot_sources
        totals = dict.fromkeys(self.preprocessor.inputs, 0.0)
        for source, importance in zip(sources, self.forest.importances(len(sources))):
            totals[source] += float(importance)
        records = (
            {"source_column": source, "column_no": column_no, "importance": importance}
            for column_no, (source, importance) in enumerate(totals.items(), 1)
        )
        return records_to_df(spark, records, _IMPORTANCES_SCHEMA)

    def _encode(
        self, df: DataFrame, batch_by: Sequence[str] | None
    ) -> tuple[DataFrame, list[Column]]:
        """Return the encoded DataFrame and the expressions that restore the original columns."""
        # Encoders may overwrite input columns, so back them up under temporary names.
        backup_names = {name: f"_given_{name}" for name in df.columns}
        with_backups_df = df.withColumns(
            {backup: F.col(name) for name, backup in backup_names.items()}
        )
        original_cols = [
            F.col(backup).alias(name) for name, backup in backup_names.items()
        ]
        return (
            self.preprocessor.in_batches(batch_by).transform(with_backups_df),
            original_cols,
        )
