"""Streaming jobs. Each accepts a streaming DataFrame from any source.

All jobs produce the same result regardless of arrival order or micro-batch boundaries, keep late
data, and resume from their checkpoint with exactly-once semantics. Plain appends rely on Spark's
file sink for this. The other jobs use idempotent writes, so replaying a micro-batch has no effect.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from nightrate.functions.dates import to_utc_date
from nightrate.functions.numbers import finite_or_null, is_true
from nightrate.ml.price_model import PriceModel
from nightrate.operators.checks import GROUP_COLUMN
from nightrate.operators.cleaning import (
    clean,
    in_price_range,
    in_bounding_box,
    is_clean,
)
from nightrate.operators.drift import (
    kl_divergence_from_baseline,
    is_distribution_stable,
)
from nightrate.operators.metrics import build_error_aggregates, get_ground_truth_prices
from nightrate.plans.landing import route_uploads, select_landed_listings
from nightrate.schema import DELIVERY_KEY, DELIVERY_ORDER, PREDICTION_LOG_SCHEMA
from nightrate.session import records_to_df
from nightrate.settings import Settings
from nightrate.storage.scratch import materialize, scratch_scope, materialize_with_stats
from nightrate.storage.tables import AppendOnlyTable, UpsertTable
from nightrate.storage.workspace import Workspace


class Flow(ABC):
    """A streaming job that stores its checkpoint and output under `streams/NAME` in a workspace."""

    name: str

    def __init__(self, workspace: Workspace, settings: Settings = Settings()) -> None:
        self.workspace = workspace
        self.settings = settings
        self.output = workspace.path("streams", self.name, "output")
        self.checkpoint = workspace.path("streams", self.name, "checkpoint")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return the stream writer, so the caller can set a trigger and keep the query running."""
        return self._sink(self._transform(stream_df)).option(
            "checkpointLocation", self.checkpoint
        )

    def run(self, stream_df: DataFrame) -> DataFrame:
        """Process the data that has arrived since the last run and return the full output."""
        output_df = self._transform(stream_df)
        writer = self._sink(output_df).option("checkpointLocation", self.checkpoint)
        writer.trigger(availableNow=True).start().awaitTermination()
        return self._stored(output_df.schema)

    @abstractmethod
    def _transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the rows to write."""

    @abstractmethod
    def _sink(self, df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that writes to `output`."""

    @abstractmethod
    def _stored(self, schema: StructType) -> DataFrame:
        """Read the stored rows from `output`."""


class _AppendFlow(Flow):
    """Appends rows to a Parquet file sink."""

    partition_by: tuple[str, ...]

    def _sink(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.format("parquet").option("path", self.output)
        return writer.partitionBy(*self.partition_by)

    def _stored(self, schema: StructType) -> DataFrame:
        return (
            self.workspace.spark.read.schema(schema)
            .parquet(self.output)
            .select(*schema.names)
        )


class _UpsertFlow(Flow):
    """Upserts each micro-batch's changes into a table with one row per `key`."""

    key: tuple[str, ...]
    # For each key, the row with the highest values in these columns is kept.
    order: tuple[str, ...] = ("increment_no",)

    @cached_property
    def table(self) -> UpsertTable:
        """The target table for upserts."""
        return UpsertTable(self.workspace.spark, self.output, self.key, self.order)

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for a micro-batch."""
        return batch_df

    def _sink(self, df: DataFrame) -> DataStreamWriter:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                updates_df = self._changes(batch_df)
                self.table.merge(
                    updates_df.withColumn("increment_no", F.lit(batch_id).cast("long"))
                )

        return df.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def _stored(self, schema: StructType) -> DataFrame:
        if not self.table.exists():
            return records_to_df(self.workspace.spark, [], schema)
        return self.table.read().select(*schema.names)


class UploadIngest(_AppendFlow):
    """Parses uploaded files and stores their clean listings.

    Rejected files and invalid records go to the `quarantine` partition. Valid records outside the
    price range or bounding box go to `unclean`.
    """

    name = "upload_ingest"
    partition_by = ("section",)

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        is_unclean = (F.col("section") == "listings") & ~is_true(
            is_clean(self.settings.cleaning)
        )
        section = F.when(is_unclean, "unclean").otherwise(F.col("section"))
        return route_uploads(stream_df).withColumn("section", section)

    def _stored(self, schema: StructType) -> DataFrame:
        return select_landed_listings(super()._stored(schema))


class DeliveryCleaning(Flow):
    """Appends clean, deduplicated deliveries, partitioned by `drop_date`. Needs no other state."""

    name = "delivery_cleaning"

    @cached_property
    def history(self) -> AppendOnlyTable:
        """The append-only table of cleaned deliveries."""
        return AppendOnlyTable(
            self.workspace.spark, self.output, partition_by=["drop_date"]
        )

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return clean(stream_df, self.settings.cleaning)

    def _sink(self, df: DataFrame) -> DataStreamWriter:
        def append_batch(batch_df: DataFrame, _: int) -> None:
            with scratch_scope():
                new_df, _ = _deduplicate_micro_batch(
                    batch_df, self.history, DELIVERY_KEY, "received_at"
                )
                self.history.append(new_df)

        return df.writeStream.foreachBatch(append_batch)

    def _stored(self, schema: StructType) -> DataFrame:
        return self.history.read(schema)


class DeliveryScoring(_AppendFlow):
    """Scores clean delivery rows with a fitted price model.

    Review age is measured relative to the latest review in the training data. Scoring is therefore
    stateless, and a row's prediction does not depend on the other rows in its micro-batch.
    """

    name = "delivery_scoring"
    partition_by = ("drop_date",)

    def __init__(
        self, workspace: Workspace, model: PriceModel, settings: Settings = Settings()
    ) -> None:
        super().__init__(workspace, settings)
        self.model = model

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        scored_df = self.model.score(
            clean(stream_df, self.settings.cleaning), batch_by=None
        )
        return scored_df.select("id", "drop_date", "price", "status", "prediction")


class ListingUpsert(_UpsertFlow):
    """Keeps each listing's row from its latest delivery week. The table is the only state."""

    name = "listing_upsert"
    key = ("id",)
    order = DELIVERY_ORDER

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn(
            "is_clean", is_true(is_clean(self.settings.cleaning))
        )


class DriftMonitor(_UpsertFlow):
    """Tracks rule violations and group distribution drift from a baseline, per UTC day.

    The streaming state is a few counters per day.
    """

    name = "drift_monitor"
    key = ("received_day",)

    def __init__(
        self,
        workspace: Workspace,
        baseline_df: DataFrame,
        settings: Settings = Settings(),
    ) -> None:
        super().__init__(workspace, settings)
        self._groups = [
            F.col(GROUP_COLUMN) == group for group in settings.checks.known_groups
        ]
        self._snapshot_mix = list(
            baseline_df.agg(*map(F.count_if, self._groups)).first()
        )

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        check_settings = self.settings.checks
        daily_df = stream_df.groupBy(
            to_utc_date(F.col("received_at")).alias("received_day")
        ).agg(
            F.count("*").alias("n_rows"),
            F.count_if(~is_true(in_price_range(self.settings.cleaning))).alias(
                "n_bad_price"
            ),
            F.count_if(~is_true(in_bounding_box(check_settings.box))).alias(
                "n_outside"
            ),
            F.count_if(
                ~is_true(F.col(GROUP_COLUMN).isin(*check_settings.known_groups))
            ).alias("n_unknown_group"),
            F.array(*map(F.count_if, self._groups)).alias("mix"),
        )
        return (
            daily_df.withColumn(
                "kl", kl_divergence_from_baseline(F.col("mix"), self._snapshot_mix)
            )
            .withColumn("drifted", ~is_distribution_stable(F.col("kl"), check_settings))
            .drop("mix")
        )


class PredictionErrorTracker(_UpsertFlow):
    """Tracks each model version's daily error against actual prices, ignoring exact duplicates.

    Each distinct prediction is stored with its actual price, partitioned by day. A micro-batch
    appends its new predictions and recomputes the affected days' metrics, so it is idempotent.
    """

    name = "prediction_error"
    key = ("model_name", "model_version", "scored_day")

    def __init__(
        self, workspace: Workspace, listings: DataFrame, settings: Settings = Settings()
    ) -> None:
        super().__init__(workspace, settings)
        self._prices = materialize(get_ground_truth_prices(listings, settings.cleaning))
        pairs_path = workspace.path("streams", self.name, "pairs")
        self._pairs = AppendOnlyTable(
            workspace.spark, pairs_path, partition_by=["scored_day"]
        )

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(finite_or_null(F.col("prediction")).isNotNull())
        return valid_df.withColumn("scored_day", to_utc_date(F.col("scored_at")))

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        new_df, partition_filter = _deduplicate_micro_batch(
            batch_df, self._pairs, PREDICTION_LOG_SCHEMA.names, "scored_at"
        )
        self._pairs.append(new_df.join(self._prices, "id"))
        return self._errors(self._pairs.read().filter(partition_filter))

    def _stored(self, schema: StructType) -> DataFrame:
        empty_pairs_df = records_to_df(self.workspace.spark, [], schema).join(
            self._prices, "id"
        )
        return super()._stored(self._errors(empty_pairs_df).schema)

    def _errors(self, pairs_df: DataFrame) -> DataFrame:
        metrics = build_error_aggregates()
        return pairs_df.groupBy(*self.key).agg(
            metrics["n_pairs"], metrics["mae"], metrics["rmse"]
        )


def _deduplicate_micro_batch(
    batch_df: DataFrame,
    table: AppendOnlyTable,
    key_cols: Sequence[str],
    timestamp_col: str,
) -> tuple[DataFrame, Column]:
    """Return the distinct rows whose key is not in `table`, and a filter for the batch's days.

    Each task deduplicates locally before the shuffle. Duplicates have the same day and timestamp,
    so only keys in the batch's day partitions and timestamp range are read from the table.
    """
    [partition_col], micros = table.partition_by, F.unix_micros(timestamp_col)
    distinct_batch = materialize_with_stats(
        batch_df.distinct(),
        days=F.collect_set(partition_col),
        first=F.min(micros),
        last=F.max(micros),
    )
    partition_filter = F.col(partition_col).isin(distinct_batch.figures["days"])
    time_bounds = (
        F.timestamp_micros(F.lit(distinct_batch.figures[bound]).cast("long"))
        for bound in ("first", "last")
    )
    existing_df = table.read(batch_df.schema).filter(
        partition_filter & F.col(timestamp_col).between(*time_bounds)
    )
    return (
        distinct_batch.rows.join(existing_df, list(key_cols), "left_anti").select(
            *batch_df.columns
        ),
        partition_filter,
    )
