"""Exactly-once ingestion of uploaded exports and weekly deliveries into raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightrate.functions.dates import utc_week_start
from nightrate.operators.groups import get_latest_per_key
from nightrate.operators.ordering import with_row_index
from nightrate.schema import DELIVERIES_SCHEMA, DELIVERY_ORDER, LISTING_COLUMNS
from nightrate.sources.uploads import is_csv_file, parse_uploads
from nightrate.storage.tables import UpsertTable
from nightrate.storage.workspace import Workspace

_LEDGER_SCHEMA = "load_week date, drop_date date, rows_received bigint, rows_stored bigint, write_no int"


def route_uploads(files_df: DataFrame, share_out: bool = False) -> DataFrame:
    """Parse uploads and route each row to a `section`: `listings`, `quarantine` or `receipts`.

    A receipt row marks a file as accepted. Only quarantined records retain their raw text.
    """
    has_problem = F.col("problem").isNotNull()
    section = (
        F.when(has_problem, "quarantine")
        .when(F.col("record_no") == 0, "receipts")
        .otherwise("listings")
    )
    quarantined_text = F.when(has_problem, F.col("record_text"))
    parsed_df = parse_uploads(files_df, share_out=share_out)
    return parsed_df.withColumns({"section": section, "record_text": quarantined_text})


def select_landed_listings(landed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the `listings` section from the output of `route_uploads`."""
    return landed_df.filter(F.col("section") == "listings").select(
        "file_id", *LISTING_COLUMNS, *extra_cols
    )


class UploadLanding:
    """Landing table for raw listings and quarantined records.

    Both are partitions of one table, so each file is parsed once, and its valid rows, invalid rows
    and the receipt that prevents reprocessing are committed atomically.
    """

    def __init__(self, workspace: Workspace) -> None:
        self._table = workspace.log("uploads", partition_by=["section"])

    def ingest(
        self, files_df: DataFrame, require_csv: bool = True, share_out: bool = False
    ) -> None:
        """Ingest files, skipping any `file_id` that has already been processed."""
        if require_csv and files_df.filter(is_csv_file()).isEmpty():
            raise FileNotFoundError("there is no CSV file among the uploads")
        if self._table.exists():
            is_file_marker = (F.col("section") != "listings") & (
                F.col("record_no") == 0
            )
            files_df = files_df.join(
                self._table.read().filter(is_file_marker), "file_id", "left_anti"
            )
            if files_df.isEmpty():
                return
        self._table.append(route_uploads(files_df, share_out))

    def listings(self) -> DataFrame:
        """Return the valid, typed records with their source `file_id`."""
        return select_landed_listings(self._table.read())

    def numbered_listings(self) -> DataFrame:
        """Return `listings` with a zero-based `row_no` over each file's valid records."""
        records_df = select_landed_listings(self._table.read(), "record_no")
        bucket_id = F.shiftright("record_no", 16)
        indexed_df = with_row_index(
            records_df, ["file_id"], ["record_no"], "row_no", bucket_id
        )
        return indexed_df.drop("record_no").withColumn(
            "row_no", F.col("row_no").cast("int")
        )

    def quarantine(self) -> DataFrame:
        """Return rejected files (`record_no` 0) and invalid records with `problem` and raw text."""
        quarantined_df = self._table.read().filter(F.col("section") == "quarantine")
        return quarantined_df.select("file_id", "record_no", "problem", "record_text")

    def account(self) -> DataFrame:
        """Return each file's status (`read` or a rejection reason) and record counts by outcome."""
        problem = F.col("problem")
        status = (
            F.when(F.bool_or(problem == "not_csv"), "not_csv")
            .when(F.bool_or(problem == "bad_header"), "bad_header")
            .otherwise("read")
        )
        conditions = {
            "n_good": F.col("section") == "listings",
            "n_bad_length": problem == "bad_length",
            "n_bad_number": problem == "bad_number",
        }
        return (
            self._table.read()
            .groupBy("file_id")
            .agg(
                status.alias("status"),
                *(
                    F.when(status == "read", F.count_if(c)).alias(name)
                    for name, c in conditions.items()
                ),
            )
        )


class DeliveryHistory:
    """Delivery history partitioned by `drop_date`, with a ledger of the weekly loads.

    A load contains all rows received in one UTC week and must be passed in as a complete batch.
    """

    def __init__(self, workspace: Workspace) -> None:
        self._history = workspace.log("delivery_history", partition_by=["drop_date"])
        self._ledger = workspace.log("load_ledger")

    def load(self, deliveries_df: DataFrame) -> None:
        """Append all loads that are not yet in the ledger, in a single pass.

        Duplicates have the same `received_at` and therefore belong to the same load, so
        deduplication does not need to read the history.
        """
        self._catch_up_ledger()
        pending_df = deliveries_df.select(*DELIVERIES_SCHEMA.names)
        pending_df = pending_df.withColumn(
            "load_week", utc_week_start(F.col("received_at"))
        )
        if self._ledger.exists():
            pending_df = pending_df.join(self._ledger.read(), "load_week", "left_anti")
            if pending_df.isEmpty():
                return
        self._history.append(
            pending_df.groupBy(*pending_df.columns).agg(F.count("*").alias("n_copies"))
        )
        self._catch_up_ledger()

    def rows(self) -> DataFrame:
        """Return all distinct rows loaded so far."""
        return self._history.read().select(*DELIVERIES_SCHEMA.names)

    def ledger(self) -> DataFrame:
        """Return rows received and stored per load and `drop_date`, with a running total per date."""
        # Each window partition has only one row per calendar week.
        cumulative_window = Window.partitionBy("drop_date").orderBy(
            "write_no", "load_week"
        )
        running_total = F.sum("rows_stored").over(cumulative_window)
        return (
            self._ledger.read(_LEDGER_SCHEMA)
            .withColumn("rows_total", running_total)
            .drop("write_no")
        )

    def _catch_up_ledger(self) -> None:
        """Backfill the ledger with unrecorded history writes, including those of interrupted runs."""
        for part in self._history.parts()[len(self._ledger.parts()) :]:
            entries_df = (
                self._history.read_parts([part])
                .groupBy("load_week", "drop_date")
                .agg(
                    F.sum("n_copies").alias("rows_received"),
                    F.count("*").alias("rows_stored"),
                )
            )
            self._ledger.append(entries_df.withColumn("write_no", F.lit(part.number)))


def get_weekly_states(deliveries_df: DataFrame) -> DataFrame:
    """Return the last received row per listing and delivery week, including late-arriving rows."""
    return get_latest_per_key(deliveries_df, ["drop_date", "id"], ["received_at"]).drop(
        "received_at"
    )


def current_listings(workspace: Workspace) -> UpsertTable:
    """Return the upsert table of each listing's latest row, by delivery week and then arrival time.

    Snapshot rows have neither value, so any delivered row supersedes them. A weekly delivery
    updates most listings, so every merge rewrites the whole table.
    """
    path = workspace.path("datasets", "current_listings")
    return UpsertTable(workspace.spark, path, ["id"], DELIVERY_ORDER, max_parts=1)
