"""Helpers for building small test tables and DataFrames from Python rows."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from nightrate import schema
from nightrate.session import records_to_df

GROUPS = ["Bronx", "Brooklyn", "Manhattan", "Queens", "Staten Island"]
FIRST_MONDAY = date(2025, 1, 6)

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_SCHEMAS = {
    "listings": to_arrow_schema(schema.LISTINGS_SCHEMA),
    "listing_drops": to_arrow_schema(schema.DELIVERIES_SCHEMA),
    "upload_files": to_arrow_schema(schema.UPLOADS_SCHEMA),
    "prediction_log": to_arrow_schema(schema.PREDICTION_LOG_SCHEMA),
    "model_versions": to_arrow_schema(schema.MODEL_VERSIONS_SCHEMA),
    "model_version_notes": dict(
        model_name=_TEXT, model_version=_INT, aliases=pa.list_(_TEXT), description=_TEXT
    ),
    "training_runs": to_arrow_schema(schema.TRAINING_RUNS_SCHEMA),
    "run_metrics": dict(
        run_id=_TEXT, metric_name=_TEXT, metric_value=_DOUBLE, logged_at=_TIMESTAMP_TYPE
    ),
    "dataset_versions": to_arrow_schema(schema.DATASET_VERSIONS_SCHEMA),
    "holdout_rows": dict(batch_id=_LONG, row_no=_INT, id=_LONG, price=_DOUBLE),
    "prediction_files": dict(
        batch_id=_LONG, written_at=_TIMESTAMP_TYPE, file_text=_TEXT
    ),
    "stop_words": dict(word=_TEXT),
}


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to `data_dir` as Parquet and return its path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, fields in _SCHEMAS.items():
        table = pa.Table.from_pylist(tables.pop(name, []), pa.schema(fields))
        pq.write_table(table, data_dir / f"{name}.parquet")
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def make_timestamp(hours: float = 0) -> datetime:
    """Return the UTC timestamp `hours` after the start of the first delivery week."""
    return datetime(2025, 1, 6, tzinfo=UTC) + timedelta(hours=hours)


def listing(number: int, **changes) -> dict:
    """Build a valid, fully populated synthetic listing, with `changes` overriding its fields."""
    return {
        "id": number,
        "name": "Quiet room near the park",
        "host_id": 7,
        "host_name": "Example Host",
        "neighbourhood_group": GROUPS[number % 5],
        "neighbourhood": "Old Town",
        "latitude": 40.7,
        "longitude": -73.9,
        "room_type": "Own room",
        "price": 100.0,
        "minimum_nights": 2,
        "number_of_reviews": 5,
        "last_review": "2024-06-01",
        "reviews_per_month": 0.5,
        "calculated_host_listings_count": 1,
        "availability_365": 100,
        **changes,
    }


def delivery(number: int, week: int = 0, hours: float = 8, **changes) -> dict:
    """Build a listing delivery record for `week`, received `hours` after the start of that week."""
    return {
        **listing(number, **changes),
        "drop_date": FIRST_MONDAY + timedelta(weeks=week),
        "received_at": make_timestamp(week * 168 + hours),
    }


def make_listings_df(spark, rows):
    return records_to_df(spark, rows, schema.LISTINGS_SCHEMA)


def make_deliveries_df(spark, rows):
    return records_to_df(spark, rows, schema.DELIVERIES_SCHEMA)


def make_df(spark, ddl: str, rows):
    """Create a DataFrame from tuples and a DDL schema."""
    columns = records_to_df(spark, [], ddl).columns
    return records_to_df(
        spark, (dict(zip(columns, row, strict=True)) for row in rows), ddl
    )
