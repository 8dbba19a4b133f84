"""Schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# The sixteen columns of a listings export, in the order required for every delivery.
LISTINGS_SCHEMA = StructType(
    _fields(
        id=LongType(),
        name=StringType(),
        host_id=LongType(),
        host_name=StringType(),
        neighbourhood_group=StringType(),
        neighbourhood=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        room_type=StringType(),
        price=DoubleType(),
        minimum_nights=IntegerType(),
        number_of_reviews=IntegerType(),
        last_review=StringType(),
        reviews_per_month=DoubleType(),
        calculated_host_listings_count=IntegerType(),
        availability_365=IntegerType(),
    )
)
LISTING_COLUMNS = tuple(LISTINGS_SCHEMA.names)

DELIVERIES_SCHEMA = StructType(
    LISTINGS_SCHEMA.fields + _fields(drop_date=DateType(), received_at=TimestampType())
)
# Deduplication key for delivered rows.
DELIVERY_KEY = ("id", "drop_date", "received_at")
# A listing's current row is the latest by these columns, regardless of late-arriving rows.
DELIVERY_ORDER = ("drop_date", "received_at")

UPLOADS_SCHEMA = StructType(
    _fields(
        file_id=LongType(),
        artifact_id=LongType(),
        file_name=StringType(),
        uploaded_at=TimestampType(),
        file_text=StringType(),
    )
)

PREDICTION_LOG_SCHEMA = StructType(
    _fields(
        id=LongType(),
        model_name=StringType(),
        model_version=IntegerType(),
        prediction=DoubleType(),
        scored_at=TimestampType(),
    )
)

TRAINING_RUNS_SCHEMA = StructType(
    _fields(
        run_id=StringType(),
        model_name=StringType(),
        started_at=TimestampType(),
        run_status=StringType(),
        steps=StringType(),
        input_tag=StringType(),
        stratify_by=StringType(),
        rf_config=StringType(),
        artifact_paths=ArrayType(StringType()),
        handoff_json=StringType(),
    )
)
# Runs logged by this library also record the exact version that `input_tag` resolved to.
RUN_RECORDS_SCHEMA = StructType(
    TRAINING_RUNS_SCHEMA.fields + _fields(input_version=StringType())
)

DATASET_VERSIONS_SCHEMA = StructType(
    _fields(
        artifact_id=LongType(),
        dataset_name=StringType(),
        version_no=IntegerType(),
        kind=StringType(),
        parent_id=LongType(),
        created_at=TimestampType(),
    )
)
# The workspace catalog stores extra metadata; `drop_date` identifies a version's source delivery.
CATALOG_SCHEMA = StructType(
    DATASET_VERSIONS_SCHEMA.fields
    + _fields(
        description=StringType(),
        parent_tag=StringType(),
        n_rows=LongType(),
        drop_date=DateType(),
    )
)

METRIC_LOG_SCHEMA = StructType(
    _fields(
        run_id=StringType(),
        metric_name=StringType(),
        metric_value=DoubleType(),
        logged_at=TimestampType(),
        model_name=StringType(),
        requested_version=StringType(),
    )
)

MODEL_VERSIONS_SCHEMA = StructType(
    _fields(
        model_name=StringType(),
        model_version=IntegerType(),
        run_id=StringType(),
        stage=StringType(),
        source_uri=StringType(),
        created_at=TimestampType(),
    )
)
# The stored registry also records the reason for a version's stage transition, and its aliases.
REGISTRY_SCHEMA = StructType(
    MODEL_VERSIONS_SCHEMA.fields
    + _fields(description=StringType(), aliases=ArrayType(StringType()))
)
VERSION_KEY = ("model_name", "model_version")

CATEGORY_COLUMNS = ("neighbourhood_group", "neighbourhood", "room_type")

# Numeric listing columns, excluding the two ID columns.
MEASURE_COLUMNS = (
    "latitude",
    "longitude",
    "price",
    "minimum_nights",
    "number_of_reviews",
    "reviews_per_month",
    "calculated_host_listings_count",
    "availability_365",
)
