"""Date parsing and UTC conversions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_day(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format; return null for anything else."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def _to_utc_datetime(timestamp: Column) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC, truncated to the second."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=F.unix_seconds(timestamp))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_datetime(timestamp).cast("date")


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return F.trunc(to_utc_date(timestamp), "week")


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp in UTC as yyyyMMdd_HHmmss, as used in model folder names."""
    return F.translate(_to_utc_datetime(timestamp).cast("string"), " -:", "_")
