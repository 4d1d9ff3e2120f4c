"""Date and timestamp helpers. Values are local wall-clock time, regardless of session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, trunc

from stockloom.functions.base import column_function

# Matches a daily snapshot file name and captures its date.
_SNAPSHOT_FILE_PATTERN = r"^stock_snapshot_(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})\.json\z"


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. A plain ``lit`` would attach a time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


@column_function
def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


@column_function
def snapshot_date_from_name(file_name: Column) -> Column:
    """Extract the date from a snapshot file name; null for non-matching names and invalid dates."""
    return regexp_extract(file_name, _SNAPSHOT_FILE_PATTERN, 1).try_cast("date")
