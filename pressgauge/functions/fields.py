"""Parse CSV string fields into typed values. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, regexp_extract, substring, trim, when
from pyspark.sql.types import DataType, StringType, TimestampNTZType

# Formats used in CSV exports for missing values, integers and timestamps with a UTC offset.
MISSING_MARKERS = ("", "NA")
WHOLE_NUMBER = r"\A(-?[0-9]+)(?:\.0+)?\z"
ZONED_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"
)


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, since CSV headers may contain dots or backticks."""
    escaped = name.replace("`", "``")
    return col(f"`{escaped}`")


def trim_to_null(field: Column | str) -> Column:
    """Trim leading and trailing spaces and tabs, and convert missing-value markers to null."""
    # Trimming a character set scans the entire string, so only do it for the few fields that need it.
    trimmed = trim(field)
    has_tab = trimmed.startswith("\t") | trimmed.endswith("\t")
    trimmed = when(has_tab, btrim(field, lit(" \t"))).otherwise(trimmed)
    return when(~trimmed.isin(*MISSING_MARKERS), trimmed)


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse integers such as ``6``, ``-6`` or ``6.0`` without casting to double, which would round large ids."""
    digits = regexp_extract(text, WHOLE_NUMBER, 1)
    return digits.try_cast(data_type.simpleString())


def parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset to a UTC ``timestamp_ntz``, in any session time zone."""
    local_time = substring(text, 1, 19).try_cast("timestamp_ntz")
    offset = substring(text, 20, 6)
    utc_time = when(offset == "Z", local_time).otherwise(
        local_time - offset.try_cast("interval hour to minute")
    )
    return when(text.rlike(ZONED_TIME), utc_time)


def parse_as_type(text: Column, data_type: DataType) -> Column:
    """Convert the result of :func:`trim_to_null` to a string, integer or timestamp column."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, TimestampNTZType):
        return parse_utc_timestamp(text)
    return parse_integer(text, data_type)
