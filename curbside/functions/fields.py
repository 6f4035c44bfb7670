"""Parsers for export fields. Unparseable values become null and never fail a job."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring_index, timestamp_add, when

from curbside.functions.numbers import is_finite

# Missing-value markers that spreadsheets and statistics tools write to CSV files.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Timestamp format used in exports, for example 03/07/2023 04:05:09 PM.
EXPORT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"

# Validate each field against an exact pattern before casting. Spark's casts accept values that are
# invalid in exports (signed keys, "1d", "Infinity") and reject the rest by throwing, which is slow.
_KEY_PATTERN = r"^[0-9]++(?:\.0++)?\z"
_TIME_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) ((?:1[0-2]|0?[1-9]):[0-9]{1,2}:[0-9]{1,2}) [AaPp][Mm]\z"
_NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def parse_text(text: Column) -> Column:
    """Convert missing-value markers to null. Other text is returned as is, without trimming."""
    return when(~text.isin(*MISSING_MARKERS), text)


def parse_key(text: Column) -> Column:
    """Parse an unsigned integer key that fits in a bigint. `7`, `007` and `7.0` are the same key."""
    return when(
        text.rlike(_KEY_PATTERN), substring_index(text, ".", 1).try_cast("long")
    )


def parse_time(text: Column) -> Column:
    """Parse a valid date and 12-hour time in the export format. Leading zeros are optional."""
    # Casting a year-first string is twice as fast as parsing with a format. Non-matching input becomes "-- ".
    timestamp_12h = regexp_replace(
        text, f"{_TIME_PATTERN}|(?s).+", "$3-$1-$2 $4"
    ).try_cast("timestamp_ntz")
    is_pm = text.contains("P") | text.contains("p")
    is_hour_12 = text.contains(" 12:")
    return timestamp_add(
        "HOUR", 12 * (is_pm.cast("int") - is_hour_12.cast("int")), timestamp_12h
    )


def parse_coordinate(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces."""
    number = when(text.rlike(_NUMBER_PATTERN), text).try_cast("double")
    return when(is_finite(number), number)
