"""Geographic expressions for borough lookup, borough matching and city bounds checks."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collate,
    length,
    lit,
    octet_length,
    regexp_replace,
    rtrim,
    struct,
    substring,
    when,
)

from curbside.functions.logic import first_matching_condition

# The three-digit ZIP prefixes of each borough.
ZIP_PREFIXES = {
    "MANHATTAN": ("100", "101", "102"),
    "STATEN ISLAND": ("103",),
    "BRONX": ("104",),
    "QUEENS": ("111", "113", "114", "116"),
    "BROOKLYN": ("112",),
}

# The city's bounding box (inclusive) and center point, in degrees.
LATITUDE_RANGE = (40.5, 40.9)
LONGITUDE_RANGE = (-74.3, -73.7)
CENTER_LATITUDE = 40.7128
CENTER_LONGITUDE = -74.0060


def borough_of_zip(zip_code: Column) -> Column:
    """Return the borough for a ZIP code, or null. ZIP codes are strings, so leading zeros are significant."""
    prefix = substring(zip_code, 1, 3)
    return first_matching_condition(
        {borough: prefix.isin(*prefixes) for borough, prefixes in ZIP_PREFIXES.items()}
    )


def borough_comparison_key(borough: Column) -> Column:
    """Build a comparison key that ignores case, accents and trailing spaces, as the primary store does.

    The collation alone would also ignore invisible characters, so non-letter characters are compared exactly.
    """
    trimmed = rtrim(borough)
    return struct(
        collate(trimmed, "UNICODE_CI_AI"),
        regexp_replace(trimmed, r"[\p{L}\p{M}]+", "a"),
    )


def matches_borough(borough: Column, name: str) -> Column:
    """Check whether a borough equals `name` by `borough_comparison_key`. ASCII values skip the slow collation."""
    collated_match = borough_comparison_key(borough) == borough_comparison_key(
        lit(name)
    )
    if not name.isascii():
        return collated_match
    ascii_match = borough.rlike(rf"(?i)^{re.escape(name.rstrip(' '))} *\z")
    return when(octet_length(borough) == length(borough), ascii_match).otherwise(
        collated_match
    )


def in_city(latitude: Column, longitude: Column) -> Column:
    """Check whether a location is inside the city's bounding box. False for null coordinates."""
    return coalesce(
        latitude.between(*LATITUDE_RANGE) & longitude.between(*LONGITUDE_RANGE),
        lit(False),
    )
