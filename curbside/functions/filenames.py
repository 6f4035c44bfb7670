"""Helpers for parsing the names and paths of source files."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    substring_index,
    url_decode,
    when,
)

SCHEME_AND_HOST_PATTERN = "^[^:/]+:(//[^/]*)?"

_YEAR_PATTERN = "[0-9]{4}"


def base_name(path: Column) -> Column:
    """Return the last path component, which identifies the file in the ingestion log."""
    return substring_index(path, "/", -1)


def file_year(path: Column) -> Column:
    """Extract a file's year from the first four consecutive digits of its base name, or null if there are none."""
    return regexp_substr(base_name(path), lit(_YEAR_PATTERN)).cast("int")


def get_base_name(path: str) -> str:
    """Return the last component of a path string. Python equivalent of `base_name`."""
    return path.rpartition("/")[2]


def parse_file_year(path: str) -> int | None:
    """Extract the year from a path string. Python equivalent of `file_year`."""
    year_match = re.search(_YEAR_PATTERN, get_base_name(path))
    return int(year_match.group()) if year_match else None


def percent_decode(text: Column) -> Column:
    """Decode %XX escapes. Unlike form decoding, this preserves plus signs."""
    return when(
        text.contains("%"), url_decode(replace(text, lit("+"), lit("%2B")))
    ).otherwise(text)


def path_of_uri(location: Column) -> Column:
    """Extract the decoded path from a file's URI, dropping the scheme and host."""
    return percent_decode(regexp_replace(location, SCHEME_AND_HOST_PATTERN, ""))
