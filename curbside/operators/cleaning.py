"""Cleaning rules that turn the raw text of input files into valid rows for the primary store.

Each file is cleaned independently, in this order:

1. parse the fields, treating missing and unparseable values as null;
2. drop rows without a key or a creation date;
3. deduplicate by key, keeping the last row;
4. drop rows outside the city, then rows that exceed the store's text length limits;
5. impute a missing borough from the ZIP code and round coordinates to six decimals.

Because step 3 runs before step 4, an invalid latest version drops the request from that file rather
than falling back to an older one. The input (raw rows) has `file_path`, the export fields as
strings, and a column that orders the rows within a file (`line_no` unless stated otherwise).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    max_by,
    struct,
    when,
)

from curbside.functions.fields import (
    parse_coordinate,
    parse_key,
    parse_text,
    parse_time,
)
from curbside.functions.logic import any_of, first_matching_condition
from curbside.functions.places import borough_of_zip, in_city
from curbside.operators.ordered import latest_by, running_totals
from curbside.schemas import EXPORT_FIELDS, REQUEST_COLUMNS, REQUESTS, MAX_TEXT_LENGTHS

CHUNK_ROWS = 10_000

_FIELD_PARSERS = {
    "unique_key": parse_key,
    "created_date": parse_time,
    "closed_date": parse_time,
    "latitude": parse_coordinate,
    "longitude": parse_coordinate,
}


def parse_fields(raw: DataFrame) -> DataFrame:
    """Parse each row's fields into typed columns. `unreadable_fields` counts non-blank values that failed to parse."""
    parse_failures = (
        parse_text(col("fields")[name]).isNotNull() & col(name).isNull()
        for name in _FIELD_PARSERS
    )
    return (
        _cast_fields(raw)
        .withColumn(
            "unreadable_fields", sum(flag.cast("int") for flag in parse_failures)
        )
        .drop("fields")
    )


def impute_boroughs(raw: DataFrame) -> DataFrame:
    """Return each row's borough and its `borough_source`: given, zip or unknown. Existing values are never overwritten."""
    original = parse_text(col("borough"))
    from_zip = borough_of_zip(col("incident_zip"))
    source = (
        when(original.isNotNull(), "given")
        .when(from_zip.isNotNull(), "zip")
        .otherwise("unknown")
    )
    borough = coalesce(original, from_zip)
    return raw.select(
        "file_path", "line_no", borough.alias("borough"), source.alias("borough_source")
    )


def latest_across_files(raw: DataFrame) -> DataFrame:
    """Return the file, line and dates of each request's latest row, with its number of `versions`.

    Rows are ordered by file and line. Those without a key or a creation date are ignored.
    """
    parsed = _cast_fields(raw).select(
        _valid_key().alias("unique_key"),
        "file_path",
        "line_no",
        "created_date",
        "closed_date",
    )
    latest = latest_by(
        parsed, ["unique_key"], struct("file_path", "line_no"), count_as="versions"
    )
    return latest.filter(col("unique_key").isNotNull())


def validate_rows(raw: DataFrame, order_by: str = "line_no") -> DataFrame:
    """Apply all rules in one shuffle, for reuse by `get_valid_rows`, `too_long` and `count_outcomes`.

    Returns one row per file and key: the typed columns of its last row, the flags `in_city`, `fits`
    and `filled`, and the number of `versions`. Rows missing a required field are aggregated into one
    row per file with a null `key`.
    """
    flagged = _with_validation_flags(raw).withColumn(
        "fields", when(~col("fits"), col("fields"))
    )
    record = struct(*REQUEST_COLUMNS, "in_city", "fits", "filled", "fields")
    return (
        flagged.groupBy("key", "file_path")
        .agg(max_by(record, order_by).alias("last"), count("*").alias("versions"))
        .select("key", "file_path", "last.*", "versions")
    )


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows from `validate_rows` to load into the store, with their `file_path`."""
    store_columns = (col(field.name).cast(field.dataType) for field in REQUESTS)
    return validated.filter(_is_clean()).select("file_path", *store_columns)


def too_long(validated: DataFrame) -> DataFrame:
    """Return the rows from `validate_rows` that fail only the length limits, with their raw `fields`, for quarantine."""
    reason = lit("too_long").alias("reason")
    return validated.filter(col("in_city") & ~col("fits")).select(
        "file_path", reason, "fields"
    )


def count_outcomes(
    validated: DataFrame, group_by: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Count the rows read, dropped by each rule and kept, and the boroughs imputed, per file by default.

    Each row counts towards exactly one dropped or kept total.
    """
    has_key = col("key").isNotNull()
    versions = col("versions")
    return validated.groupBy(*group_by).agg(
        F.sum(versions).alias("rows_read"),
        F.sum(when(has_key, 0).otherwise(versions)).alias("dropped_required"),
        F.sum(when(has_key, versions - 1).otherwise(0)).alias("dropped_duplicates"),
        count_if(has_key & ~col("in_city")).alias("dropped_bounds"),
        count_if(col("in_city") & ~col("fits")).alias("dropped_too_long"),
        count_if(_is_clean()).alias("rows_clean"),
        count_if(_is_clean() & col("filled")).alias("boroughs_filled"),
    )


def clean(raw: DataFrame) -> DataFrame:
    """Return each file's valid, deduplicated rows with the store's columns."""
    return get_valid_rows(validate_rows(raw))


def cleaning_stats(raw: DataFrame) -> DataFrame:
    """Compute `count_outcomes` for every file, shuffling only the validation flags rather than full rows."""
    return _count_validation_outcomes(_with_validation_flags(raw), ["file_path"])


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return every row that cleaning drops, with its raw `fields` and the first rule it fails as `reason`."""
    flagged = _with_validation_flags(raw)
    # Join on the line number instead of the key to avoid skew when one key dominates a file.
    last_lines = (
        flagged.groupBy("key", "file_path")
        .agg(F.max("line_no").alias("line_no"))
        .drop("key")
    )
    reason = first_matching_condition(
        {
            "missing_key": col("unique_key").isNull(),
            "missing_created_date": col("created_date").isNull(),
            "superseded": col("is_last").isNull(),
            "out_of_bounds": ~col("in_city"),
            "too_long": ~col("fits"),
        }
    )
    return (
        flagged.join(
            last_lines.withColumn("is_last", lit(True)),
            ["line_no", "file_path"],
            "left",
        )
        .select("file_path", "line_no", reason.alias("reason"), "fields")
        .filter(col("reason").isNotNull())
    )


def chunk_counts(raw: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Split each file into chunks of `chunk_rows` rows, clean each independently, and count the rows read and kept."""
    numbered = running_totals(
        _with_validation_flags(raw), ["file_path"], "line_no", {"row_no": lit(1)}
    )
    chunked = numbered.withColumn("chunk_no", ceil(col("row_no") / chunk_rows))
    return _count_validation_outcomes(chunked, ["file_path", "chunk_no"]).select(
        "file_path", "chunk_no", "rows_read", "rows_clean"
    )


def chunk_progress(chunks: DataFrame) -> DataFrame:
    """Extend `chunk_counts` with per-file running totals of clean rows and of chunks containing clean rows."""
    clean_rows = col("rows_clean")
    increments = {
        "rows_so_far": clean_rows,
        "chunks_so_far": (clean_rows > 0).cast("long"),
    }
    return running_totals(chunks, ["file_path"], "chunk_no", increments)


def _cast_fields(raw: DataFrame) -> DataFrame:
    """Replace the export fields with their parsed values, preserving the raw strings in `fields`."""
    parsed_columns = {
        name: _FIELD_PARSERS.get(name, parse_text)(col(name)) for name in EXPORT_FIELDS
    }
    return raw.withColumns({**parsed_columns, "fields": struct(*EXPORT_FIELDS)})


def _with_validation_flags(raw: DataFrame) -> DataFrame:
    """Parse the rows and add row-level validation flags. Rows missing a required field are never `in_city`."""
    from_zip = borough_of_zip(col("incident_zip"))
    over_limit = any_of(
        length(name) > limit for name, limit in MAX_TEXT_LENGTHS.items()
    )
    return _cast_fields(raw).withColumns(
        {
            "key": _valid_key(),
            "in_city": _valid_key().isNotNull()
            & in_city(col("latitude"), col("longitude")),
            "fits": ~over_limit.eqNullSafe(True),
            "filled": col("borough").isNull() & from_zip.isNotNull(),
            "borough": coalesce("borough", from_zip),
        }
    )


def _count_validation_outcomes(
    flagged: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Compute `count_outcomes`, deduplicating independently within each `group_by` group."""
    latest_flags = (
        max_by(flag, "line_no").alias(flag) for flag in ("in_city", "fits", "filled")
    )
    return count_outcomes(
        flagged.groupBy("key", *group_by).agg(
            *latest_flags, count("*").alias("versions")
        ),
        group_by,
    )


def _valid_key() -> Column:
    return when(col("created_date").isNotNull(), col("unique_key"))


def _is_clean() -> Column:
    return col("in_city") & col("fits")
