"""Column expressions for parsing individual CSV lines with an unknown number of fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    translate,
    when,
)

# Matches one field and its trailing comma. Possessive quantifiers avoid a stack overflow on very long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Matches complete fields followed by an unterminated quoted field. A quote that doesn't start a field is a literal.
_UNCLOSED_QUOTE_PATTERN = r'^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field, making it a multiline record."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Lines without quotes take a much faster path."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def has_extra_fields(line: Column, max_fields: Column) -> Column:
    """Check whether a line has more than `max_fields` fields. Only lines with enough commas are split."""
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    return when(
        comma_count >= max_fields, size(split_fields(line)) > max_fields
    ).otherwise(False)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes inside it."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def header_names(line: Column) -> Column:
    """Parse a header into normalized column names, stripping any BOM: ` Unique Key ` becomes `unique_key`."""

    def normalize_name(field: Column) -> Column:
        trimmed = regexp_replace(unquote(field), r"(?U)^\s+|\s+\z", "")
        return translate(lower(trimmed), " ", "_")

    return transform(
        split_fields(regexp_replace(line, r"^\x{FEFF}", "")), normalize_name
    )


def missing_columns(header_columns: Column, required_columns: Sequence[str]) -> Column:
    """Return the `required_columns` that are missing from a header, preserving their order."""
    return array_except(lit(list(required_columns)), header_columns)
