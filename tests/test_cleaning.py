"""Tests for the cleaning rules and the order in which they apply."""

from decimal import Decimal

import pytest

from curbside.operators import cleaning
from curbside.schemas import RAW_REQUESTS
from curbside.sources.scratch import create_small_df
from tests.building import make_export_row, make_raw_rows, request
from tests.comparing import collect_rows, values


@pytest.fixture
def file_of(spark):
    return lambda *rows: create_small_df(
        spark, make_raw_rows("a.csv", *rows), RAW_REQUESTS
    )


def test_valid_row_is_cast_to_target_types(file_of):
    assert collect_rows(cleaning.clean(file_of(make_export_row(1)))) == [
        {"file_path": "a.csv", **request(1)}
    ]


def test_deduplication_keeps_last_parseable_row_without_merging_fields(file_of):
    raw_df = file_of(
        make_export_row(7, agency="OLD"),
        make_export_row("007.0", closed_date="N/A"),
        make_export_row(7, created_date="soon"),
    )
    assert values(cleaning.clean(raw_df), "unique_key", "agency", "closed_date") == [
        (7, "ROADS", None)
    ]


def test_invalid_latest_revision_does_not_fall_back_to_older_revision(file_of):
    raw_df = file_of(
        make_export_row(1),
        make_export_row(1, latitude="0"),
        make_export_row(2),
        make_export_row(2, agency="x" * 17),
    )
    assert cleaning.clean(raw_df).isEmpty()


def test_bounds_apply_before_rounding(file_of):
    raw_df = file_of(
        make_export_row(1, latitude="40.9000001"),
        make_export_row(2, latitude="40.7000005", longitude="-73.9000005"),
    )
    assert values(cleaning.clean(raw_df), "latitude", "longitude") == [
        (Decimal("40.700001"), Decimal("-73.900001"))
    ]


def test_length_limits_count_characters(file_of):
    raw_df = file_of(
        make_export_row(1, agency="🚧" * 16), make_export_row(2, agency="x" * 16 + " ")
    )
    assert values(cleaning.clean(raw_df), "unique_key") == [1]


def test_only_missing_boroughs_are_imputed(file_of):
    raw_df = file_of(
        make_export_row(1, borough="Unspecified", incident_zip="10451"),
        make_export_row(2, borough="NULL", incident_zip="10451"),
        make_export_row(3, borough="", incident_zip="01045"),
    )
    assert values(
        cleaning.impute_boroughs(raw_df), "line_no", "borough", "borough_source"
    ) == [
        (2, "Unspecified", "given"),
        (3, "BRONX", "zip"),
        (4, None, "unknown"),
    ]


def test_rejected_rows_are_counted_under_first_failed_rule(file_of):
    raw_df = file_of(
        make_export_row(None, created_date=None),
        make_export_row(1, latitude="0"),
        make_export_row(1, borough=None),
        make_export_row(1, created_date=None),
        make_export_row(2, latitude=None, agency="x" * 17),
        make_export_row(3, agency="x" * 17, borough=None),
    )
    assert values(cleaning.get_rejected_rows(raw_df), "line_no", "reason") == [
        (2, "missing_key"),
        (3, "superseded"),
        (5, "missing_created_date"),
        (6, "out_of_bounds"),
        (7, "too_long"),
    ]
    assert cleaning.cleaning_stats(raw_df).first().asDict() == {
        "file_path": "a.csv",
        "rows_read": 6,
        "dropped_required": 2,
        "dropped_duplicates": 1,
        "dropped_bounds": 1,
        "dropped_too_long": 1,
        "rows_clean": 1,
        "boroughs_filled": 1,
    }


def test_rejected_rows_preserve_raw_values(file_of):
    original = make_export_row("007", latitude="N/A", borough="")
    assert values(cleaning.get_rejected_rows(file_of(original)), "fields") == [original]


def test_chunks_are_cleaned_independently_and_ignore_line_number_gaps(spark):
    rows = [
        make_export_row(1),
        make_export_row(1),
        make_export_row(None),
        make_export_row(None),
        make_export_row(1),
        make_export_row(2),
        make_export_row(3),
    ]
    rows_with_gaps = [
        row | {"line_no": row["line_no"] * 3000}
        for row in make_raw_rows("a.csv", *rows)
    ]
    progress_df = cleaning.chunk_progress(
        cleaning.chunk_counts(
            create_small_df(spark, rows_with_gaps, RAW_REQUESTS), chunk_rows=2
        )
    )
    assert values(
        progress_df,
        "chunk_no",
        "rows_read",
        "rows_clean",
        "rows_so_far",
        "chunks_so_far",
    ) == [
        (1, 2, 1, 1, 1),
        (2, 2, 0, 1, 1),
        (3, 2, 2, 3, 2),
        (4, 1, 1, 4, 3),
    ]
