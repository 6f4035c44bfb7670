"""Edge-case tests for scalar column expressions."""

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, size, transform
from pyspark.sql.pandas.types import from_arrow_schema

from curbside.functions import (
    csv_text,
    fields,
    filenames,
    metrics,
    numbers,
    places,
    times,
)
from curbside.plans.deliveries_sql import MISSING_MARKERS
from tests.comparing import collect_rows


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression against a mapping of inputs to expected outputs."""

    def assert_results(
        expression: Callable[[Column], Column], expected: Mapping
    ) -> None:
        table = pa.table({"given": list(expected)})
        input_df = spark.createDataFrame(
            table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
        )
        results = [
            row["result"]
            for row in collect_rows(
                input_df.select(expression(col("given")).alias("result"))
            )
        ]
        assert dict(zip(expected, results, strict=True)) == expected

    return assert_results


def test_missing_markers_match_exactly(check):
    unchanged = {text: text for text in ("Null", " NA", "N/A ", " ", "none")}
    check(fields.parse_text, dict.fromkeys(MISSING_MARKERS) | unchanged)


def test_parse_key_requires_unsigned_integer_in_long_range(check):
    valid = {
        "7": 7,
        "007": 7,
        "7.000": 7,
        "0": 0,
        "0" * 30 + "7": 7,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = (
        "7.",
        "7.5",
        ".0",
        "-7",
        "+7",
        " 7",
        "7\n",
        "7e0",
        "٧",
        str(2**63),
        "",
        None,
    )
    check(fields.parse_key, valid | dict.fromkeys(invalid))


def test_parse_time_uses_12_hour_clock(check):
    timestamps = [datetime(2023, 3, 12, hour, 12, 12) for hour in range(24)]
    check(fields.parse_time, {f"{ts:%m/%d/%Y %I:%M:%S %p}": ts for ts in timestamps})


def test_parse_time_accepts_unpadded_and_rejects_invalid_timestamps(check):
    valid = {
        "1/5/2023 1:2:3 pm": datetime(2023, 1, 5, 13, 2, 3),
        "02/29/2024 12:00:00 aM": datetime(2024, 2, 29),
        "10/10/1582 01:00:00 AM": datetime(1582, 10, 10, 1),
    }
    invalid = (
        "02/29/2023 01:00:00 AM",
        "01/01/2023 00:00:00 AM",
        "01/01/2023 13:00:00 PM",
        "01/01/2023 01:00:60 AM",
        "01/01/23 01:00:00 AM",
        "01/01/2023 01:00:00",
        "01/01/2023 01:00:00 AM ",
        "\n01/01/2023 01:00:00 AM",
        "2023-01-01 01:00:00",
        "2023",
        "",
    )
    check(fields.parse_time, valid | dict.fromkeys(invalid))


def test_parse_coordinate_requires_finite_decimal_number(check):
    valid = {"40.5": 40.5, " -7.39e1 ": -73.9, "+.5": 0.5, "5.": 5.0}
    check(
        fields.parse_coordinate,
        valid
        | dict.fromkeys(("1e999", "inf", "NaN", "1d", "0x1p3", "4 0", "\t1", ".")),
    )


def test_borough_lookup_treats_zip_codes_as_strings(check):
    borough_by_zip = {
        "10001": "MANHATTAN",
        "103": "STATEN ISLAND",
        "10451-1": "BRONX",
        "11201": "BROOKLYN",
        "11691": "QUEENS",
    }
    check(
        places.borough_of_zip,
        borough_by_zip | dict.fromkeys(("01001", " 1000", "10", "11501", None)),
    )


def test_city_bounds_are_inclusive(check):
    inside = {(40.5, -74.3): True, (40.9, -73.7): True}
    outside = dict.fromkeys(
        [(40.4999999, -74.0), (40.7, -73.6999999), (None, -74.0), (-74.0, 40.7)], False
    )
    check(lambda coords: places.in_city(coords[0], coords[1]), inside | outside)


def test_borough_matching_ignores_case_accents_and_trailing_spaces(check):
    matching = dict.fromkeys(
        ("bronx", "BRÓNX", "Bro\N{COMBINING ACUTE ACCENT}nx", "BRONX  "), True
    )
    non_matching = dict.fromkeys(
        (" BRONX", "BR ONX", "BRONX\t", "BRONX\0", "BR\N{ZERO WIDTH SPACE}ONX", ""),
        False,
    )
    check(
        lambda text: places.borough_comparison_key(text)
        == places.borough_comparison_key(lit("BRONX")),
        matching | non_matching,
    )
    check(lambda text: places.matches_borough(text, "Bronx "), matching | non_matching)
    check(lambda text: places.matches_borough(text, "Brönx"), matching | non_matching)


def test_file_year_is_parsed_from_basename_only(check):
    years = {
        "2024/from_2011.csv": 2011,
        "a_555_20231231.csv": 2023,
        "2019_to_2024": 2019,
        "2024/a.csv": None,
    }
    check(filenames.file_year, years)
    assert {path: filenames.parse_file_year(path) for path in years} == years


def test_paths_in_uris_are_decoded(check):
    check(
        filenames.path_of_uri,
        {"file:/a%20b+c.csv": "/a b+c.csv", "hdfs://host:8020/a+b.csv": "/a+b.csv"},
    )


def test_fields_are_split_outside_quotes(check):
    lines = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",c\\,""': ["a,b", 'say "hi"', "c\\", ""],
        "": [""],
    }
    check(lambda line: transform(csv_text.split_fields(line), csv_text.unquote), lines)
    check(
        lambda line: csv_text.has_extra_fields(line, lit(2)),
        {"a,b": False, '"a,b",c': False, "a,b,": True},
    )


def test_large_quoted_value_is_parsed_as_single_field(check):
    check(
        lambda line: size(csv_text.split_fields(line)),
        {'a,"' + 'x,""' * 100_000 + '",b': 3},
    )


def test_header_names_are_normalized(check):
    check(
        csv_text.header_names,
        {'\N{BYTE ORDER MARK}" Unique Key ",A  B\t': ["unique_key", "a__b"]},
    )


def test_labels_match_by_exact_name(check):
    expected_modes = {
        'cpu="0",mode="idle"': "idle",
        'mode="a,b",z="1"': "a,b",
        'sub_mode="idle"': "",
        "": "",
    }
    check(lambda labels: metrics.label_value(labels, "mode"), expected_modes)
    check(
        lambda labels: metrics.has_label(labels, "mode", "idle"),
        {text: expected_modes[text] == "idle" for text in expected_modes},
    )


def test_counter_decrease_is_treated_as_reset(check):
    check(
        metrics.increase, {(5.0,): 0, (5.0, 5.0, 9.0): 4, (5.0, 9.0, 2.0, 3.0, 1.0): 8}
    )
    check(metrics.resets, {(5.0,): 0, (5.0, 5.0, 9.0): 0, (5.0, 9.0, 2.0, 3.0, 1.0): 2})


def test_rounding_to_multiple_handles_negative_values(check):
    check(lambda value: numbers.floor_to(value, 10), {-11: -20, -10: -10, 0: 0, 19: 10})
    check(lambda value: numbers.ceil_to(value, 10), {-11: -10, -10: -10, 0: 0, 11: 20})


def test_epoch_micros_conversion_ignores_session_time_zone(check):
    timestamps = (
        datetime(2023, 3, 12, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime.min,
        datetime.max,
    )
    micros_by_ts = {
        ts: (ts - times.EPOCH) // timedelta(microseconds=1) for ts in timestamps
    }
    check(times.to_micros, micros_by_ts)
    check(times.from_micros, {micros: ts for ts, micros in micros_by_ts.items()})


def test_year_ranges_are_half_open(check):
    inside = dict.fromkeys(
        (datetime(2021, 1, 1), datetime(2023, 12, 31, 23, 59, 59, 999_999)), True
    )
    outside = dict.fromkeys(
        (
            datetime(2020, 12, 31, 23, 59),
            datetime(2022, 6, 1),
            datetime(2024, 1, 1),
            None,
        ),
        False,
    )
    check(lambda ts: times.in_years(ts, [2023, 2021]), inside | outside)
