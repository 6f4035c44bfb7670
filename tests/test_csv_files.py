"""Tests for reading and writing CSV files on disk."""

import gzip
from collections import Counter
from datetime import datetime
from random import Random

import pytest

from curbside.operators import cleaning
from curbside.plans.store import generate_sample
from curbside.schemas import EXPORT, EXPORT_FIELDS
from curbside.sources import exports
from curbside.sources.exports import DEFAULT_FORMAT, ExportFormat
from curbside.sources.inbox import read_lines
from curbside.sources.sample import generate_sample_export
from curbside.sources.scratch import create_small_df
from tests.building import make_export_row, write_csv
from tests.comparing import assert_same_rows, read_rows, collect_rows, values
from tests.odd_tables import MULTILINE_TEXTS, TEXTS

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "1",
}


def read_folder(spark, folder, export_format=DEFAULT_FORMAT):
    return exports.read_exports(
        spark,
        exports.read_headers(
            spark, exports.list_exports(spark, str(folder)), export_format
        ),
    )


def collect_in_file_order(raw_df) -> list[dict]:
    return collect_rows(raw_df.orderBy("file_path", "position").select(*EXPORT_FIELDS))


@pytest.mark.parametrize("texts", [TEXTS, TEXTS + MULTILINE_TEXTS])
def test_export_round_trip_preserves_values(spark, tmp_path, texts):
    rows = [make_export_row(text, descriptor=text, longitude=text) for text in texts]
    exports.write_export(
        create_small_df(spark, rows, EXPORT), str(tmp_path / "out.csv")
    )
    raw_df = read_folder(spark, tmp_path)
    assert collect_in_file_order(raw_df) == rows
    assert set(values(raw_df, "file_path")) == {str(tmp_path / "out.csv")}


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_csv(
        tmp_path / "a [1]*.csv",
        make_export_row(1),
        columns=["status", *reversed(EXPORT_FIELDS)],
    )
    write_csv(
        tmp_path / "b 100%.csv",
        make_export_row(2),
        columns=[name for name in EXPORT_FIELDS if name != "incident_zip"],
    )
    header = ",".join(
        f'" {name.replace("_", " ").title()}"' for name in (*EXPORT_FIELDS, "agency")
    )
    text = (
        f"\N{BYTE ORDER MARK}{header}\n{','.join(make_export_row(3).values())},SECOND\n"
    )
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(text.encode()))
    assert collect_in_file_order(read_folder(spark, tmp_path)) == [
        make_export_row(1),
        make_export_row(2, incident_zip=None),
        make_export_row(3),
    ]


def test_source_columns_can_be_renamed(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv",
        make_export_row(1) | {"Case No": "5"},
        columns=["Case No", *EXPORT_FIELDS[1:]],
    )
    assert collect_in_file_order(
        read_folder(spark, tmp_path, ExportFormat(renames={"case_no": "unique_key"}))
    ) == [make_export_row(5)]


def test_row_order_is_preserved_across_partitions(spark, tmp_path, with_settings):
    with_settings(SMALL_PARTITION_CONF)
    rows = [make_export_row(i % 7, descriptor=str(i)) for i in range(500)]
    write_csv(tmp_path / "a.csv", *rows)
    raw_df = read_folder(spark, tmp_path)
    assert raw_df.rdd.getNumPartitions() > 10
    assert collect_in_file_order(raw_df) == rows
    assert values(
        cleaning.get_valid_rows(cleaning.validate_rows(raw_df, "position")),
        "descriptor",
    ) == list(map(str, range(493, 500)))


def test_multiline_records_are_parsed_across_partitions(spark, tmp_path, with_settings):
    with_settings(
        SMALL_PARTITION_CONF
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rng = Random(1)
    fragments = ["\n", "\r\n", "\r", '"', '""', ",", '","', "a", "1,2,3"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(600)
    ] + ["long\n" * 3000]
    rows = [
        make_export_row(i, agency=texts[-i], descriptor=text)
        for i, text in enumerate(texts)
    ]
    write_csv(tmp_path / "a.csv", *rows)
    unescaped_rows = [
        make_export_row(1, descriptor='a 5" pipe'),
        make_export_row(2, descriptor='size 5"'),
        make_export_row(3),
    ]
    with (tmp_path / "a.csv").open("a") as file:
        file.write("\n\n".join(",".join(row.values()) for row in unescaped_rows))
    raw_df = read_folder(spark, tmp_path)
    assert collect_in_file_order(raw_df) == rows + unescaped_rows
    assert (
        len(set(values(raw_df.selectExpr("spark_partition_id() AS task"), "task"))) > 4
    )


def test_lines_are_numbered_across_partitions(spark, tmp_path, with_settings):
    with_settings(SMALL_PARTITION_CONF)
    files = {
        tmp_path / "a b.csv": [f"line {i}" * (i % 5) for i in range(2000)],
        tmp_path / "c": ["x"],
    }
    for path, lines in files.items():
        path.write_text("\r\n".join(lines))
    assert values(
        read_lines(spark, str(tmp_path)), "file_path", "line_no", "line_text"
    ) == [
        (str(path), line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def test_sample_is_unchanged_after_round_trip_and_cleaning(spark, tmp_path):
    sample_df = generate_sample_export(spark, 3000)
    exports.write_export(sample_df, str(tmp_path / "sample.csv"))
    cleaned_df = cleaning.get_valid_rows(
        cleaning.validate_rows(read_folder(spark, tmp_path), "position")
    )
    assert_same_rows(
        collect_rows(cleaned_df.drop("file_path")),
        collect_rows(sample_df.drop("incident_zip")),
    )


def test_sample_is_uniform_and_independent_of_partitioning(spark, with_settings):
    rows = collect_rows(generate_sample_export(spark, 7000))
    with_settings({"spark.sql.leafNodeDefaultParallelism": "3"})
    assert (
        collect_rows(generate_sample_export(spark, 7000))
        == rows
        != collect_rows(generate_sample_export(spark, 7000, seed=1))
    )
    for column, cardinality in {
        "agency": 5,
        "complaint_type": 7,
        "descriptor": 3,
        "borough": 5,
        "incident_zip": 6,
    }.items():
        counts = Counter(row[column] for row in rows)
        assert list(counts.values()) == pytest.approx(
            [7000 / cardinality] * cardinality, rel=0.15
        )
    assert {row["created_date"].year for row in rows} == {2023}
    assert (
        datetime(2024, 1, 6)
        < max(row["closed_date"] for row in rows)
        < datetime(2024, 1, 7)
    )


def test_sample_query_row_count_matches_service_requests(spark, any_folder):
    rows = collect_rows(generate_sample(spark, any_folder))
    stored_rows = read_rows(any_folder, "service_requests")
    assert sorted(row["unique_key"] for row in rows) == list(
        range(1, len(stored_rows) + 1)
    )
    assert all(tuple(row) == EXPORT_FIELDS and None not in row.values() for row in rows)
