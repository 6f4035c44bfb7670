"""Tests for file ingestion, both standalone and as the first stage of the pipeline."""

import re
import time
from dataclasses import replace
from random import Random

import pytest

from curbside.jobs import chain, ingest
from curbside.operators.run_logs import compute_run_throughput
from curbside.plans import deliveries, deliveries_sql
from curbside.schemas import EXPORT_FIELDS
from tests.building import document, make_export_row, request, write_csv
from tests.comparing import assert_same_rows, read_rows, collect_rows, run_sql, values
from tests.stopping import stopped_before_publishing

parametrize_ingest_jobs = pytest.mark.parametrize(
    "job", [ingest.ingest_exports, ingest.ingest_inbox]
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def make_record_for_year(key: int, year: int, **overrides) -> dict:
    return make_export_row(
        key,
        created_date=f"6/1/{year} 9:30:00 AM",
        closed_date=f"6/2/{year} 9:30:00 AM",
        **overrides,
    )


def read_stored_keys(warehouse) -> list[int]:
    return values(warehouse.read("service_requests"), "unique_key")


def read_ingestion_log(warehouse) -> list[tuple[str, int]]:
    return values(warehouse.read("ingestion_log"), "dataset_file", "ingested_rows")


@pytest.mark.parametrize("seed", range(3))
def test_batch_ingest_matches_sequential_loads(warehouse_with, inbox, seed):
    rng, years = Random(seed), range(2020, 2024)
    expected = {key: request(key, rng.choice(years)) for key in range(40)}
    warehouse = warehouse_with(service_requests=expected.values())
    if seed:
        warehouse.table("service_requests").relayout()
    for name in "abcdefg":
        overwritten_year = rng.choice([None, *years[1:]])
        rows = [
            (rng.randrange(60), rng.choice(years))
            for _ in range(rng.choice((0, 20, 20)))
        ]
        write_csv(
            inbox / f"{name}_{overwritten_year}.csv",
            *(make_record_for_year(key, year, agency=name) for key, year in rows),
        )
        expected = {
            key: row
            for key, row in expected.items()
            if row["created_date"].year != overwritten_year
        }
        expected |= {key: request(key, year, agency=name) for key, year in rows}
    report = ingest.ingest_exports(warehouse, str(inbox))
    assert_same_rows(
        collect_rows(warehouse.read("service_requests")), expected.values()
    )
    assert (report.files_loaded, report.profile.total_rows) == (7, len(expected))


@parametrize_ingest_jobs
def test_each_basename_is_loaded_once(warehouse_with, inbox, job):
    warehouse = warehouse_with(
        ingestion_log=[{"dataset_file": "old.csv", "ingested_rows": 9}]
    )
    write_csv(inbox / "old.csv", make_export_row(1))
    write_csv(
        inbox / "a" / "new.csv",
        make_export_row(2),
        make_export_row(2),
        make_export_row(3),
    )
    write_csv(inbox / "b" / "new.csv", make_export_row(4))
    write_csv(inbox / "header_only.csv")
    assert job(warehouse, str(inbox)).files_loaded == 2
    assert job(warehouse, str(inbox)).files_loaded == 0
    assert read_stored_keys(warehouse) == [2, 3]
    assert read_ingestion_log(warehouse) == [
        ("header_only.csv", 0),
        ("new.csv", 2),
        ("old.csv", 9),
    ]
    assert warehouse.table("service_requests").version().number == 1
    entry = warehouse.read("ingestion_log").filter("dataset_file = 'new.csv'").first()
    assert entry.loaded_at and entry.rows_per_sec == pytest.approx(
        2 / entry.elapsed_seconds, abs=1
    )


@parametrize_ingest_jobs
def test_rejected_file_is_reported_and_can_be_resubmitted(
    warehouse_with, inbox, job, caplog
):
    warehouse = warehouse_with(service_requests=[request(1)])
    write_csv(inbox / "a_2023.csv", make_export_row(2), columns=EXPORT_FIELDS[:-2])
    assert job(warehouse, str(inbox)).files_refused == 1
    assert values(warehouse.read("quarantine"), "reason", "detail") == [
        ("missing_columns", "latitude,longitude")
    ]
    assert "a_2023.csv, which lacks latitude,longitude" in caplog.text
    assert (read_stored_keys(warehouse), read_ingestion_log(warehouse)) == ([1], [])

    write_csv(inbox / "a_2023.csv", make_export_row(1), make_export_row(2))
    job(warehouse, str(inbox))
    assert read_stored_keys(warehouse) == [1, 2]
    assert warehouse.read("quarantine").isEmpty()


@parametrize_ingest_jobs
def test_oversized_rows_are_quarantined_with_raw_values(warehouse_with, inbox, job):
    warehouse = warehouse_with()
    oversized_row = make_export_row(2, agency="x" * 17)
    write_csv(inbox / "a.csv", make_export_row(1), oversized_row)
    job(warehouse, str(inbox))
    assert read_stored_keys(warehouse) == [1]
    assert values(warehouse.read("quarantine"), "reason", "fields") == [
        ("too_long", oversized_row)
    ]
    assert values(
        warehouse.read("cleaning_log"), "rows_read", "dropped_too_long", "rows_clean"
    ) == [(2, 1, 1)]


@parametrize_ingest_jobs
def test_ingesting_empty_folder_is_noop(warehouse_with, inbox, job):
    report = job(warehouse_with(), str(inbox))
    assert (report.files_loaded, report.profile.date_range) == (0, "N/A to N/A")


def test_inbox_ingest_keeps_existing_rows_and_quarantines_lines_with_extra_fields(
    warehouse_with, inbox
):
    warehouse = warehouse_with(service_requests=[request(1)])
    malformed_line = ",".join([*make_export_row(3).values(), "more"])
    write_csv(inbox / "desk_2023.csv", make_export_row(2))
    with (inbox / "desk_2023.csv").open("a") as file:
        file.write(malformed_line)
    ingest.ingest_inbox(warehouse, str(inbox))
    assert read_stored_keys(warehouse) == [1, 2]
    assert values(warehouse.read("quarantine"), "line_no", "reason", "detail") == [
        (3, "surplus_fields", malformed_line)
    ]


def test_part_files_in_landing_folder_are_separate_exports(warehouse_with, tmp_path):
    warehouse = warehouse_with(service_requests=[request(1)])
    landing_dir = tmp_path / "2023"
    for key, name in enumerate(("part-10000-mon.csv", "part-10000-tue.csv"), 2):
        write_csv(landing_dir / name, make_export_row(key))
        assert ingest.ingest_exports(warehouse, str(landing_dir)).files_loaded == 1
    assert read_stored_keys(warehouse) == [1, 2, 3]


def test_part_file_added_to_loaded_export_is_quarantined(warehouse_with, inbox):
    warehouse = warehouse_with()
    folder = inbox / "a.csv"
    write_csv(folder / "part-00000-a.csv", make_export_row(1))
    ingest.ingest_exports(warehouse, str(inbox))
    write_csv(folder / "part-00001-a.csv", make_export_row(2))
    assert ingest.ingest_exports(warehouse, str(inbox)).files_refused == 1
    expected_rejection = str(folder / "part-00001-a.csv"), "added_after_load"
    assert values(warehouse.read("quarantine"), "file_path", "reason") == [
        expected_rejection
    ]


@parametrize_ingest_jobs
def test_hidden_files_are_rejected(warehouse_with, inbox, job):
    warehouse = warehouse_with()
    for name in ("_d.csv", ".e.csv", "_SUCCESS"):
        write_csv(inbox / name, make_export_row(1))
    assert job(warehouse, str(inbox)).files_refused == 2
    expected = [(str(inbox / name), "hidden_name") for name in (".e.csv", "_d.csv")]
    assert values(warehouse.read("quarantine"), "file_path", "reason") == expected


def reference_sequential_audit(folder: str) -> list[tuple]:
    year_by_key = {
        row["unique_key"]: row["created_date"].year
        for row in read_rows(folder, "service_requests")
    }
    loaded_files = {row["dataset_file"] for row in read_rows(folder, "ingestion_log")}
    clean_rows = run_sql(folder, deliveries_sql.CLEAN_REQUESTS).to_pylist()
    audit = []
    for path in sorted({row["file_path"] for row in read_rows(folder, "raw_requests")}):
        if (name := path.split("/")[-1]) in loaded_files:
            audit.append((path, False, None, 0, 0, 0, len(year_by_key)))
            continue
        loaded_files.add(name)
        year = next(map(int, re.findall("[0-9]{4}", name)), None)
        retained = {
            key: created_year
            for key, created_year in year_by_key.items()
            if created_year != year
        }
        incoming = {
            row["unique_key"]: row["created_date"].year
            for row in clean_rows
            if row["file_path"] == path
        }
        updated_count = len(incoming.keys() & retained.keys())
        audit.append(
            (
                path,
                True,
                year,
                len(year_by_key) - len(retained),
                len(incoming) - updated_count,
                updated_count,
                len(retained | incoming),
            )
        )
        year_by_key = retained | incoming
    return audit


def test_audit_matches_sequential_loads(spark, any_folder):
    assert sorted(
        deliveries.ingest_audit(spark, any_folder).collect()
    ) == reference_sequential_audit(any_folder)


def test_telemetry_records_run_per_loaded_file_and_synced_year(
    spark, odd_folder, empty_folder
):
    runs = deliveries.job_telemetry(spark, odd_folder).collect()
    loaded_entries = [row for row in reference_sequential_audit(odd_folder) if row[1]]
    row_counts_by_file = {
        run.subject: run.total_rows for run in runs if run.operation == "ingest"
    }
    assert row_counts_by_file == {
        row[0].split("/")[-1]: row[4] + row[5] for row in loaded_entries
    }
    years = {run.subject for run in runs if run.operation == "sync"}
    assert years == {f"{row[2]:04d}" for row in loaded_entries if row[2] is not None}
    assert len({run.run_id for run in runs}) == len(runs)
    assert all(run.rows_per_sec == run.total_rows / run.seconds for run in runs)
    assert deliveries.job_telemetry(spark, empty_folder).isEmpty()


def test_pipeline_report_matches_recorded_telemetry_and_logs(warehouse_with, inbox):
    warehouse = warehouse_with(service_requests=[request(8, 2021), request(9, 2021)])
    start_time = time.monotonic()
    write_csv(inbox / "a_2021.csv")
    write_csv(inbox / "b_2022.csv", make_record_for_year(1, 2022))
    write_csv(inbox / "c_2023.csv", make_export_row(2), make_export_row(3))
    report = chain.load_sync_validate(warehouse, str(inbox))
    elapsed = time.monotonic() - start_time
    runs_df = report.runs()
    assert report.load.rows_deleted == 2
    columns = "operation", "run_id", "batches", "total_rows", "rows_per_sec"
    recorded_runs = values(
        compute_run_throughput(warehouse.read("batch_telemetry")), *columns
    )
    assert (
        recorded_runs == values(runs_df.filter("total_rows > 0"), *columns)
        and len(recorded_runs) == 4
    )
    logged_seconds = [
        *map(float, values(warehouse.read("ingestion_log"), "elapsed_seconds")),
        *values(warehouse.read("sync_log"), "duration_seconds"),
    ]
    assert sum(logged_seconds) == pytest.approx(
        sum(values(runs_df, "seconds")), abs=0.02
    )
    assert elapsed / 3 < sum(logged_seconds) < elapsed


def test_table_location_can_be_overridden(warehouse_with, inbox, tmp_path):
    warehouse = replace(
        warehouse_with(), locations={"service_requests": str(tmp_path / "store")}
    )
    write_csv(inbox / "a.csv", make_export_row(1))
    ingest.ingest_exports(warehouse, str(inbox))
    assert read_stored_keys(warehouse) == [1]
    assert list((tmp_path / "store").rglob("*.parquet"))


def test_failed_load_leaves_table_and_ingestion_log_unchanged(warehouse_with, inbox):
    warehouse = warehouse_with(service_requests=[request(1)])
    write_csv(inbox / "a_2023.csv", make_export_row(2))
    with stopped_before_publishing("service_requests"):
        ingest.ingest_exports(warehouse, str(inbox))
    assert (read_stored_keys(warehouse), read_ingestion_log(warehouse)) == ([1], [])


@pytest.mark.parametrize(
    "table", ["service_requests", "ingestion_log", "replica_requests", "sync_gauges"]
)
def test_pipeline_rerun_recovers_from_failure_in_any_stage(
    warehouse_with, inbox, table
):
    warehouse = warehouse_with(
        service_requests=[request(1, 2022), request(2, 2023)],
        replica_requests=[document(1, 2022), document(2, 2023)],
    )
    write_csv(
        inbox / "a_2023.csv",
        make_export_row(3),
        make_export_row(4),
        make_export_row(5, agency="x" * 17),
    )
    with stopped_before_publishing(table):
        chain.load_sync_validate(warehouse, str(inbox))
    assert warehouse.read("sync_gauges").isEmpty()
    assert chain.load_sync_validate(warehouse, str(inbox)).check.verdict == "in_sync"
    assert (
        read_stored_keys(warehouse)
        == values(warehouse.documents(), "doc_id")
        == [1, 3, 4]
    )
    assert (read_ingestion_log(warehouse), warehouse.read("quarantine").count()) == (
        [("a_2023.csv", 2)],
        1,
    )
    assert warehouse.read("pending_years").isEmpty()
