"""Test that table writes are atomic and rewrite only the affected files."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from curbside.jobs import store
from curbside.operators.reports import borough_counts
from curbside.schemas import CHANGES, REQUESTS
from curbside.sources import table as tables
from curbside.sources.scratch import create_small_df
from tests.building import document, request
from tests.comparing import values
from tests.stopping import stopped_before_publishing

STORED_KEYS_AND_YEARS = [(1, 2021), (2, 2022), (3, 2023)]


@pytest.fixture
def frame(spark):
    return lambda *rows: create_small_df(spark, rows, REQUESTS)


@pytest.fixture
def warehouse(warehouse_with):
    return warehouse_with(
        service_requests=[request(key, year) for key, year in STORED_KEYS_AND_YEARS]
    )


@pytest.fixture
def table(warehouse):
    """Return the service_requests table with three yearly partitions, one folder each."""
    requests_table = warehouse.table("service_requests")
    requests_table.relayout()
    return requests_table


def collect_keys_and_years(df) -> list[tuple[int, int]]:
    return values(df.withColumn("year", F.year("created_date")), "unique_key", "year")


def get_scanned_partitions(df) -> set[str]:
    return {Path(file).parent.name.removeprefix("period=") for file in df.inputFiles()}


def test_upsert_does_not_modify_landing_file(warehouse, frame):
    landing_file = Path(warehouse.landing_path("service_requests"))
    original_bytes = landing_file.read_bytes()
    warehouse.table("service_requests").upsert(frame(request(4)), delete_years=[2021])
    assert collect_keys_and_years(warehouse.read("service_requests")) == [
        (2, 2022),
        (3, 2023),
        (4, 2023),
    ]
    assert landing_file.read_bytes() == original_bytes


def test_upsert_moves_row_across_partitions_without_rewriting_other_folders(
    table, frame
):
    previous_version = table.version()
    table.upsert(frame(request(1, 2023)))
    assert collect_keys_and_years(table.read()) == [(1, 2023), (2, 2022), (3, 2023)]
    assert (
        previous_version.folders & table.version().folders
        == previous_version.folders_of([2022, 2023])
    )


def test_single_row_upsert_rewrites_one_file(spark, table, frame, with_settings):
    with_settings({"spark.sql.files.maxRecordsPerFile": "10"})
    table.overwrite(frame(*(request(key, 2022 + key % 2) for key in range(200))))
    for key in (7, 190, 7):
        previous_folders = table.version().folders
        table.upsert(frame(request(key, 2022 + key % 2, agency="NEW")))
        (write_id,) = {folder.write for folder in table.version().folders} - {
            folder.write for folder in previous_folders
        }
        assert spark.read.parquet(f"{table.path}/data/write={write_id}").count() == 10
    expected = [(key, "NEW" if key in (7, 190) else "ROADS") for key in range(200)]
    assert values(table.read(), "unique_key", "agency") == expected


def test_outlier_key_does_not_widen_key_range_to_all_keys(table, frame):
    table.overwrite(frame(*map(request, range(1000))))
    assert values(
        table.read_key_range(frame(request(3), request(990), request(991))),
        "unique_key",
    ) == [3, 990, 991]


def test_table_is_readable_after_oldest_version_file_is_deleted(table, frame):
    table.append(frame(request(4)))
    (Path(table.path) / "versions" / "0000000001.json").unlink()
    assert values(table.read(), "unique_key") == [1, 2, 3, 4]


def test_compaction_skips_large_folders(table, frame, monkeypatch):
    table.overwrite(frame(*map(request, range(10, 5000))))
    (large_folder,) = table.version().folders
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PERIOD", 2)
    monkeypatch.setattr(tables, "SMALL_FOLDER_BYTES", large_folder.size)
    for key in range(3):
        table.append(frame(request(key)))
    assert large_folder in table.version().folders and len(table.version().folders) == 2


def test_empty_upsert_still_deletes_requested_years(table, frame):
    table.upsert(frame(), delete_years=[2021, 2023])
    assert collect_keys_and_years(table.read()) == [(2, 2022)]


def test_reader_keeps_snapshot_after_overwrite(table, frame):
    snapshot_df = table.read()
    table.overwrite(frame(request(9)))
    assert (
        collect_keys_and_years(snapshot_df),
        collect_keys_and_years(table.read()),
    ) == (STORED_KEYS_AND_YEARS, [(9, 2023)])


def test_upserts_are_atomic_for_concurrent_readers(warehouse, table, frame):
    def update_boroughs():
        for borough in ("BRONX", "BROOKLYN", "MANHATTAN"):
            table.upsert(
                frame(
                    *(
                        request(key, year, borough=borough)
                        for key, year in STORED_KEYS_AND_YEARS
                    )
                )
            )

    with ThreadPoolExecutor() as pool:
        write_future = pool.submit(update_boroughs)
        while not write_future.done():
            assert values(
                borough_counts(warehouse.read("service_requests")), "requests"
            ) == [len(STORED_KEYS_AND_YEARS)]
        write_future.result()


def test_task_failure_during_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(100).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("broken row"))
    )
    with pytest.raises(Exception, match="broken row"):
        table.append(failing_df.toDF("unique_key"))
    assert collect_keys_and_years(table.read()) == STORED_KEYS_AND_YEARS


def test_uncommitted_and_replaced_folders_are_listed_as_unused(table, frame):
    with stopped_before_publishing("service_requests"):
        table.upsert(frame(request(9, 2019)), delete_years=[2021])
    table.delete(frame(request(3)))
    assert collect_keys_and_years(table.read()) == STORED_KEYS_AND_YEARS[:2]
    assert sorted(Path(folder).name for folder in table.unused_folders()) == [
        "period=2019",
        "period=2023",
    ]


def test_rejects_concurrent_write_based_on_stale_version(
    warehouse, table, frame, monkeypatch
):
    stale_version = table.version()
    warehouse.table("service_requests").append(frame(request(4)))
    monkeypatch.setattr(table, "version", lambda: stale_version)
    with pytest.raises(tables.ConcurrentWriteError):
        table.append(frame(request(5)))
    assert values(warehouse.read("service_requests"), "unique_key") == [1, 2, 3, 4]


def test_resolves_latest_version_after_each_commit(table):
    for expected_version in range(2, 20):
        table.clear()
        assert table.version().number == expected_version


def test_date_lookups_prune_partitions(warehouse):
    table = replace(warehouse, grain="month").table("service_requests")
    table.relayout()
    assert get_scanned_partitions(table.read_years([2022])) == {"2022_6"}
    assert get_scanned_partitions(table.read_since(datetime(2022, 6, 30))) == {
        "2022_6",
        "2023_6",
    }
    assert collect_keys_and_years(table.read_since(datetime(2022, 6, 30))) == [
        (3, 2023)
    ]
    assert get_scanned_partitions(table.read_last_period()) == {"2023_6"}


def test_supports_mixed_partition_granularities(warehouse, table, frame):
    monthly_table = replace(warehouse, grain="month").table("service_requests")
    monthly_table.upsert(frame(request(1, created_date=datetime(2023, 2, 1))))
    assert (
        get_scanned_partitions(table.read_last_period())
        == get_scanned_partitions(table.read_years([2023]))
        == {"2023", "2023_2"}
    )
    assert collect_keys_and_years(
        table.read_key_range(frame(request(1), request(2)))
    ) == [(1, 2023), (2, 2022)]


def test_deleting_year_preserves_rows_with_null_dates(warehouse_with):
    replica_table = warehouse_with(
        replica_requests=[document(1), document(2, created_date=None)]
    ).table("replica_requests")
    for _ in range(2):
        replica_table.upsert(replica_table.read().limit(0), delete_years=[2023])
        assert values(replica_table.read(), "doc_id") == [2]


def test_small_appends_are_compacted(table, frame, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PERIOD", 3)
    for key in range(4, 9):
        table.append(frame(request(key)), bookmark=str(key))
        assert len(table.version().folders_of([2023])) <= 3
    assert values(table.read(), "unique_key") == list(range(1, 9))
    assert table.version().bookmark == "8"


def test_relayout_is_not_committed_on_row_count_mismatch(table, monkeypatch):
    original_save = table._save
    monkeypatch.setattr(
        table, "_save", lambda df: original_save(df.filter("unique_key > 1"))
    )
    with pytest.raises(tables.RowCountError):
        table.relayout()
    assert collect_keys_and_years(table.read()) == STORED_KEYS_AND_YEARS


def test_trial_writes_do_not_modify_source_warehouse(warehouse):
    trial_warehouse = warehouse.trial()
    trial_warehouse.table("service_requests").upsert(
        trial_warehouse.read("service_requests").limit(0), delete_years=[2021, 2022]
    )
    assert collect_keys_and_years(trial_warehouse.read("service_requests")) == [
        (3, 2023)
    ]
    assert (
        collect_keys_and_years(warehouse.read("service_requests"))
        == STORED_KEYS_AND_YEARS
    )


def test_reload_year_returns_deleted_row_count(spark, warehouse):
    changes = [
        request(1, 2023, load_seq=1),
        request(1, 2024, load_seq=2),
        request(4, 2022, load_seq=3),
    ]
    assert (
        store.reload_year(warehouse, create_small_df(spark, changes, CHANGES), 2023)
        == 1
    )
    assert collect_keys_and_years(warehouse.read("service_requests")) == [
        (1, 2023),
        (2, 2022),
    ]
