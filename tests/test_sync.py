"""Test replica sync against a reference model that processes one document at a time."""

import logging
from collections import Counter
from datetime import date, datetime
from itertools import count

import pytest

from curbside.jobs import drill, sync
from curbside.plans import replica as queries
from curbside.sources.table import ConcurrentWriteError
from curbside.sources.warehouse import Warehouse
from curbside.streaming.changes import merge_batch
from tests.building import to_document, document, request
from tests.comparing import assert_same_rows, read_rows, collect_rows, values
from tests.stopping import stopped_before_publishing


class ReferenceStoreModel:
    """In-memory model of the primary store and the replica, loaded from a data folder."""

    def __init__(self, folder: str):
        self.requests = read_rows(folder, "service_requests")
        self.documents = {
            row["doc_id"]: row for row in read_rows(folder, "replica_requests")
        }
        self.years = sorted((self.primary_counts() | self.replica_counts()).keys())

    def primary_counts(self) -> Counter:
        return Counter(map(year_of, self.requests))

    def replica_counts(self) -> Counter:
        return Counter(filter(None, map(year_of, self.documents.values())))

    def sync(self, year: int) -> dict:
        removed_count = self.replica_counts()[year]
        self.documents = {
            key: row for key, row in self.documents.items() if year_of(row) != year
        }
        source_docs = [
            to_document(row) for row in self.requests if year_of(row) == year
        ]
        updated_count = sum(row["doc_id"] in self.documents for row in source_docs)
        for row in source_docs:
            self.documents[row["doc_id"]] = (
                self.documents.get(row["doc_id"], {"review_note": None}) | row
            )
        return {
            "window_start": date(year, 1, 1),
            "window_end": date(year + 1, 1, 1),
            "status": "success" if source_docs else "no_data",
            "removed_docs": removed_count,
            "new_docs": len(source_docs) - updated_count,
            "updated_docs": updated_count,
            "rows_synced": len(source_docs),
            "replica_count": self.replica_counts()[year],
        }


def year_of(row: dict) -> int | None:
    return row["created_date"] and row["created_date"].year


def test_backfill_report_matches_sequential_yearly_syncs(spark, any_folder):
    model = ReferenceStoreModel(any_folder)
    assert_same_rows(
        collect_rows(queries.sync_all_years(spark, any_folder)),
        map(model.sync, model.years),
    )


@pytest.mark.parametrize("years", [[2024, 2020, 2022], range(2019, 2027)])
def test_multi_year_sync_matches_sequential_yearly_syncs(spark, odd_folder, years):
    model = ReferenceStoreModel(odd_folder)
    warehouse = Warehouse(spark, odd_folder).trial()
    warehouse.table("replica_requests").relayout()
    sync.sync_years(warehouse, years)
    for year in sorted(years):
        model.sync(year)
    assert_same_rows(collect_rows(warehouse.documents()), model.documents.values())
    assert warehouse.table("service_requests").version().number == 0


def test_repair_syncs_until_counts_match(spark, any_folder):
    model = ReferenceStoreModel(any_folder)
    repair_round_by_year = {}
    primary_counts = model.primary_counts()
    initial_replica_counts = model.replica_counts()
    for round_no in count(1):
        if not (
            mismatched_years := [
                year
                for year in model.years
                if primary_counts[year] != model.replica_counts()[year]
            ]
        ):
            break
        for year in mismatched_years:
            model.sync(year)
            repair_round_by_year[year] = round_no
    expected = [
        (
            year,
            primary_counts[year],
            initial_replica_counts[year],
            primary_counts[year],
            repair_round_by_year.get(year),
        )
        for year in model.years
    ]
    assert sorted(queries.repair_replica(spark, any_folder).collect()) == expected


def test_misdated_document_triggers_extra_repair_round(warehouse_with):
    warehouse = warehouse_with(
        service_requests=[
            request(1, 2021),
            request(2, 2022),
            request(3, 2023),
            request(4, 2024),
        ],
        replica_requests=[document(1, 2022), document(2, 2023), document(4, 2024)],
    )
    repair_rounds = [
        (result.created_year, result.repaired_in_round)
        for result in sync.repair(warehouse)
    ]
    assert repair_rounds == [(2021, 1), (2022, 2), (2023, 3), (2024, None)]


def test_interrupted_run_keeps_running_status_and_rerun_succeeds(warehouse_with):
    warehouse = warehouse_with(
        service_requests=[request(1), request(2)], replica_requests=[document(9)]
    )
    with stopped_before_publishing("replica_requests"):
        sync.sync_file_year(warehouse, "2020/requests_2023.csv")
    assert values(warehouse.documents(), "doc_id") == [9]
    result = sync.sync_file_year(warehouse, "2020/requests_2023.csv")
    assert (result.removed_docs, result.new_docs, result.updated_docs) == (1, 2, 0)
    assert values(warehouse.documents(), "doc_id") == [1, 2]
    interrupted_run, completed_run = (
        warehouse.read("sync_log").orderBy("run_id").collect()
    )
    assert (
        interrupted_run.window_start == completed_run.window_start == date(2023, 1, 1)
    )
    assert (
        interrupted_run.status,
        interrupted_run.rows_synced,
        interrupted_run.duration_seconds,
    ) == ("running", 0, None)
    assert (completed_run.status, completed_run.rows_synced) == ("success", 2)
    assert (
        interrupted_run.synced_at is None
        and completed_run.synced_at > completed_run.started_at
        and completed_run.duration_seconds > 0
    )


def test_syncing_empty_year_deletes_documents_and_logs_previous_run(
    warehouse_with, caplog
):
    window = {"window_start": date(2023, 1, 1), "window_end": date(2024, 1, 1)}
    previous_run = window | {
        "run_id": 7,
        "status": "success",
        "rows_synced": 5,
        "synced_at": datetime(2024, 2, 1),
    }
    warehouse = warehouse_with(replica_requests=[document(1)], sync_log=[previous_run])
    with caplog.at_level(logging.INFO, "curbside"):
        sync.sync_file_year(warehouse, "2023")
    assert warehouse.documents().isEmpty()
    assert [
        status for _, status in values(warehouse.read("sync_log"), "run_id", "status")
    ] == ["success", "no_data"]
    assert (
        "Previous run for 2023: success, 5 documents, ended 2024-02-01" in caplog.text
    )


@pytest.mark.parametrize(
    ("cap", "copied"), [(2, [1, 2]), (0, [1, 2, 3]), (None, [1, 2, 3])]
)
def test_row_limit_keeps_smallest_keys_and_warns(warehouse_with, caplog, cap, copied):
    warehouse = warehouse_with(
        service_requests=[request(3), request(1), request(2), request(0, 2022)]
    )
    sync.replace_years(warehouse, [2023], cap=cap)
    assert values(warehouse.documents(), "doc_id") == copied
    assert ("Counts differ in 2023: 3 requests, 2 documents" in caplog.text) == bool(
        cap
    )


def test_rejects_file_name_without_year(warehouse_with):
    with pytest.raises(ValueError, match="no four-digit year"):
        sync.sync_file_year(warehouse_with(), "2023/requests.csv")


def test_merge_all_is_idempotent(warehouse_with):
    warehouse = warehouse_with(
        service_requests=[request(1), request(2, agency=None), request(3)],
        replica_requests=[document(1), document(2, review_note="checked"), document(9)],
    )
    assert [sync.merge_all(warehouse), sync.merge_all(warehouse)] == [(1, 1), (0, 0)]
    assert warehouse.table("replica_requests").version().number == 1
    expected = [
        document(1),
        document(2, agency=None, review_note="checked"),
        document(3),
        document(9),
    ]
    assert_same_rows(collect_rows(warehouse.documents()), expected)


def test_stale_change_is_ignored_after_sync(warehouse_with):
    staged_rows = [
        request(1, agency="NINE", load_seq=9),
        request(1, agency="THREE", load_seq=3),
    ]
    warehouse = warehouse_with(
        service_requests=staged_rows[:1], staged_requests=staged_rows
    )
    merge_batch(
        warehouse,
        warehouse.read("staged_requests").filter("load_seq = 9"),
        run_id=1,
        batch_no=0,
    )
    sync.replace_years(warehouse, [2023])
    merge_batch(
        warehouse,
        warehouse.read("staged_requests").filter("load_seq = 3"),
        run_id=1,
        batch_no=1,
    )
    assert values(warehouse.documents(), "agency") == ["NINE"]


def test_concurrent_write_between_merge_read_and_commit_is_not_lost(
    warehouse_with, monkeypatch
):
    warehouse = warehouse_with(
        service_requests=[request(1)],
        staged_requests=[request(1, agency="NEW", load_seq=1)],
    )

    def count_with_concurrent_write(documents_df):
        merge_batch(warehouse, warehouse.read("staged_requests"), run_id=1, batch_no=0)
        return documents_df.count(), 0

    monkeypatch.setattr(sync, "count_new_and_updated", count_with_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        sync.merge_all(warehouse)
    assert values(warehouse.documents(), "agency") == ["NEW"]


def test_drill_fires_and_clears_alert_without_modifying_warehouse(warehouse_with):
    warehouse = warehouse_with(
        service_requests=[request(1, 2022), request(2)], replica_requests=[]
    )
    report = drill.run_drill(warehouse, 2023, datetime(2025, 3, 9, 1, 58, 30))
    assert [
        (check.mismatch, check.verdict, check.alert_state) for check in report.checks
    ] == [
        (2, "empty", "Pending"),
        (0, "in_sync", "Normal"),
        (1, "tolerated", "Pending"),
        (1, "tolerated", "Firing"),
        (0, "in_sync", "Normal"),
    ]
    assert report.fired and report.cleared and warehouse.documents().isEmpty()


def test_drill_counts_orphaned_documents_with_null_dates_in_every_check(
    spark, warehouse_with
):
    warehouse = warehouse_with(
        service_requests=[request(1)], replica_requests=[document(9, created_date=None)]
    )
    checks = values(
        queries.mismatch_drill(spark, warehouse.root),
        "checked_at",
        "replica_count",
        "alert_state",
    )
    expected = [
        (1, "Normal"),
        (2, "Pending"),
        (1, "Normal"),
        (1, "Normal"),
        (2, "Pending"),
    ]
    assert checks == [
        (datetime(2025, 1, 1, 0, minute), *check)
        for minute, check in enumerate(expected)
    ]
