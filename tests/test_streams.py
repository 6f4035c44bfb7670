"""Test that streaming results match batch results, regardless of micro-batch boundaries or restarts."""

import os
import time
from datetime import timedelta
from operator import itemgetter
from random import Random

import pytest

from curbside.jobs import sync
from curbside.schemas import CHANGES, DOCUMENTS, REQUESTS, SAMPLES
from curbside.sources.warehouse import Warehouse
from curbside.streaming import changes
from tests.building import document, request, sample
from tests.comparing import read_rows, values


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


@pytest.fixture
def trial(spark, odd_folder):
    return Warehouse(spark, odd_folder).trial()


def read_shuffled_rows(folder: str, table_name: str) -> list[dict]:
    rows = read_rows(folder, table_name)
    return Random(1).sample(rows, len(rows))


def read_samples_in_arrival_order(folder: str) -> list[dict]:
    return sorted(read_rows(folder, "metric_samples"), key=itemgetter("received_at"))


def count_late(rows: list[dict]) -> int:
    return sum(row["received_at"] - row["ts"] > timedelta(minutes=10) for row in rows)


def test_merge_batch_is_idempotent(warehouse_with):
    staged_rows = [request(1, load_seq=1), request(2, load_seq=2)]
    warehouse = warehouse_with(
        staged_requests=staged_rows, replica_requests=[document(1)]
    )
    for _ in range(2):
        changes.merge_batch(
            warehouse, warehouse.read("staged_requests"), run_id=1, batch_no=0
        )
    assert warehouse.table("replica_requests").version().number == 1
    assert values(warehouse.read("batch_telemetry"), "new_docs", "updated_docs") == [
        (1, 1)
    ]
