"""Tests for the anomaly detectors, the job that saves their flags, and the location model queries."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest

from curbside.jobs import anomalies as jobs
from curbside.operators import anomalies, isolation_forest
from curbside.plans import AS_OF
from curbside.plans import anomalies as queries
from tests.building import request
from tests.comparing import read_rows, collect_rows, values
from tests.stopping import stopped_before_publishing


def expected_anomaly_reasons(row: dict, is_outlier: bool) -> list[str]:
    rule_results = {
        "missing_location": row["latitude"] is None or row["longitude"] is None,
        "long_open_case": row["closed_date"] is None
        and (AS_OF - row["created_date"]).days > 90,
        "location_outlier": is_outlier,
    }
    return [reason for reason, matched in rule_results.items() if matched]


def test_model_queries_are_consistent_with_each_other_and_rules(spark, any_folder):
    requests = {
        row["unique_key"]: row for row in read_rows(any_folder, "service_requests")
    }
    scored = {
        row["unique_key"]: row
        for row in collect_rows(queries.location_outlier_scores(spark, any_folder))
    }
    assert scored.keys() == requests.keys()
    threshold = (
        np.percentile([row["score"] for row in scored.values()], 70) if scored else None
    )
    assert all(
        0 < row["score"] <= 1 and row["is_outlier"] == (row["score"] > threshold)
        for row in scored.values()
    )

    reasons_by_key = {
        key: expected_anomaly_reasons(row, scored[key]["is_outlier"])
        for key, row in requests.items()
    }
    actual_reasons = values(
        queries.anomaly_all_reasons(spark, any_folder),
        "unique_key",
        "anomaly_reason",
        "is_primary",
    )
    assert actual_reasons == sorted(
        (key, reason, reason == reasons[0])
        for key, reasons in reasons_by_key.items()
        for reason in reasons
    )
    flags = values(
        queries.anomaly_job(spark, any_folder),
        "unique_key",
        "anomaly_reason",
        "latitude",
    )
    assert flags == sorted(
        (key, reasons[0], requests[key]["latitude"])
        for key, reasons in reasons_by_key.items()
        if reasons
    )

    staged = collect_rows(queries.score_staged_requests(spark, any_folder))
    assert len(staged) == len(read_rows(any_folder, "staged_requests"))
    assert all(
        row["cut"] == pytest.approx(threshold)
        and row["is_outlier"] == (row["score"] > row["cut"])
        for row in staged
    )


def test_case_is_long_open_after_91_full_days(warehouse_with):
    cutoff = AS_OF - timedelta(days=91)
    requests = [
        request(1, created_date=cutoff, closed_date=None),
        request(2, created_date=cutoff + timedelta(microseconds=1), closed_date=None),
        request(3, created_date=cutoff, closed_date=AS_OF + timedelta(days=1)),
    ]
    requests_df = warehouse_with(service_requests=requests).read("service_requests")
    assert values(
        anomalies.flag_long_open(requests_df, AS_OF), "unique_key", "days_open"
    ) == [(1, 91)]


def test_flags_are_upserted_and_reported(warehouse_with):
    warehouse = warehouse_with(
        service_requests=[
            request(1, latitude=None, closed_date=None),
            request(2, closed_date=None),
            request(3),
        ],
        anomalies=[
            request(key, 2020, anomaly_reason="location_outlier") for key in (2, 9)
        ],
    )
    for _ in range(2):
        report = jobs.detect_anomalies(warehouse, AS_OF, forest=None)
        assert (report.rows_scanned, report.flags_by_reason) == (
            3,
            {"missing_location": 1, "long_open_case": 1},
        )
        assert values(warehouse.read("anomalies"), "unique_key", "anomaly_reason") == [
            (1, "missing_location"),
            (2, "long_open_case"),
            (9, "location_outlier"),
        ]
    jobs.detect_anomalies(warehouse, AS_OF, forest=None, replace=True)
    assert values(warehouse.read("anomalies"), "unique_key") == [1, 2]


def test_nothing_is_written_without_flags(warehouse_with):
    warehouse = warehouse_with(service_requests=[request(1), request(2)])
    assert jobs.detect_anomalies(warehouse, AS_OF).flags_by_reason == {}
    assert warehouse.table("anomalies").version().number == 0


def test_rule_flags_are_saved_when_model_fails(warehouse_with, monkeypatch, caplog):
    monkeypatch.setattr(isolation_forest, "fit", lambda *_: 1 / 0)
    warehouse = warehouse_with(
        service_requests=[request(1, latitude=None), request(2, latitude=Decimal(0))]
    )
    jobs.detect_anomalies(warehouse, AS_OF)
    assert values(warehouse.read("anomalies"), "unique_key") == [1]
    assert "only the rules are applied" in caplog.text


def test_failed_write_preserves_existing_flags(warehouse_with):
    warehouse = warehouse_with(
        service_requests=[request(1, latitude=None)], anomalies=[request(9)]
    )
    with stopped_before_publishing("anomalies"):
        jobs.detect_anomalies(warehouse, AS_OF, forest=None)
    assert values(warehouse.read("anomalies"), "unique_key") == [9]


def test_saved_model_matches_fresh_model_after_training_data_is_deleted(warehouse_with):
    warehouse = warehouse_with(
        service_requests=[
            request(key, latitude=Decimal(key**2) / 100) for key in range(100)
        ]
    )
    requests_df = warehouse.read("service_requests")
    expected_scores = values(
        jobs.mark_outliers(requests_df, contamination=0.1),
        "unique_key",
        "score",
        "is_outlier",
    )
    jobs.train_model(warehouse, contamination=0.1)
    warehouse.table("service_requests").clear()
    assert (
        values(
            jobs.score_with_saved_model(warehouse, requests_df),
            "unique_key",
            "score",
            "is_outlier",
        )
        == expected_scores
    )
    assert Counter(is_outlier for *_, is_outlier in expected_scores) == {
        True: 10,
        False: 90,
    }


def test_scores_are_null_without_training_data(spark, warehouse_with):
    warehouse = warehouse_with(
        service_requests=[], staged_requests=[request(1, load_seq=5)]
    )
    assert queries.score_staged_requests(spark, warehouse.root).collect() == [
        (5, 1, None, None, None)
    ]


def test_stale_flags_are_deleted(warehouse_with):
    reasons_by_key = {
        1: "missing_location",
        2: "long_open_case",
        3: "location_outlier",
        4: None,
        5: None,
    }
    warehouse = warehouse_with(
        service_requests=[
            request(1),
            request(2, closed_date=None),
            request(3, latitude=None),
            request(4),
        ],
        anomalies=[
            request(key, anomaly_reason=reason)
            for key, reason in reasons_by_key.items()
        ],
    )
    stale_df = jobs.delete_stale_flags(warehouse, AS_OF)
    assert values(stale_df, "unique_key", "stale_because") == [
        (1, "located"),
        (3, "moved"),
        (5, "request_gone"),
    ]
    assert values(warehouse.read("anomalies"), "unique_key") == [2, 4]
