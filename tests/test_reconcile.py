"""Tests for row count reconciliation between the primary store and the replica."""

import pytest

from curbside.jobs import sync
from curbside.operators.reconciliation import with_verdict
from curbside.sources.scratch import create_small_df
from tests.building import document, request
from tests.comparing import values


def test_with_verdict_classifies_count_differences(spark):
    expected = [
        (0, 0, "empty", 1, False),
        (0, 5, "empty", 0, False),
        (5, 5, "in_sync", 1, True),
        (5, 1005, "tolerated", 0, True),
        (1006, 5, "too_large", 0, False),
    ]
    count_rows = (
        {"primary_count": row[0], "replica_count": row[1]} for row in expected
    )
    checks_df = with_verdict(
        create_small_df(spark, count_rows, "primary_count long, replica_count long")
    )
    assert (
        values(
            checks_df,
            "primary_count",
            "replica_count",
            "verdict",
            "sync_status",
            "passed",
        )
        == expected
    )
