"""Fault-injection drill: delete replica documents, then verify that the alert fires and a resync clears it."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql.functions import col

from curbside.functions.times import MINUTE
from curbside.jobs import reconcile, sync
from curbside.operators import alerts
from curbside.operators.alert_rules import MISMATCH_RULE
from curbside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SITE = "drill"


@dataclass(frozen=True)
class DrillCheck:
    """Row count check result and mismatch alert state after one drill stage."""

    stage: str
    checked_at: datetime
    primary_count: int
    replica_count: int
    mismatch: int
    verdict: str
    alert_state: str


@dataclass(frozen=True)
class DrillReport:
    """Checks in stage order, and whether the alert `fired` while documents were missing and `cleared` afterwards."""

    checks: list[DrillCheck]
    fired: bool
    cleared: bool


def run_drill(warehouse: Warehouse, year: int, start: datetime) -> DrillReport:
    """On a trial copy of the warehouse, backfill the replica, delete one year from it, wait, and resync that year.

    Both stores are reconciled after each stage. Checks are timestamped one minute apart beginning
    at `start`, so the alert's pending period elapses in simulated time.
    """
    trial_warehouse, start = warehouse.trial(), start.replace(second=0, microsecond=0)
    stages = {
        "as_found": lambda: None,
        "backfilled": lambda: sync.backfill(trial_warehouse),
        "deleted": lambda: trial_warehouse.table("replica_requests").delete_years(
            [year]
        ),
        "held": lambda: None,
        "resynced": lambda: sync.sync_years(trial_warehouse, [year]),
    }
    check_times = {stage: start + index * MINUTE for index, stage in enumerate(stages)}
    results = {}
    for stage, action in stages.items():
        action()
        results[stage] = reconcile.check(
            trial_warehouse, site=SITE, checked_at=check_times[stage]
        )

    history_df = alerts.history(
        trial_warehouse.read("sync_gauges").filter(col("instance") == SITE),
        [MISMATCH_RULE],
    )
    transitions = {
        row["changed_at"]: row["state"] for row in history_df.toArrow().to_pylist()
    }
    states = {
        stage: transitions[max(ts for ts in transitions if ts <= checked_at)]
        for stage, checked_at in check_times.items()
    }
    checks = [
        DrillCheck(
            stage,
            check_times[stage],
            row.primary_count,
            row.replica_count,
            row.mismatch,
            row.verdict,
            states[stage],
        )
        for stage, row in results.items()
    ]
    fired = states["held"] == "Firing"
    cleared = fired and states["resynced"] == "Normal"
    log.log(
        logging.INFO if cleared else logging.WARNING,
        "Drill: the alert fired: %s; it cleared: %s",
        fired,
        cleared,
    )
    return DrillReport(checks, fired, cleared)
