"""Syncs the primary store to the document replica. Access to the primary store is read-only."""

import itertools
import logging
import time
from collections.abc import Collection, Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from curbside.functions.filenames import parse_file_year
from curbside.functions.logic import all_of
from curbside.functions.times import in_years, utc_now, year_window
from curbside.jobs.steps import new_run_id, side_by_side, staged_in_turn
from curbside.operators import replication
from curbside.operators.reconciliation import count_by_year, count_rows_per_table
from curbside.operators.run_logs import get_latest_runs
from curbside.schemas import BATCH_TELEMETRY
from curbside.sources.scratch import create_small_df, staged
from curbside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_RUN_RECORD_SCHEMA = """run_id long, year int, status string, rows_synced long,
    started_at timestamp_ntz, duration_seconds double, synced_at timestamp_ntz"""


@dataclass(frozen=True)
class YearSyncResult:
    """Sync metrics for one year, including the post-sync row counts of both stores."""

    year: int
    removed_docs: int = 0
    rows_synced: int = 0
    updated_docs: int = 0
    primary_count: int = 0
    replica_count: int = 0
    run_id: int | None = None
    seconds: float = 0.0

    @property
    def new_docs(self) -> int:
        return self.rows_synced - self.updated_docs

    @property
    def status(self) -> str:
        return "success" if self.rows_synced else "no_data"

    def telemetry(self) -> dict:
        """Return the telemetry record for this year, whose documents are written as a single batch."""
        return {
            "run_id": self.run_id,
            "batch_no": 1,
            "operation": "sync",
            "logged_at": utc_now(),
            "row_count": self.rows_synced,
            "elapsed_seconds": self.seconds,
            "new_docs": self.new_docs,
            "updated_docs": self.updated_docs,
        }


@dataclass(frozen=True)
class YearRepairResult:
    """Row counts for one year before and after a repair, and the round that resynced it, if any."""

    created_year: int
    primary_count: int
    replica_before: int
    replica_after: int
    repaired_in_round: int | None


def sync_file_year(
    warehouse: Warehouse, file_name: str, *, cap: int | None = None
) -> YearSyncResult:
    """Run `sync_years` for the year parsed from an export file's base name."""
    if (year := parse_file_year(file_name)) is None:
        raise ValueError(f"the base name of {file_name!r} holds no four-digit year")
    return sync_years(warehouse, [year], cap=cap)[0]


def backfill(warehouse: Warehouse) -> list[YearSyncResult]:
    """Run `sync_years` for every year present in either store."""
    return sync_years(warehouse, _count_by_year(warehouse).keys())


def sync_years(
    warehouse: Warehouse,
    years: Collection[int],
    *,
    cap: int | None = None,
    timed_alone: bool = False,
) -> list[YearSyncResult]:
    """Run `replace_years` and record one run per year in the sync log and telemetry.

    An interrupted run keeps the status `running`. Per-year durations sum to the total sync duration,
    with shared overhead allocated by row count.
    """
    if not years:
        return []
    spark = warehouse.spark
    sync_log = warehouse.table("sync_log")
    start_time = time.monotonic()
    start_fields = {"status": "running", "rows_synced": 0, "started_at": utc_now()}
    run_ids = itertools.count(new_run_id())
    runs = {
        year: start_fields | {"run_id": next(run_ids), "year": year}
        for year in sorted(years)
    }
    history_df = sync_log.read()
    side_by_side(
        spark,
        lambda: _log_previous_runs(history_df, years),
        lambda: sync_log.append(_build_sync_log_rows(spark, runs.values())),
    )

    results = replace_years(warehouse, years, cap=cap, timed_alone=timed_alone)

    overhead_seconds = time.monotonic() - start_time - sum(r.seconds for r in results)
    overhead_per_row = overhead_seconds / sum(r.rows_synced + 1 for r in results)
    results = [
        replace(
            r,
            run_id=runs[r.year]["run_id"],
            seconds=r.seconds + overhead_per_row * (r.rows_synced + 1),
        )
        for r in results
    ]
    for r in results:
        end_fields = {"duration_seconds": round(r.seconds, 6), "synced_at": utc_now()}
        runs[r.year] |= end_fields | {"status": r.status, "rows_synced": r.rows_synced}
    telemetry_df = create_small_df(
        spark, (r.telemetry() for r in results if r.rows_synced), BATCH_TELEMETRY
    )
    side_by_side(
        spark,
        lambda: sync_log.upsert(_build_sync_log_rows(spark, runs.values())),
        lambda: warehouse.table("batch_telemetry").append(telemetry_df),
    )
    return results


def replace_years(
    warehouse: Warehouse,
    years: Collection[int],
    *,
    cap: int | None = None,
    timed_alone: bool = False,
) -> list[YearSyncResult]:
    """Replace the replica's documents for the given years in a single write.

    Equivalent to deleting each year's documents and then upserting its requests, in ascending year order.
    `cap` limits a trial run to that many requests, taking those with the smallest keys.
    With `timed_alone`, each year is staged separately and its duration is reported in `seconds`.
    Both stores are counted after the write, and a warning is logged for each year with a mismatch.
    """
    spark = warehouse.spark
    replica = warehouse.table("replica_requests").pinned()
    requests_df = warehouse.table("service_requests").read_years(years)
    documents_df = replica.read_years(years)
    source_df, seconds = replication.to_documents(requests_df), dict.fromkeys(
        years, 0.0
    )
    with ExitStack() as stack:
        if cap:
            source_df = stack.enter_context(
                staged(spark, source_df.orderBy("doc_id").limit(cap))
            )
        if timed_alone:
            dfs_by_year = {
                year: source_df.filter(in_years(col("created_date"), [year]))
                for year in years
            }
            source_df, seconds = stack.enter_context(staged_in_turn(spark, dfs_by_year))
        target_df = replica.read_key_range(source_df)
        matches_df = stack.enter_context(
            staged(spark, replication.get_retained_matches(source_df, target_df, years))
        )
        replica.upsert(
            replication.build_synced_documents(source_df, matches_df, target_df),
            keys=matches_df,
            delete_years=years,
        )
        dfs_by_metric = {
            "removed_docs": documents_df.join(matches_df, "doc_id", "left_anti"),
            "rows_synced": source_df,
            "updated_docs": matches_df,
            "primary_count": requests_df,
            "replica_count": replica.read_years(years),
        }
        counts = {
            row.year: row.asDict()
            for row in count_rows_per_table(
                dfs_by_metric, F.year("created_date").alias("year")
            ).collect()
        }
    results = [
        YearSyncResult(**counts.get(year, {"year": year}), seconds=seconds[year])
        for year in sorted(set(years))
    ]
    for r in results:
        log.info(
            "Synced %d: %d removed, %d new, %d updated",
            r.year,
            r.removed_docs,
            r.new_docs,
            r.updated_docs,
        )
        if r.primary_count != r.replica_count:
            log.warning(
                "Counts differ in %d: %d requests, %d documents",
                r.year,
                r.primary_count,
                r.replica_count,
            )
    return results


def merge_all(warehouse: Warehouse) -> tuple[int, int]:
    """Upsert all requests into the replica without deleting documents, and return the (new, updated) counts.

    Unchanged documents are skipped, so files that contain only unchanged documents are not rewritten.
    """
    requests_df = warehouse.read("service_requests")
    replica = warehouse.table("replica_requests").pinned()
    with staged(
        warehouse.spark,
        replication.get_documents_to_upsert(requests_df, replica.read()),
    ) as upserts_df:
        new_count, updated_count = count_new_and_updated(upserts_df)
        if new_count or updated_count:
            replica.upsert(upserts_df)
    log.info("Merged %d new and %d updated documents", new_count, updated_count)
    return new_count, updated_count


def count_new_and_updated(upserts_df: DataFrame) -> tuple[int, int]:
    """Return the (new, updated) counts of the documents to upsert, based on the `is_new` flag."""
    return tuple(upserts_df.agg(count_if("is_new"), count_if(~col("is_new"))).first())


def repair(warehouse: Warehouse) -> list[YearRepairResult]:
    """Resync years with mismatched row counts, repeating until all counts match.

    A sync can move a misdated document out of another year, which then needs another round. A
    synced year stays consistent, so the number of rounds is bounded by the number of years.
    """
    initial_counts = counts = _count_by_year(warehouse)
    round_by_year: dict[int, int] = {}
    while mismatched_years := [
        year for year, (primary, replica) in counts.items() if primary != replica
    ]:
        if regressed_years := sorted(round_by_year.keys() & mismatched_years):
            raise RuntimeError(
                f"years {regressed_years} differ again after being synced; another job is changing a store"
            )
        replace_years(warehouse, mismatched_years)
        round_by_year |= dict.fromkeys(
            mismatched_years, max(round_by_year.values(), default=0) + 1
        )
        counts = _count_by_year(warehouse)
    return [
        YearRepairResult(
            year,
            *initial_counts[year],
            counts.get(year, (0, 0))[1],
            round_by_year.get(year),
        )
        for year in sorted(initial_counts)
    ]


def _count_by_year(warehouse: Warehouse) -> dict[int, tuple[int, int]]:
    """Return the (primary, replica) row counts for each calendar year with data."""
    counts_df = count_by_year(
        warehouse.read("service_requests"), warehouse.read("replica_requests")
    )
    return {
        year: (primary, replica)
        for year, primary, replica in counts_df.collect()
        if year is not None
    }


def _build_sync_log_rows(spark: SparkSession, runs: Iterable[Mapping]) -> DataFrame:
    return create_small_df(spark, runs, _RUN_RECORD_SCHEMA).withColumns(
        year_window(col("year"))
    )


def _log_previous_runs(sync_log: DataFrame, years: Collection[int]) -> None:
    year = F.year("window_start")
    is_full_year = all_of(
        col(name) == bound for name, bound in year_window(year).items()
    )
    latest_runs_df = get_latest_runs(sync_log.filter(year.isin(*years) & is_full_year))
    for run in latest_runs_df.select(
        year, "status", "rows_synced", col("synced_at").cast("string")
    ).collect():
        log.info("Previous run for %d: %s, %d documents, ended %s", *run)
