"""End-to-end pipeline: ingest exports, sync the replica, and reconcile both stores."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from curbside.functions.filenames import base_name
from curbside.functions.numbers import ratio_or_zero
from curbside.jobs import ingest, reconcile, sync
from curbside.schemas import PENDING_YEARS, RUNS
from curbside.sources.exports import DEFAULT_FORMAT, ExportFormat
from curbside.sources.scratch import create_small_df
from curbside.sources.warehouse import Warehouse


@dataclass(frozen=True)
class PipelineReport:
    """Results of the ingest, sync and reconciliation stages."""

    load: ingest.IngestReport
    syncs: list[sync.YearSyncResult]
    check: Row

    def runs(self) -> DataFrame:
        """Return the row count, duration and throughput for each loaded file and synced year.

        Each non-empty run counts as one telemetry batch.
        """
        ingest_runs_df = self.load.files.withColumns(
            {
                "operation": lit("ingest"),
                "subject": base_name(col("file_path")),
                "total_rows": col("rows_clean"),
            }
        )
        sync_runs = (
            run.telemetry()
            | {
                "subject": f"{run.year:04d}",
                "total_rows": run.rows_synced,
                "seconds": run.seconds,
            }
            for run in self.syncs
        )
        total_rows = col("total_rows")
        derived_columns = {
            "batches": (total_rows > 0).cast("long"),
            "rows_per_sec": ratio_or_zero(total_rows, col("seconds")),
        }
        return (
            ingest_runs_df.to(RUNS)
            .union(create_small_df(ingest_runs_df.sparkSession, sync_runs, RUNS))
            .withColumns(derived_columns)
        )


def load_sync_validate(
    warehouse: Warehouse,
    folder: str,
    export_format: ExportFormat = DEFAULT_FORMAT,
    *,
    strict: bool = True,
    timed_alone: bool = False,
) -> PipelineReport:
    """Ingest new exports, sync the years they replaced, and reconcile both stores. An error aborts later stages.

    With `strict`, a check that doesn't pass raises an error. With `timed_alone`, each file and year
    is read in a separate step so it can be timed individually, at the cost of one Spark job each.
    """
    batch = ingest.find_exports(
        warehouse, folder, export_format, timed_alone=timed_alone
    )
    return run_pipeline(warehouse, batch, strict=strict, timed_alone=timed_alone)


def run_pipeline(
    warehouse: Warehouse, batch: ingest.IngestBatch, *, strict: bool, timed_alone: bool
) -> PipelineReport:
    """Run the stages of `load_sync_validate` on any ingest batch.

    Years are marked as pending before the load and cleared after the sync. A restart in between
    skips files that are already logged but still syncs their years.
    """
    pending_table = warehouse.table("pending_years")
    years = {
        row.year for row in pending_table.read().collect()
    } | batch.cleared_by.keys()
    if years:
        pending_table.overwrite(
            create_small_df(
                warehouse.spark, ({"year": year} for year in years), PENDING_YEARS
            )
        )
    ingest_report = ingest.load(warehouse, batch)
    sync_results = sync.sync_years(warehouse, years, timed_alone=timed_alone)
    if years:
        pending_table.clear()
    check_result = (
        reconcile.validate(warehouse) if strict else reconcile.check(warehouse)
    )
    return PipelineReport(ingest_report, sync_results, check_result)
