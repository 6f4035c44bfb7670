"""Queries that sync the document replica and reconcile it with the primary store."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbside.functions.times import year_window
from curbside.jobs import drill, reconcile, sync
from curbside.operators import reconciliation, replication, reports
from curbside.plans import AS_OF, YEAR
from curbside.sources.scratch import create_small_df
from curbside.sources.warehouse import Warehouse

TRIAL_ROW_LIMIT = 100


def window_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents that syncing one year would write to the replica."""
    return replication.to_documents(
        Warehouse(spark, folder).table("service_requests").read_years([YEAR])
    )


def sync_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the year in an export's file name, log the run and return the resulting replica."""
    warehouse = Warehouse(spark, folder).trial()
    sync.sync_file_year(warehouse, f"requests_{YEAR}.csv")
    return warehouse.documents()


def sync_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Run a trial sync of one year, limited to 100 requests, and return the resulting replica."""
    warehouse = Warehouse(spark, folder).trial()
    sync.replace_years(warehouse, [YEAR], cap=TRIAL_ROW_LIMIT)
    return warehouse.documents()


def merge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the entire primary store into the replica, without deletes, and return the result."""
    warehouse = Warehouse(spark, folder).trial()
    sync.merge_all(warehouse)
    return warehouse.documents()


def sync_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the replica and return the status and change counts of each year's run."""
    runs = sync.backfill(Warehouse(spark, folder).trial())
    records = (
        asdict(run) | {"status": run.status, "new_docs": run.new_docs} for run in runs
    )
    count_cols = (
        "removed_docs",
        "new_docs",
        "updated_docs",
        "rows_synced",
        "replica_count",
    )
    runs_df = create_small_df(
        spark,
        records,
        ", ".join(
            ["year int", "status string", *(f"{name} long" for name in count_cols)]
        ),
    )
    return runs_df.withColumns(year_window(col("year"))).select(
        "window_start", "window_end", "status", *count_cols
    )


def repair_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Resync the years with mismatched row counts and return each year's counts before and after."""
    repair_results = sync.repair(Warehouse(spark, folder).trial())
    schema = "created_year int, primary_count long, replica_before long, replica_after long, repaired_in_round int"
    return create_small_df(spark, map(asdict, repair_results), schema)


def mismatch_drill(spark: SparkSession, folder: str) -> DataFrame:
    """Delete and resync one year of the replica, returning the count check and mismatch alert state at each stage."""
    checks = drill.run_drill(Warehouse(spark, folder), YEAR, AS_OF).checks
    count_fields = "primary_count long, replica_count long, mismatch long"
    schema = f"stage string, checked_at timestamp_ntz, {count_fields}, verdict string, alert_state string"
    return create_small_df(spark, map(asdict, checks), schema)


def merge_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents that a merge would insert, update or leave unchanged, per year."""
    return reconciliation.count_merge_outcomes(*_read_stores(spark, folder))


def reconcile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the reconciliation check and return the row counts, mismatch and verdict it publishes."""
    check = reconcile.check(Warehouse(spark, folder).trial())
    schema = "primary_count long, replica_count long, mismatch long, sync_status int, verdict string, passed boolean"
    return create_small_df(spark, [check.asDict()], schema)


def sync_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five gauge samples that a reconciliation check publishes."""
    check = reconciliation.with_verdict(
        reconciliation.count_primary_and_replica(*_read_stores(spark, folder))
    )
    return reconciliation.to_gauges(check, AS_OF, reconcile.DEFAULT_SITE)


def reconcile_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the primary and replica row counts and the verdict for each year."""
    counts = reconciliation.count_by_year(*_read_stores(spark, folder))
    return reconciliation.with_verdict(counts).drop("sync_status", "passed")


def reconcile_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Compare primary and replica row counts by normalized borough, so spelling variants don't cause mismatches."""
    return reconciliation.count_by_borough(*_read_stores(spark, folder))


def reconcile_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests that differ between the primary store and the replica, with the changed fields."""
    return reconciliation.find_mismatched_keys(*_read_stores(spark, folder))


def reconcile_content(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize key and content drift between the primary store and the replica, per year."""
    return reconciliation.summarize_drift_by_year(*_read_stores(spark, folder))


def borough_counts_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents per borough value, without normalization."""
    return reports.exact_borough_counts(Warehouse(spark, folder).documents())


def borough_complaint_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents per borough and complaint type."""
    return reports.borough_complaint_counts(Warehouse(spark, folder).documents())


def _read_stores(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(spark, folder)
    return warehouse.read("service_requests"), warehouse.read("replica_requests")
