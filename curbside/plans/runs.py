"""Queries on job run logs."""

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import run_logs
from curbside.sources.warehouse import Warehouse


def latest_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest replication run for each sync window."""
    return run_logs.get_latest_runs(Warehouse(spark, folder).read("sync_log"))


def sync_run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize run counts by status, documents written and throughput for each sync window."""
    return run_logs.summarize_run_health(Warehouse(spark, folder).read("sync_log"))


def batch_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-batch throughput and running totals for each run."""
    return run_logs.compute_batch_progress(
        Warehouse(spark, folder).read("batch_telemetry")
    )


def run_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each run's batch and row counts, duration, throughput, peak memory and documents written."""
    return run_logs.compute_run_throughput(
        Warehouse(spark, folder).read("batch_telemetry")
    )


def span_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot batch telemetry into trace span attributes."""
    return run_logs.to_span_attributes(Warehouse(spark, folder).read("batch_telemetry"))
