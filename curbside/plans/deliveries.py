"""Queries that parse, clean and load delivered files."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from curbside.jobs import chain, ingest
from curbside.operators import cleaning, csv_lines, loading
from curbside.schemas import EXPORT_FIELDS
from curbside.sources.scratch import materialize
from curbside.sources.warehouse import Warehouse


def file_load_plan(spark: SparkSession, folder: str) -> DataFrame:
    """List each delivered file with the year in its name and whether a run would load or skip it."""
    warehouse = Warehouse(spark, folder)
    files = (
        warehouse.read("raw_requests")
        .select("file_path")
        .union(warehouse.read("csv_lines").select("file_path"))
    )
    return loading.build_load_plan(files, warehouse.read("ingestion_log"))


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each CSV file's header against the columns required by the primary store."""
    return csv_lines.check_headers(Warehouse(spark, folder).read("csv_lines"))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the export fields of each CSV file using its own header, quarantining lines with extra fields."""
    warehouse = Warehouse(spark, folder).trial()
    lines = warehouse.read("csv_lines")
    layouts = materialize(csv_lines.parse_header_layouts(lines))
    ingest.write_quarantine(
        warehouse, csv_lines.find_lines_with_extra_fields(lines, layouts), layouts
    )
    return csv_lines.parse_raw_rows(lines, layouts).drop("line_no")


def ingest_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the CSV files not yet in the ingestion log and return the resulting primary store."""
    warehouse = Warehouse(spark, folder).trial()
    ingest.ingest_lines(warehouse, warehouse.read("csv_lines"))
    return warehouse.read("service_requests")


def parse_raw_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the key, dates and coordinates of each export row and count its unparseable fields."""
    return cleaning.parse_fields(_read_raw_requests(spark, folder))


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate requests across all exports, keeping the latest version of each."""
    return cleaning.latest_across_files(_read_raw_requests(spark, folder))


def impute_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Return each export row's borough and its source, imputing missing values from the ZIP code."""
    return cleaning.impute_boroughs(_read_raw_requests(spark, folder))


def clean_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of each export that pass all cleaning rules."""
    return cleaning.clean(_read_raw_requests(spark, folder))


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the export rows that fail cleaning and return them with their rejection reasons."""
    warehouse = Warehouse(spark, folder).trial()
    raw = warehouse.read("raw_requests")
    raw_key = col("fields.unique_key").alias("raw_key")
    ingest.write_quarantine(warehouse, cleaning.get_rejected_rows(raw), raw)
    return warehouse.read("quarantine").select(
        "file_path", "line_no", raw_key, "reason"
    )


def cleaning_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows read, rows dropped by each rule, rows kept and boroughs imputed per export."""
    return cleaning.cleaning_stats(_read_raw_requests(spark, folder))


def chunk_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Report each export's load progress in 10,000-row chunks, with running totals."""
    return cleaning.chunk_progress(
        materialize(cleaning.chunk_counts(_read_raw_requests(spark, folder)))
    )


def distinct_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each distinct combination of export fields, compared as raw strings."""
    return (
        _read_raw_requests(spark, folder)
        .groupBy(*EXPORT_FIELDS)
        .agg(count("*").alias("copies"))
    )


def ingestion_log_update(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ingestion log after a run, with the number of rows read from each new file."""
    start_time = time.monotonic()
    warehouse = Warehouse(spark, folder).trial()
    raw = warehouse.read("raw_requests")
    pending_files = loading.files_to_load(raw, warehouse.read("ingestion_log"))
    new_files = materialize(
        cleaning.cleaning_stats(raw).join(pending_files, "file_path")
    )
    ingest.record_ingested_files(
        warehouse,
        loading.allocate_durations(new_files, time.monotonic() - start_time, own={}),
    )
    entries = warehouse.read("ingestion_log").join(new_files, "dataset_file", "left")
    return entries.select(
        "dataset_file",
        "ingested_rows",
        "rows_read",
        col("rows_read").isNotNull().alias("is_new"),
    )


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the rows deleted, inserted and replaced by each export's load, and the store's resulting row count."""
    warehouse = Warehouse(spark, folder).trial()
    raw = warehouse.read("raw_requests")
    report = ingest.load(warehouse, ingest.find_landed_exports(warehouse, raw))
    return loading.build_load_audit(raw, report.files, report.profile.total_rows)


def job_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Report the row count, duration and throughput for each export loaded and each year synced in a run."""
    warehouse = Warehouse(spark, folder).trial()
    delivery = ingest.find_landed_exports(
        warehouse, warehouse.read("raw_requests"), timed_alone=True
    )
    return chain.run_pipeline(
        warehouse, delivery, strict=False, timed_alone=True
    ).runs()


def _read_raw_requests(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).read("raw_requests")
