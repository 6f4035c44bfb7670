"""Queries on the primary store: changes, exports and reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbside.jobs import store
from curbside.operators import reports
from curbside.plans import AS_OF, YEAR
from curbside.sources.exports import read_written_export, write_export
from curbside.sources.sample import generate_sample_export
from curbside.sources.scratch import create_scratch_folder
from curbside.sources.warehouse import Warehouse

RECENT_PERIOD = timedelta(days=30)
LOOKUP_BOROUGHS = ("MANHATTAN", "BROOKLYN", "QUEENS")


def upsert_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the primary store after upserting the latest staged version of each request."""
    trial_warehouse = Warehouse(spark, folder).trial()
    store.apply_changes(trial_warehouse, trial_warehouse.read("staged_requests"))
    return trial_warehouse.read("service_requests")


def replace_year_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the primary store after overwriting one year with its staged rows."""
    trial_warehouse = Warehouse(spark, folder).trial()
    store.reload_year(trial_warehouse, trial_warehouse.read("staged_requests"), YEAR)
    return trial_warehouse.read("service_requests")


def relayout_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the primary store for lookups by year and borough, then summarize it by those keys."""
    table = Warehouse(spark, folder).trial().table("service_requests")
    table.relayout()
    return reports.layout_summary(table.read())


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the primary store to CSV and read it back as string columns."""
    return _round_trip_csv(_read_requests(spark, folder))


def generate_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a synthetic export with the same row count as the primary store."""
    sample_df = _round_trip_csv(
        generate_sample_export(spark, _read_requests(spark, folder).count())
    )
    return sample_df.withColumn("unique_key", col("unique_key").cast("long"))


def quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of stored requests and their date and coordinate ranges."""
    return reports.quality_profile(_read_requests(spark, folder))


def hourly_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests per hour of the day."""
    return reports.hourly_histogram(_read_requests(spark, folder))


def borough_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests per borough, ignoring case, accents and trailing spaces."""
    return reports.borough_counts(_read_requests(spark, folder))


def borough_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates and coordinates of requests in `LOOKUP_BOROUGHS`, matching on normalized names."""
    return reports.filter_by_boroughs(_read_requests(spark, folder), LOOKUP_BOROUGHS)


def recent_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return requests from the last 30 days."""
    return (
        Warehouse(spark, folder)
        .table("service_requests")
        .read_since(AS_OF - RECENT_PERIOD)
    )


def _read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).read("service_requests")


def _round_trip_csv(df: DataFrame) -> DataFrame:
    export_path = f"{create_scratch_folder(df.sparkSession).location}/export.csv"
    write_export(df, export_path)
    return read_written_export(df.sparkSession, export_path, df.columns)
