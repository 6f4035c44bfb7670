"""Catalog of the tables used by the jobs, stored under a single root folder."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from curbside import schemas
from curbside.schemas import SERIES_KEYS, TARGET_KEYS
from curbside.sources.files import HadoopFileSystem
from curbside.sources.scratch import create_empty_df, create_scratch_folder
from curbside.sources.table import Table, TableSpec

TABLES = {
    # Source data that upstream systems have already landed as Parquet.
    "raw_requests": TableSpec(schemas.RAW_REQUESTS),
    "csv_lines": TableSpec(schemas.CSV_LINES),
    "staged_requests": TableSpec(schemas.CHANGES),
    "metric_samples": TableSpec(
        schemas.SAMPLES, time_column="ts", grain="hour", sort_by=(*SERIES_KEYS, "ts")
    ),
    # Service requests and derived tables.
    "service_requests": TableSpec(
        schemas.REQUESTS,
        ("unique_key",),
        "created_date",
        sort_by=("borough", "created_date"),
    ),
    "replica_requests": TableSpec(
        schemas.REPLICA,
        ("doc_id",),
        "created_date",
        sort_by=("borough", "complaint_type"),
    ),
    "anomalies": TableSpec(schemas.ANOMALIES, ("unique_key",), "created_date"),
    "current_flags": TableSpec(schemas.CURRENT_FLAGS, ("unique_key",), "created_date"),
    "location_model": TableSpec(schemas.LOCATION_MODEL),
    # Job run metadata and audit logs.
    "quarantine": TableSpec(schemas.QUARANTINE, ("file_path",)),
    "ingestion_log": TableSpec(schemas.INGESTION_LOG, ("dataset_file",)),
    "cleaning_log": TableSpec(schemas.CLEANING_LOG, ("file_path",)),
    "pending_years": TableSpec(schemas.PENDING_YEARS),
    "sync_log": TableSpec(schemas.SYNC_LOG, ("run_id",)),
    "batch_telemetry": TableSpec(schemas.BATCH_TELEMETRY),
    # Monitoring.
    "sync_gauges": TableSpec(schemas.SAMPLES, time_column="ts", grain="month"),
    "panels": TableSpec(schemas.PANELS),
    "alert_history": TableSpec(
        schemas.ALERT_HISTORY, time_column="changed_at", grain="month"
    ),
    "latest_values": TableSpec(schemas.LATEST_VALUES, SERIES_KEYS),
    "counter_rates": TableSpec(
        schemas.COUNTER_RATES, (*SERIES_KEYS, "eval_time"), "eval_time", "hour"
    ),
    "alert_values": TableSpec(
        schemas.ALERT_VALUES,
        ("alert_name", *TARGET_KEYS, "eval_time"),
        "eval_time",
        "hour",
    ),
    "notifications": TableSpec(
        schemas.NOTIFICATIONS, time_column="fired_at", grain="month"
    ),
    "rate_arrivals": TableSpec(schemas.SAMPLE_ARRIVALS),
    "alert_arrivals": TableSpec(schemas.SAMPLE_ARRIVALS),
    "late_samples": TableSpec(schemas.LATE_SAMPLES),
    # Streaming state, persisted in tables instead of Spark's state store.
    "request_sources": TableSpec(
        schemas.REQUEST_SOURCES, ("unique_key",), "created_date"
    ),
    "flag_versions": TableSpec(
        schemas.REQUEST_VERSIONS, ("unique_key",), "created_date"
    ),
    "rate_samples": TableSpec(schemas.SAMPLES, time_column="ts", grain="hour"),
    "alert_samples": TableSpec(schemas.SAMPLES, time_column="ts", grain="hour"),
    "seen_samples": TableSpec(schemas.SEEN_SAMPLES, time_column="ts", grain="hour"),
}

# Tables whose seed data is landed under a different name.
SEED_TABLE_NAMES = {"anomalies": "earlier_anomalies"}


@dataclass(frozen=True)
class Warehouse:
    """A set of tables stored at `<root>/<name>`, unless overridden in `locations`.

    A table that has never been written is seeded from the plain Parquet data at `<root>/<name>.parquet`
    if it exists, and is otherwise empty. `grain` sets the granularity of tables partitioned by
    creation date; on a large table, a finer grain lets date lookups list fewer files.
    """

    spark: SparkSession
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)
    grain: str = "year"
    copy_of: "Warehouse | None" = None

    def table(self, name: str) -> Table:
        """Return the table registered as `name` in `TABLES`."""
        spec = TABLES[name]
        if spec.time_column == "created_date":
            spec = replace(spec, grain=self.grain)
        return Table(
            self.spark,
            self.locations.get(name, f"{self.root}/{name}"),
            spec,
            lambda: self._initial(name),
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def published(self, name: str) -> Table | None:
        """Return the committed table backing `read`, here or in the source warehouse, or None if it uses seed data."""
        table = self.table(name)
        return (
            table
            if table.version().number
            else self.copy_of and self.copy_of.published(name)
        )

    def documents(self) -> DataFrame:
        """Read the replica without the change stream's metadata columns."""
        return self.read("replica_requests").select(*schemas.DOCUMENTS.names)

    def landing_path(self, name: str) -> str:
        """Return the path where a table's plain Parquet data is landed."""
        return f"{self.root}/{SEED_TABLE_NAMES.get(name, name)}.parquet"

    def trial(self) -> "Warehouse":
        """Return a clone in scratch space for trial runs. Each table is only copied on its first write."""
        return Warehouse(
            self.spark,
            create_scratch_folder(self.spark).location,
            grain=self.grain,
            copy_of=self,
        )

    def _initial(self, name: str) -> DataFrame:
        if self.copy_of:
            return self.copy_of.read(name)
        path = self.landing_path(name)
        schema = TABLES[name].schema
        if HadoopFileSystem(self.spark.sparkContext).exists(path):
            return self.spark.read.schema(schema).parquet(path)
        return create_empty_df(self.spark, schema)
