"""Table schemas and the column groups shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
COORDINATE = DecimalType(9, 6)
DECIMAL_10_2 = DecimalType(10, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_REQUEST_TYPES = {
    "unique_key": LONG,
    "created_date": TIMESTAMP,
    "closed_date": TIMESTAMP,
    "agency": TEXT,
    "complaint_type": TEXT,
    "descriptor": TEXT,
    "borough": TEXT,
    "latitude": COORDINATE,
    "longitude": COORDINATE,
}
_TARGET_TYPES = {"job": TEXT, "instance": TEXT, "labels": TEXT}
_SERIES_TYPES = {"metric": TEXT, **_TARGET_TYPES}

# Request columns persisted in the primary store. All are required in an input file.
REQUEST_COLUMNS = tuple(_REQUEST_TYPES)

# Columns read from an input file. The ZIP code is only used to impute the borough.
EXPORT_FIELDS = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "complaint_type",
    "descriptor",
    "borough",
    "incident_zip",
    "latitude",
    "longitude",
)

# Maximum string length, in characters, that the primary store accepts per column.
MAX_TEXT_LENGTHS = {
    "agency": 16,
    "complaint_type": 128,
    "descriptor": 255,
    "borough": 32,
}

# A target is a monitored entity; a series is one metric of one target.
TARGET_KEYS = tuple(_TARGET_TYPES)
SERIES_KEYS = tuple(_SERIES_TYPES)

EXPORT = _build_schema(**dict.fromkeys(EXPORT_FIELDS, TEXT))
RAW_REQUESTS = _build_schema(
    file_path=TEXT, line_no=LONG, **dict.fromkeys(EXPORT_FIELDS, TEXT)
)
CSV_LINES = _build_schema(file_path=TEXT, line_no=LONG, line_text=TEXT)
QUARANTINE = _build_schema(
    file_path=TEXT, line_no=LONG, reason=TEXT, fields=EXPORT, detail=TEXT
)

REQUESTS = _build_schema(**_REQUEST_TYPES)
CHANGES = _build_schema(load_seq=LONG, **_REQUEST_TYPES)
DOCUMENTS = _build_schema(
    doc_id=LONG,
    **{**_REQUEST_TYPES, "latitude": DOUBLE, "longitude": DOUBLE},
    review_note=TEXT
)

# The replica also stores the sequence number of the last streamed change applied to each document.
REPLICA = StructType([*DOCUMENTS, StructField("load_seq", LONG)])

# Track which version of each request a stream has applied. The date is only used for partitioning.
REQUEST_SOURCES = _build_schema(unique_key=LONG, created_date=TIMESTAMP, file_path=TEXT)
REQUEST_VERSIONS = _build_schema(unique_key=LONG, created_date=TIMESTAMP, load_seq=LONG)

ANOMALIES = _build_schema(
    unique_key=LONG,
    anomaly_reason=TEXT,
    created_date=TIMESTAMP,
    closed_date=TIMESTAMP,
    latitude=COORDINATE,
    longitude=COORDINATE,
)
CURRENT_FLAGS = StructType([*ANOMALIES, StructField("load_seq", LONG)])
FOREST_LEAVES = _build_schema(
    tree=INT,
    south=DOUBLE,
    north=DOUBLE,
    west=DOUBLE,
    east=DOUBLE,
    relative_depth=DOUBLE,
)
LOCATION_MODEL = StructType([*FOREST_LEAVES, StructField("cut", DOUBLE)])

INGESTION_LOG = _build_schema(
    dataset_file=TEXT,
    ingested_rows=LONG,
    loaded_at=TIMESTAMP,
    elapsed_seconds=DECIMAL_10_2,
    rows_per_sec=DECIMAL_10_2,
)
CLEANING_LOG = _build_schema(
    file_path=TEXT,
    rows_read=LONG,
    dropped_required=LONG,
    dropped_duplicates=LONG,
    dropped_bounds=LONG,
    dropped_too_long=LONG,
    rows_clean=LONG,
    boroughs_filled=LONG,
    parts=ArrayType(TEXT),
)
LOADED_FILES = _build_schema(
    file_path=TEXT,
    rows_clean=LONG,
    rows_deleted=LONG,
    rows_inserted=LONG,
    rows_replaced=LONG,
    run_id=LONG,
    seconds=DOUBLE,
)
RUNS = _build_schema(
    operation=TEXT,
    subject=TEXT,
    run_id=LONG,
    batches=LONG,
    total_rows=LONG,
    new_docs=LONG,
    updated_docs=LONG,
    seconds=DOUBLE,
    rows_per_sec=DOUBLE,
)
PENDING_YEARS = _build_schema(year=INT)
SYNC_LOG = _build_schema(
    run_id=LONG,
    window_start=DATE,
    window_end=DATE,
    status=TEXT,
    rows_synced=LONG,
    started_at=TIMESTAMP,
    duration_seconds=DOUBLE,
    synced_at=TIMESTAMP,
)
BATCH_TELEMETRY = _build_schema(
    run_id=LONG,
    batch_no=INT,
    operation=TEXT,
    logged_at=TIMESTAMP,
    row_count=LONG,
    elapsed_seconds=DOUBLE,
    mem_mb=DOUBLE,
    cpu_pct=DOUBLE,
    new_docs=LONG,
    updated_docs=LONG,
    warnings=ArrayType(TEXT),
)

SAMPLES = _build_schema(
    **_SERIES_TYPES, ts=TIMESTAMP, value=DOUBLE, received_at=TIMESTAMP
)
SAMPLE_ARRIVALS = _build_schema(samples=LONG, late_samples=LONG, latest_ts=TIMESTAMP)
SEEN_SAMPLES = _build_schema(**_SERIES_TYPES, ts=TIMESTAMP)
LATE_SAMPLES = _build_schema(job=TEXT, instance=TEXT, samples=LONG, late_samples=LONG)
LATEST_VALUES = _build_schema(**_SERIES_TYPES, last_ts=TIMESTAMP, last_value=DOUBLE)
COUNTER_RATES = _build_schema(**_SERIES_TYPES, eval_time=TIMESTAMP, rate=DOUBLE)
PANELS = _build_schema(
    panel_id=INT, **_SERIES_TYPES, eval_time=TIMESTAMP, panel_value=DOUBLE
)
ALERT_VALUES = _build_schema(
    alert_name=TEXT, **_TARGET_TYPES, eval_time=TIMESTAMP, alert_value=DOUBLE
)
ALERT_HISTORY = _build_schema(
    alert_name=TEXT,
    **_TARGET_TYPES,
    changed_at=TIMESTAMP,
    state=TEXT,
    alert_value=DOUBLE,
    severity=TEXT
)
NOTIFICATIONS = _build_schema(
    alert_name=TEXT,
    **_TARGET_TYPES,
    fired_at=TIMESTAMP,
    alert_value=DOUBLE,
    severity=TEXT
)
