"""Load exports into the primary store as they arrive.

The stream is only used for file discovery. Each micro-batch reads the affected exports in full, in
parallel blocks, so an export's part files are cleaned together regardless of batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from curbside.jobs.ingest import write_quarantine
from curbside.jobs.store import unless_outdated
from curbside.operators import cleaning, loading
from curbside.schemas import EXPORT_FIELDS
from curbside.sources import exports
from curbside.sources.exports import DEFAULT_FORMAT, Export, ExportFormat
from curbside.sources.scratch import staged
from curbside.sources.warehouse import Warehouse
from curbside.streaming.runner import CATCH_UP, Pace, start, ticks

# The binaryFile source requires its full schema. Only the path is selected, so no file is opened.
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def watch_exports(
    warehouse: Warehouse,
    folder: str,
    pace: Pace = CATCH_UP,
    *,
    header: Sequence[str] = EXPORT_FIELDS,
    export_format: ExportFormat = DEFAULT_FORMAT,
) -> StreamingQuery:
    """Clean and upsert every export that arrives under `folder`, without deleting existing years.

    For each key, the row with the greatest file path is kept, regardless of processing order.
    Files must arrive atomically. A multi-part folder is quarantined while Spark is writing it and
    reloaded if parts are added. Hidden files are rejected and quarantined. A header that differs
    from `header` fails the query rather than loading data into the wrong columns.
    """
    spark = warehouse.spark
    columns = export_format.columns(header)
    if missing_columns := exports.get_missing_columns(columns):
        raise ValueError(f"the declared header lacks {', '.join(missing_columns)}")

    def process_batch(paths_df: DataFrame, _: int) -> None:
        all_exports = exports.list_exports(spark, folder)
        _report_unreadable(warehouse, all_exports)
        pending = _get_pending_exports(
            warehouse, all_exports, {location for (location,) in paths_df.collect()}
        )
        files = exports.read_headers(spark, pending, export_format)
        if mismatched_file := next(
            (file for file in files if file.columns != columns), None
        ):
            raise ValueError(
                f"{mismatched_file.location} doesn't have the declared header"
            )
        if files:
            load_batch(
                warehouse,
                exports.describe_exports(spark, pending),
                exports.read_exports(spark, files),
            )

    stream_df = (
        pace.reader(spark)
        .load(folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True)
        .select("path")
    )
    return start(
        warehouse,
        "exports",
        stream_df.union(ticks(spark).select(lit(None))),
        process_batch,
        pace,
    )


def load_batch(warehouse: Warehouse, files_df: DataFrame, raw_df: DataFrame) -> None:
    """Load complete files: quarantine oversized rows, upsert valid rows, and log each file in `cleaning_log`."""
    with staged(
        warehouse.spark, cleaning.validate_rows(raw_df, "position")
    ) as validated_df:
        write_quarantine(warehouse, cleaning.too_long(validated_df), files_df)
        with unless_outdated(
            warehouse.table("request_sources"),
            cleaning.get_valid_rows(validated_df),
            "file_path",
        ) as latest_df:
            warehouse.table("service_requests").upsert(latest_df)
        warehouse.table("cleaning_log").upsert(
            loading.count_file_outcomes(files_df, validated_df)
        )


def _get_pending_exports(
    warehouse: Warehouse, all_exports: list[Export], new_paths: set[str]
) -> list[Export]:
    """Return new files and all complete folders, excluding those already logged with their current parts."""
    ready = [
        export
        for export in all_exports
        if not export.problem and (export.is_folder or export.parts[0] in new_paths)
    ]
    if not ready:
        return []
    ready_df = exports.describe_exports(warehouse.spark, ready)
    log_df = warehouse.read("cleaning_log")
    pending_paths = {
        row.file_path
        for row in ready_df.join(log_df, ["file_path", "parts"], "left_anti").collect()
    }
    return [export for export in ready if export.file_path in pending_paths]


def _report_unreadable(warehouse: Warehouse, all_exports: list[Export]) -> None:
    if unreadable := [export for export in all_exports if export.problem]:
        unreadable_df = exports.describe_exports(warehouse.spark, unreadable)
        if not unreadable_df.join(
            warehouse.read("quarantine"), ["file_path", "reason"], "left_anti"
        ).isEmpty():
            write_quarantine(warehouse, unreadable_df, unreadable_df)
