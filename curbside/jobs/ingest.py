"""Ingest source files into the primary store.

All files in a run are applied as one batch, with the same result as loading them sequentially in
path order. The store is committed before the ingestion log. If a run is interrupted between the
two, the next run reloads the same files, which is idempotent.

The logged per-file durations sum to the run's duration. Shared work is allocated by row count. With
`timed_alone`, each file is read and cleaned in a separate step, so slow files can be identified.
"""

import logging
import time
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, size

from curbside.functions.filenames import base_name, get_base_name, parse_file_year
from curbside.functions.times import utc_now
from curbside.jobs.steps import new_run_id, side_by_side, staged_in_turn
from curbside.operators import cleaning, csv_lines, loading
from curbside.operators.reports import quality_profile
from curbside.schemas import LOADED_FILES, QUARANTINE
from curbside.sources import exports
from curbside.sources.exports import DEFAULT_FORMAT, ExportFormat
from curbside.sources.inbox import read_lines
from curbside.sources.scratch import (
    create_empty_df,
    materialize,
    create_small_df,
    staged,
)
from curbside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestBatch:
    """Input to one ingestion run. `started` is the run's start time on the monotonic clock.

    `files` holds the `file_path` of each file to load. `judged` holds the output of
    `cleaning.validate_rows`, keyed by path if files are timed individually and otherwise under the
    single key None. `unreadable` holds quarantine entries for rejected files and lines.
    `cleared_by` maps each year to the ordered list of files that replace it.
    """

    started: float
    files: DataFrame
    judged: Mapping[str | None, DataFrame]
    unreadable: DataFrame
    files_to_load: int
    files_refused: int
    cleared_by: Mapping[int, Sequence[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class IngestReport:
    """Summary of a run, with the store's post-load `quality_profile`. Rejections are in the quarantine table.

    `files` has one `schemas.LOADED_FILES` row per file, with its changes to the store and its duration.
    """

    files_loaded: int
    files_refused: int
    years_replaced: list[int]
    rows_deleted: int
    files: DataFrame
    profile: Row


def ingest_exports(
    warehouse: Warehouse, folder: str, export_format: ExportFormat = DEFAULT_FORMAT
) -> IngestReport:
    """Load exports under `folder` that aren't in the ingestion log. Each replaces the year in its name, if any."""
    return load(warehouse, find_exports(warehouse, folder, export_format))


def find_exports(
    warehouse: Warehouse,
    folder: str,
    export_format: ExportFormat = DEFAULT_FORMAT,
    *,
    timed_alone: bool = False,
) -> IngestBatch:
    """Select the exports to load based on their names and headers. Already ingested files are never opened.

    Rejects files with missing columns, hidden files, directories that are still being written,
    and part files added to a directory after it was loaded.
    """
    spark, started = warehouse.spark, time.monotonic()
    all_exports = exports.list_exports(spark, folder)
    logged_parts = _get_logged_parts(
        warehouse, exports.describe_exports(spark, all_exports)
    )
    new_exports = [
        export for export in all_exports if export.file_path not in logged_parts
    ]
    files = exports.read_headers(
        spark, [export for export in new_exports if not export.problem], export_format
    )

    rejections = {
        export.file_path: {"reason": export.problem}
        for export in new_exports
        if export.problem
    }
    for file in files:
        if missing_columns := exports.get_missing_columns(file.columns):
            rejections[file.file_path] = {
                "reason": loading.REFUSED,
                "detail": ",".join(missing_columns),
            }
    for export in all_exports:
        for part in set(export.part_names).difference(
            logged_parts.get(export.file_path) or export.part_names
        ):
            rejections[f"{export.file_path}/{part}"] = {"reason": loading.ADDED_LATER}

    selected_paths = _deduplicate_by_base_name(
        file.file_path for file in files if file.file_path not in rejections
    )

    def validate_files(paths: Collection[str]) -> DataFrame:
        return cleaning.validate_rows(
            exports.read_exports(spark, [f for f in files if f.file_path in paths]),
            "position",
        )

    return IngestBatch(
        started=started,
        files=exports.describe_exports(
            spark,
            (export for export in all_exports if export.file_path in selected_paths),
        ),
        judged=_validate_in_batches(validate_files, selected_paths, timed_alone),
        unreadable=create_small_df(
            spark,
            ({"file_path": path} | details for path, details in rejections.items()),
            QUARANTINE,
        ),
        files_to_load=len(selected_paths),
        files_refused=len(rejections),
        cleared_by=_group_files_by_year(selected_paths),
    )


def find_landed_exports(
    warehouse: Warehouse, raw_df: DataFrame, *, timed_alone: bool = False
) -> IngestBatch:
    """Select the exports to load, like `find_exports`, from raw rows already parsed by an upstream system."""
    spark, started = warehouse.spark, time.monotonic()
    selected_paths = {
        file.file_path
        for file in loading.files_to_load(
            raw_df, warehouse.read("ingestion_log")
        ).collect()
    }
    return IngestBatch(
        started=started,
        files=create_small_df(
            spark, ({"file_path": path} for path in selected_paths), "file_path string"
        ),
        judged=_validate_in_batches(
            lambda paths: cleaning.validate_rows(
                raw_df.filter(raw_df.file_path.isin(*paths))
            ),
            selected_paths,
            timed_alone,
        ),
        unreadable=create_empty_df(spark, QUARANTINE),
        files_to_load=len(selected_paths),
        files_refused=0,
        cleared_by=_group_files_by_year(selected_paths),
    )


def ingest_inbox(warehouse: Warehouse, folder: str) -> IngestReport:
    """Load the small CSV files under `folder` not yet ingested, parsing each by its own header. Deletes nothing."""
    with staged(warehouse.spark, read_lines(warehouse.spark, folder)) as lines_df:
        return ingest_lines(
            warehouse,
            lines_df,
            hidden=exports.list_hidden_files(warehouse.spark, folder),
        )


def ingest_lines(
    warehouse: Warehouse, lines_df: DataFrame, *, hidden: Sequence[str] = ()
) -> IngestReport:
    """Load files that are already split into lines, like `ingest_inbox`. Paths in `hidden` are rejected."""
    spark, started = warehouse.spark, time.monotonic()
    is_selected = col("dataset_file").isNotNull()
    has_all_columns = size("lacks") == 0
    hidden_df = create_small_df(
        spark,
        ({"file_path": path, "reason": exports.HIDDEN} for path in hidden),
        QUARANTINE,
    )
    with staged(spark, csv_lines.parse_header_layouts(lines_df)) as layouts_df:
        selected_df = loading.files_to_load(
            layouts_df.filter(has_all_columns), warehouse.read("ingestion_log")
        )
        with staged(
            spark, layouts_df.join(selected_df, "file_path", "left")
        ) as joined_df:
            files_df = joined_df.filter("has_header")
            to_load_df = joined_df.filter(is_selected)
            files_to_load, files_rejected = files_df.agg(
                count_if(is_selected), count_if(~has_all_columns)
            ).first()
            rejections_df = loading.build_file_rejections(files_df)
            malformed_df = csv_lines.find_lines_with_extra_fields(lines_df, to_load_df)
            batch = IngestBatch(
                started=started,
                files=files_df.filter(is_selected).select("file_path"),
                judged={
                    None: cleaning.validate_rows(
                        csv_lines.parse_raw_rows(lines_df, to_load_df)
                    )
                },
                unreadable=hidden_df.union(rejections_df.to(QUARANTINE)).union(
                    malformed_df.to(QUARANTINE)
                ),
                files_to_load=files_to_load,
                files_refused=files_rejected + len(hidden),
            )
            return load(warehouse, batch)


def load(warehouse: Warehouse, batch: IngestBatch) -> IngestReport:
    """Load a batch: write quarantine entries, update the store atomically, log the files, and profile the store."""
    spark = warehouse.spark
    files_df = create_empty_df(warehouse.spark, LOADED_FILES)
    if batch.files_refused:
        _log_rejections(batch)
    if batch.files_to_load:
        files_df = _load_batch(warehouse, batch)
    elif batch.files_refused:
        write_quarantine(warehouse, batch.unreadable, batch.unreadable)
    profile, (rows_deleted,) = side_by_side(
        spark,
        quality_profile(warehouse.read("service_requests")).first,
        files_df.agg(F.sum("rows_deleted")).first,
    )
    report = IngestReport(
        batch.files_to_load,
        batch.files_refused,
        sorted(batch.cleared_by),
        rows_deleted or 0,
        files_df,
        profile,
    )
    log.info(
        "Loaded %d files, deleting %d rows of %s",
        report.files_loaded,
        report.rows_deleted,
        report.years_replaced,
    )
    log.info(
        "The store holds %d rows, created %s, within %s",
        profile.total_rows,
        profile.date_range,
        profile.bounds,
    )
    return report


def write_quarantine(
    warehouse: Warehouse, entries_df: DataFrame, files_df: DataFrame
) -> None:
    """Replace all quarantine entries for the files in `files_df`, so that reruns don't create duplicates."""
    warehouse.table("quarantine").upsert(
        entries_df, keys=files_df.select("file_path").distinct()
    )


def record_ingested_files(warehouse: Warehouse, files_df: DataFrame) -> None:
    """Record files and their `rows_clean` and `seconds` in the ingestion log, so that later runs skip them."""
    warehouse.table("ingestion_log").upsert(
        loading.build_log_entries(files_df, utc_now())
    )


def _load_batch(warehouse: Warehouse, batch: IngestBatch) -> DataFrame:
    spark = warehouse.spark
    store = warehouse.table("service_requests").pinned()
    files_by_year = batch.cleared_by
    with staged_in_turn(spark, batch.judged) as (validated_df, seconds_by_file):
        valid_df = cleaning.get_valid_rows(validated_df)
        quarantine_df = batch.unreadable.union(
            cleaning.too_long(validated_df).to(QUARANTINE)
        )
        affected_files_df = batch.files.select("file_path").union(
            batch.unreadable.select("file_path")
        )

        def compute_file_stats() -> DataFrame:
            changes_df = loading.count_store_changes(
                store.read_key_range(valid_df, or_years=files_by_year.keys()),
                valid_df,
                files_by_year,
            )
            return materialize(
                loading.with_change_counts(
                    loading.count_file_outcomes(batch.files, validated_df), changes_df
                )
            )

        files_df, _ = side_by_side(
            spark,
            compute_file_stats,
            lambda: write_quarantine(warehouse, quarantine_df, affected_files_df),
        )
        store.upsert(
            loading.compute_final_rows(valid_df, files_by_year),
            keys=valid_df,
            delete_years=files_by_year.keys(),
        )

    seconds_by_file.pop(None, None)
    files_df = loading.with_run_ids(
        loading.allocate_durations(
            files_df, time.monotonic() - batch.started, seconds_by_file
        ),
        new_run_id(),
    )
    side_by_side(
        spark,
        lambda: warehouse.table("cleaning_log").upsert(files_df),
        lambda: warehouse.table("batch_telemetry").append(
            loading.telemetry(files_df, utc_now())
        ),
    )
    record_ingested_files(warehouse, files_df)
    return files_df.to(LOADED_FILES)


def _get_logged_parts(
    warehouse: Warehouse, exports_df: DataFrame
) -> dict[str, list[str] | None]:
    """Map each export whose base name is in the ingestion log to its part files, if it was loaded from this path."""
    names_df = exports_df.select(
        "file_path", base_name(col("file_path")).alias("dataset_file")
    )
    logged_df = names_df.join(
        warehouse.read("ingestion_log"), "dataset_file", "left_semi"
    )
    return dict(
        logged_df.join(warehouse.read("cleaning_log"), "file_path", "left")
        .select("file_path", "parts")
        .collect()
    )


def _deduplicate_by_base_name(paths: Iterable[str]) -> set[str]:
    return set(
        {get_base_name(path): path for path in sorted(paths, reverse=True)}.values()
    )


def _validate_in_batches(
    validate: Callable[[Collection[str]], DataFrame],
    paths: Collection[str],
    timed_alone: bool,
) -> dict:
    return (
        {path: validate([path]) for path in sorted(paths)}
        if timed_alone or not paths
        else {None: validate(paths)}
    )


def _group_files_by_year(paths: Iterable[str]) -> dict[int, list[str]]:
    files_by_year: dict[int, list[str]] = {}
    for path in sorted(paths):
        if (year := parse_file_year(path)) is not None:
            files_by_year.setdefault(year, []).append(path)
    return files_by_year


def _log_rejections(batch: IngestBatch) -> None:
    for file in batch.unreadable.filter(col("line_no").isNull()).toLocalIterator():
        log.warning(
            "Refusing %s, %s",
            file.file_path,
            f"which lacks {file.detail}" if file.detail else file.reason,
        )
