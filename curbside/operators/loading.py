"""Plan which input files a run loads, compute their combined effect on the store, and build the load logs."""

from collections.abc import Mapping, Sequence
from datetime import MAXYEAR, MINYEAR, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    count_if,
    desc,
    lead,
    least,
    lit,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from curbside.functions.filenames import base_name, file_year
from curbside.functions.logic import map_lookup
from curbside.functions.numbers import ratio_or_zero
from curbside.functions.times import timestamp_literal, year_window
from curbside.operators.cleaning import count_outcomes
from curbside.operators.ordered import latest_by
from curbside.schemas import DECIMAL_10_2

# Quarantine reasons for a file with a missing column, and for a part file that arrived after its folder was loaded.
REFUSED = "missing_columns"
ADDED_LATER = "added_after_load"


def build_load_plan(files: DataFrame, ingestion_log: DataFrame) -> DataFrame:
    """Return one row per distinct `file_path`, with the year window parsed from its name and its `action`.

    Each base name is loaded only once. The action is `skip_logged` if an earlier run loaded it,
    `skip_repeated` if a path that sorts earlier in this run loads it, and `load` otherwise.
    """
    path = col("file_path")
    year = file_year(col("file_path"))
    distinct_files = (
        files.select(path).distinct().withColumn("dataset_file", base_name(path))
    )
    first_paths = deduplicate_by_base_name(files).withColumnRenamed(
        "file_path", "first_path"
    )
    logged_files = ingestion_log.select(
        "dataset_file", col("ingested_rows").alias("logged_rows")
    )
    action = (
        when(col("logged_rows").isNotNull(), "skip_logged")
        .when(path > col("first_path"), "skip_repeated")
        .otherwise("load")
    )
    return (
        distinct_files.join(
            first_paths.join(logged_files, "dataset_file", "left"), "dataset_file"
        )
        .withColumns(year_window(when(year.between(MINYEAR, MAXYEAR - 1), year)))
        .select(
            path,
            "dataset_file",
            "window_start",
            "window_end",
            action.alias("action"),
            "logged_rows",
        )
    )


def deduplicate_by_base_name(files: DataFrame) -> DataFrame:
    """Return one row per base name (`dataset_file`), keeping the `file_path` that sorts first."""
    paths = files.select("file_path").distinct()
    return paths.groupBy(base_name(col("file_path")).alias("dataset_file")).agg(
        F.min("file_path").alias("file_path")
    )


def files_to_load(files: DataFrame, ingestion_log: DataFrame) -> DataFrame:
    """Return `dataset_file` and `file_path` for the files whose action in `build_load_plan` is `load`."""
    return deduplicate_by_base_name(files).join(
        ingestion_log, "dataset_file", "left_anti"
    )


def build_file_rejections(files: DataFrame) -> DataFrame:
    """Build a quarantine entry for each file whose header is missing required columns, as listed in `lacks`."""
    reason = lit(REFUSED).alias("reason")
    detail = array_join("lacks", ",").alias("detail")
    return files.filter(size("lacks") > 0).select("file_path", reason, detail)


def compute_final_rows(
    clean_rows: DataFrame, paths_by_year: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Return the rows that remain after loading files in path order, each overwriting the year in its name.

    Each key keeps its row from the last file that contains it, unless a later file overwrites that
    row's year. A single pass therefore gives the same result as loading the files sequentially.
    `paths_by_year` maps each year to the ordered paths of the files that overwrite it.
    """
    latest = latest_by(clean_rows, ["unique_key"], "file_path")
    last_path = map_lookup(
        F.year("created_date"),
        {year: paths[-1] for year, paths in paths_by_year.items()},
    )
    is_overwritten = last_path > col("file_path")
    return latest.filter(~is_overwritten.eqNullSafe(True)).drop("file_path")


def count_store_changes(
    stored: DataFrame, clean_rows: DataFrame, paths_by_year: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Count each file's `rows_deleted` by year and `rows_replaced` by key, as if files were loaded sequentially.

    Each version of a request is superseded by the next file that contains its key or overwrites its
    year, whichever comes first. A file that does both counts as a delete, since the year is cleared first.
    """
    path = col("file_path")
    year = F.year("created_date").alias("year")
    versions = clean_rows.select("unique_key", year, path).union(
        stored.select("unique_key", year, lit(None))
    )
    overwrite_paths = map_lookup(col("year"), paths_by_year).cast("array<string>")
    successors = versions.select(
        lead(path)
        .over(Window.partitionBy("unique_key").orderBy(path))
        .alias("replacer"),
        array_min(
            F.filter(overwrite_paths, lambda other: path.isNull() | (other > path))
        ).alias("deleter"),
    )
    is_deleted = col("deleter").eqNullSafe(path)
    by_file = (
        successors.withColumn("file_path", least("replacer", "deleter"))
        .filter(path.isNotNull())
        .groupBy(path)
    )
    return by_file.agg(
        count_if(is_deleted).alias("rows_deleted"),
        count_if(~is_deleted).alias("rows_replaced"),
    )


def count_file_outcomes(files: DataFrame, classified_rows: DataFrame) -> DataFrame:
    """Return `cleaning.count_outcomes` for every file, with zero counts for files that have no rows."""
    return files.join(count_outcomes(classified_rows), "file_path", "left").fillna(0)


def with_change_counts(outcomes: DataFrame, changes: DataFrame) -> DataFrame:
    """Join the results of `count_file_outcomes` and `count_store_changes`, and add `rows_inserted`."""
    joined = outcomes.join(changes, "file_path", "left").fillna(0)
    return joined.withColumn("rows_inserted", col("rows_clean") - col("rows_replaced"))


def build_load_audit(
    input_files: DataFrame, loaded_files: DataFrame, final_count: int
) -> DataFrame:
    """Return the change counts and the resulting `store_rows` for every input file, whether loaded or skipped."""
    count_columns = "rows_deleted", "rows_inserted", "rows_replaced"
    was_loaded = col("run_id").isNotNull()
    path_desc = Window.orderBy(desc("file_path"))
    net_change = F.sum(col("rows_inserted") - col("rows_deleted"))
    files = (
        input_files.select("file_path")
        .distinct()
        .join(loaded_files, "file_path", "left")
    )
    return files.select(
        "file_path",
        was_loaded.alias("loaded"),
        when(was_loaded, file_year(col("file_path"))).alias("cleared_year"),
        *(zeroifnull(name).alias(name) for name in count_columns),
        (
            final_count
            - zeroifnull(
                net_change.over(path_desc.rowsBetween(Window.unboundedPreceding, -1))
            )
        ).alias("store_rows"),
    )


def allocate_durations(
    files: DataFrame, total_seconds: float, own: Mapping[str, float]
) -> DataFrame:
    """Add a `seconds` column that sums to `total_seconds`.

    Each file gets its individual duration from `own`, plus a share of the remaining time proportional
    to its line count, including the header.
    """
    line_count = col("rows_read") + 1
    shared_seconds = (
        (total_seconds - sum(own.values()))
        * line_count
        / files.agg(F.sum(line_count)).scalar()
    )
    return files.withColumn(
        "seconds", zeroifnull(map_lookup(col("file_path"), own)) + shared_seconds
    )


def with_run_ids(files: DataFrame, load_id: int) -> DataFrame:
    """Add a per-file `run_id`, hashed from `load_id` and the file path."""
    return files.withColumn(
        "run_id", shiftrightunsigned(xxhash64(lit(load_id), "file_path"), 1)
    )


def telemetry(files: DataFrame, logged_at: datetime) -> DataFrame:
    """Build one telemetry record per file with clean rows. A file's rows are written as a single batch."""
    return files.filter(col("rows_clean") > 0).select(
        "run_id",
        lit(1).alias("batch_no"),
        lit("ingest").alias("operation"),
        timestamp_literal(logged_at).alias("logged_at"),
        col("rows_clean").alias("row_count"),
        col("seconds").alias("elapsed_seconds"),
    )


def build_log_entries(files: DataFrame, loaded_at: datetime) -> DataFrame:
    """Build ingestion log rows from each file's `rows_clean` and `seconds`."""
    return files.select(
        base_name(col("file_path")).alias("dataset_file"),
        col("rows_clean").alias("ingested_rows"),
        timestamp_literal(loaded_at).alias("loaded_at"),
        col("seconds").try_cast(DECIMAL_10_2).alias("elapsed_seconds"),
        ratio_or_zero(col("rows_clean"), col("seconds"))
        .try_cast(DECIMAL_10_2)
        .alias("rows_per_sec"),
    )
