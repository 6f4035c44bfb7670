"""Reports on job logs: replication runs and per-batch telemetry.

Telemetry records may be delivered twice, so every telemetry report deduplicates them first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    count_if,
    lit,
    stack,
    struct,
    when,
    zeroifnull,
)

from curbside.functions.numbers import is_finite, ratio_or_zero
from curbside.functions.times import format_timestamp
from curbside.operators.ordered import latest_by, running_totals

_WINDOW_KEYS = ("window_start", "window_end")
_BATCH_KEYS = ("run_id", "batch_no")
_NUMERIC_ATTRIBUTES = (
    "row_count",
    "elapsed_seconds",
    "mem_mb",
    "cpu_pct",
    "new_docs",
    "updated_docs",
)


def get_latest_runs(sync_log: DataFrame) -> DataFrame:
    """Return the most recently finished run per window. Unfinished runs rank lowest; the highest id breaks ties."""
    runs = sync_log.select(
        *_WINDOW_KEYS, "run_id", "status", "rows_synced", "started_at", "synced_at"
    )
    return latest_by(runs, _WINDOW_KEYS, struct("synced_at", "run_id"))


def summarize_run_health(sync_log: DataFrame) -> DataFrame:
    """Summarize each window's run counts by status, documents written, and throughput of runs with a valid duration."""
    status = col("status")
    rows = col("rows_synced")
    seconds = col("duration_seconds")
    succeeded = status == "success"
    has_duration = succeeded & is_finite(seconds) & (seconds > 0)
    return sync_log.groupBy(*_WINDOW_KEYS).agg(
        count("*").alias("runs"),
        count_if(succeeded).alias("succeeded"),
        count_if(status == "no_data").alias("without_data"),
        count_if(status == "running").alias("unfinished"),
        F.sum(when(succeeded, rows).otherwise(0)).alias("docs_synced"),
        ratio_or_zero(
            F.sum(when(has_duration, rows)), F.sum(when(has_duration, seconds))
        ).alias("docs_per_sec"),
        F.max("started_at").alias("last_started_at"),
    )


def compute_batch_progress(telemetry: DataFrame) -> DataFrame:
    """Compute each batch's throughput and the cumulative row and batch counts within its run."""
    rows = col("row_count")
    seconds = col("elapsed_seconds")
    throughput = ratio_or_zero(rows, when(is_finite(seconds) & (seconds > 0), seconds))
    batches = telemetry.select(
        *_BATCH_KEYS, rows, throughput.alias("rows_per_sec")
    ).distinct()
    return running_totals(
        batches, ["run_id"], "batch_no", {"rows_so_far": rows, "batches_so_far": lit(1)}
    )


def compute_run_throughput(telemetry: DataFrame) -> DataFrame:
    """Aggregate batches, rows, duration, throughput, peak memory and documents written per run and operation."""
    seconds = col("elapsed_seconds")
    memory = col("mem_mb")
    batches = telemetry.select(
        *_BATCH_KEYS,
        "operation",
        "row_count",
        when(is_finite(seconds) & (seconds > 0), seconds)
        .otherwise(0.0)
        .alias("seconds"),
        when(is_finite(memory), memory).alias("mem_mb"),
        (zeroifnull("new_docs") + zeroifnull("updated_docs")).alias("docs"),
    ).distinct()
    return batches.groupBy("run_id", "operation").agg(
        count("*").alias("batches"),
        F.sum("row_count").alias("total_rows"),
        F.sum("seconds").alias("total_seconds"),
        ratio_or_zero(F.sum("row_count"), F.sum("seconds")).alias("rows_per_sec"),
        F.max("mem_mb").alias("peak_mem_mb"),
        F.sum("docs").alias("docs_written"),
    )


def to_span_attributes(telemetry: DataFrame) -> DataFrame:
    """Unpivot telemetry into tracing span attributes: one row per record and non-null numeric or string attribute."""
    text_attributes = {
        "operation": col("operation"),
        "logged_at": format_timestamp(col("logged_at")),
        "warnings": concat(lit("["), array_join("warnings", ", "), lit("]")),
    }
    null_number = lit(None).cast("double")
    null_text = lit(None).cast("string")
    stack_args = [
        *(
            arg
            for name in _NUMERIC_ATTRIBUTES
            for arg in (lit(name), col(name).cast("double"), null_text)
        ),
        *(
            arg
            for name, text in text_attributes.items()
            for arg in (lit(name), null_number, text)
        ),
    ]
    attributes = stack(
        lit(len(_NUMERIC_ATTRIBUTES) + len(text_attributes)), *stack_args
    )
    return (
        telemetry.distinct()
        .select(
            *_BATCH_KEYS, attributes.alias("attribute", "number_value", "text_value")
        )
        .filter(col("number_value").isNotNull() | col("text_value").isNotNull())
    )
