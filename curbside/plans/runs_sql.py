"""DuckDB reference queries for testing `runs`."""

_DISTINCT_TELEMETRY = "(SELECT DISTINCT * FROM batch_telemetry)"

LATEST_RUNS = """
SELECT window_start, window_end, run_id, status, rows_synced, started_at, synced_at FROM sync_log
QUALIFY row_number() OVER (PARTITION BY window_start, window_end ORDER BY synced_at DESC NULLS LAST, run_id DESC) = 1
"""

RUN_HEALTH = """
SELECT window_start, window_end, count(*) AS runs, count(*) FILTER (status = 'success') AS succeeded,
    count(*) FILTER (status = 'no_data') AS without_data, count(*) FILTER (status = 'running') AS unfinished,
    coalesce(sum(rows_synced) FILTER (status = 'success'), 0)::BIGINT AS docs_synced,
    coalesce(sum(rows_synced) FILTER (timed) / sum(duration_seconds) FILTER (timed), 0) AS docs_per_sec,
    max(started_at) AS last_started_at
FROM (SELECT *, status = 'success' AND isfinite(duration_seconds) AND duration_seconds > 0 AS timed FROM sync_log)
GROUP BY ALL
"""

BATCH_PROGRESS = f"""
SELECT run_id, batch_no, row_count,
    CASE WHEN isfinite(elapsed_seconds) AND elapsed_seconds > 0 THEN row_count / elapsed_seconds ELSE 0 END
        AS rows_per_sec,
    (sum(row_count) OVER so_far)::BIGINT AS rows_so_far, count(*) OVER so_far AS batches_so_far
FROM {_DISTINCT_TELEMETRY} WINDOW so_far AS (PARTITION BY run_id ORDER BY batch_no)
"""

RUN_THROUGHPUT = f"""
SELECT run_id, operation, count(*) AS batches, sum(row_count)::BIGINT AS total_rows,
    coalesce(sum(elapsed_seconds) FILTER (isfinite(elapsed_seconds) AND elapsed_seconds > 0), 0) AS total_seconds,
    if(total_seconds = 0, 0, total_rows / total_seconds) AS rows_per_sec,
    max(mem_mb) FILTER (isfinite(mem_mb)) AS peak_mem_mb,
    (coalesce(sum(new_docs), 0) + coalesce(sum(updated_docs), 0))::BIGINT AS docs_written
FROM {_DISTINCT_TELEMETRY} GROUP BY run_id, operation
"""

SPAN_ATTRIBUTES = f"""
SELECT *, NULL::VARCHAR AS text_value FROM (
    UNPIVOT (
        SELECT run_id, batch_no, row_count::DOUBLE AS row_count, elapsed_seconds, mem_mb, cpu_pct,
            new_docs::DOUBLE AS new_docs, updated_docs::DOUBLE AS updated_docs
        FROM {_DISTINCT_TELEMETRY})
    ON COLUMNS(* EXCLUDE (run_id, batch_no)) INTO NAME attribute VALUE number_value)
UNION ALL BY NAME
SELECT * FROM (
    UNPIVOT (
        SELECT run_id, batch_no, operation, strftime(logged_at, '%Y-%m-%d %H:%M:%S') AS logged_at,
            CASE WHEN warnings IS NOT NULL THEN concat('[', list_aggregate(warnings, 'string_agg', ', '), ']') END
                AS warnings
        FROM {_DISTINCT_TELEMETRY})
    ON COLUMNS(* EXCLUDE (run_id, batch_no)) INTO NAME attribute VALUE text_value)
"""
