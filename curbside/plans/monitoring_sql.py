"""DuckDB reference queries for testing `monitoring`.

These favor simplicity over performance: each sample is duplicated into every window that contains it.
"""

SERIES_KEYS_SQL = "metric, job, instance, labels"
IS_COUNTER = """(ends_with(metric, '_total')
    OR metric IN ('mysql_global_status_queries', 'mysql_global_status_slow_queries'))"""

_TARGET_KEYS_SQL = "job, instance, labels"
_ALERT_KEYS_SQL = f"alert_name, {_TARGET_KEYS_SQL}"
_LATEST_TIMESTAMP = "(SELECT max(ts) FROM metric_samples)"
_VALID_SAMPLES = f"(SELECT DISTINCT {SERIES_KEYS_SQL}, ts, value FROM metric_samples WHERE isfinite(value))"
_IS_IDLE_CPU = """metric = 'node_cpu_seconds_total' AND contains(',' || labels || ',', ',mode="idle",')"""
_IS_DATABASE_JOB = "job IN ('mysql', 'mongodb')"
_IS_DATABASE_CPU = f"metric = 'process_cpu_seconds_total' AND {_IS_DATABASE_JOB}"


def sliding_windows_sql(
    condition: str, step_seconds: int = 60, window_seconds: int = 300
) -> str:
    """Build SQL that aggregates each matching series over the sliding window ending at each `eval_time`."""
    step_us = step_seconds * 1_000_000
    window_us = window_seconds * 1_000_000
    return f"""(
    SELECT {SERIES_KEYS_SQL}, make_timestamp(tick) AS eval_time, count(*) AS samples, sum(rise) AS increase,
        sum(rise) / {window_seconds} AS rate, arg_max(value, ts) AS gauge, arg_min(value, ts) AS first_value,
        arg_max(rise / seconds, ts) AS instant_rate, arg_max(value < before, ts) AS was_reset,
        epoch_us(min(ts)) - tick + {window_us} AS lead_us, epoch_us(max(ts)) - epoch_us(min(ts)) AS span_us,
        tick - epoch_us(max(ts)) AS tail_us
    FROM (
        SELECT *, lag(value) OVER inside AS before, if(value < before, value, value - before) AS rise,
            (epoch_us(ts) - epoch_us(lag(ts) OVER inside)) / 1e6 AS seconds
        FROM (
            SELECT *, unnest(range(
                epoch_us(ts) + (-epoch_us(ts) % {step_us} + {step_us}) % {step_us}, epoch_us(ts) + {window_us}, {step_us})) AS tick
            FROM {_VALID_SAMPLES} WHERE {condition})
        WINDOW inside AS (PARTITION BY {SERIES_KEYS_SQL}, tick ORDER BY ts))
    GROUP BY {SERIES_KEYS_SQL}, tick)"""


def _metric_value_sql(column: str, metric: str) -> str:
    return f"max({column}) FILTER (metric = '{metric}')"


def _metric_filter_sql(*metrics: str) -> str:
    return f"list_contains({list(metrics)}, metric)"


LATEST_VALUES = f"SELECT {SERIES_KEYS_SQL}, max(ts) AS last_ts, arg_max(value, ts) AS last_value FROM {_VALID_SAMPLES} GROUP BY ALL"

CURRENT_VALUES = f"SELECT *, last_ts > {_LATEST_TIMESTAMP} - INTERVAL 5 MINUTE AS is_current FROM ({LATEST_VALUES})"

SELECTED_SAMPLES = f"""
SELECT CASE WHEN {_IS_DATABASE_CPU} THEN 'database_cpu' WHEN {_IS_IDLE_CPU} THEN 'idle_cpu'
    WHEN metric = 'process_resident_memory_bytes' AND job = 'mysql' THEN 'sql_memory' END AS selector, *
FROM {_VALID_SAMPLES} WHERE selector IS NOT NULL
"""

HOURLY_INCREASE = f"""
SELECT {SERIES_KEYS_SQL}, date_trunc('hour', ts) AS hour_start, count(*) AS samples,
    coalesce(sum(if(value < before, value, value - before)), 0) AS increase, count(*) FILTER (value < before) AS resets
FROM (SELECT *, lag(value) OVER (PARTITION BY {SERIES_KEYS_SQL} ORDER BY ts) AS before FROM {_VALID_SAMPLES} WHERE {IS_COUNTER})
GROUP BY ALL
"""

COUNTER_RATES = f"SELECT {SERIES_KEYS_SQL}, eval_time, rate, samples FROM {sliding_windows_sql(IS_COUNTER, 15)} WHERE samples > 1"

INSTANT_RATES = f"SELECT {SERIES_KEYS_SQL}, eval_time, instant_rate, was_reset FROM {sliding_windows_sql(IS_COUNTER)} WHERE samples > 1"

EXTRAPOLATED_RATES = f"""
SELECT {SERIES_KEYS_SQL}, eval_time, (span_us + capped_lead + tail) / span_us * increase / 300 AS rate
FROM (
    SELECT *, span_us / (samples - 1) AS step,
        if(lead_us * (samples - 1) >= 1.1 * span_us, step / 2, lead_us) AS lead,
        if(tail_us * (samples - 1) >= 1.1 * span_us, step / 2, tail_us) AS tail,
        if(increase > 0 AND first_value >= 0, least(lead, span_us * first_value / increase), lead) AS capped_lead
    FROM {sliding_windows_sql(IS_COUNTER)} WHERE samples > 1)
"""

CPU_USAGE = f"""
SELECT instance, eval_time, count(*) AS cores, 100 - 100 * avg(instant_rate) AS cpu_pct,
    100 - 100 * max(fleet) AS fleet_cpu_pct
FROM (SELECT *, avg(instant_rate) OVER (PARTITION BY eval_time) AS fleet FROM {sliding_windows_sql(_IS_IDLE_CPU)} WHERE samples > 1)
GROUP BY ALL
"""


def _memory_usage_sql(step_seconds: int) -> str:
    total_metric = "node_memory_MemTotal_bytes"
    available_metric = "node_memory_MemAvailable_bytes"
    return f"""
    SELECT {_TARGET_KEYS_SQL}, eval_time, {_metric_value_sql("gauge", total_metric)} AS total_bytes, {_metric_value_sql("gauge", available_metric)} AS available_bytes,
        (total_bytes - available_bytes) / nullif(total_bytes, 0) * 100 AS used_pct
    FROM {sliding_windows_sql(_metric_filter_sql(total_metric, available_metric), step_seconds)} GROUP BY {_TARGET_KEYS_SQL}, eval_time HAVING count(*) = 2"""


MEMORY_USAGE = _memory_usage_sql(60)

DATABASE_PROCESS_USAGE = f"""
SELECT {_TARGET_KEYS_SQL}, eval_time, 100 * {_metric_value_sql("rate", "process_cpu_seconds_total")} AS cpu_pct,
    {_metric_value_sql("gauge", "process_resident_memory_bytes")} / 1048576 AS memory_mb
FROM {sliding_windows_sql(_IS_DATABASE_JOB)} GROUP BY ALL HAVING coalesce(cpu_pct, memory_mb) IS NOT NULL
"""

_IS_ACTIVITY_METRIC = _metric_filter_sql(
    "mysql_global_status_queries",
    "mysql_global_status_threads_connected",
    "mongodb_op_counters_total",
)

DATABASE_ACTIVITY = f"""
SELECT {SERIES_KEYS_SQL}, eval_time,
    CASE metric WHEN 'mysql_global_status_queries' THEN 'Queries/sec'
        WHEN 'mysql_global_status_threads_connected' THEN 'Active Connections'
        ELSE regexp_extract(',' || labels, ',type="([^"]*)"', 1) END AS legend,
    if({IS_COUNTER}, rate, gauge) AS activity
FROM {sliding_windows_sql(_IS_ACTIVITY_METRIC)}
WHERE activity IS NOT NULL
"""

DISK_IO = f"""
SELECT {_TARGET_KEYS_SQL}, eval_time, {_metric_value_sql("rate", "node_disk_read_bytes_total")} AS read_bytes_per_sec,
    {_metric_value_sql("rate", "node_disk_written_bytes_total")} AS written_bytes_per_sec
FROM {sliding_windows_sql(_metric_filter_sql("node_disk_read_bytes_total", "node_disk_written_bytes_total"))} WHERE samples > 1 GROUP BY ALL
"""

SYNC_STATUS = f"""
SELECT {_TARGET_KEYS_SQL}, eval_time, {_metric_value_sql("gauge", "primary_row_count")} AS primary_rows,
    {_metric_value_sql("gauge", "replica_doc_count")} AS replica_docs, {_metric_value_sql("gauge", "sync_mismatch_count")} AS mismatch,
    CASE WHEN mismatch >= 1 THEN 'red' WHEN mismatch < 1 THEN 'green' END AS color
FROM {sliding_windows_sql(_metric_filter_sql("primary_row_count", "replica_doc_count", "sync_mismatch_count"))} GROUP BY {_TARGET_KEYS_SQL}, eval_time
"""

DASHBOARD_PANELS = f"""
WITH everything AS {sliding_windows_sql("true", 15)},
panels AS (
    SELECT 1 AS panel_id, '' AS metric, '' AS job, '' AS instance, '' AS labels, eval_time,
        100 - 100 * avg(instant_rate) AS panel_value
    FROM (SELECT * FROM everything WHERE {_IS_IDLE_CPU}) GROUP BY eval_time
    UNION ALL
    SELECT 2, 'node_memory_MemTotal_bytes', {_TARGET_KEYS_SQL}, eval_time, used_pct FROM ({_memory_usage_sql(15)})
    UNION ALL
    SELECT panel_id, {SERIES_KEYS_SQL}, eval_time, if({IS_COUNTER}, rate, gauge) * factor
    FROM everything JOIN (VALUES
        (3, 'process_cpu_seconds_total', 'mysql', 100),
        (4, 'process_resident_memory_bytes', 'mysql', 1 / 1048576),
        (5, 'mysql_global_status_queries', NULL, 1),
        (6, 'process_cpu_seconds_total', 'mongodb', 100),
        (7, 'process_resident_memory_bytes', 'mongodb', 1 / 1048576),
        (8, 'mongodb_op_counters_total', NULL, 1),
        (9, 'sync_mismatch_count', NULL, 1),
        (10, 'primary_row_count', NULL, 1),
        (11, 'replica_doc_count', NULL, 1),
        (12, 'mysql_global_status_threads_connected', NULL, 1),
        (13, 'node_disk_read_bytes_total', NULL, 1),
        (13, 'node_disk_written_bytes_total', NULL, 1)) shown(panel_id, metric, only_job, factor) USING (metric)
    WHERE job = coalesce(only_job, job))
SELECT * FROM panels
WHERE panel_value IS NOT NULL AND eval_time > {_LATEST_TIMESTAMP} - INTERVAL 15 MINUTE AND eval_time <= {_LATEST_TIMESTAMP}
"""

_RULE_VALUES = f"""(
SELECT *, alert_value > threshold AS breached FROM (
    SELECT 'high_cpu_alert' AS alert_name, {_TARGET_KEYS_SQL}, eval_time, 100 * rate AS alert_value,
        85 AS threshold, 5 AS hold_minutes, 'critical' AS severity
    FROM {sliding_windows_sql(_IS_DATABASE_CPU)}
    UNION ALL
    SELECT 'slow_queries_alert', {_TARGET_KEYS_SQL}, eval_time, rate, 0, 2, 'warning'
    FROM {sliding_windows_sql(_metric_filter_sql("mysql_global_status_slow_queries"))}
    UNION ALL
    SELECT 'data_mismatch_alert', {_TARGET_KEYS_SQL}, eval_time, gauge, 0, 1, 'critical'
    FROM {sliding_windows_sql(_metric_filter_sql("sync_mismatch_count"), 60, 60)})
WHERE alert_value IS NOT NULL AND eval_time <= {_LATEST_TIMESTAMP})"""

_CONSECUTIVE_RUN_KEY = f"eval_time - to_minutes(row_number() OVER (PARTITION BY {_ALERT_KEYS_SQL} ORDER BY eval_time)) AS run"

ALERT_CONDITIONS = (
    f"SELECT {_ALERT_KEYS_SQL}, eval_time, alert_value, breached FROM {_RULE_VALUES}"
)

_ALERT_STATES = f"""(
WITH valued AS {_RULE_VALUES},
grid AS (
    SELECT {_ALERT_KEYS_SQL}, hold_minutes, severity, unnest(generate_series(since, {_LATEST_TIMESTAMP}, INTERVAL 1 MINUTE)) AS eval_time
    FROM (SELECT {_ALERT_KEYS_SQL}, hold_minutes, severity, min(eval_time) AS since FROM valued GROUP BY ALL))
SELECT *, CASE WHEN alert_value IS NULL THEN 'NoData' WHEN NOT breached THEN 'Normal'
    WHEN count(*) FILTER (breached) OVER (PARTITION BY {_ALERT_KEYS_SQL} ORDER BY eval_time ROWS hold_minutes PRECEDING)
        > hold_minutes THEN 'Firing'
    ELSE 'Pending' END AS state
FROM grid LEFT JOIN valued USING ({_ALERT_KEYS_SQL}, hold_minutes, severity, eval_time))"""

ALERT_HISTORY = f"""
SELECT {_ALERT_KEYS_SQL}, eval_time AS changed_at, state, alert_value, severity FROM {_ALERT_STATES}
QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY {_ALERT_KEYS_SQL} ORDER BY eval_time)
"""

ALERT_EPISODES = f"""
SELECT {_ALERT_KEYS_SQL}, min(eval_time) AS pending_since, pending_since + to_minutes(hold_minutes) AS fired_at,
    max(eval_time) AS last_breach_at, max(alert_value) AS peak_value, severity,
    format(CASE alert_name WHEN 'high_cpu_alert' THEN 'A database process used up to {{:,.3f}}% of a core.'
        WHEN 'slow_queries_alert' THEN 'The primary store ran up to {{:,.3f}} slow queries per second.'
        ELSE 'The primary store and its replica differed by up to {{:,.3f}} rows.' END, peak_value) AS message
FROM (SELECT *, {_CONSECUTIVE_RUN_KEY} FROM {_RULE_VALUES} WHERE breached)
GROUP BY {_ALERT_KEYS_SQL}, hold_minutes, severity, run HAVING last_breach_at >= fired_at
"""

ALERT_NO_DATA_PERIODS = f"""
SELECT {_ALERT_KEYS_SQL}, min(eval_time) AS first_minute, max(eval_time) AS last_minute, count(*) AS silent_minutes,
    last_minute < date_trunc('minute', {_LATEST_TIMESTAMP}) AS recovered
FROM (SELECT *, {_CONSECUTIVE_RUN_KEY} FROM {_ALERT_STATES} WHERE state = 'NoData') GROUP BY {_ALERT_KEYS_SQL}, run
"""

SYNC_ALERTS = f"""
SELECT {_ALERT_KEYS_SQL}, min(eval_time) AS first_minute, max(eval_time) AS last_minute, count(*) AS firing_minutes,
    last_minute = date_trunc('minute', {_LATEST_TIMESTAMP}) AS still_firing
FROM (
    SELECT *, if(metric = 'sync_status', 'out_of_sync', 'large_mismatch') AS alert_name, {_CONSECUTIVE_RUN_KEY}
    FROM {sliding_windows_sql(_metric_filter_sql("sync_status", "sync_mismatch_count"))}
    WHERE if(metric = 'sync_status', gauge <> 1, gauge > 100) AND eval_time <= {_LATEST_TIMESTAMP})
GROUP BY {_ALERT_KEYS_SQL}, run
"""
