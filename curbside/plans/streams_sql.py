"""DuckDB reference queries used to test the results of `streams`."""

from curbside.plans.anomalies_sql import rule_flags_sql
from curbside.plans.monitoring_sql import (
    ALERT_HISTORY,
    IS_COUNTER,
    SERIES_KEYS_SQL,
    sliding_windows_sql,
)
from curbside.plans.replica_sql import COUNT_CHECK, merge_replica_sql
from curbside.plans.store_sql import latest_changes_sql

_ON_TIME_SAMPLES = """
WITH punctual AS (SELECT * FROM metric_samples WHERE received_at <= ts + INTERVAL 10 MINUTE AND isfinite(value)),
metric_samples AS (SELECT * FROM punctual)"""

REPLICA_WITH_CHANGES = merge_replica_sql(latest_changes_sql())

CURRENT_FLAGS = rule_flags_sql(latest_changes_sql(), "load_seq")

LAST_CHECK = f"""
SELECT primary_count AS primary_row_count, replica_count AS replica_doc_count, mismatch AS sync_mismatch_count,
    sync_status, verdict
FROM ({COUNT_CHECK})
"""

ON_TIME_RATES = f"{_ON_TIME_SAMPLES} SELECT {SERIES_KEYS_SQL}, eval_time, rate FROM {sliding_windows_sql(IS_COUNTER)} WHERE samples > 1"

NOTIFICATIONS = f"""{_ON_TIME_SAMPLES}
SELECT alert_name, job, instance, labels, changed_at AS fired_at, alert_value, severity
FROM ({ALERT_HISTORY}) WHERE state = 'Firing'
"""

LATE_SAMPLES = """
SELECT job, instance, count(*) AS samples, count(*) FILTER (received_at > ts + INTERVAL 10 MINUTE) AS late_samples
FROM (SELECT DISTINCT * EXCLUDE (value) FROM metric_samples) GROUP BY ALL
"""
