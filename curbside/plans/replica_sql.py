"""DuckDB reference queries used by the tests to verify the results of `replica`."""

from curbside.plans.store_sql import NORMALIZED_BOROUGH
from curbside.schemas import REQUEST_COLUMNS

VERDICT = """CASE WHEN primary_count = 0 OR replica_count = 0 THEN 'empty'
    WHEN abs(primary_count - replica_count) > 1000 THEN 'too_large'
    WHEN primary_count <> replica_count THEN 'tolerated' ELSE 'in_sync' END"""

STORE_COUNTS = """
SELECT (SELECT count(*) FROM service_requests) AS primary_count,
    (SELECT count(*) FROM replica_requests) AS replica_count
"""


def _to_documents_sql(requests_sql: str) -> str:
    return f"""
    SELECT unique_key AS doc_id, unique_key, created_date, closed_date, agency, complaint_type, descriptor, borough,
        latitude::VARCHAR::DOUBLE AS latitude, longitude::VARCHAR::DOUBLE AS longitude
    FROM ({requests_sql})"""


def merge_replica_sql(requests_sql: str, delete_condition: str = "false") -> str:
    """Return SQL for the replica after deleting documents matching `delete_condition` and upserting the requests."""
    return f"""
    WITH kept AS (SELECT * FROM replica_requests WHERE ({delete_condition}) IS NOT TRUE), sent AS ({_to_documents_sql(requests_sql)})
    SELECT * FROM kept ANTI JOIN sent USING (doc_id)
    UNION ALL SELECT sent.*, review_note FROM sent LEFT JOIN kept USING (doc_id)"""


_IN_WINDOW = "year(created_date) = 2023"
_WINDOW_REQUESTS = f"SELECT * FROM service_requests WHERE {_IN_WINDOW}"

WINDOW_DOCUMENTS = _to_documents_sql(_WINDOW_REQUESTS)
SYNCED_REPLICA = merge_replica_sql(_WINDOW_REQUESTS, _IN_WINDOW)
CAPPED_REPLICA = merge_replica_sql(
    f"{_WINDOW_REQUESTS} ORDER BY unique_key LIMIT 100", _IN_WINDOW
)
MERGED_REPLICA = merge_replica_sql("SELECT * FROM service_requests")

_CHANGED_FIELDS = ", ".join(
    f"if(s.{name} IS DISTINCT FROM r.{name}, '{name}', NULL)"
    for name in REQUEST_COLUMNS
)

_STORE_COMPARISON = f"""
SELECT doc_id, year(coalesce(s.created_date, r.created_date))::INTEGER AS created_year,
    concat_ws(',', {_CHANGED_FIELDS}) AS fields,
    CASE WHEN r.doc_id IS NULL THEN 'only_primary' WHEN s.doc_id IS NULL THEN 'only_replica'
        WHEN fields <> '' THEN 'changed' ELSE 'same' END AS difference
FROM ({_to_documents_sql("SELECT * FROM service_requests")}) s FULL JOIN replica_requests r USING (doc_id)
"""

MERGE_OUTCOME = f"""
SELECT created_year, count(*) FILTER (difference = 'only_primary') AS new_docs,
    count(*) FILTER (difference = 'changed') AS updated_docs, count(*) FILTER (difference = 'same') AS unchanged_docs,
    count(*) FILTER (difference <> 'same') AS rows_synced
FROM ({_STORE_COMPARISON}) WHERE difference <> 'only_replica' GROUP BY created_year
"""

MISMATCHED_KEYS = f"""
SELECT doc_id AS unique_key, difference, if(difference = 'changed', fields, NULL) AS changed_fields
FROM ({_STORE_COMPARISON}) WHERE difference <> 'same'
"""

DRIFT_BY_YEAR = f"""
SELECT created_year, count(*) FILTER (difference = 'same') AS same_rows,
    count(*) FILTER (difference = 'changed') AS changed_rows,
    count(*) FILTER (difference = 'only_primary') AS only_primary,
    count(*) FILTER (difference = 'only_replica') AS only_replica, bool_and(difference = 'same') AS in_sync
FROM ({_STORE_COMPARISON}) GROUP BY created_year
"""

COUNT_CHECK = f"""
SELECT *, abs(primary_count - replica_count) AS mismatch, (mismatch = 0)::INTEGER AS sync_status,
    {VERDICT} AS verdict, verdict IN ('tolerated', 'in_sync') AS passed
FROM ({STORE_COUNTS})
"""

SYNC_GAUGES = f"""
SELECT unnest(['primary_row_count', 'replica_doc_count', 'sync_mismatch_count', 'sync_status', 'last_check_timestamp'])
        AS metric,
    'sync-metrics' AS job, 'main' AS instance, '' AS labels, TIMESTAMP '2025-01-01' AS ts,
    unnest([primary_count, replica_count, mismatch, sync_status, epoch(ts)]) AS value, ts AS received_at
FROM ({COUNT_CHECK})
"""

_STORES_UNION = """
SELECT created_date, borough, true AS is_primary FROM service_requests
UNION ALL SELECT created_date, borough, false FROM replica_requests
"""

_STORE_COUNT_COLUMNS = """count(*) FILTER (is_primary) AS primary_count, count(*) FILTER (NOT is_primary) AS replica_count,
    abs(primary_count - replica_count) AS mismatch"""

COUNTS_BY_YEAR = f"""
SELECT *, {VERDICT} AS verdict
FROM (SELECT year(created_date)::INTEGER AS created_year, {_STORE_COUNT_COLUMNS} FROM ({_STORES_UNION}) GROUP BY 1)
"""

COUNTS_BY_BOROUGH = f"SELECT min(borough) AS borough, {_STORE_COUNT_COLUMNS} FROM ({_STORES_UNION}) GROUP BY {NORMALIZED_BOROUGH}"

EXACT_BOROUGH_COUNTS = """
SELECT borough, count(*) AS documents, row_number() OVER (ORDER BY borough NULLS LAST) <= 5 AS in_first_five
FROM replica_requests GROUP BY borough
"""

BOROUGH_COMPLAINT_COUNTS = """
SELECT borough, complaint_type, count(*) AS documents,
    min(created_date) AS first_created, max(created_date) AS last_created
FROM replica_requests GROUP BY ALL
"""
