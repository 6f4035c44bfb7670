"""DuckDB reference queries for testing the `anomalies` queries that don't use a model."""

_DETAIL_COLUMNS = "created_date, closed_date, latitude, longitude"
_DAYS_OPEN = (
    "(epoch_us(TIMESTAMP '2025-01-01') - epoch_us(created_date)) // 86400000000"
)


def rule_flags_sql(requests_sql: str, extra_columns: str = "") -> str:
    """Build SQL that flags requests matching the missing-location or long-open-case rule."""
    return f"""
    SELECT unique_key,
        CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_location'
            WHEN closed_date IS NULL AND {_DAYS_OPEN} > 90 THEN 'long_open_case' END AS anomaly_reason,
        {_DETAIL_COLUMNS}, {extra_columns}
    FROM ({requests_sql}) WHERE anomaly_reason IS NOT NULL"""


MISSING_LOCATIONS = f"""
SELECT unique_key, 'missing_location' AS anomaly_reason, {_DETAIL_COLUMNS}
FROM service_requests WHERE latitude IS NULL OR longitude IS NULL
"""

LONG_OPEN_CASES = f"""
SELECT unique_key, 'long_open_case' AS anomaly_reason, {_DETAIL_COLUMNS}, {_DAYS_OPEN} AS days_open
FROM service_requests WHERE closed_date IS NULL AND days_open > 90
"""

UPSERTED_ANOMALIES = f"""
WITH flags AS ({rule_flags_sql("SELECT * FROM service_requests")})
SELECT * FROM earlier_anomalies ANTI JOIN flags USING (unique_key) UNION ALL SELECT * FROM flags
"""

ABOVE_CONTAMINATION_THRESHOLD = """
WITH scored AS (
    SELECT unique_key,
        (abs(coalesce(latitude, 0) - 40.7128) + abs(coalesce(longitude, 0) + 74.0060))::DECIMAL(10, 6) AS score,
        row_number() OVER (ORDER BY score) - 1 AS place, 7 * (count(*) OVER () - 1) AS tenths
    FROM service_requests),
exact AS (
    SELECT sum(score * (10 - abs(10 * place - tenths))) * 0.1 AS cut FROM scored WHERE abs(10 * place - tenths) < 10)
SELECT unique_key, score, (SELECT cut::DOUBLE FROM exact) AS cut FROM scored WHERE score > (SELECT cut FROM exact)
"""

ANOMALY_BREAKDOWN = """
SELECT anomaly_reason, count(*) AS anomalies, count(s.unique_key) AS still_stored,
    still_stored / greatest((SELECT count(*) FROM service_requests), 1) AS share_of_store
FROM earlier_anomalies a LEFT JOIN service_requests s ON a.unique_key = s.unique_key GROUP BY anomaly_reason
"""

STALE_FLAGS = f"""
SELECT a.unique_key, anomaly_reason, CASE
    WHEN s.unique_key IS NULL THEN 'request_gone'
    WHEN anomaly_reason = 'missing_location' AND s.latitude IS NOT NULL AND s.longitude IS NOT NULL THEN 'located'
    WHEN anomaly_reason = 'long_open_case' AND s.closed_date IS NOT NULL THEN 'closed'
    WHEN anomaly_reason = 'long_open_case' AND days_open < 91 THEN 'too_young'
    WHEN anomaly_reason = 'location_outlier'
        AND (s.latitude IS DISTINCT FROM a.latitude OR s.longitude IS DISTINCT FROM a.longitude) THEN 'moved'
    END AS stale_because
FROM earlier_anomalies a
LEFT JOIN (SELECT *, {_DAYS_OPEN} AS days_open FROM service_requests) s ON a.unique_key = s.unique_key
WHERE stale_because IS NOT NULL
"""
