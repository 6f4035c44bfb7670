"""DuckDB reference queries used to test the results of `store`."""


def latest_changes_sql(condition: str = "true") -> str:
    """Build SQL that selects the latest staged row per key among rows matching `condition`."""
    return f"""
    SELECT * FROM staged_requests WHERE {condition} QUALIFY load_seq = max(load_seq) OVER (PARTITION BY unique_key)"""


NORMALIZED_BOROUGH = "lower(strip_accents(rtrim(borough, ' ')))"

UPSERTED_STORE = f"""
WITH batch AS ({latest_changes_sql()})
SELECT * FROM service_requests ANTI JOIN batch USING (unique_key) UNION ALL SELECT * EXCLUDE (load_seq) FROM batch
"""

STORE_WITH_YEAR_REPLACED = f"""
WITH batch AS ({latest_changes_sql("year(created_date) = 2023")})
SELECT * FROM service_requests ANTI JOIN batch USING (unique_key) WHERE year(created_date) <> 2023
UNION ALL SELECT * EXCLUDE (load_seq) FROM batch
"""

LAYOUT_SUMMARY = """
SELECT year(created_date)::INTEGER AS created_year, borough, count(*) AS requests,
    min(created_date) AS first_created, max(created_date) AS last_created,
    min(unique_key) AS min_key, max(unique_key) AS max_key
FROM service_requests GROUP BY ALL
"""

EXPORTED_TEXT = """
SELECT unique_key::VARCHAR AS unique_key,
    strftime(created_date, '%m/%d/%Y %I:%M:%S %p') AS created_date,
    strftime(closed_date, '%m/%d/%Y %I:%M:%S %p') AS closed_date,
    nullif(agency, '') AS agency, nullif(complaint_type, '') AS complaint_type,
    nullif(descriptor, '') AS descriptor, nullif(borough, '') AS borough,
    latitude::VARCHAR AS latitude, longitude::VARCHAR AS longitude
FROM service_requests
"""


def _format_coordinate_sql(column: str) -> str:
    microdegrees = f"({column}::DECIMAL(18, 6) * 1000000)::BIGINT"
    rounded = (
        f"if(abs({microdegrees}) % 200 = 50, trunc({column}, 4), round({column}, 4))"
    )
    return f"coalesce({rounded}::DECIMAL(9, 4)::VARCHAR, 'N/A')"


QUALITY_PROFILE = f"""
SELECT *,
    coalesce(strftime(min_created, '%Y-%m-%d %H:%M:%S'), 'N/A') || ' to '
        || coalesce(strftime(max_created, '%Y-%m-%d %H:%M:%S'), 'N/A') AS date_range,
    {_format_coordinate_sql("min_latitude")} || '/' || {_format_coordinate_sql("max_latitude")} || ', '
        || {_format_coordinate_sql("min_longitude")} || '/' || {_format_coordinate_sql("max_longitude")} AS bounds
FROM (
    SELECT count(*) AS total_rows, min(created_date) AS min_created, max(created_date) AS max_created,
        min(latitude) AS min_latitude, max(latitude) AS max_latitude,
        min(longitude) AS min_longitude, max(longitude) AS max_longitude
    FROM service_requests)
"""

HOURLY_HISTOGRAM = """
SELECT *, row_number() OVER (ORDER BY hour_of_day) <= 5 AS in_report
FROM (SELECT hour(created_date)::INTEGER AS hour_of_day, count(*) AS complaints FROM service_requests GROUP BY ALL)
"""

BOROUGH_COUNTS = f"""
SELECT min(borough) AS borough, count(*) AS requests, count(DISTINCT borough) AS spellings
FROM service_requests GROUP BY {NORMALIZED_BOROUGH}
"""

BOROUGH_LOOKUP = f"""
SELECT unique_key, upper({NORMALIZED_BOROUGH}) AS asked_borough, created_date, closed_date, latitude, longitude
FROM service_requests WHERE asked_borough IN ('MANHATTAN', 'BROOKLYN', 'QUEENS')
"""

RECENT_REQUESTS = (
    "SELECT * FROM service_requests WHERE created_date >= TIMESTAMP '2024-12-02'"
)
