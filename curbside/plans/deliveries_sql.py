"""DuckDB reference queries for testing `deliveries`."""

from curbside.schemas import EXPORT_FIELDS, REQUEST_COLUMNS

# Strings treated as null. Defined independently of the cleaning code so that dropping one there fails a test.
MISSING_MARKERS = (
    *(
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
    ),
    *("<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"),
)

REQUEST_COLUMNS_SQL = ", ".join(REQUEST_COLUMNS)
_EXPORT_FIELDS_SQL = ", ".join(EXPORT_FIELDS)
_TYPED_FIELDS = ("unique_key", "created_date", "closed_date", "latitude", "longitude")


def _null_if_missing_sql(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN {MISSING_MARKERS} THEN {expr} END"


def _parse_timestamp_sql(column: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({column}, '\d\d?/\d\d?/\d{{4}} (0?[1-9]|1[012]):[0-5]?\d:[0-5]?\d [AaPp][Mm]')
        AND {column} NOT LIKE '%/0000 %' THEN try_strptime(upper({column}), '%m/%d/%Y %I:%M:%S %p') END"""


def _parse_coordinate_sql(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(trim({column}) AS DOUBLE)) THEN try_cast(trim({column}) AS DOUBLE) END"""


_BASE_NAME = "regexp_extract(file_path, '[^/]*$')"
_FILE_YEAR = r"try_cast(regexp_extract(dataset_file, '\d{4}') AS INTEGER)"

_ZIP_BOROUGH = """CASE
    WHEN incident_zip[:3] IN ('100', '101', '102') THEN 'MANHATTAN'
    WHEN incident_zip[:3] = '103' THEN 'STATEN ISLAND'
    WHEN incident_zip[:3] = '104' THEN 'BRONX'
    WHEN incident_zip[:3] = '112' THEN 'BROOKLYN'
    WHEN incident_zip[:3] IN ('111', '113', '114', '116') THEN 'QUEENS' END"""

TYPED_FIELDS = rf"""
SELECT * EXCLUDE (given),
    ({" + ".join(f"({_null_if_missing_sql('given.' + name)} IS NOT NULL AND {name} IS NULL)::INTEGER" for name in _TYPED_FIELDS)})
        AS unreadable_fields
FROM (
    SELECT file_path, line_no, raw AS given,
        CASE WHEN regexp_full_match(unique_key, '\d+(\.0+)?')
            THEN try_cast(split_part(unique_key, '.', 1) AS BIGINT) END AS unique_key,
        {_parse_timestamp_sql("created_date")} AS created_date,
        {_parse_timestamp_sql("closed_date")} AS closed_date,
        {", ".join(f"{_null_if_missing_sql(name)} AS {name}" for name in EXPORT_FIELDS if name not in _TYPED_FIELDS)},
        {_parse_coordinate_sql("latitude")} AS latitude,
        {_parse_coordinate_sql("longitude")} AS longitude
    FROM raw_requests raw)
"""


def _cleaning_outcomes_sql(rows_sql: str, partition_by: str = "file_path") -> str:
    return f"""
    SELECT *, CASE
        WHEN unique_key IS NULL THEN 'missing_key'
        WHEN created_date IS NULL THEN 'missing_created_date'
        WHEN line_no < max(line_no) FILTER (created_date IS NOT NULL) OVER (PARTITION BY {partition_by}, unique_key)
            THEN 'superseded'
        WHEN (latitude BETWEEN 40.5 AND 40.9 AND longitude BETWEEN -74.3 AND -73.7) IS NOT TRUE THEN 'out_of_bounds'
        WHEN length(agency) > 16 OR length(complaint_type) > 128 OR length(descriptor) > 255 OR length(borough) > 32
            THEN 'too_long'
        ELSE 'clean' END AS outcome
    FROM ({rows_sql})"""


CLEAN_REQUESTS = f"""
SELECT file_path, unique_key, created_date, closed_date, agency, complaint_type, descriptor,
    coalesce(borough, {_ZIP_BOROUGH}) AS borough,
    latitude::VARCHAR::DECIMAL(9, 6) AS latitude, longitude::VARCHAR::DECIMAL(9, 6) AS longitude
FROM ({_cleaning_outcomes_sql(TYPED_FIELDS)}) WHERE outcome = 'clean'
"""

REJECTED_ROWS = f"""
SELECT file_path, line_no, raw_requests.unique_key AS raw_key, outcome AS reason
FROM ({_cleaning_outcomes_sql(TYPED_FIELDS)}) JOIN raw_requests USING (file_path, line_no) WHERE outcome <> 'clean'
"""

CLEANING_STATS = f"""
SELECT file_path, count(*) AS rows_read,
    count(*) FILTER (outcome LIKE 'missing%') AS dropped_required,
    count(*) FILTER (outcome = 'superseded') AS dropped_duplicates,
    count(*) FILTER (outcome = 'out_of_bounds') AS dropped_bounds,
    count(*) FILTER (outcome = 'too_long') AS dropped_too_long,
    count(*) FILTER (outcome = 'clean') AS rows_clean,
    count({_ZIP_BOROUGH}) FILTER (outcome = 'clean' AND borough IS NULL) AS boroughs_filled
FROM ({_cleaning_outcomes_sql(TYPED_FIELDS)}) GROUP BY file_path
"""

_CHUNKED_ROWS = f"""
SELECT *, (row_number() OVER (PARTITION BY file_path ORDER BY line_no) + 9999) // 10000 AS chunk_no
FROM ({TYPED_FIELDS})
"""

CHUNK_PROGRESS = f"""
SELECT *, (sum(rows_clean) OVER so_far)::BIGINT AS rows_so_far,
    count(*) FILTER (rows_clean > 0) OVER so_far AS chunks_so_far
FROM (
    SELECT file_path, chunk_no, count(*) AS rows_read, count(*) FILTER (outcome = 'clean') AS rows_clean
    FROM ({_cleaning_outcomes_sql(_CHUNKED_ROWS, "file_path, chunk_no")}) GROUP BY ALL)
WINDOW so_far AS (PARTITION BY file_path ORDER BY chunk_no)
"""

LATEST_VERSIONS = f"""
SELECT unique_key, file_path, line_no, created_date, closed_date, count(*) OVER (PARTITION BY unique_key) AS versions
FROM ({TYPED_FIELDS}) WHERE unique_key IS NOT NULL AND created_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY file_path DESC, line_no DESC) = 1
"""

IMPUTED_BOROUGHS = f"""
SELECT file_path, line_no, coalesce(given, from_zip) AS borough,
    CASE WHEN given IS NOT NULL THEN 'given' WHEN from_zip IS NOT NULL THEN 'zip' ELSE 'unknown' END AS borough_source
FROM (SELECT file_path, line_no, borough AS given, {_ZIP_BOROUGH} AS from_zip FROM ({TYPED_FIELDS}))
"""

DISTINCT_RAW_ROWS = (
    f"SELECT {_EXPORT_FIELDS_SQL}, count(*) AS copies FROM raw_requests GROUP BY ALL"
)

FILE_LOAD_PLAN = f"""
SELECT file_path, dataset_file,
    CASE WHEN year BETWEEN 1 AND 9998 THEN make_date(year, 1, 1) END AS window_start,
    CASE WHEN year BETWEEN 1 AND 9998 THEN make_date(year + 1, 1, 1) END AS window_end,
    CASE WHEN ingested_rows IS NOT NULL THEN 'skip_logged'
        WHEN file_path > min(file_path) OVER (PARTITION BY dataset_file) THEN 'skip_repeated'
        ELSE 'load' END AS action,
    ingested_rows AS logged_rows
FROM (
    SELECT file_path, {_BASE_NAME} AS dataset_file, {_FILE_YEAR} AS year
    FROM (SELECT file_path FROM raw_requests UNION SELECT file_path FROM csv_lines))
LEFT JOIN ingestion_log USING (dataset_file)
"""


def files_to_load(table_name: str) -> str:
    """Build SQL that selects the files a run would load from a table, with their base name and year."""
    return f"""
    SELECT min(file_path) AS file_path, dataset_file, {_FILE_YEAR} AS year
    FROM (SELECT file_path, {_BASE_NAME} AS dataset_file FROM {table_name}) ANTI JOIN ingestion_log USING (dataset_file)
    GROUP BY dataset_file"""


UPDATED_INGESTION_LOG = f"""
SELECT dataset_file, ingested_rows, NULL::BIGINT AS rows_read, false AS is_new FROM ingestion_log
UNION ALL
SELECT dataset_file, rows_clean, rows_read, true
FROM ({files_to_load("raw_requests")}) JOIN ({CLEANING_STATS}) USING (file_path)
"""

_SPLIT_LINES = r"""
split_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
        [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END FOR cell IN regexp_extract_all(
            if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS cells
    FROM csv_lines),
headers AS (
    SELECT file_path,
        [replace(lower(regexp_replace(cell, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' ', '_') FOR cell IN cells] AS names
    FROM split_lines WHERE is_header)"""

_HAS_REQUIRED_COLUMNS = f"list_has_all(names, {list(REQUEST_COLUMNS)})"

HEADER_CHECK = f"""
WITH {_SPLIT_LINES}
SELECT file_path, array_to_string(names, ',') AS column_names,
    coalesce(array_to_string([f FOR f IN {list(EXPORT_FIELDS)} IF NOT list_contains(names, f)], ','), '')
        AS missing_columns,
    coalesce(array_to_string([n FOR n IN names IF n NOT IN {EXPORT_FIELDS}], ','), '') AS extra_columns,
    {_HAS_REQUIRED_COLUMNS} AS accepted,
    (SELECT count(*) FROM split_lines l WHERE l.file_path = headers.file_path AND NOT is_header AND line_text <> '')
        AS data_lines
FROM headers
"""

_NUMBERED_CSV_ROWS = f"""
SELECT file_path, line_no,
    {", ".join(_null_if_missing_sql(f"cells[list_position(names, '{name}')]") + f" AS {name}" for name in EXPORT_FIELDS)}
FROM split_lines JOIN headers USING (file_path)
WHERE NOT is_header AND line_text <> '' AND len(cells) <= len(names) AND {_HAS_REQUIRED_COLUMNS}
"""

CSV_ROWS = f"WITH {_SPLIT_LINES} SELECT * EXCLUDE (line_no) FROM ({_NUMBERED_CSV_ROWS})"

STORE_WITH_INBOX = f"""
WITH {_SPLIT_LINES},
raw_requests AS ({_NUMBERED_CSV_ROWS}),
accepted_files AS (SELECT file_path FROM headers WHERE {_HAS_REQUIRED_COLUMNS}),
incoming AS (
    SELECT {REQUEST_COLUMNS_SQL} FROM ({CLEAN_REQUESTS}) SEMI JOIN ({files_to_load("accepted_files")}) USING (file_path)
    QUALIFY file_path = max(file_path) OVER (PARTITION BY unique_key))
SELECT * FROM service_requests ANTI JOIN incoming USING (unique_key) UNION ALL SELECT * FROM incoming
"""
