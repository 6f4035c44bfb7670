"""Test data builders. Columns that a test doesn't override get typical default values."""

import csv
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbside.schemas import DOCUMENTS, EXPORT_FIELDS
from curbside.sources.warehouse import SEED_TABLE_NAMES, TABLES

NOON = datetime(2024, 12, 31, 12)


def make_export_row(key: int | str | None, **overrides) -> dict:
    """Build a raw export row that equals `request(key)` after cleaning."""
    return {
        "unique_key": None if key is None else str(key),
        "created_date": "06/01/2023 09:30:00 AM",
        "closed_date": "06/02/2023 09:30:00 AM",
        "agency": "ROADS",
        "complaint_type": "Pothole",
        "descriptor": "Deep",
        "borough": "QUEENS",
        "incident_zip": "11101",
        "latitude": "40.75",
        "longitude": "-73.95",
    } | overrides


def make_raw_rows(file_path: str, *rows: Mapping) -> list[dict]:
    """Build the raw rows of one file, adding the file path and line numbers."""
    return [
        {"file_path": file_path, "line_no": line_no, **row}
        for line_no, row in enumerate(rows, 2)
    ]


def request(key: int, year: int = 2023, **overrides) -> dict:
    return {
        "unique_key": key,
        "created_date": datetime(year, 6, 1, 9, 30),
        "closed_date": datetime(year, 6, 2, 9, 30),
        "agency": "ROADS",
        "complaint_type": "Pothole",
        "descriptor": "Deep",
        "borough": "QUEENS",
        "latitude": Decimal("40.75"),
        "longitude": Decimal("-73.95"),
    } | overrides


def document(key: int, year: int = 2023, **overrides) -> dict:
    return to_document(request(key, year)) | {"review_note": None} | overrides


def to_document(row: Mapping) -> dict:
    """Convert a request to the document fields it populates."""
    coordinates = {
        name: None if row[name] is None else float(row[name])
        for name in ("latitude", "longitude")
    }
    return {"doc_id": row["unique_key"], **row, **coordinates}


def sample(
    metric: str, seconds: float, value: float, *, delay: float = 1, **overrides
) -> dict:
    """Build a metric sample timestamped `seconds` after noon and received `delay` seconds later."""
    ts = NOON + timedelta(seconds=seconds)
    series = {"metric": metric, "job": "mysql", "instance": "db-1", "labels": ""}
    return (
        series
        | {
            "ts": ts,
            "value": float(value),
            "received_at": ts + timedelta(seconds=delay),
        }
        | overrides
    )


def minutes_after_noon(minutes: int) -> datetime:
    """Return the timestamp `minutes` after `NOON`."""
    return NOON + timedelta(minutes=minutes)


def seed_warehouse(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the Parquet seed files for a warehouse in `folder`."""
    for name, rows in tables.items():
        schema = DOCUMENTS if name == "replica_requests" else TABLES[name].schema
        write_parquet(
            folder / f"{SEED_TABLE_NAMES.get(name, name)}.parquet", rows, schema
        )
    return str(folder)


def write_parquet(path: Path, rows: Iterable[Mapping], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def add_feed_file(feed_path: Path, rows: Iterable[Mapping], schema: StructType) -> None:
    """Add a Parquet file to a feed, backdated to eight days before the previous one to simulate a restored file."""
    index = len(list(feed_path.glob("*.parquet")))
    write_parquet(feed_path / f"{index}.parquet", rows, schema)
    os.utime(
        feed_path / f"{index}.parquet",
        ((NOON - timedelta(days=8 * index)).timestamp(),) * 2,
    )


def write_csv(
    path: Path, *rows: Mapping, columns: Sequence[str] = EXPORT_FIELDS
) -> None:
    """Write an export file with a header."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
