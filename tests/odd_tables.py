"""Randomly generated tables of edge-case values. All data, including the corrupted text, is synthetic."""

import csv
import io
import math
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from curbside.plans.deliveries_sql import MISSING_MARKERS
from curbside.schemas import EXPORT_FIELDS
from tests.building import to_document, make_raw_rows

EXPORT_PATHS = (
    "in/2024/first_2023.csv",
    "in/2025/first_2023.csv",
    "in/a 100%+[b]{c}*_2021.csv",
    "in/logged_2020.csv",
    "in/m_20221231.csv",
    "in/no year.csv",
    "in/second_2023.csv",
    "in/z_0000.csv",
    "in/z_9999.csv",
    "without_folder_12.csv",
)
KEY_TEXTS = (
    "007",
    "7.0",
    "7.00",
    "7.",
    "7.5",
    "-7",
    "+7",
    " 7",
    "7\n",
    "1e1",
    "٧",
    "0",
    "9" * 19,
    str(2**63 - 1),
)
TIME_TEXTS = (
    "1/5/2023 1:2:3 pm",
    "12/31/2022 11:59:59 PM",
    "01/01/2023 12:00:00 AM",
    "01/01/2023 12:00:00 Pm",
    "03/12/2023 02:30:00 AM",
    "02/29/2024 10:12:12 AM",
    "02/29/2023 10:00:00 AM",
    "13/01/2023 10:00:00 AM",
    "00/10/2023 10:00:00 AM",
    "01/01/2023 00:30:00 AM",
    "01/01/2023 13:00:00 PM",
    "01/01/2023 10:60:00 AM",
    "01/01/2023 10:00:60 AM",
    "01/01/23 10:00:00 AM",
    "01/01/0000 10:00:00 AM",
    "01/01/0001 12:00:00 AM",
    "12/31/9999 11:59:59 PM",
    " 01/01/2023 10:00:00 AM",
    "01/01/2023  10:00:00 AM",
    "01/01/2023 10:00:00 AM\n",
    "2023-01-01 10:00:00",
)
NUMBER_TEXTS = (
    "0",
    "abc",
    "Infinity",
    "1e999",
    "40.7d",
    "0x1p5",
    "40,7",
    "\t40.7",
    ".5",
    "5.",
)
LATITUDE_TEXTS = (
    "40.5",
    "40.9",
    "40.9000001",
    "40.4999999",
    "40.7000005",
    " +4.07e1 ",
    *NUMBER_TEXTS,
)
LONGITUDE_TEXTS = (
    "-74.3",
    "-73.7",
    "-73.6999999",
    "-73.9000005",
    "-739E-1",
    "73.9",
    *NUMBER_TEXTS,
)
ZIP_TEXTS = (
    "10001",
    "10301",
    "104",
    "11201-1234",
    "11601",
    "11501",
    "01001",
    "10",
    " 10001",
)
BOROUGHS = (
    "BRONX",
    "Bronx",
    "BRÓNX",
    "bro\N{COMBINING ACUTE ACCENT}nx",
    "BRONX  ",
    " BRONX",
    "queens ",
    "",
    " ",
    None,
)
TEXTS = (
    "a, b",
    'say "hi"',
    '"',
    "back\\slash\\",
    '\\"',
    " padded ",
    "#tag",
    "N/A ",
    "日本",
    "nul\0\0, \0",
    "\N{BYTE ORDER MARK}\N{LINE SEPARATOR}\N{NEXT LINE}\t",
    "🚧" * 16,
    "x" * 17,
    "x" * 256,
)
MULTILINE_TEXTS = ("two\nlines", "two\r\nlines", "return\r")
CREATED_DATES = (
    datetime(2022, 12, 31, 23, 59, 59, 999_999),
    datetime(2023, 1, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2024, 1, 1),
    datetime(2024, 10, 2),
    datetime(2024, 10, 2, 0, 0, 0, 1),
    datetime(2024, 12, 1, 23, 59, 59),
    datetime(2024, 12, 2),
    datetime(2026, 1, 1, 12),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
)
DURATIONS = (0.0, -1.0, None, math.nan, math.inf)

# Series as (metric, job, labels), including near matches that no panel or rule should select.
METRIC_SERIES = (
    ("node_cpu_seconds_total", "node", 'cpu="0",mode="idle"'),
    ("node_cpu_seconds_total", "node", 'cpu="1",mode="idle"'),
    ("node_cpu_seconds_total", "node", 'cpu="0",mode="idle2"'),
    ("node_cpu_seconds_total", "node", 'cpu="0",sub_mode="idle"'),
    ("node_memory_MemTotal_bytes", "node", ""),
    ("node_memory_MemAvailable_bytes", "node", ""),
    ("node_disk_read_bytes_total", "node", 'device="a"'),
    ("node_disk_written_bytes_total", "node", 'device="a"'),
    ("node_disk_written_bytes_total", "node", 'device="b"'),
    ("process_cpu_seconds_total", "mysql", ""),
    ("process_cpu_seconds_total", "mongodb", ""),
    ("process_cpu_seconds_total", "mysql-proxy", ""),
    ("process_cpu_seconds_total", "mysql\n", ""),
    ("process_resident_memory_bytes", "mysql", ""),
    ("process_resident_memory_bytes", "mongodb", 'shard="1"'),
    ("mysql_global_status_queries", "mysql", ""),
    ("mysql_global_status_slow_queries", "mysql", ""),
    ("mysql_global_status_threads_connected", "other", ""),
    ("mongodb_op_counters_total", "mongodb", 'sub_type="x",type="insert"'),
    ("mongodb_op_counters_total", "mongodb", ""),
    ("primary_row_count", "sync-metrics", ""),
    ("replica_doc_count", "sync-metrics", ""),
    ("sync_mismatch_count", "sync-metrics", ""),
    ("sync_status", "sync-metrics", ""),
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table. Keys come from a small range to force collisions."""
    generator = _RandomRowGenerator(seed)
    requests = [generator.request(key) for key in generator.sample(range(-5, 120), 90)]
    samples = [
        row
        for series in METRIC_SERIES
        for host in "ab"
        for row in generator.series(host, *series)
    ]
    return {
        "raw_requests": [
            row
            for path in EXPORT_PATHS
            for row in make_raw_rows(path, *generator.export_rows(60, MULTILINE_TEXTS))
        ],
        "csv_lines": [
            line
            for i in range(24)
            for line in generator.csv_file(f"desk/{i}/{i % 20}.csv")
        ],
        "service_requests": requests,
        "staged_requests": [
            {"load_seq": seq, **generator.request(generator.randrange(140))}
            for seq in range(-3, 100)
        ],
        "replica_requests": [
            generator.document(row)
            for row in [*requests[8:], *map(generator.request, range(130, 138))]
        ],
        "anomalies": [
            generator.flag(row)
            for row in [*requests[:60], *map(generator.request, range(130, 134))]
        ],
        "ingestion_log": [
            {"dataset_file": name, "ingested_rows": 0}
            for name in ("logged_2020.csv", "5.csv", "6.CSV")
        ],
        "sync_log": [generator.sync_run(run_id) for run_id in range(40)],
        "batch_telemetry": generator.with_copies(
            [generator.batch(i % 4, i * 1500 - 3000) for i in range(40)]
        ),
        "metric_samples": generator.with_copies(samples),
    }


class _RandomRowGenerator(Random):
    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.25 else default

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 4)

    def moment(self) -> datetime:
        return datetime(2020, 1, 1) + timedelta(
            seconds=self.randrange(5 * 365 * 86_400)
        )

    def export_rows(self, count: int, extra_texts: tuple[str, ...] = ()) -> list[dict]:
        def random_field(default: str, edge_cases: tuple) -> str | None:
            return self.mostly(default, *edge_cases, None, self.choice(MISSING_MARKERS))

        return [
            {
                "unique_key": random_field(str(self.randrange(80)), KEY_TEXTS),
                "created_date": random_field(
                    f"{self.moment():%m/%d/%Y %I:%M:%S %p}", TIME_TEXTS
                ),
                "closed_date": random_field(self.choice(TIME_TEXTS), ()),
                "agency": random_field("ROADS", TEXTS),
                "complaint_type": random_field("Pothole", TEXTS),
                "descriptor": random_field("Deep", TEXTS + extra_texts),
                "borough": random_field(self.choice(BOROUGHS), ("x" * 33,)),
                "incident_zip": random_field(self.choice(ZIP_TEXTS), ()),
                "latitude": random_field(
                    f"{self.uniform(40.5, 40.9):.7f}", LATITUDE_TEXTS
                ),
                "longitude": random_field(
                    f"{self.uniform(-74.3, -73.7):.7f}", LONGITUDE_TEXTS
                ),
            }
            for _ in range(count)
        ]

    def csv_file(self, path: str) -> list[dict]:
        missing_column = self.mostly(
            None, "incident_zip", "incident_zip", "latitude", "unique_key"
        )
        columns = [
            name for name in (*EXPORT_FIELDS, "status") if name != missing_column
        ]
        columns = self.sample(columns, len(columns)) + self.mostly(
            [], ["borough"], [""]
        )
        format_header = self.choice(
            (str, str.upper, lambda name: f" {name.replace('_', ' ').title()}\t")
        )
        records = [
            [row.get(name) for name in columns]
            for row in self.export_rows(self.mostly(25, 0, 1))
        ]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator="\n",
            quoting=self.choice((csv.QUOTE_ALL, csv.QUOTE_MINIMAL)),
        )
        writer.writerow(map(format_header, columns))
        writer.writerows(
            self.mostly(cells, cells[:-1], cells[:3], [*cells, ""], [])
            for cells in records
        )
        lines = (self.mostly("", "\N{BYTE ORDER MARK}") + buffer.getvalue()).split("\n")
        return [
            {"file_path": path, "line_no": 1000 * n - 2000, "line_text": line}
            for n, line in enumerate(lines)
        ]

    def request(self, key: int) -> dict:
        def random_coordinate(lower_bound: float) -> Decimal | None:
            default = Decimal(f"{self.uniform(lower_bound, lower_bound + 0.4):.6f}")
            return self.mostly(
                default,
                None,
                Decimal(0),
                Decimal(lower_bound),
                Decimal("-0.00005"),
                Decimal("999.99985"),
            )

        return {
            "unique_key": key,
            "created_date": self.mostly(self.moment(), *CREATED_DATES),
            "closed_date": self.choice((None, self.moment())),
            "agency": self.mostly("ROADS", None, "", "N/A"),
            "complaint_type": self.mostly("Pothole", None, "", "pothole"),
            "descriptor": self.choice((None, *TEXTS[:-1], *MULTILINE_TEXTS)),
            "borough": self.choice(("MANHATTAN", "Brooklyn", *BOROUGHS)),
            "latitude": random_coordinate(40.5),
            "longitude": random_coordinate(-74.25),
        }

    def document(self, row: dict) -> dict:
        date_overrides = [{"created_date": self.moment()}] * 4
        drift = self.mostly(
            {},
            *date_overrides,
            {"created_date": None},
            {"unique_key": None},
            {"latitude": math.nan},
        )
        return (
            to_document(row)
            | {"review_note": self.choice((None, "", "checked"))}
            | drift
        )

    def flag(self, row: dict) -> dict:
        reason = self.choice(
            (
                "missing_location",
                "long_open_case",
                "location_outlier",
                "Long_Open_Case",
                None,
            )
        )
        return (
            row
            | {"anomaly_reason": reason}
            | self.mostly({}, {"latitude": None}, {"longitude": Decimal(1)})
        )

    def sync_run(self, run_id: int) -> dict:
        return {
            "run_id": run_id,
            "window_start": date(self.randrange(2020, 2025), 1, 1),
            "window_end": date(self.choice((2024, 2025)), 1, 1),
            "status": self.mostly("success", "running", "no_data", "Success"),
            "rows_synced": self.randrange(1000),
            "started_at": self.moment(),
            "duration_seconds": self.mostly(self.random(), *DURATIONS),
            "synced_at": self.choice((None, None, *CREATED_DATES[:2])),
        }

    def batch(self, run_id: int, batch_no: int) -> dict:
        return {
            "run_id": run_id,
            "batch_no": batch_no,
            "operation": self.mostly("ingest", "sync", ""),
            "logged_at": self.choice(CREATED_DATES),
            "row_count": self.mostly(self.randrange(10_000), 0),
            "elapsed_seconds": self.mostly(self.random(), *DURATIONS),
            "mem_mb": self.mostly(self.uniform(100, 200), *DURATIONS),
            "cpu_pct": self.choice((None, 0.0, 50.5)),
            "new_docs": self.choice((None, 0, 7)),
            "updated_docs": self.choice((None, 3)),
            "warnings": self.choice((None, [], [None], ["a, b", None, ""])),
        }

    def series(
        self, instance: str, metric: str, job: str, labels: str
    ) -> Iterator[dict]:
        """Yield samples spanning a DST gap, with window-boundary timestamps, outages, counter resets and late arrivals."""
        ts = datetime(2023, 3, 12, 1, 50)
        counter = 1000.0
        gauge = 1.0
        for _ in range(self.choice((1, 120, 120, 120, 120, 120))):
            ts += timedelta(
                seconds=self.mostly(
                    15, 15, 15, 14.999999, 15.000001, 0.5, 60, self.mostly(45, 300, 900)
                )
            )
            gauge = self.mostly(
                gauge, gauge, gauge, self.choice((0.0, 0.5, 1.0, 100.0, 101.0))
            )
            counter = self.mostly(counter, *[counter] * 9, 0.0, -20.0) + 32 * gauge
            value = counter if metric.endswith(("_total", "queries")) else gauge
            yield {
                "metric": metric,
                "job": job,
                "instance": instance,
                "labels": labels,
                "ts": ts,
                "value": self.mostly(
                    value, *[value] * 9, math.nan, math.inf, -math.inf
                ),
                "received_at": ts
                + timedelta(
                    seconds=self.mostly(1, 30, 600, 600.000001, 1500, -30, -5000)
                ),
            }
