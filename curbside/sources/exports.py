"""Discover large CSV exports, read them as raw rows, and write new ones.

An export is either a CSV file with a header or a subfolder of Spark `part-` files, read in name
order. It is identified by its `file_path`. A partition folder `file_path=<name>`, as written by
`partitionBy("file_path")`, is treated as the export `<name>`. Every file is read in parallel
blocks, even if its quoted fields contain line breaks.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_csv,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from curbside.functions.fields import EXPORT_TIME_FORMAT
from curbside.functions.filenames import SCHEME_AND_HOST_PATTERN, get_base_name
from curbside.schemas import EXPORT_FIELDS, REQUEST_COLUMNS
from curbside.sources.csv_records import read_records, find_multiline_files
from curbside.sources.files import HadoopFileSystem
from curbside.sources.scratch import create_small_df

# Reasons an export is unreadable: Spark skips hidden files, and a folder may have a write in progress.
HIDDEN, INCOMPLETE = "hidden_name", "incomplete"

_PART_FILE_PATTERN = re.compile(r"part-[0-9]{5,}-.*", re.DOTALL)
_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
# Temporary and metadata files that Spark writes alongside data files.
_TEMP_FOLDER = "_temporary"
_METADATA_FILE_PATTERN = re.compile(
    rf"_SUCCESS|_spark_metadata|{_TEMP_FOLDER}|\..*\.crc", re.DOTALL
)

# Standard CSV: quotes inside a field are escaped by doubling, and backslashes are literal.
_CSV_OPTIONS = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}

_HEADER_THREADS = 32


@dataclass(frozen=True)
class ExportFormat:
    """A supplier-specific export format. `renames` maps normalized source column names to canonical names."""

    renames: Mapping[str, str] = field(default_factory=dict)

    def columns(self, header: Iterable[str]) -> tuple[str, ...]:
        """Map a header to canonical column names, e.g. ` Unique Key ` to `unique_key`.

        If a name is duplicated, only its first occurrence is used.
        """
        normalized_names = (name.strip().lower().replace(" ", "_") for name in header)
        names = [self.renames.get(name, name) for name in normalized_names]
        return tuple(
            (
                name
                if name in EXPORT_FIELDS and names.index(name) == index
                else f"unused_{index}"
            )
            for index, name in enumerate(names)
        )


DEFAULT_FORMAT = ExportFormat()


@dataclass(frozen=True)
class Export:
    """An export's `file_path`, the ordered locations of its `parts`, and any `problem` that prevents reading it."""

    file_path: str
    parts: tuple[str, ...]
    is_folder: bool = False
    problem: str | None = None

    @property
    def part_names(self) -> list[str]:
        return [get_base_name(part) for part in self.parts]


@dataclass(frozen=True)
class ExportFile:
    """A single file of the export identified by `file_path`, with its header `columns`."""

    file_path: str
    location: str
    columns: tuple[str, ...]


def get_missing_columns(columns: Sequence[str]) -> list[str]:
    """Return the columns required by the primary store that are missing from a header."""
    return [name for name in REQUEST_COLUMNS if name not in columns]


def list_exports(spark: SparkSession, folder: str) -> list[Export]:
    """List all exports under a folder, sorted by path.

    Each top-level file is a separate export, even if it is named like a part file.
    """
    exports = []
    parts_by_folder = defaultdict(list)
    in_progress_folders = set()
    for segments, location in HadoopFileSystem(spark.sparkContext).walk(folder):
        if _TEMP_FOLDER in segments:
            in_progress_folders.add(location.rpartition(f"/{_TEMP_FOLDER}")[0] + "/")
        elif (
            len(segments) > 1
            and _PART_FILE_PATTERN.fullmatch(segments[-1])
            and not _HIDDEN_NAME_PATTERN.fullmatch(segments[-1])
        ):
            parts_by_folder[location.rpartition("/")[0]].append(location)
        elif not any(map(_METADATA_FILE_PATTERN.fullmatch, segments)):
            problem = HIDDEN if _HIDDEN_NAME_PATTERN.fullmatch(segments[-1]) else None
            exports.append(
                Export(_to_file_path(location), (location,), problem=problem)
            )
    for parent, locations in parts_by_folder.items():
        sorted_parts = tuple(
            sorted(
                locations,
                key=lambda part: (int(get_base_name(part).split("-")[1]), part),
            )
        )
        problem = (
            INCOMPLETE if f"{parent}/".startswith(tuple(in_progress_folders)) else None
        )
        exports.append(
            Export(_to_file_path(parent), sorted_parts, is_folder=True, problem=problem)
        )
    return sorted(exports, key=lambda export: export.file_path)


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """List the paths of non-metadata files that a scan skips because they or a parent folder are hidden."""
    return [
        _to_file_path(location)
        for segments, location in HadoopFileSystem(spark.sparkContext).walk(folder)
        if any(map(_HIDDEN_NAME_PATTERN.fullmatch, segments))
        and not any(map(_METADATA_FILE_PATTERN.fullmatch, segments))
    ]


def describe_exports(spark: SparkSession, exports: Iterable[Export]) -> DataFrame:
    """Return each export's `file_path`, the names of its `parts`, and the `reason` it is unreadable, if any."""
    records = (
        {
            "file_path": export.file_path,
            "parts": export.part_names,
            "reason": export.problem,
        }
        for export in exports
    )
    return create_small_df(
        spark, records, "file_path string, parts array<string>, reason string"
    )


def read_headers(
    spark: SparkSession,
    exports: Iterable[Export],
    export_format: ExportFormat = DEFAULT_FORMAT,
) -> list[ExportFile]:
    """Read the header of every file in the given exports, preserving file order.

    Only the first line of each file is fetched. A Spark scan would read every block of these large files to find it.
    """
    fs = HadoopFileSystem(spark.sparkContext)

    def read_header(export: Export, location: str) -> ExportFile:
        header = next(
            csv.reader([fs.first_line(location).removeprefix("\N{BYTE ORDER MARK}")])
        )
        return ExportFile(export.file_path, location, export_format.columns(header))

    with ThreadPoolExecutor(_HEADER_THREADS) as pool:
        futures = [
            pool.submit(read_header, export, part)
            for export in exports
            for part in export.parts
        ]
    return [future.result() for future in futures]


def read_exports(spark: SparkSession, files: Sequence[ExportFile]) -> DataFrame:
    """Read raw rows from one or more files, with a `position` sort key. Files with identical headers share a scan."""
    uris = list(
        map(HadoopFileSystem(spark.sparkContext).uri, (file.location for file in files))
    )
    multiline_uris = find_multiline_files(
        spark, [_escape_glob(file.location) for file in files]
    )
    scan_groups = defaultdict(list)
    for uri, file in zip(uris, files, strict=True):
        scan_groups[file.columns, uri in multiline_uris].append(
            _escape_glob(file.location)
        )
    raw_df = reduce(
        DataFrame.union,
        (_scan(spark, paths, *scan_args) for scan_args, paths in scan_groups.items()),
    )

    file_records = (
        {"uri": uri, "part": part_index, "file_path": files[part_index].file_path}
        for part_index, uri in enumerate(uris)
    )
    joined_df = raw_df.join(
        create_small_df(spark, file_records, "uri string, part int, file_path string"),
        "uri",
        "left",
    )
    file_path = coalesce(
        "file_path", raise_error(concat("uri", lit(" belongs to no export")))
    )
    position = struct("part", "block", "row")
    return joined_df.select(
        file_path.alias("file_path"), position.alias("position"), *EXPORT_FIELDS
    )


def write_export(
    df: DataFrame, folder: str, *, partition_by: Sequence[str] = ()
) -> None:
    """Write a DataFrame to a new folder in the export format.

    Strings are preserved verbatim; nulls and empty strings are both written as empty fields.
    """
    df.write.partitionBy(*partition_by).options(
        **_CSV_OPTIONS,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat=EXPORT_TIME_FORMAT,
    ).csv(folder)


def read_written_export(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read the output of `write_export` back verbatim as string columns."""
    return (
        spark.read.options(**_CSV_OPTIONS, lineSep="\n", multiLine=True)
        .schema(_build_string_schema(columns))
        .csv(folder)
    )


def _scan(
    spark: SparkSession,
    paths: list[str],
    columns: Sequence[str],
    has_multiline_records: bool,
) -> DataFrame:
    """Read the export fields, with the source file `uri` and the per-file sort keys `block` and `row`."""
    if has_multiline_records:
        fields = from_csv(
            "text", _build_string_schema(columns).simpleString(), _CSV_OPTIONS
        ).alias("fields")
        df = (
            read_records(spark, paths)
            .select("uri", "place", fields)
            .select("uri", "place", "fields.*")
        )
        source_columns = col("uri"), col("place"), lit(0)
    else:
        df = (
            spark.read.options(**_CSV_OPTIONS, recursiveFileLookup=True)
            .schema(_build_string_schema(columns))
            .csv(paths)
        )
        source_columns = (
            col("_metadata.file_path"),
            col("_metadata.file_block_start"),
            monotonically_increasing_id(),
        )
    fields = (
        col(name) if name in columns else lit(None).cast("string")
        for name in EXPORT_FIELDS
    )
    return df.select(*source_columns, *fields).toDF(
        "uri", "block", "row", *EXPORT_FIELDS
    )


def _to_file_path(location: str) -> str:
    _, partition_prefix, partition_value = location.rpartition("/file_path=")
    return (
        unquote(partition_value)
        if partition_prefix
        else re.sub(SCHEME_AND_HOST_PATTERN, "", location)
    )


def _escape_glob(location: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def _build_string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])
