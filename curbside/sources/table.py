"""Versioned Parquet tables with atomic commits.

Plain Parquet has no transactions, and overwriting a folder that a job also reads loses data, so a
write never modifies existing files. It adds new folders, then commits a small manifest listing the
folders that now make up the table:

    <table>/data/write=<id>/period=2023/part-....parquet
    <table>/versions/0000000007.json

Readers use the latest manifest. A failed write commits no manifest, and a running reader keeps
the snapshot it started with. Only files that contain a changed row are rewritten (copy-on-write).
"""

import copy
import itertools
import json
import uuid
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import astuple, dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    dayofmonth,
    floor,
    hour,
    lit,
    month,
    substring_index,
    when,
    year,
)
from pyspark.sql.types import StructType

from curbside.functions.logic import any_of
from curbside.functions.times import timestamp_literal, in_years
from curbside.sources.files import HadoopFileSystem
from curbside.sources.scratch import create_empty_df

PARTITION_GRAINS = {"year": year, "month": month, "day": dayofmonth, "hour": hour}
DEFAULT_PARTITION = "none"

# Once a partition has this many small folders, the next write compacts them into one.
MAX_FOLDERS_PER_PERIOD = 24
SMALL_FOLDER_BYTES = 4 << 20

# Approximate number of ranges covering a batch's keys. Scans check them against file statistics for data skipping.
NUM_KEY_RANGES = 16


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, upsert key and layout. Data is partitioned by `time_column` at the given `grain`."""

    schema: StructType
    key: tuple[str, ...] = ()
    time_column: str | None = None
    grain: str = "year"
    sort_by: tuple[str, ...] = ()


@dataclass(frozen=True, order=True)
class PartitionFolder:
    """The files from one write to one partition, with their `size` in bytes. Files in `replaced` are excluded."""

    write: str
    period: str
    size: int = SMALL_FOLDER_BYTES
    replaced: tuple[str, ...] = ()

    def __post_init__(self):
        object.__setattr__(self, "replaced", tuple(sorted(self.replaced)))

    @property
    def calendar(self) -> tuple[int, ...]:
        """The period as (year, month, ...), down to the partition grain. Empty for the default partition."""
        return (
            ()
            if self.period == DEFAULT_PARTITION
            else tuple(int(part) for part in self.period.split("_"))
        )


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of a table. Version 0 is the state before the first write."""

    number: int = 0
    folders: frozenset[PartitionFolder] = frozenset()
    bookmark: str | None = None

    def folders_of(self, years: Collection[int]) -> frozenset[PartitionFolder]:
        """Return the partition folders for the given calendar years."""
        return frozenset(
            folder
            for folder in self.folders
            if folder.calendar and folder.calendar[0] in years
        )

    def folders_from(self, start: Sequence[int]) -> frozenset[PartitionFolder]:
        """Return the folders whose period contains or follows `start`, given as (year, month, ...)."""
        return frozenset(
            folder
            for folder in self.folders
            if folder.calendar >= start[: len(folder.calendar)]
        )


class ConcurrentWriteError(RuntimeError):
    """Another job changed the table first. Nothing was committed, so the job can be retried."""


class RowCountError(RuntimeError):
    """A write failed row count validation and was not committed."""


class Table:
    """A versioned table at `path`. Until the first write, reads return the `initial` data, which is never modified.

    Input columns are matched to the schema by name. Extra columns are ignored, and missing ones are set to null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        initial: Callable[[], DataFrame],
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._initial = initial
        self._files = HadoopFileSystem(spark.sparkContext)
        self._pinned: TableVersion | None = None

    def pinned(self) -> "Table":
        """Return a pinned snapshot for read-modify-write jobs. Other commits are not visible and fail its writes."""
        table = copy.copy(self)
        table._pinned = self.version()
        return table

    def read(self) -> DataFrame:
        """Read all rows of the current version."""
        version = self.version()
        return self._rows(version, version.folders)

    def read_years(self, years: Collection[int]) -> DataFrame:
        """Read the rows for the given calendar years, pruning other partitions."""
        version = self.version()
        return self._rows(version, version.folders_of(years)).filter(
            in_years(col(self.spec.time_column), years)
        )

    def read_since(self, start: datetime) -> DataFrame:
        """Read the rows at or after `start`, pruning earlier partitions."""
        version = self.version()
        time_col = col(self.spec.time_column)
        return self._rows(version, version.folders_from(start.timetuple())).filter(
            time_col >= timestamp_literal(start)
        )

    def read_last_period(self) -> DataFrame:
        """Read a set of rows that includes the latest one, pruning earlier partitions."""
        version = self.version()
        last_period = max((folder.calendar for folder in version.folders), default=())
        return self._rows(version, version.folders_from(last_period))

    def read_key_range(
        self, keys: DataFrame, *, or_years: Collection[int] = ()
    ) -> DataFrame:
        """Read a superset of the rows that match `keys` or fall in `or_years`. Requires a single numeric key column."""
        return self.read().filter(
            _build_key_range_filter(keys, *self.spec.key)
            | in_years(col(self.spec.time_column), or_years)
        )

    def overwrite(self, df: DataFrame, *, bookmark: str | None = None) -> None:
        """Replace all rows."""
        self._publish(self.version(), self._write(df), bookmark)

    def append(self, df: DataFrame, *, bookmark: str | None = None) -> None:
        """Append rows. The `bookmark` is committed with them so that a restarted writer knows where to resume."""
        version = self.version()
        to_compact = _get_folders_to_compact(version.folders)
        new_folders = self._write(
            self._rows(version, to_compact).unionByName(df, allowMissingColumns=True)
        )
        self._publish(version, (version.folders - to_compact) | new_folders, bookmark)

    def upsert(
        self,
        df: DataFrame,
        *,
        keys: DataFrame | None = None,
        delete_years: Collection[int] = (),
        bookmark: str | None = None,
    ) -> None:
        """Atomically delete the existing rows that fall in `delete_years` or match `keys`, and insert `df`.

        `keys` defaults to `df`, so each row replaces the existing row with the same key. Pass
        additional keys to delete rows without replacing them.
        """
        keys = (df if keys is None else keys).select(*self.spec.key)
        version = self.version()
        remaining = version.folders - version.folders_of(delete_years)
        # For an unpartitioned log table, compacting small folders is faster than scanning them for matches.
        to_compact = (
            _get_folders_to_compact(remaining)
            if self.spec.time_column
            else _get_small_folders(remaining)
        )
        to_rewrite, unchanged = self._split(remaining - to_compact, keys)
        retained_df = self._rows(version, to_rewrite | to_compact).join(
            keys, list(self.spec.key), "left_anti"
        )
        if delete_years:
            retained_df = retained_df.filter(
                ~in_years(col(self.spec.time_column), delete_years)
            )
        self._publish(
            version,
            unchanged
            | self._write(retained_df.unionByName(df, allowMissingColumns=True)),
            bookmark,
        )

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows that match `keys`."""
        self.upsert(create_empty_df(self.spark, self.spec.schema), keys=keys)

    def delete_years(self, years: Collection[int]) -> None:
        """Delete the rows for the given calendar years."""
        self.upsert(create_empty_df(self.spark, self.spec.schema), delete_years=years)

    def clear(self) -> None:
        """Delete all rows."""
        self._publish(self.version(), frozenset())

    def relayout(self) -> None:
        """Compact the table into one folder per partition, with files range-partitioned by the sort order.

        The rewrite is only committed if its row count matches the original.
        """
        version = self.version()
        df = self._rows(version, version.folders)
        sort_columns = "period", *self.spec.sort_by, *self.spec.key
        new_folders = self._save(
            df.withColumn("period", self._period()).repartitionByRange(*sort_columns)
        )
        if (actual := self._scan(new_folders).count()) != (expected := df.count()):
            raise RowCountError(
                f"{self.path}: expected {expected} rows but wrote {actual}"
            )
        self._publish(version, new_folders)

    def version(self) -> TableVersion:
        """Return the latest committed version. Numbers are contiguous, so manifests are only listed once the first expires."""
        if self._pinned:
            return self._pinned

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._version_file(number))

        upper_bound = next(
            2**power for power in itertools.count() if is_missing(2**power)
        )
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if not number:
            file_names = self._files.names_in(f"{self.path}/versions")
            number = max(
                (
                    int(name.removesuffix(".json"))
                    for name in file_names
                    if name.endswith(".json")
                ),
                default=0,
            )
        if not number:
            return TableVersion()
        manifest = json.loads(self._files.first_line(self._version_file(number)))
        return TableVersion(
            number,
            frozenset(PartitionFolder(*entry) for entry in manifest["folders"]),
            manifest["bookmark"],
        )

    def unused_folders(self) -> list[str]:
        """List data folders not in the current version. They can be deleted once no job is reading or writing them."""
        write_ids = [
            name.removeprefix("write=")
            for name in self._files.names_in(f"{self.path}/data")
        ]
        existing_paths = {
            self._location(folder)
            for write in write_ids
            for folder in self._folders_of(write)
        }
        return sorted(
            existing_paths.difference(map(self._location, self.version().folders))
        )

    def _rows(
        self, version: TableVersion, folders: Collection[PartitionFolder]
    ) -> DataFrame:
        return (
            self._scan(folders).drop("write", "period", "file")
            if version.number
            else self._initial()
        )

    def _scan(self, folders: Collection[PartitionFolder]) -> DataFrame:
        schema = (
            StructType([*self.spec.schema])
            .add("write", "string")
            .add("period", "string")
        )
        if not folders:
            return create_empty_df(self.spark, schema.add("file", "string"))
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        df = reader.parquet(*map(self._location, sorted(folders))).withColumn(
            "file", col("_metadata.file_name")
        )
        replaced = [
            f"period={folder.period}/{name}"
            for folder in folders
            for name in folder.replaced
        ]
        return (
            df.filter(~substring_index("_metadata.file_path", "/", -2).isin(replaced))
            if replaced
            else df
        )

    def _split(
        self, folders: frozenset[PartitionFolder], keys: DataFrame
    ) -> tuple[frozenset[PartitionFolder], frozenset[PartitionFolder]]:
        """Split `folders` into the files that contain a row matching `keys` and the files that don't."""
        files_by_folder = self._holding(folders, keys) if folders else {}
        to_rewrite = set()
        unchanged = set()
        for folder in folders:
            if not (
                matched_files := files_by_folder.get((folder.write, folder.period))
            ):
                unchanged.add(folder)
                continue
            part_files = {
                name
                for name in self._files.names_in(self._location(folder))
                if name.startswith("part-")
            }
            to_rewrite.add(replace(folder, replaced=part_files - matched_files))
            if part_files.difference(matched_files, folder.replaced):
                unchanged.add(
                    replace(folder, replaced=matched_files.union(folder.replaced))
                )
        return frozenset(to_rewrite), frozenset(unchanged)

    def _holding(
        self, folders: frozenset[PartitionFolder], keys: DataFrame
    ) -> dict[tuple[str, str], set[str]]:
        """Map (write, period) to the files containing any of `keys`. Reads only keys and collects one row per file."""
        key_columns = self.spec.key
        time_column = self.spec.time_column
        if time_column in key_columns:
            min_time = keys.agg(F.min(time_column)).first()[0] or datetime.max
            candidates_df = self._scan(
                TableVersion(folders=folders).folders_from(min_time.timetuple())
            )
        elif time_column:
            candidates_df = self._scan(folders).filter(
                _build_key_range_filter(keys, key_columns[0])
            )
        else:
            candidates_df = self._scan(folders)
        matched_df = candidates_df.join(keys, list(key_columns), "left_semi")
        files_by_folder = defaultdict(set)
        for write, period, name in (
            matched_df.select("write", "period", "file").distinct().collect()
        ):
            files_by_folder[write, period].add(name)
        return files_by_folder

    def _period(self) -> Column:
        if not self.spec.time_column:
            return lit(DEFAULT_PARTITION)
        time_col = col(self.spec.time_column)
        extractors = list(PARTITION_GRAINS.values())[
            : list(PARTITION_GRAINS).index(self.spec.grain) + 1
        ]
        return when(time_col.isNull(), DEFAULT_PARTITION).otherwise(
            concat_ws("_", *(fn(time_col) for fn in extractors))
        )

    def _write(self, df: DataFrame) -> frozenset[PartitionFolder]:
        """Write rows to new folders. Rebalancing splits large months across tasks and coalesces small ones."""
        output_df = df.to(self.spec.schema).withColumn("period", self._period())
        if self.spec.time_column:
            output_df = output_df.withColumn(
                "month", month(self.spec.time_column)
            ).hint("rebalance", "period", "month")
        return self._save(output_df.drop("month"))

    def _save(self, df: DataFrame) -> frozenset[PartitionFolder]:
        write_id = uuid.uuid4().hex
        sorted_df = (
            df.sortWithinPartitions("period", *self.spec.sort_by)
            if self.spec.sort_by
            else df
        )
        sorted_df.write.partitionBy("period").parquet(
            f"{self.path}/data/write={write_id}"
        )
        return self._folders_of(write_id)

    def _folders_of(self, write: str) -> frozenset[PartitionFolder]:
        write_path = f"{self.path}/data/write={write}"
        return frozenset(
            PartitionFolder(
                write,
                name.removeprefix("period="),
                self._files.size(f"{write_path}/{name}"),
            )
            for name in self._files.names_in(write_path)
            if name.startswith("period=")
        )

    def _location(self, folder: PartitionFolder) -> str:
        return f"{self.path}/data/write={folder.write}/period={folder.period}"

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _publish(
        self,
        base: TableVersion,
        folders: frozenset[PartitionFolder],
        bookmark: str | None = None,
    ) -> None:
        manifest = {
            "folders": sorted(map(astuple, folders)),
            "bookmark": bookmark or base.bookmark,
        }
        try:
            self._files.create(
                self._version_file(base.number + 1), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} has changed since version {base.number}"
            ) from error
        if self._pinned:
            self._pinned = TableVersion(base.number + 1, folders, manifest["bookmark"])


def _build_key_range_filter(keys: DataFrame, name: str) -> Column:
    """Build a range predicate covering `keys`. Keys tend to increase over time, so scans can skip most other files."""
    key_col = col(name)
    width = keys.agg(
        (F.max(key_col).cast("double") - F.min(key_col)) / NUM_KEY_RANGES + 1
    ).scalar()
    ranges = (
        keys.withColumn("range", floor(key_col / width))
        .groupBy("range")
        .agg(F.min(key_col), F.max(key_col))
        .collect()
    )
    return any_of(
        [lit(False), *(key_col.between(low, high) for _, low, high in ranges)]
    )


def _get_small_folders(
    folders: frozenset[PartitionFolder],
) -> frozenset[PartitionFolder]:
    return frozenset(folder for folder in folders if folder.size < SMALL_FOLDER_BYTES)


def _get_folders_to_compact(
    folders: frozenset[PartitionFolder],
) -> frozenset[PartitionFolder]:
    folder_counts = Counter(folder.period for folder in _get_small_folders(folders))
    return frozenset(
        folder
        for folder in _get_small_folders(folders)
        if folder_counts[folder.period] >= MAX_FOLDERS_PER_PERIOD
    )
