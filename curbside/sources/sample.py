"""Generate a synthetic export for running the jobs without real data."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, timestamp_add, xxhash64

from curbside.functions.places import CENTER_LATITUDE, CENTER_LONGITUDE, ZIP_PREFIXES
from curbside.functions.times import timestamp_literal
from curbside.schemas import COORDINATE

SAMPLE_ROWS = 25_000

# Fictional values for the categorical columns.
AGENCIES = ("ROADS", "WATER", "PARKS", "WASTE", "SAFETY")
COMPLAINT_TYPES = (
    "Pothole",
    "Broken Lamp",
    "Loud Party",
    "Missed Pickup",
    "Fallen Branch",
    "Open Hydrant",
    "Graffiti",
)
DESCRIPTORS = ("Seen this morning", "Reported by a neighbor", "Keeps coming back")

_START_DATE = datetime(2023, 1, 1)
_CREATED_WITHIN = timedelta(days=365)
_CLOSED_WITHIN = timedelta(days=371)
_ZIP_CODES = tuple(str(code) for code in range(1000, 1006))
_SPREAD_MICRODEGREES = 100_000


def generate_sample_export(
    spark: SparkSession, num_rows: int = SAMPLE_ROWS, seed: int = 42
) -> DataFrame:
    """Generate requests for `write_export` that pass all cleaning rules, with keys starting at 1.

    Random values are derived by hashing the seed, row key and column name, so the output is
    deterministic regardless of partitioning.
    """
    key = col("id")

    def random_int(column: str, upper_bound: int) -> Column:
        return pmod(xxhash64(lit(seed), lit(column), key), lit(upper_bound))

    def random_choice(column: str, choices: Sequence[str]) -> Column:
        return lit(list(choices))[random_int(column, len(choices))].alias(column)

    def random_timestamp(column: str, period: timedelta) -> Column:
        return timestamp_add(
            "SECOND",
            random_int(column, int(period.total_seconds())),
            timestamp_literal(_START_DATE),
        ).alias(column)

    def random_coordinate(column: str, center: float) -> Column:
        offset = random_int(column, 2 * _SPREAD_MICRODEGREES - 1) - (
            _SPREAD_MICRODEGREES - 1
        )
        return (center + offset / 1e6).cast(COORDINATE).alias(column)

    return spark.range(1, num_rows + 1).select(
        key.alias("unique_key"),
        random_timestamp("created_date", _CREATED_WITHIN),
        random_timestamp("closed_date", _CLOSED_WITHIN),
        random_choice("agency", AGENCIES),
        random_choice("complaint_type", COMPLAINT_TYPES),
        lit(list(DESCRIPTORS))[(key - 1) % len(DESCRIPTORS)].alias("descriptor"),
        random_choice("borough", tuple(ZIP_PREFIXES)),
        random_choice("incident_zip", _ZIP_CODES),
        random_coordinate("latitude", CENTER_LATITUDE),
        random_coordinate("longitude", CENTER_LONGITUDE),
    )
