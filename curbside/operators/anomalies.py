"""Anomaly detectors for requests, and reports on the flags stored by earlier runs.

A detector pairs an anomaly reason with the condition that triggers it. Detectors are listed in
order of precedence and all run in a single scan.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, posexplode, struct

from curbside.functions.logic import (
    matching_conditions,
    any_of,
    first_matching_condition,
)
from curbside.functions.numbers import ratio_or_zero
from curbside.functions.places import CENTER_LATITUDE, CENTER_LONGITUDE
from curbside.functions.times import timestamp_literal, whole_units_between
from curbside.schemas import ANOMALIES, COORDINATE

MISSING_LOCATION = "missing_location"
LONG_OPEN_CASE = "long_open_case"
LOCATION_OUTLIER = "location_outlier"

# A request is flagged once it has been open for more than this many full days.
MAX_OPEN_DAYS = 90

# The request columns needed to run the detectors and build their flags.
DETECTOR_COLUMNS = (
    "unique_key",
    "created_date",
    "closed_date",
    "latitude",
    "longitude",
)

Detectors = Mapping[str, Column]


def rule_detectors(as_of: datetime) -> dict[str, Column]:
    """Return the rule-based detectors, which need no model."""
    return {
        MISSING_LOCATION: _lacks_location(),
        LONG_OPEN_CASE: col("closed_date").isNull() & _exceeds_max_age(as_of),
    }


def all_detectors(as_of: datetime) -> dict[str, Column]:
    """Return the rule-based detectors, then the location outlier detector. Rows must have the model's `is_outlier`."""
    return {**rule_detectors(as_of), LOCATION_OUTLIER: col("is_outlier")}


def flag(
    requests: DataFrame, detectors: Detectors, *extra_columns: Column | str
) -> DataFrame:
    """Return one row per request that matches any detector, with the first matching `anomaly_reason`."""
    return (
        requests.filter(any_of(detectors.values()))
        .withColumn("anomaly_reason", first_matching_condition(detectors))
        .select(*ANOMALIES.names, *extra_columns)
    )


def count_by_reason(requests: DataFrame, detectors: Detectors) -> DataFrame:
    """Count requests by the `anomaly_reason` that `flag` assigns. Unflagged requests are counted under null."""
    return requests.groupBy(
        first_matching_condition(detectors).alias("anomaly_reason")
    ).count()


def missing_location(requests: DataFrame) -> DataFrame:
    """Flag requests with a null latitude or longitude."""
    return flag(requests, {MISSING_LOCATION: _lacks_location()})


def flag_long_open(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Flag requests that have been open for more than `MAX_OPEN_DAYS`, adding `days_open`."""
    days_open = whole_units_between(
        col("created_date"), timestamp_literal(as_of), timedelta(days=1)
    ).alias("days_open")
    return flag(
        requests, {LONG_OPEN_CASE: rule_detectors(as_of)[LONG_OPEN_CASE]}, days_open
    )


def explode_reasons(requests: DataFrame, detectors: Detectors) -> DataFrame:
    """Return one row per request and matching reason. `is_primary` marks the reason that `flag` would assign."""
    reasons = posexplode(matching_conditions(detectors)).alias(
        "precedence", "anomaly_reason"
    )
    return requests.select("unique_key", reasons).select(
        "unique_key", "anomaly_reason", (col("precedence") == 0).alias("is_primary")
    )


def distance_scores(requests: DataFrame) -> DataFrame:
    """Compute an exact, model-free `score`: the Manhattan (L1) distance from the city center, in degrees."""

    def axis_distance(name: str, center: float) -> Column:
        return F.abs(
            coalesce(name, lit(0).cast(COORDINATE)) - lit(center).cast(COORDINATE)
        )

    distance = axis_distance("latitude", CENTER_LATITUDE) + axis_distance(
        "longitude", CENTER_LONGITUDE
    )
    return requests.select("unique_key", distance.cast("decimal(10,6)").alias("score"))


def summarize_flags(flags: DataFrame, requests: DataFrame) -> DataFrame:
    """Report per reason the flag count, how many flagged requests still exist, and their share of all requests."""
    stored_keys = requests.select("unique_key", lit(True).alias("is_stored"))
    request_count = requests.agg(count("*")).scalar()
    return (
        flags.join(stored_keys, "unique_key", "left")
        .groupBy("anomaly_reason")
        .agg(count("*").alias("anomalies"), count("is_stored").alias("still_stored"))
        .withColumn("share_of_store", ratio_or_zero(col("still_stored"), request_count))
    )


def find_stale_flags(
    flags: DataFrame, requests: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the stored flags that no longer apply, with the cause in `stale_because`."""
    reason = col("anomaly_reason")
    flagged = flags.select(
        "unique_key", reason, struct("latitude", "longitude").alias("flagged_location")
    )
    stale_reason = first_matching_condition(
        {
            "request_gone": col("is_stored").isNull(),
            "located": (reason == MISSING_LOCATION) & ~_lacks_location(),
            "closed": (reason == LONG_OPEN_CASE) & col("closed_date").isNotNull(),
            "too_young": (reason == LONG_OPEN_CASE) & ~_exceeds_max_age(as_of),
            "moved": (reason == LOCATION_OUTLIER)
            & (struct("latitude", "longitude") != col("flagged_location")),
        }
    )
    return (
        flagged.join(requests.withColumn("is_stored", lit(True)), "unique_key", "left")
        .select("unique_key", reason, stale_reason.alias("stale_because"))
        .filter(col("stale_because").isNotNull())
    )


def _lacks_location() -> Column:
    return col("latitude").isNull() | col("longitude").isNull()


def _exceeds_max_age(as_of: datetime) -> Column:
    return col("created_date") <= timestamp_literal(
        as_of - timedelta(days=MAX_OPEN_DAYS + 1)
    )
