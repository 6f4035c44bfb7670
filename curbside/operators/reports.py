"""Profiles, counts and lookups over a table of requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    format_string,
    hour,
    lit,
    year,
)

from curbside.functions.logic import first_matching_condition
from curbside.functions.places import borough_comparison_key, matches_borough
from curbside.functions.times import format_timestamp
from curbside.operators.ordered import mark_first

# Number of groups shown in the short form of a report.
REPORT_GROUP_LIMIT = 5

# Maximum number of spellings pushed down as an IN filter. Above this, each row is matched, with the same result.
MAX_LISTED_SPELLINGS = 1000


def quality_profile(requests: DataFrame) -> DataFrame:
    """Return one row with the request count and the date and coordinate ranges, both raw and formatted."""

    def fill_missing(text: Column) -> Column:
        return coalesce(text, lit("N/A"))

    ranges = requests.agg(
        count("*").alias("total_rows"),
        F.min("created_date").alias("min_created"),
        F.max("created_date").alias("max_created"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
    )
    dates = (
        fill_missing(format_timestamp(col(name)))
        for name in ("min_created", "max_created")
    )
    bbox_columns = ("min_latitude", "max_latitude", "min_longitude", "max_longitude")
    coordinates = (
        fill_missing(bround(name, 4).cast("string")) for name in bbox_columns
    )
    return ranges.withColumns(
        {
            "date_range": format_string("%s to %s", *dates),
            "bounds": format_string("%s/%s, %s/%s", *coordinates),
        }
    )


def hourly_histogram(requests: DataFrame) -> DataFrame:
    """Count requests per hour of the day, flagging the earliest hours as `in_report`."""
    counts = requests.groupBy(hour("created_date").alias("hour_of_day")).agg(
        count("*").alias("complaints")
    )
    return mark_first(counts, "hour_of_day", REPORT_GROUP_LIMIT, "in_report")


def borough_counts(requests: DataFrame) -> DataFrame:
    """Count requests per normalized borough, labeled with the spelling that sorts first.

    Rows are pre-aggregated by exact spelling, so the expensive collation runs once per spelling.
    """
    return (
        requests.groupBy("borough")
        .count()
        .groupBy(borough_comparison_key(col("borough")))
        .agg(
            F.min("borough").alias("borough"),
            F.sum("count").alias("requests"),
            count("borough").alias("spellings"),
        )
        .select("borough", "requests", "spellings")
    )


def exact_borough_counts(documents: DataFrame) -> DataFrame:
    """Count documents per exact borough spelling, flagging the groups that sort first as `in_first_five`."""
    counts = documents.groupBy("borough").agg(count("*").alias("documents"))
    return mark_first(counts, "borough", REPORT_GROUP_LIMIT, "in_first_five")


def borough_complaint_counts(documents: DataFrame) -> DataFrame:
    """Return the document count and date range for each exact pair of borough and complaint type."""
    return documents.groupBy("borough", "complaint_type").agg(
        count("*").alias("documents"),
        F.min("created_date").alias("first_created"),
        F.max("created_date").alias("last_created"),
    )


def filter_by_boroughs(requests: DataFrame, boroughs: Sequence[str]) -> DataFrame:
    """Return the dates, coordinates and `asked_borough` of requests matching any spelling of the given boroughs.

    The distinct spellings are collected first, reading only the borough column. These exact values
    are then pushed down to the scan, which enables data skipping on a store sorted by borough.
    """
    borough = col("borough")
    matched = first_matching_condition(
        {name: matches_borough(borough, name) for name in boroughs}
    )
    # Filtering on an aggregate tests each spelling once. A filter on the grouping column would test every row.
    spellings = (
        requests.groupBy(borough)
        .agg(F.min(borough).alias("spelling"))
        .select(col("spelling").alias("borough"))
    )
    lookup = dict(
        spellings.select(borough, matched)
        .filter(matched.isNotNull())
        .limit(MAX_LISTED_SPELLINGS + 1)
        .collect()
    )
    predicate = matched.isNotNull()
    if len(lookup) <= MAX_LISTED_SPELLINGS:
        predicate = borough.isin(list(lookup))
        matched = first_matching_condition(
            {
                name: borough.isin([s for s in lookup if lookup[s] == name])
                for name in boroughs
            }
        )
    return requests.filter(predicate).select(
        "unique_key",
        matched.alias("asked_borough"),
        "created_date",
        "closed_date",
        "latitude",
        "longitude",
    )


def layout_summary(requests: DataFrame) -> DataFrame:
    """Return the request count, date range and key range per year and exact borough spelling."""
    return requests.groupBy(year("created_date").alias("created_year"), "borough").agg(
        count("*").alias("requests"),
        F.min("created_date").alias("first_created"),
        F.max("created_date").alias("last_created"),
        F.min("unique_key").alias("min_key"),
        F.max("unique_key").alias("max_key"),
    )
