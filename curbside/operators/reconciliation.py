"""Reconcile the primary store with its replica, by row count and by content."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    every,
    least,
    lit,
    max_by,
    when,
    year,
)

from curbside.functions.places import borough_comparison_key
from curbside.functions.times import EPOCH, timestamp_literal
from curbside.operators.replication import compare_with_replica, column_differs
from curbside.schemas import REQUEST_COLUMNS

# The replica may lag by this many rows before a check fails.
MISMATCH_TOLERANCE = 1000
PASSING_VERDICTS = ("in_sync", "tolerated")
GAUGE_JOB = "sync-metrics"


def count_rows_per_table(
    tables: Mapping[str, DataFrame], *group_by: Column | str
) -> DataFrame:
    """Return one row count column per table, per group or as a single row if ungrouped. Avoids a join."""
    tagged = (
        df.select(*group_by, lit(name).alias("counted")) for name, df in tables.items()
    )
    unioned = reduce(DataFrame.unionByName, tagged)
    counts = (count_if(col("counted") == name).alias(name) for name in tables)
    return unioned.groupBy(*unioned.columns[:-1]).agg(*counts)


def count_primary_and_replica(
    requests: DataFrame, replica: DataFrame, *group_by: Column | str
) -> DataFrame:
    """Return `primary_count` and `replica_count` per group, or as a single row if ungrouped."""
    return count_rows_per_table(
        {"primary_count": requests, "replica_count": replica}, *group_by
    )


def count_by_year(requests: DataFrame, replica: DataFrame) -> DataFrame:
    """Count each store's rows per `created_year`, using its own dates. Undated documents get a null year."""
    return count_primary_and_replica(
        requests, replica, year("created_date").alias("created_year")
    )


def with_verdict(counts: DataFrame, tolerance: int = MISMATCH_TOLERANCE) -> DataFrame:
    """Add `mismatch`, `sync_status`, `verdict` and `passed` to pairs of counts. The check fails if either is zero."""
    verdict = (
        when(least("primary_count", "replica_count") == 0, "empty")
        .when(_abs_count_diff() > tolerance, "too_large")
        .when(_abs_count_diff() > 0, "tolerated")
        .otherwise("in_sync")
    )
    return counts.withColumns(
        {
            "mismatch": _abs_count_diff(),
            "sync_status": (_abs_count_diff() == 0).cast("int"),
            "verdict": verdict,
            "passed": verdict.isin(*PASSING_VERDICTS),
        }
    )


def count_by_borough(requests: DataFrame, replica: DataFrame) -> DataFrame:
    """Count each store's rows per normalized borough, labeled with the spelling that sorts first."""
    return (
        count_primary_and_replica(requests, replica, "borough")
        .groupBy(borough_comparison_key(col("borough")))
        .agg(
            F.min("borough").alias("borough"),
            F.sum("primary_count").alias("primary_count"),
            F.sum("replica_count").alias("replica_count"),
        )
        .select(
            "borough",
            "primary_count",
            "replica_count",
            _abs_count_diff().alias("mismatch"),
        )
    )


def to_gauges(check: DataFrame, checked_at: datetime, site: str) -> DataFrame:
    """Convert a `with_verdict` row to the five gauge samples used by the sync dashboards and alerts."""
    gauges = {
        "primary_row_count": col("primary_count"),
        "replica_doc_count": col("replica_count"),
        "sync_mismatch_count": col("mismatch"),
        "sync_status": col("sync_status"),
        "last_check_timestamp": lit((checked_at - EPOCH).total_seconds()),
    }
    return (
        check.select(
            *(value.cast("double").alias(name) for name, value in gauges.items())
        )
        .unpivot([], list(gauges), "metric", "value")
        .select(
            "metric",
            lit(GAUGE_JOB).alias("job"),
            lit(site).alias("instance"),
            lit("").alias("labels"),
            timestamp_literal(checked_at).alias("ts"),
            "value",
            timestamp_literal(checked_at).alias("received_at"),
        )
    )


def get_latest_check(
    gauges: DataFrame, tolerance: int = MISMATCH_TOLERANCE
) -> DataFrame:
    """Return each site's latest published counts as a `with_verdict` row. This is the inverse of `to_gauges`."""

    def latest(metric: str) -> Column:
        return max_by("value", when(col("metric") == metric, col("ts"))).cast("long")

    counts = latest("primary_row_count").alias("primary_count"), latest(
        "replica_doc_count"
    ).alias("replica_count")
    return with_verdict(gauges.groupBy("instance").agg(*counts), tolerance)


def find_mismatched_keys(requests: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the keys that differ between the stores: only_primary, only_replica, or changed with `changed_fields`."""
    changed_fields = concat_ws(
        ",", *(when(column_differs(name), name) for name in REQUEST_COLUMNS)
    )
    return (
        compare_with_replica(requests, replica, "full")
        .filter(col("difference") != "same")
        .select(
            col("doc_id").alias("unique_key"),
            "difference",
            when(col("difference") == "changed", changed_fields).alias(
                "changed_fields"
            ),
        )
    )


def summarize_drift_by_year(requests: DataFrame, replica: DataFrame) -> DataFrame:
    """Count the keys per year that are identical, changed, or in only one store. Equal row counts can hide drift."""
    return (
        compare_with_replica(requests, replica, "full")
        .groupBy(
            year(coalesce("created_date", "stored.created_date")).alias("created_year")
        )
        .agg(
            _count_by_difference("same").alias("same_rows"),
            _count_by_difference("changed").alias("changed_rows"),
            _count_by_difference("only_primary").alias("only_primary"),
            _count_by_difference("only_replica").alias("only_replica"),
            every(col("difference") == "same").alias("in_sync"),
        )
    )


def count_merge_outcomes(requests: DataFrame, replica: DataFrame) -> DataFrame:
    """Count the documents per year that merging all requests would insert, update or leave unchanged."""
    return (
        compare_with_replica(requests, replica, "left")
        .groupBy(year("created_date").alias("created_year"))
        .agg(
            _count_by_difference("only_primary").alias("new_docs"),
            _count_by_difference("changed").alias("updated_docs"),
            _count_by_difference("same").alias("unchanged_docs"),
        )
        .withColumn("rows_synced", col("new_docs") + col("updated_docs"))
    )


def _count_by_difference(difference: str) -> Column:
    return count_if(col("difference") == difference)


def _abs_count_diff() -> Column:
    return F.abs(col("primary_count") - col("replica_count"))
