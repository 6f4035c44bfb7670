"""Tests for query plan properties that affect performance on large or skewed data."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_add, when

from curbside.functions.times import timestamp_literal
from curbside.operators import cleaning, csv_lines, ordered, reports, series
from curbside.plans import anomalies, deliveries, monitoring, replica, runs, store
from curbside.schemas import EXPORT_FIELDS, SERIES_KEYS
from tests.building import NOON, make_export_row
from tests.comparing import values

# Maximum (scans, shuffles) allowed for each query.
BUDGETS = {
    deliveries.parse_raw_fields: (1, 0),
    deliveries.clean_requests: (1, 1),
    deliveries.dedup_keep_last: (1, 1),
    deliveries.cleaning_stats: (1, 2),
    store.borough_counts: (1, 2),
    replica.reconcile_by_year: (2, 1),
    replica.reconcile_keys: (2, 2),
    runs.latest_sync: (1, 1),
    anomalies.anomaly_long_open: (1, 0),
    monitoring.counter_rate: (1, 1),
    monitoring.counter_increase: (1, 2),
    monitoring.database_activity: (1, 1),
    monitoring.system_cpu_usage: (1, 3),
    monitoring.alert_episodes: (2, 4),
}


@pytest.fixture
def plan_of(spark, sample_folder, capsys):
    def explain(query) -> str:
        query(spark, sample_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def largest_share(with_settings):
    """Disable AQE and automatic broadcast joins, and return a function measuring the largest partition's share of rows."""
    with_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    def measure_skew(df) -> float:
        partition_sizes = Counter(
            values(df.withColumn("task", spark_partition_id()), "task")
        )
        return max(partition_sizes.values()) / partition_sizes.total()

    return measure_skew


@pytest.fixture
def one_file(spark):
    """Return 200,000 line numbers for one file, in two partitions because Spark would skip every shuffle with only one."""
    return spark.range(0, 200_000, 1, 2).select(
        lit("huge.csv").alias("file_path"), col("id").alias("line_no")
    )


@pytest.mark.parametrize("query", BUDGETS)
def test_plans_stay_within_scan_and_shuffle_budgets(plan_of, query):
    plan, (max_scans, max_shuffles) = plan_of(query), BUDGETS[query]
    operator_counts = Counter(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))
    assert (
        0 < operator_counts["Scan"] <= max_scans
        and operator_counts["Exchange"] <= max_shuffles
    )
    assert not operator_counts.keys() & {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    }


@pytest.mark.parametrize("query", [monitoring.counter_rate, monitoring.alert_episodes])
def test_filters_do_not_recompute_window_bounds(plan_of, query):
    assert plan_of(query).count("array_position") == 2


def test_scans_prune_unused_columns(plan_of):
    assert "ReadSchema: struct<borough:string>" in plan_of(store.borough_counts)
    assert "closed_date" not in plan_of(deliveries.cleaning_stats)
    assert "received_at" not in plan_of(monitoring.counter_rate)


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (replica.window_documents, "LessThan(created_date,2024-01-01T00:00)"),
        (store.recent_requests, "GreaterThanOrEqual(created_date,2024-12-02T00:00)"),
        (anomalies.anomaly_long_open, "IsNull(closed_date)"),
        (store.borough_lookup, "In(borough, [BROOKLYN,"),
        (monitoring.disk_io_rate, "EqualTo(metric,node_disk_read_bytes_total)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, query, condition):
    assert condition in re.search("PushedFilters: .*", plan_of(query)).group()


def test_borough_lookup_returns_same_rows_when_spelling_limit_is_exceeded(
    spark, odd_folder, monkeypatch
):
    expected = values(
        store.borough_lookup(spark, odd_folder), "unique_key", "asked_borough"
    )
    monkeypatch.setattr(reports, "MAX_LISTED_SPELLINGS", 1)
    assert (
        values(store.borough_lookup(spark, odd_folder), "unique_key", "asked_borough")
        == expected
        != []
    )


def test_running_totals_avoid_skew_for_single_group(one_file, largest_share):
    numbered_df = ordered.running_totals(
        one_file, ["file_path"], "line_no", {"row_no": lit(1)}
    )
    assert largest_share(numbered_df.filter("row_no > 0")) < 0.3


def test_rejected_rows_avoid_skew_for_single_key(one_file, largest_share):
    duplicates_df = one_file.withColumns(
        {name: lit(value) for name, value in make_export_row(7).items()}
    )
    assert largest_share(cleaning.get_rejected_rows(duplicates_df)) < 0.3


def test_header_join_avoids_skew_for_single_file(one_file, largest_share):
    lines_df = one_file.withColumn(
        "line_text", when(col("line_no") == 0, ",".join(EXPORT_FIELDS)).otherwise("7")
    )
    assert (
        largest_share(
            csv_lines.parse_raw_rows(lines_df, csv_lines.parse_header_layouts(lines_df))
        )
        < 0.3
    )


def test_counter_windows_avoid_skew_for_single_series(one_file, largest_share):
    columns = {
        "ts": timestamp_add("SECOND", col("line_no") * 15, timestamp_literal(NOON)),
        "value": col("line_no") * 1.0,
    }
    samples_df = one_file.withColumns(dict.fromkeys(SERIES_KEYS, lit("a")) | columns)
    assert largest_share(series.build_counter_windows(samples_df)) < 0.3
