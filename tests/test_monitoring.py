"""Tests for metric windows, signals, alert rules and the jobs that persist their results."""

import json
import math
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from curbside.functions import metrics
from curbside.functions.times import duration_to_micros
from curbside.jobs import monitoring
from curbside.operators import series
from curbside.schemas import ALERT_VALUES, SAMPLES
from curbside.sources.scratch import create_small_df
from tests.building import NOON, minutes_after_noon, sample
from tests.comparing import values

PRE_EPOCH_OFFSET_SECONDS = (datetime(1969, 12, 31, 23) - NOON).total_seconds()


@pytest.mark.parametrize(
    ("step", "span", "length"),
    [(60, 300, 3600), (15, 40, 100), (60, 20, 45), (10, 200, 30)],
)
@pytest.mark.parametrize("origin", [0, PRE_EPOCH_OFFSET_SECONDS])
def test_sliding_windows_do_not_depend_on_block_boundaries(
    spark, step, span, length, origin
):
    offsets = sorted(Random(step).sample(range(0, 7200, 5), 150))
    rows = [sample("up", origin + offset, offset) for offset in offsets * 2] + [
        sample("up", origin + 1, math.nan)
    ]
    overlap = timedelta(seconds=span)
    blocks_df = series.group_into_blocks(
        series.get_valid_samples(create_small_df(spark, rows, SAMPLES)),
        timedelta(seconds=length),
        overlap,
    )
    windows_df = series.to_sliding_windows(
        blocks_df, timedelta(seconds=step), lit(duration_to_micros(overlap))
    )
    assert values(windows_df, "eval_time", "values") == [
        (NOON + timedelta(seconds=origin + window_end), window_values)
        for window_end in range(0, 7200 + span, step)
        if (
            window_values := [
                offset for offset in offsets if window_end - span < offset <= window_end
            ]
        )
    ]


def test_extrapolated_rate_matches_slope_of_linear_counter(spark):
    rows = [
        sample("a_total", offset, 1000 + 2 * offset) for offset in range(7, 900, 15)
    ]
    samples_df = create_small_df(spark, rows, SAMPLES)
    rate = metrics.extrapolated_rate(
        col("times"), col("values"), col("tick"), series.LOOKBACK
    )
    full_windows_df = (
        series.build_counter_windows(samples_df)
        .filter("samples = 20")
        .withColumn("rate", rate)
    )
    assert values(full_windows_df, "rate") == pytest.approx([2] * 11)


def test_dashboard_refresh_overwrites_panels_with_requested_range(warehouse_with):
    warehouse = warehouse_with(
        metric_samples=[sample("sync_mismatch_count", 60 * n, n) for n in range(30)]
    )
    monitoring.refresh_dashboard(warehouse)
    assert warehouse.read("panels").count() == 60
    monitoring.refresh_dashboard(
        warehouse, end=minutes_after_noon(3), length=timedelta(seconds=30)
    )
    assert values(warehouse.read("panels"), "panel_id", "eval_time", "panel_value") == [
        (9, minutes_after_noon(3) - timedelta(seconds=15), 2),
        (9, minutes_after_noon(3), 3),
    ]
