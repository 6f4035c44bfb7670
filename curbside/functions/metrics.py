"""Column expressions for metric samples.

`times` and `values` are time-ordered arrays of the samples of one series in one window. Times are in microseconds.
"""

import operator
import re
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    concat,
    get,
    least,
    lit,
    regexp_extract,
    size,
    sort_array,
    try_element_at,
    when,
    zip_with,
)

from curbside.functions.times import MICROS_PER_SECOND, duration_to_micros

# Counters that don't follow the _total suffix convention.
OTHER_COUNTERS = ("mysql_global_status_queries", "mysql_global_status_slow_queries")


def is_counter(metric: Column) -> Column:
    """Check whether a metric is a counter (monotonic except for resets). All other metrics are gauges."""
    return metric.endswith("_total") | metric.isin(*OTHER_COUNTERS)


def has_label(labels: Column, name: str, value: str) -> Column:
    """Check whether a label string like `cpu="0",mode="idle"` contains an exact name and value match."""
    return concat(lit(","), labels, lit(",")).contains(f',{name}="{value}",')


def label_value(labels: Column, name: str) -> Column:
    """Extract a label's value from a label string, or return an empty string if the label is absent."""
    return regexp_extract(labels, rf'(?s)(?:^|,){re.escape(name)}="(.*?)"(?:,|\z)', 1)


def rise(before: Column, after: Column) -> Column:
    """Compute a counter's increase between two samples, treating a decrease as a reset to zero."""
    return when(after < before, after).otherwise(after - before)


def last_element(items: Column) -> Column:
    """Return the last element of an array of sample times or values."""
    return try_element_at(items, lit(-1))


def increase(values: Column) -> Column:
    """Compute a counter's total increase. In the common case of no resets, this is last minus first."""
    reset_adjusted_sum = aggregate(
        _map_adjacent_pairs(values, rise), lit(0.0), operator.add
    )
    return when(
        _is_non_decreasing(values), last_element(values) - get(values, 0)
    ).otherwise(reset_adjusted_sum)


def resets(values: Column) -> Column:
    """Count the counter resets in a window."""
    decreases = array_remove(
        _map_adjacent_pairs(values, lambda before, after: after < before), False
    )
    return when(_is_non_decreasing(values), 0).otherwise(size(decreases))


def rate(values: Column, window_size: timedelta) -> Column:
    """Compute the per-second rate: the observed increase divided by the full window duration."""
    return increase(values) / window_size.total_seconds()


def instant_rate(times: Column, values: Column) -> Column:
    """Compute the per-second rate between a window's last two samples."""
    elapsed_seconds = (
        last_element(times) - _second_to_last_element(times)
    ) / MICROS_PER_SECOND
    return rise(_second_to_last_element(values), last_element(values)) / elapsed_seconds


def ends_with_reset(values: Column) -> Column:
    """Check whether the counter reset between a window's last two samples."""
    return last_element(values) < _second_to_last_element(values)


def extrapolated_rate(
    times: Column, values: Column, window_end: Column, window_size: timedelta
) -> Column:
    """Compute `rate`, extrapolated from the first and last samples to the window boundaries.

    A gap of 1.1 sample intervals or more to a boundary means the series starts or ends inside the window,
    so that side is extended by only half an interval. A counter is never extrapolated back below zero.
    """
    total_increase = increase(values)
    first_value = get(values, 0)
    first_time = get(times, 0)
    sampled_span = last_element(times) - first_time
    num_intervals = size(times) - 1

    def limit_extrapolation(gap: Column) -> Column:
        return when(
            10 * gap * num_intervals >= 11 * sampled_span,
            sampled_span / num_intervals / 2,
        ).otherwise(gap)

    duration_to_zero = when(
        (total_increase > 0) & (first_value >= 0),
        sampled_span * first_value / total_increase,
    )
    start_extension = least(
        limit_extrapolation(
            first_time - (window_end - duration_to_micros(window_size))
        ),
        duration_to_zero,
    )
    end_extension = limit_extrapolation(window_end - last_element(times))
    return (
        total_increase
        / window_size.total_seconds()
        * ((sampled_span + start_extension + end_extension) / sampled_span)
    )


def _second_to_last_element(items: Column) -> Column:
    return try_element_at(items, lit(-2))


def _is_non_decreasing(values: Column) -> Column:
    return values == sort_array(values)


def _map_adjacent_pairs(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    num_pairs = size(values) - 1
    return zip_with(
        F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), combine
    )
