"""Time-series operators over monitoring samples.

Throughout, duplicate samples count once and non-finite values are ignored. No operator sends a
whole series to one task. Each series is split into time blocks, and a block's samples are
collected into one row before the shuffle, so the long series key is shuffled once per block and
duplicates aren't shuffled at all. Sliding windows are then array slices of a block.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    concat,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
    zeroifnull,
)

from curbside.functions import metrics
from curbside.functions.numbers import ceil_to, is_finite
from curbside.functions.times import (
    MINUTE,
    from_micros,
    interval_text,
    duration_to_micros,
    to_micros,
)
from curbside.schemas import SERIES_KEYS

SCRAPE_INTERVAL = timedelta(seconds=15)

# Lookback window for rates, and how long a gauge's last sample is valid before it becomes stale.
LOOKBACK = timedelta(minutes=5)

# Block length in windows. For five-minute windows that is an hour, or 240 samples.
WINDOWS_PER_BLOCK = 12


def get_latest_timestamp(samples: DataFrame) -> Column:
    """Return the latest `ts` across all samples, including invalid ones, as a scalar subquery."""
    return samples.agg(F.max("ts")).scalar()


def get_valid_samples(samples: DataFrame) -> DataFrame:
    """Keep samples with a timestamp and a finite value. Add `event_time`, `ts` as a timezone-independent instant."""
    time, value = col("ts"), col("value")
    # No nulls remain, but marking these columns non-nullable lets Spark sort arrays of them without boxing.
    non_nullable = {
        "event_time": timestamp_micros(zeroifnull(to_micros(time))),
        "value": zeroifnull(value),
    }
    return samples.filter(time.isNotNull() & is_finite(value)).withColumns(non_nullable)


def get_latest_values(samples: DataFrame) -> DataFrame:
    """Return `last_ts` and `last_value` for each series, regardless of age. Supports streaming."""
    last_ts = F.max("ts").alias("last_ts")
    last_value = max_by("value", "ts").alias("last_value")
    return get_valid_samples(samples).groupBy(*SERIES_KEYS).agg(last_ts, last_value)


def get_current_values(samples: DataFrame) -> DataFrame:
    """Return `get_latest_values` with `is_current`, true for series seen within `LOOKBACK` of the latest sample."""
    return get_latest_values(samples).withColumn(
        "is_current", col("last_ts") > get_latest_timestamp(samples) - LOOKBACK
    )


def group_into_blocks(
    valid_samples: DataFrame, duration: timedelta, overlap: timedelta = timedelta(0)
) -> DataFrame:
    """Collect the output of `get_valid_samples` into `times` and `values` arrays per series and time block.

    Each block covers [`block_start`, `block_end`) and also includes the samples from the preceding
    `overlap`, for windows that start before the block.
    """
    block = window(
        "event_time",
        *map(interval_text, (duration + overlap, duration, -overlap % duration)),
    )
    points = sort_array(
        collect_set(struct(unix_micros("event_time").alias("time"), "value"))
    )
    end = unix_micros("window.end")
    return (
        valid_samples.groupBy(block, *SERIES_KEYS)
        .agg(points.alias("points"))
        .select(
            *SERIES_KEYS,
            (end - duration_to_micros(duration)).alias("block_start"),
            end.alias("block_end"),
            col("points.time").alias("times"),
            col("points.value").alias("values"),
        )
    )


def to_sliding_windows(
    blocks: DataFrame, step: timedelta, span_micros: Column
) -> DataFrame:
    """Slice the output of `group_into_blocks` into non-empty windows (t - span, t], for each multiple t of `step`.

    t is returned as `eval_time` and, in microseconds, as `tick`. `times` and `values` are sliced to
    the window, and `samples` is its sample count.

    Window boundaries are found with a compiled array search instead of an interpreted filter: a
    marker for the instant just after each boundary is sorted into the sample times. A marker's
    position, minus the number of preceding markers, is the position of the first sample after that boundary.
    """
    times = col("times")
    tick = col("tick")
    first = col("first_tick")
    last = col("last_tick")
    start_offset = 1 - span_micros
    end_offset = lit(1)

    def generate_ticks(offset: Column) -> Column:
        return when(
            first <= last,
            sequence(first + offset, last + offset, lit(duration_to_micros(step))),
        )

    def find_boundary_position(array_column: str, offset: Column) -> Column:
        return array_position(array_column, tick + offset) - col("tick_no")

    slices = struct(
        *(F.slice(name, "opening", "size").alias(name) for name in ("times", "values"))
    )
    # Unlike a filter, `inline` also prevents later filters from being pushed down to the rows that hold whole blocks.
    non_empty_slices = inline(when(col("size") > 0, array(slices)))
    return (
        blocks.withColumn(
            "first_tick",
            ceil_to(greatest("block_start", get(times, 0)), duration_to_micros(step)),
        )
        .withColumn(
            "last_tick",
            least("block_end", metrics.last_element(times) + span_micros) - 1,
        )
        .withColumn(
            "with_starts", sort_array(concat(times, generate_ticks(start_offset)))
        )
        .withColumn("with_ends", sort_array(concat(times, generate_ticks(end_offset))))
        .select("*", posexplode(generate_ticks(lit(0))).alias("tick_no", "tick"))
        .withColumn("opening", find_boundary_position("with_starts", start_offset))
        .withColumn(
            "size", find_boundary_position("with_ends", end_offset) - col("opening")
        )
        .select(*blocks.drop("times", "values").columns, tick, non_empty_slices)
        .withColumns(
            {"samples": size(times).cast("long"), "eval_time": from_micros(tick)}
        )
    )


def build_counter_windows(
    samples: DataFrame, step: timedelta = MINUTE, span: timedelta = LOOKBACK
) -> DataFrame:
    """Return the windows from `to_sliding_windows` with at least two samples, the minimum needed for a rate."""
    blocks = group_into_blocks(
        get_valid_samples(samples), WINDOWS_PER_BLOCK * span, span
    )
    return to_sliding_windows(blocks, step, lit(duration_to_micros(span))).filter(
        col("samples") >= 2
    )


def compute_hourly_increase(samples: DataFrame) -> DataFrame:
    """Compute `samples`, `increase` and `resets` per counter series and clock hour.

    Increases within each hour are summed first. The increase between hours is then added from the
    hourly aggregates, so gaps of any length are handled.
    """
    values = col("values")
    first_value = col("opening")
    prev_value = col("before")
    hourly = group_into_blocks(get_valid_samples(samples), timedelta(hours=1)).select(
        *SERIES_KEYS,
        from_micros(col("block_start")).alias("hour_start"),
        size(values).cast("long").alias("samples"),
        metrics.increase(values).alias("increase"),
        metrics.resets(values).cast("long").alias("resets"),
        get(values, 0).alias("opening"),
        metrics.last_element(values).alias("closing"),
    )
    return hourly.withColumn(
        "before",
        lag("closing").over(Window.partitionBy(*SERIES_KEYS).orderBy("hour_start")),
    ).select(
        *SERIES_KEYS,
        "hour_start",
        "samples",
        (col("increase") + zeroifnull(metrics.rise(prev_value, first_value))).alias(
            "increase"
        ),
        (col("resets") + when(first_value < prev_value, 1).otherwise(0)).alias(
            "resets"
        ),
    )
