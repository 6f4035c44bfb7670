"""Order-dependent operators that stay parallel on skewed data.

A window partitioned only by the group keys would send an entire large group to one task. These
operators either aggregate, which reduces each group before the shuffle, or split each group into
blocks of positions, process each block, and then combine the results using one or two rows per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from curbside.functions.numbers import floor_to

BLOCK_SIZE = 4096


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the highest `order_by` per key, optionally with the key's row count. Supports streaming."""
    value_columns = [name for name in df.columns if name not in keys]
    count_columns = [count_as] if count_as else []
    return (
        df.groupBy(*keys)
        .agg(
            max_by(struct(*value_columns), order_by).alias("latest"),
            *(count("*").alias(name) for name in count_columns),
        )
        .select(
            *(name if name in keys else f"latest.{name}" for name in df.columns),
            *count_columns,
        )
    )


def mark_first(df: DataFrame, column: str, limit: int, flag: str) -> DataFrame:
    """Add `flag`, true for the first `limit` rows ordered by `column` with nulls last. `column` must be unique."""
    # Joining on the whole row makes both sides require the same columns, so Spark computes `df` only once.
    row = struct(*df.columns)
    first_rows = df.orderBy(asc_nulls_last(column)).limit(limit).select(row.alias(flag))
    return df.join(broadcast(first_rows), row == col(flag), "left").withColumn(
        flag, col(flag).isNotNull()
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    amounts: Mapping[str, Column],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add a running total for each entry of `amounts`, ordered by `position`, an integer unique within its group."""
    df = df.withColumns(
        {"block": floor_to(col(position).cast("long"), block_size), **amounts}
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        df.groupBy("block", *keys)
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            "block",
            *keys,
            *(
                F.sum(name).over(preceding_blocks).alias(f"carried_{name}")
                for name in amounts
            ),
        )
    )
    block_window = (
        Window.partitionBy("block", *keys)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(name).over(block_window) + zeroifnull(f"carried_{name}")
        for name in amounts
    }
    return (
        df.join(block_offsets, ["block", *keys])
        .withColumns(totals)
        .select(*df.columns)
        .drop("block")
    )


def overlapping_blocks(
    df: DataFrame, position: str, block_size: int, *, before: int, after: int = 0
) -> DataFrame:
    """Add `block`, the start of a range of `block_size` positions, duplicating boundary rows into adjacent blocks.

    Each block also contains the `before` preceding and `after` following positions, so a window
    partitioned by block has the lookback and lookahead that a window over the whole group would need.
    """
    first = floor_to(col(position) - after, block_size)
    last = floor_to(col(position) + before, block_size)
    return df.withColumn(
        "block", explode(sequence(first, last, lit(block_size).cast("long")))
    )


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return `first`, `last` and the `peak` of `value` for each maximal run of consecutive positions in a group."""
    block = col("block")
    first = col("first")
    last = col("last")
    block_window = Window.partitionBy("block", *keys).orderBy(position)
    partial_runs = (
        df.withColumn("block", floor_to(col(position), block_size))
        .withColumn("run", col(position) - row_number().over(block_window))
        .groupBy("block", *keys, "run")
        .agg(
            F.min(position).alias("first"),
            F.max(position).alias("last"),
            F.max(value).alias("peak"),
        )
    )
    # Only runs that touch a block boundary can continue in another block. They share a null scope to be merged.
    at_boundary = (first == block) | (last == block + (block_size - 1))
    scope_window = Window.partitionBy("scope", *keys).orderBy("first")
    return (
        partial_runs.withColumn("scope", when(~at_boundary, block))
        .withColumn("run", last - F.sum(last - first + 1).over(scope_window))
        .groupBy("scope", *keys, "run")
        .agg(
            F.min(first).alias("first"),
            F.max(last).alias("last"),
            F.max("peak").alias("peak"),
        )
        .drop("scope", "run")
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], position: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return `first` and `last` for each maximal run of missing positions after a group's first row.

    The gap after a group's final row is open-ended and has a null `last`.
    """
    current = col(position)
    following = col("following")
    block_window = Window.partitionBy("block", *keys).orderBy(position)
    neighbours = df.select(
        *keys, position, floor_to(current, block_size).alias("block")
    ).withColumns(
        {
            "preceding": lag(current).over(block_window),
            "following": lead(current).over(block_window),
        }
    )
    # The successor of a block's last row is the first row of the group's next block.
    at_boundary = col("preceding").isNull() | following.isNull()
    scope_window = Window.partitionBy(when(~at_boundary, col("block")), *keys).orderBy(
        position
    )
    return (
        neighbours.filter(at_boundary | (following > current + 1))
        .withColumn("following", coalesce(following, lead(current).over(scope_window)))
        .filter(following.isNull() | (following > current + 1))
        .select(*keys, (current + 1).alias("first"), (following - 1).alias("last"))
    )
