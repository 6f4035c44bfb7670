"""Distributed reader for CSV files with multiline quoted fields, avoiding whole-file reads.

Whether a line ends inside quotes depends only on its text and its initial quote state. Each line
is therefore a state transition described by two flags: `opens` (ends inside quotes if it starts
outside) and `stays` (ends inside quotes if it starts inside). Composing the transitions, first
within each file block and then across blocks, gives the quote state of every line. Only the lines
of multiline records are grouped and reassembled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    trim,
    when,
)

from curbside.functions.csv_text import ends_inside_quotes
from curbside.operators.ordered import running_totals
from curbside.sources.scratch import materialize


def find_multiline_files(spark: SparkSession, paths: Sequence[str]) -> set[str]:
    """Return the URIs of files that contain at least one multiline record."""
    unclosed_quotes_df = spark.read.text(list(paths), recursiveFileLookup=True).filter(
        ends_inside_quotes(col("value"))
    )
    return {
        uri
        for (uri,) in unclosed_quotes_df.select("_metadata.file_path")
        .distinct()
        .collect()
    }


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the `text` of each record after the header, with its file `uri` and the per-file sort key `place`."""
    text = col("text")
    opens = col("opens")
    stays = col("stays")
    block_window = Window.partitionBy("uri", "block").orderBy("row")
    file_window = Window.partitionBy("uri").orderBy("block")
    lines_df = spark.read.text(
        list(paths), lineSep="\n", recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
        col("value").alias("text"),
        ends_inside_quotes(col("value")).alias("opens"),
        ends_inside_quotes(concat(lit('"'), "value")).alias("stays"),
    )
    prev_transition = struct(
        lag(opens, 1, False).over(block_window), lag(stays, 1, True).over(block_window)
    )
    window_columns = {
        "place": col("block") + row_number().over(block_window) - 1,
        "before": prev_transition,
    }
    lines_df = materialize(
        _compose_transitions(lines_df, block_window).withColumns(window_columns)
    )

    blocks_df = lines_df.groupBy("uri", "block").agg(
        *(max_by(name, "row").alias(name) for name in ("opens", "stays"))
    )
    initial_states_df = _compose_transitions(blocks_df, file_window).select(
        "uri", "block", lag(opens, 1, False).over(file_window).alias("inside")
    )
    starts_in_quotes = when(col("inside"), col("before.col2")).otherwise(
        col("before.col1")
    )
    ends_in_quotes = when(col("inside"), stays).otherwise(opens)
    lines_df = lines_df.join(materialize(initial_states_df), ["uri", "block"])

    fragments_df = running_totals(
        lines_df.filter(starts_in_quotes | ends_in_quotes),
        ["uri"],
        "place",
        {"record": (~starts_in_quotes).cast("long")},
    )
    record_text = array_join(
        sort_array(collect_list(struct("place", text)))["text"], "\n"
    )
    multiline_df = (
        fragments_df.groupBy("uri", "record")
        .agg(F.min("place"), record_text)
        .drop("record")
    )
    records_df = (
        lines_df.filter(~starts_in_quotes & ~ends_in_quotes)
        .select("uri", "place", text)
        .union(multiline_df)
    )
    return records_df.withColumn("text", regexp_replace(text, r"\r\z", "")).filter(
        _is_data_record(text)
    )


def _compose_transitions(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose transitions cumulatively over `window`. Each one preserves, toggles or overwrites the quote state."""
    opens = col("opens")
    stays = col("stays")
    flips = col("flips")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_reset = last(
        when(opens == stays, opens.cast("int") + flips), ignorenulls=True
    ).over(cumulative_window)
    initial_states = {"opens": lit(0), "stays": lit(1)}
    final_states = {
        name: (coalesce(last_reset, state) + flips) % 2 == 1
        for name, state in initial_states.items()
    }
    return (
        transitions_df.withColumn(
            "flips", count_if(opens & ~stays).over(cumulative_window)
        )
        .withColumns(final_states)
        .drop("flips")
    )


def _is_data_record(text: Column) -> Column:
    line_ending_error = concat(
        "uri", lit(" has quoted line breaks, so its lines must end in a line feed")
    )
    header_check = when(
        text.contains("\r") & (regexp_count(text, lit("\n")) == 0),
        raise_error(line_ending_error),
    )
    return when(col("place") == 0, header_check).otherwise(trim(text) != "")
