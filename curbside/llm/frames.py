"""Column and DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    crc32,
    explode,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    translate,
    xxhash64,
)

from curbside.session import ship_library
from curbside.sources.scratch import staged

Stage = Callable[[DataFrame], DataFrame]

# In Spark regular expressions, whitespace is the space character plus ASCII tab through carriage return.
SPACE, NON_SPACE = r"\s", r"\S"
MAX_LONG = 2**63 - 1
MAX_FILTER_WORDS = 1 << 20

_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark SQL settings within a `with` block and restore the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def workspace(spark: SparkSession, **parquet_options: str) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame on shared storage until the `with` block exits.

    Staged data survives executor loss, so its upstream shuffle files are cleaned up immediately.
    """
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            with session_settings(spark, _SHUFFLE_CLEANUP_CONFIG):
                return stack.enter_context(staged(spark, df, **parquet_options))

        yield stage


@contextmanager
def cached_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist a DataFrame on executor disks and unpersist it when the `with` block exits.

    Caching copies arrays whole, whereas Parquet encodes each element. Partitions on a lost executor
    are recomputed, so all of the DataFrame's inputs must outlive the block.
    """
    df.persist(StorageLevel.DISK_ONLY)
    try:
        yield df
    finally:
        df.unpersist(blocking=True)


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply `mapInArrow` after shipping this library to the executors so that `func` can use it."""
    ship_library(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def membership_filter(values: DataFrame, stage: Stage) -> Callable[[Column], Column]:
    """Build a single-hash Bloom filter predicate from a one-column DataFrame, to prefilter the large side of a join.

    There are no false negatives. The bitmap is capped at `MAX_FILTER_WORDS` longs, so the false positive
    rate rises for very large inputs.
    """
    num_words = min(values.count() // 2 + 1, MAX_FILTER_WORDS)

    def locate_bit(value: Column) -> tuple[Column, Column]:
        hashed = xxhash64(value)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), shiftrightunsigned(hashed, 58).cast("int")
        )
        return pmod(hashed, num_words).cast("int"), bit_mask

    bits_df = values.select(*locate_bit(values[0])).union(
        values.sparkSession.range(num_words).select("id", lit(0))
    )
    words_df = (
        bits_df.toDF("word", "bit").groupBy("word").agg(bit_or("bit").alias("bits"))
    )
    bitmap_df = stage(
        words_df.agg(
            sort_array(collect_list(struct("word", "bits")))["bits"].alias("bitmap")
        )
    )

    def might_contain(value: Column) -> Column:
        word_index, bit_mask = locate_bit(value)
        return get(bitmap_df.scalar(), word_index).bitwiseAND(bit_mask) != 0

    return might_contain


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once no matter how often `body` references it."""
    return transform(array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a select expression so the optimizer can't inline it into downstream filters and projections."""
    return explode(array(value))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(identifier: Column, fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of the stringified identifier, modulo `folds`, equals `fold`. False for nulls."""
    return (crc32(identifier.cast("string")) % folds).eqNullSafe(fold)


def document_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Sorts by `doc_id`, nulls last."""
    return struct(
        coalesce(col("doc_id").cast("long"), lit(MAX_LONG)).alias("id"),
        xxhash64("text").alias("content"),
    )


def pack_rows(docs_df: DataFrame, *columns: Column) -> DataFrame:
    """Select `columns` alongside the input columns, which are nested in a `row` struct to avoid name collisions."""
    return docs_df.select(struct("*").alias("row"), *columns)


def unpack_rows(packed_df: DataFrame, text: Column | None = None) -> DataFrame:
    """Restore the columns nested by `pack_rows`, optionally replacing `text`."""
    if text is not None:
        packed_df = packed_df.select(col("row").withField("text", text).alias("row"))
    return packed_df.select("row.*")
