"""Continuously reconcile primary and replica row counts, recounting a store only when it changes."""

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from curbside.jobs.reconcile import CHECK_INTERVAL_SECONDS, DEFAULT_SITE, publish
from curbside.operators.reconciliation import MISMATCH_TOLERANCE, with_verdict
from curbside.schemas import DOCUMENTS, REQUESTS
from curbside.sources.warehouse import Warehouse
from curbside.streaming.runner import Pace, parquet_feed, start, ticks

DEFAULT_CHECK_TRIGGER = Pace(CHECK_INTERVAL_SECONDS)

_TABLE_BY_COUNT_COLUMN = {
    "primary_count": "service_requests",
    "replica_count": "replica_requests",
}


def watch_counts(
    warehouse: Warehouse,
    primary_feed: str,
    replica_feed: str,
    pace: Pace = DEFAULT_CHECK_TRIGGER,
    *,
    tolerance: int = MISMATCH_TOLERANCE,
    site: str = DEFAULT_SITE,
) -> StreamingQuery:
    """Append both stores' gauges to `sync_gauges` on every trigger. A failed check doesn't stop the query.

    Until a store is first written, its count is the number of rows received from its feed. After
    that, it comes from the table's current version, which also reflects updates and deletes.
    """
    spark = warehouse.spark

    @lru_cache(len(_TABLE_BY_COUNT_COLUMN))
    def count_rows(table_name: str, _path: str, _version: int) -> int:
        return warehouse.read(table_name).count()

    def process_batch(counts_df: DataFrame, _: int) -> None:
        for column, table_name in _TABLE_BY_COUNT_COLUMN.items():
            if table := warehouse.published(table_name):
                row_count = count_rows(table_name, table.path, table.version().number)
                counts_df = counts_df.withColumn(column, lit(row_count).cast("long"))
        publish(warehouse, with_verdict(counts_df, tolerance), site)

    primary_df = parquet_feed(spark, primary_feed, REQUESTS, pace).select(
        lit("primary_count").alias("side")
    )
    replica_df = parquet_feed(spark, replica_feed, DOCUMENTS, pace).select(
        lit("replica_count")
    )
    stream_df = primary_df.union(replica_df).union(ticks(spark).select(lit("tick")))
    feed_counts_df = stream_df.agg(
        *(
            count_if(col("side") == column).alias(column)
            for column in _TABLE_BY_COUNT_COLUMN
        )
    )
    return start(
        warehouse, "reconcile", feed_counts_df, process_batch, pace, "complete"
    )
