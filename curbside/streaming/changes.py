"""Consume the request change feed. A higher `load_seq` is a later version, regardless of arrival order."""

import logging
import time
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.times import utc_now
from curbside.jobs.store import unless_outdated
from curbside.jobs.sync import count_new_and_updated
from curbside.operators import anomalies
from curbside.operators.ordered import latest_by
from curbside.operators.replication import filter_newer_changes, to_documents
from curbside.schemas import BATCH_TELEMETRY, CHANGES
from curbside.sources.scratch import create_small_df, staged
from curbside.sources.warehouse import Warehouse
from curbside.streaming.runner import CATCH_UP, Pace, parquet_feed, run_id_of, start

log = logging.getLogger(__name__)


def replicate_changes(
    warehouse: Warehouse, feed_path: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Merge changes into the replica. Each document records its last applied change, so the query is stateless."""
    run_id = run_id_of(warehouse, "replicate")

    def process_batch(changes_df: DataFrame, batch_no: int) -> None:
        merge_batch(warehouse, changes_df, run_id, batch_no)

    return start(
        warehouse,
        "replicate",
        parquet_feed(warehouse.spark, feed_path, CHANGES, pace),
        process_batch,
        pace,
    )


def merge_batch(
    warehouse: Warehouse, changes_df: DataFrame, run_id: int, batch_no: int
) -> None:
    """Merge a micro-batch into the replica and record its insert and update counts and duration in `batch_telemetry`.

    The counts are committed with the merge, because replaying an already merged batch would count zero changes.
    """
    spark = warehouse.spark
    start_time = time.monotonic()
    batch_key = f"{run_id}/{batch_no}"
    replica = warehouse.table("replica_requests").pinned()
    telemetry = warehouse.table("batch_telemetry")
    last_batch_key, *counts = (replica.version().bookmark or "").split(" ")
    if last_batch_key != batch_key:
        with (
            staged(
                spark, to_documents(latest_by(changes_df, ["unique_key"], "load_seq"))
            ) as latest_df,
            staged(
                spark,
                filter_newer_changes(latest_df, replica.read_key_range(latest_df)),
            ) as upserts_df,
        ):
            if any(counts := count_new_and_updated(upserts_df)):
                replica.upsert(
                    upserts_df, bookmark=f"{batch_key} {counts[0]} {counts[1]}"
                )
    new_count, updated_count = map(int, counts)
    if telemetry.version().bookmark != batch_key:
        record = {
            "run_id": run_id,
            "batch_no": batch_no,
            "operation": "sync",
            "logged_at": utc_now(),
            "row_count": new_count + updated_count,
            "elapsed_seconds": time.monotonic() - start_time,
            "new_docs": new_count,
            "updated_docs": updated_count,
        }
        telemetry.append(
            create_small_df(spark, [record], BATCH_TELEMETRY), bookmark=batch_key
        )
    log.info(
        "Batch %d: %d new and %d updated documents", batch_no, new_count, updated_count
    )


def track_flags(
    warehouse: Warehouse, feed_path: str, as_of: datetime, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Sync `current_flags` with the rule-based flags for each request's latest version, adding and removing flags.

    Processed versions are tracked in the `flag_versions` table, so the query is stateless.
    """

    def process_batch(changes_df: DataFrame, _: int) -> None:
        versions_df = changes_df.select(*anomalies.DETECTOR_COLUMNS, "load_seq")
        with unless_outdated(
            warehouse.table("flag_versions"), versions_df, "load_seq"
        ) as latest_df:
            flags_df = anomalies.flag(
                latest_df, anomalies.rule_detectors(as_of), "load_seq"
            )
            warehouse.table("current_flags").upsert(flags_df, keys=latest_df)

    return start(
        warehouse,
        "flag_versions",
        parquet_feed(warehouse.spark, feed_path, CHANGES, pace),
        process_batch,
        pace,
    )
