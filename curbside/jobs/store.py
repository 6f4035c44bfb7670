"""Apply already typed change records to the primary store."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbside.functions.times import in_years
from curbside.operators.ordered import latest_by
from curbside.sources.scratch import staged
from curbside.sources.table import Table
from curbside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def apply_changes(warehouse: Warehouse, changes_df: DataFrame) -> None:
    """Upsert the latest change per key by `load_seq`. Nulls overwrite existing values, and no cleaning is applied."""
    with staged(
        warehouse.spark, latest_by(changes_df, ["unique_key"], "load_seq")
    ) as batch_df:
        warehouse.table("service_requests").upsert(batch_df)


def reload_year(warehouse: Warehouse, changes_df: DataFrame, year: int) -> int:
    """Atomically replace one year of the store with the changes dated in that year. Return the deleted row count."""
    store = warehouse.table("service_requests").pinned()
    rows_deleted = store.read_years([year]).count()
    year_changes_df = changes_df.filter(in_years(col("created_date"), [year]))
    with staged(
        warehouse.spark, latest_by(year_changes_df, ["unique_key"], "load_seq")
    ) as batch_df:
        store.upsert(batch_df, delete_years=[year])
    log.info("Reloaded %d, deleting %d rows", year, rows_deleted)
    return rows_deleted


@contextmanager
def unless_outdated(
    versions: Table, requests_df: DataFrame, version_col: str
) -> Iterator[DataFrame]:
    """Yield the latest row per key by `version_col`, unless `versions` has a newer version from an earlier batch.

    The rows are recorded in `versions` after the `with` block has applied them. Equal versions are
    accepted, so a redelivered batch is reapplied idempotently.
    """
    versions = versions.pinned()
    with staged(
        versions.spark, latest_by(requests_df, ["unique_key"], version_col)
    ) as latest_df:
        stored_versions_df = versions.read_key_range(latest_df).select(
            "unique_key", col(version_col).alias("known")
        )
        stale_keys_df = (
            stored_versions_df.join(latest_df, "unique_key")
            .filter(col("known") > col(version_col))
            .select("unique_key")
        )
        with staged(versions.spark, stale_keys_df) as stale_keys_df:
            current_df = latest_df.join(stale_keys_df, "unique_key", "left_anti")
            yield current_df
            versions.upsert(current_df)
