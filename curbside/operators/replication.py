"""Compute the changes needed to sync requests to the document replica.

Each request is upserted into the document whose `doc_id` matches its key. Replica-only fields are
preserved until the document is deleted.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, struct, when, year

from curbside.functions.times import in_years
from curbside.schemas import DOCUMENTS, REQUEST_COLUMNS


def to_documents(requests: DataFrame) -> DataFrame:
    """Convert requests to the replica schema: keyed by `doc_id`, with coordinates cast to the nearest double."""
    coordinates = {
        name: col(name).cast(DOCUMENTS[name].dataType)
        for name in ("latitude", "longitude")
    }
    return requests.withColumns(coordinates).select(
        col("unique_key").alias("doc_id"), "*"
    )


def compare_with_replica(
    requests: DataFrame, replica: DataFrame, how: str
) -> DataFrame:
    """Convert requests to documents, join each to its `stored` replica version, and classify the `difference`.

    The difference is only_primary, only_replica, changed or same. Replica-only fields are passed through.
    """
    documents = replica.select(
        "doc_id",
        struct(*REQUEST_COLUMNS).alias("stored"),
        *_get_replica_only_columns(replica),
    )
    difference = (
        when(col("stored").isNull(), "only_primary")
        .when(col("unique_key").isNull(), "only_replica")
        .when(struct(*REQUEST_COLUMNS) != col("stored"), "changed")
        .otherwise("same")
    )
    return (
        to_documents(requests)
        .join(documents, "doc_id", how)
        .withColumn("difference", difference)
    )


def column_differs(name: str) -> Column:
    """Check whether a column of a `compare_with_replica` row differs, using null-safe equality."""
    return ~equal_null(name, f"stored.{name}")


def get_documents_to_upsert(requests: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the documents that merging the requests must write, with `is_new` marking inserts."""
    return (
        compare_with_replica(requests, replica, "left")
        .filter(col("difference") != "same")
        .select(*replica.columns, col("stored").isNull().alias("is_new"))
    )


def get_retained_matches(
    incoming: DataFrame, replica: DataFrame, years: Collection[int]
) -> DataFrame:
    """Return the stored documents that still match `incoming` during a sync of `years`, with their new `created_date`.

    Syncing a year first deletes the documents dated in it, and years are synced in ascending order.
    A document is therefore already deleted if it is dated in a synced year no later than its request's.
    Only misdated documents are retained; they are rare, and finding them shuffles only keys and dates.
    """
    doc_date = col("doc_date")
    stored = replica.select(
        "doc_id",
        col("created_date").alias("doc_date"),
        *_get_replica_only_columns(replica),
    )
    return (
        incoming.select("doc_id", "created_date")
        .join(stored.filter(~in_years(doc_date, [min(years)])), "doc_id")
        .filter(~in_years(doc_date, years) | (year(doc_date) > year("created_date")))
        .drop("doc_date")
    )


def build_synced_documents(
    incoming: DataFrame, matches: DataFrame, replica: DataFrame
) -> DataFrame:
    """Return the `incoming` documents with the review notes of their matches from `get_retained_matches`.

    Each document keeps its existing `load_seq` from the replica, even if it was deleted and
    reinserted, so that a change stream can't later revert it to an older version.
    """
    notes = matches.select("doc_id", "review_note").dropna()
    sequences = replica.select("doc_id", "load_seq")
    return incoming.join(notes, "doc_id", "left").join(
        sequences.filter(col("load_seq").isNotNull()), "doc_id", "left"
    )


def filter_newer_changes(changes: DataFrame, replica: DataFrame) -> DataFrame:
    """Filter `changes`, one per key, to those newer than the replica's version, with `is_new` marking inserts.

    A change applies only if its `load_seq` is greater than the one stored with the document, so
    out-of-order and duplicate delivery are safe.
    """
    # The semi-join lets a small batch be broadcast against the replica; the outer join alone could not.
    matches = replica.join(changes, "doc_id", "left_semi")
    return (
        changes.join(
            matches.select("doc_id", "review_note", struct("load_seq").alias("stored")),
            "doc_id",
            "left",
        )
        .filter(
            col("stored.load_seq").isNull() | (col("load_seq") > col("stored.load_seq"))
        )
        .select(*replica.columns, col("stored").isNull().alias("is_new"))
    )


def _get_replica_only_columns(documents: DataFrame) -> list[str]:
    return [
        name for name in documents.columns if name not in ("doc_id", *REQUEST_COLUMNS)
    ]
