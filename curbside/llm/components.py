"""Distributed connected components for graphs too large for a single machine.

Each iteration links every node to the smallest neighbour of its parent (the large-star step of
Kiveris et al., 2014), then contracts the edges within each task into stars. The number of iterations
is logarithmic in the length of the longest chain. A star's root is only used as an aggregation key or
on the unique side of a join, so a very large component is never shuffled into a single partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from curbside.llm.frames import Stage, map_batches

EDGE_SCHEMA = "node long, parent long"
ROWS_PER_BATCH = 1 << 18


class UnionFind:
    """Union-find over the values of an array, addressed by array index."""

    def __init__(self, values: np.ndarray):
        self._values, self._nodes = np.unique(values, return_inverse=True)
        self._roots = np.arange(len(self._values))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the values at indices `left` pairwise with those at indices `right`."""
        left = self._roots[self._nodes[left]]
        right = self._roots[self._nodes[right]]
        while (is_disjoint := left != right).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            left = self._roots[left]
            right = self._roots[right]

    def stars(self) -> pa.RecordBatch:
        """Return an edge from each non-root value to its root, the smallest value in its set."""
        root_values = self._values[self._roots]
        has_parent = root_values != self._values
        return pa.record_batch(
            {"node": self._values[has_parent], "parent": root_values[has_parent]}
        )


def rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch two long columns, sorted by the first, into bounded chunks without splitting a group."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if buffer.shape[1] >= ROWS_PER_BATCH:
            complete_groups, buffer = np.hsplit(
                buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
            )
            yield complete_groups
    yield buffer


def connected_components(edges_df: DataFrame, stage: Stage) -> DataFrame:
    """Return an edge from each node to the smallest node in its connected component.

    Input edges must point from a `node` to a smaller `parent`. A component's smallest node has no output row.
    """
    edges_df = stage(edges_df)
    while not _is_star_forest(edges_df):
        grandparents_df = edges_df.groupBy(col("node").alias("parent")).agg(
            F.min(edges_df.parent).alias("above")
        )
        relinked_df = edges_df.join(stage(grandparents_df), "parent", "left").select(
            "node", coalesce("above", "parent")
        )
        edges_df = stage(
            map_batches(
                relinked_df.repartition("node").sortWithinPartitions("node"),
                _contract_edges,
                EDGE_SCHEMA,
            )
        )
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("parent", "node")).alias("has_parent", "end")
    )
    return (
        endpoints_df.groupBy("end")
        .agg((F.max("has_parent") * count("*")).alias("links"))
        .filter("links > 1")
        .isEmpty()
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for endpoints in rebatch_by_group(batches):
        union_find = UnionFind(endpoints.ravel())
        union_find.link(*np.arange(endpoints.size).reshape(endpoints.shape))
        yield union_find.stars()
