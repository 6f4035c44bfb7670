"""Exact top-k inner product search using the no-random-access (NRA) algorithm of Fagin, Lotem and Naor (2003).

Each dimension has a list of the candidates sorted by descending component magnitude, and the lists
are scanned in lockstep. A candidate's components seen so far, together with the magnitudes of the
next entries, give lower and upper bounds on its score. A query terminates once no candidate outside
its top k has an upper bound reaching the k-th lower bound. Final scores are computed only for the top k.

Candidates are hash-partitioned into tiles and queries into blocks. Each block-tile pair is a bounded
unit of work, and the local top-k results are merged per query.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from curbside.llm.frames import MAX_LONG
from curbside.session import ship_library

QUERIES_PER_PASS = 64

_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component to floor(scale * x). Return null if the vector or any component is null or not finite."""
    is_finite = forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    tile_size: int = 8192,
    block_size: int = 8192,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. Ties are broken by the smaller id. Rows with
    a null id, vector or component are ignored, and shorter vectors are zero-padded. Duplicate
    candidates are ranked separately, while queries with the same id share one ranking. Scores are
    exact, except that they are clipped to the range of a long.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _filter_valid_vectors(queries).distinct()
    candidates = _filter_valid_vectors(candidates)
    n_blocks = max(math.ceil(queries.count() / block_size), 1)
    n_tiles = max(math.ceil(candidates.count() / tile_size), 1)
    n_partitions = min(
        n_blocks * n_tiles, 100 * queries.sparkSession.sparkContext.defaultParallelism
    )

    def replicate_and_group(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        replica_id = explode(sequence(lit(0).cast("long"), lit(n_replicas - 1)))
        replicas = df.select(
            "*",
            pmod(xxhash64("vec_id"), n_buckets).alias(bucket_col),
            replica_id.alias(replica_col),
        )
        return replicas.repartition(n_partitions, "block", "tile").groupBy(
            "block", "tile"
        )

    def search(block: pa.Table, tile: pa.Table) -> pa.Table:
        return _search_tile(block, tile, k, skip_own_id)

    cogrouped = replicate_and_group(
        queries, "block", n_blocks, "tile", n_tiles
    ).cogroup(replicate_and_group(candidates, "tile", n_tiles, "block", n_blocks))
    ship_library(queries.sparkSession.sparkContext)
    local_top_k = cogrouped.applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class SortedLists:
    """A tile's candidates as one list per dimension, sorted by descending component magnitude.

    Candidates are identified by row index, and ties are broken by the lower index. The bounds encode
    this tie-break by scaling scores by the number of rows and subtracting the row index.
    """

    def __init__(self, vectors: np.ndarray):
        self._shape = vectors.shape
        self._rows = np.argsort(-np.abs(vectors), axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0) * len(vectors)

    def best(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` row indices, unordered, and the scan depth needed to find them."""
        n_rows, n_dims = self._shape
        k = min(k, n_rows)
        top_rows = np.empty((len(queries), k), np.int64)
        depths = np.empty(len(queries), np.int64)
        seen_values = np.zeros(self._shape, self._values.dtype)
        is_unseen = np.ones(self._shape, bool)
        active_queries = np.arange(len(queries))
        candidates = np.arange(n_rows)
        depth = 0
        while len(active_queries):
            entries = slice(depth, depth := n_rows - (n_rows - depth) // 4)
            seen_values[self._rows[entries], np.arange(n_dims)] = self._values[entries]
            is_unseen[self._rows[entries], np.arange(n_dims)] = False
            max_unseen = np.abs(self._values[depth]) if depth < n_rows else 0

            partial_scores = (
                queries[active_queries] @ seen_values[candidates].T - candidates
            )
            max_error = (np.abs(queries[active_queries]) * max_unseen) @ is_unseen[
                candidates
            ].T.astype(seen_values.dtype)
            kth_lower_bound = np.partition(partial_scores - max_error, -k, axis=1)[
                :, [-k]
            ]
            may_qualify = partial_scores + max_error >= kth_lower_bound

            is_done = may_qualify.sum(axis=1) == k
            top_rows[active_queries[is_done]] = candidates[
                np.nonzero(may_qualify[is_done])[1]
            ].reshape(-1, k)
            depths[active_queries[is_done]] = depth
            active_queries = active_queries[~is_done]
            candidates = candidates[may_qualify[~is_done].any(axis=0)]
        return top_rows, depths


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _search_tile(
    block: pa.Table, tile: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not len(block) or not len(tile):
        return _RESULT_SCHEMA.empty_table()
    tile = tile.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    vec_ids = tile["vec_id"].to_numpy()
    queries, vectors = _to_padded_matrices(block["vector"], tile["vector"])
    n_self_matches = np.searchsorted(
        vec_ids, query_ids, side="right"
    ) - np.searchsorted(vec_ids, query_ids)
    sorted_lists = SortedLists(vectors)
    batch_results = []
    for batch in np.array_split(
        np.arange(len(queries)), math.ceil(len(queries) / QUERIES_PER_PASS)
    ):
        top_rows, _ = sorted_lists.best(
            queries[batch], k + int(n_self_matches[batch].max()) * skip_own_id
        )
        scores = (queries[batch, None, :] * vectors[top_rows]).sum(axis=2).ravel()
        scores = np.clip(scores, -MAX_LONG - 1, MAX_LONG).astype(np.int64)
        columns = (
            query_ids[batch].repeat(top_rows.shape[1]),
            vec_ids[top_rows].ravel(),
            scores,
        )
        batch_results.append(pa.table(columns, schema=_RESULT_SCHEMA))
    result = pa.concat_tables(batch_results)
    return (
        result.filter(pc.field("query_id") != pc.field("vec_id"))
        if skip_own_id
        else result
    )


def _to_padded_matrices(
    queries: pa.ChunkedArray, candidates: pa.ChunkedArray
) -> list[np.ndarray]:
    """Convert queries and candidates to zero-padded matrices of equal width.

    Uses doubles when they can represent every score bound exactly, and Python integers otherwise.
    """
    vectors = pa.chunked_array([*queries.chunks, *candidates.cast(queries.type).chunks])
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    max_bound = (np.abs(matrix.astype(float)).max() ** 2 * matrix.shape[1] + 1) * len(
        candidates
    )
    return np.vsplit(
        matrix.astype(float if max_bound < 2**52 else object), [len(queries)]
    )
