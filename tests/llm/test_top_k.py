import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from curbside.llm import top_k
from tests.llm.corpus import create_df, sort_rows, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, candidates, k):
    def filter_valid_rows(rows):
        return [
            (i, vector)
            for i, vector in rows
            if i is not None and vector is not None and None not in vector
        ]

    for query_id, query in filter_valid_rows(queries):
        scores = [
            (-sum(map(int.__mul__, query, vector)), i)
            for i, vector in filter_valid_rows(candidates)
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(("largest", "tile_size"), [(2, 8192), (1000, 40), (10**9, 7)])
def test_top_k_matches_brute_force_reference(spark, largest, tile_size):
    rng = random.Random(largest)
    rows = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(6)])
        for vec_id in range(-20, 200)
    ]
    edge_cases = [
        (300, None),
        (301, [1, None]),
        (302, []),
        (303, [largest]),
        (304, [0] * 6),
        (None, [largest] * 6),
    ]
    queries = rows[::9] + edge_cases
    candidates = rows + edge_cases + [rows[0]] * 3
    input_dfs = (
        with_clashing_columns(create_df(spark, input_rows, VECTORS_SCHEMA))
        for input_rows in (queries * 2, candidates)
    )
    top_k_df = top_k.top_k(*input_dfs, 10, tile_size=tile_size, block_size=11)
    assert sort_rows(top_k_df.collect()) == sort_rows(
        reference_top_k(queries, candidates, 10)
    )


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    small_df = create_df(spark, [(1, [2]), (2, [-3])], VECTORS_SCHEMA)
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    assert sort_rows(top_k.top_k(small_df, small_df).collect()) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert (
        top_k.top_k(small_df, empty_df).collect()
        == top_k.top_k(empty_df, small_df).collect()
        == []
    )


def test_sorted_list_scan_terminates_early_with_exact_top_k():
    vectors = np.random.default_rng(1).normal(0, 128, (2000, 32)).round()
    top_indices, scan_depths = top_k.SortedLists(vectors).best(vectors[:20], 5)
    expected = np.argsort(-vectors[:20] @ vectors.T, kind="stable")[:, :5]
    assert (np.sort(top_indices) == np.sort(expected)).all()
    assert (scan_depths < len(vectors)).all()


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    vectors_df = create_df(
        spark, list(enumerate(vectors)), "vec_id long, vector array<float>"
    )
    actual = sorted(
        vectors_df.select("vec_id", top_k.quantize(col("vector"))).collect()
    )
    assert [vector for _, vector in actual] == [[512, -1], [], None, None, None, None]
