"""Test the isolation forest against a brute-force scorer and on unseen locations."""

from collections import Counter
from decimal import Decimal
from random import Random
from statistics import mean

import pytest

from curbside.operators import isolation_forest
from curbside.operators.isolation_forest import ForestSettings
from curbside.schemas import REQUESTS
from curbside.sources.scratch import materialize, create_small_df
from tests.building import request
from tests.comparing import collect_rows, values

SMALL_FOREST = ForestSettings(trees=10, sample_size=64)


def make_requests_df(spark, locations):
    rows = (
        request(key, latitude=lat, longitude=lon)
        for key, (lat, lon) in enumerate(locations)
    )
    return create_small_df(spark, rows, REQUESTS)


def generate_locations_near(
    seed: int, count: int, latitude: float = 40.7, longitude: float = -74.0
) -> list[tuple[Decimal, Decimal]]:
    rng, center = Random(seed), (latitude, longitude)
    return [
        tuple(Decimal(f"{rng.gauss(degrees, 0.03):.6f}") for degrees in center)
        for _ in range(count)
    ]


def compute_scores(requests_df, leaves_df) -> list[float]:
    scored_df = requests_df.withColumn("score", isolation_forest.score(leaves_df))
    return [score for _, score in values(scored_df, "unique_key", "score")]


def test_scores_match_brute_force_leaf_search(spark):
    locations = [
        *generate_locations_near(1, 150),
        *[(Decimal(40), Decimal(-74))] * 50,
        (None, None),
        (Decimal(999), None),
    ]
    leaves_df = materialize(
        isolation_forest.fit(make_requests_df(spark, locations), SMALL_FOREST)
    )
    leaves, expected = collect_rows(leaves_df), []
    for lat, lon in ((float(lat or 0), float(lon or 0)) for lat, lon in locations):
        lat_matches = [leaf for leaf in leaves if leaf["south"] < lat <= leaf["north"]]
        matching_leaves = [
            leaf for leaf in lat_matches if leaf["west"] < lon <= leaf["east"]
        ]
        assert sorted(leaf["tree"] for leaf in matching_leaves) == list(
            range(SMALL_FOREST.trees)
        )
        expected.append(2 ** -mean(leaf["relative_depth"] for leaf in matching_leaves))
    assert compute_scores(
        make_requests_df(spark, locations), leaves_df
    ) == pytest.approx(expected)


def test_unseen_outliers_score_higher_than_unseen_inliers(spark):
    leaves_df = materialize(
        isolation_forest.fit(make_requests_df(spark, generate_locations_near(1, 2000)))
    )
    inlier_scores = compute_scores(
        make_requests_df(spark, generate_locations_near(2, 200)), leaves_df
    )
    outlier_scores = compute_scores(
        make_requests_df(
            spark,
            [
                *generate_locations_near(3, 20, latitude=41),
                *generate_locations_near(4, 20, longitude=-74.3),
            ],
        ),
        leaves_df,
    )
    assert (
        mean(outlier > inlier for outlier in outlier_scores for inlier in inlier_scores)
        > 0.95
    )
    assert 0.4 < mean(inlier_scores) < 0.5


def test_scores_do_not_depend_on_order_or_partitioning(spark):
    requests_df = make_requests_df(spark, generate_locations_near(1, 700))
    shuffled_df = requests_df.repartition(13, "latitude").sortWithinPartitions(
        "longitude"
    )
    original_scores, shuffled_scores = (
        compute_scores(df, isolation_forest.fit(df, SMALL_FOREST))
        for df in (requests_df, shuffled_df)
    )
    assert original_scores == shuffled_scores


@pytest.mark.parametrize("rows", [3, 256, 577, 20_000, 200_000])
def test_each_tree_draws_full_sample_without_replacement(spark, rows):
    requests_df = spark.range(rows).selectExpr(
        "id AS unique_key", "id AS latitude", "0 AS longitude"
    )
    samples = values(isolation_forest.draw_samples(requests_df), "tree", "latitude")
    assert Counter(tree for tree, _ in set(samples)) == dict.fromkeys(
        range(100), min(rows, 256)
    )
    assert mean(key for _, key in samples) == pytest.approx((rows - 1) / 2, rel=0.02)


@pytest.mark.parametrize("rows", [1, 2, 40])
def test_identical_locations_get_neutral_score(spark, rows):
    requests_df = make_requests_df(spark, [(None, None)] * rows)
    assert (
        compute_scores(requests_df, isolation_forest.fit(requests_df, SMALL_FOREST))
        == [0.5] * rows
    )
