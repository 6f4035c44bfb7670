"""Test contamination thresholds against NumPy quantiles."""

from decimal import Decimal

import numpy as np
import pytest

from curbside.operators import quantiles
from curbside.plans.anomalies import contamination_cut_approx
from curbside.sources.scratch import create_small_df
from tests.comparing import read_rows, values

RNG = np.random.default_rng(1)
SCORES = {
    "one": [3.0],
    "two": [1.0, 2.0],
    "all equal": [0.5] * 50,
    "few values": RNG.integers(4, size=500).astype(float),
    "normal": RNG.normal(size=3000),
    "tight with a far outlier": [*RNG.normal(0.5, 1e-9, size=3000), 1e12],
}


def make_scores_df(spark, scores):
    return create_small_df(
        spark, ({"score": score} for score in scores), "score double"
    )


@pytest.mark.parametrize("name", SCORES)
@pytest.mark.parametrize("contamination", [0, 0.3, 1])
def test_exact_threshold_matches_interpolated_quantile(spark, name, contamination):
    expected = np.quantile(SCORES[name], 1 - contamination)
    assert quantiles.exact_threshold(
        make_scores_df(spark, SCORES[name]), contamination
    ) == pytest.approx(expected, rel=1e-13, abs=0)


def test_scores_equal_to_threshold_are_not_flagged(spark):
    assert values(
        quantiles.filter_above_exact_threshold(
            make_scores_df(spark, [1.0] * 9 + [2.0])
        ),
        "score",
        "cut",
    ) == [(2.0, 1.0)]


def test_rejects_out_of_range_contamination(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles.exact_threshold(make_scores_df(spark, [1.0]), 30)


def test_approximate_threshold_has_bounded_rank_error_and_exact_counts(
    spark, any_folder
):
    scores = [
        abs((row["latitude"] or 0) - Decimal("40.7128"))
        + abs((row["longitude"] or 0) + Decimal("74.0060"))
        for row in read_rows(any_folder, "service_requests")
    ]
    ((total_count, threshold, flagged_count),) = contamination_cut_approx(
        spark, any_folder
    ).collect()
    assert threshold in (scores or [None])
    assert (total_count, flagged_count) == (
        len(scores),
        sum(score > threshold for score in scores),
    )
    assert sum(score < threshold for score in scores) <= 0.701 * total_count + 1
    assert sum(score <= threshold for score in scores) >= 0.699 * total_count - 1
