"""Test that block-wise operators match a single pass over each group, regardless of block size."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql.functions import col

from curbside.operators import ordered
from curbside.sources.scratch import create_small_df
from tests.comparing import values

POSITIONS = {
    "dense": sorted(Random(1).sample(range(-40, 40), 65)),
    "sparse": sorted(Random(2).sample(range(-400, 400), 20)),
    "unbroken": list(range(30)),
    "single": [7],
}
parametrize_block_size = pytest.mark.parametrize("block_size", [1, 2, 7, 4096])


@pytest.fixture
def rows(spark):
    records = (
        {"key": key, "at": pos, "amount": pos % 11}
        for key, positions in POSITIONS.items()
        for pos in positions
    )
    return create_small_df(spark, records, "key string, at long, amount long")


def runs_in(positions: list[int]) -> list[list[int]]:
    return [
        [pos for _, pos in run]
        for _, run in groupby(enumerate(positions), lambda pair: pair[1] - pair[0])
    ]


@parametrize_block_size
def test_running_totals(rows, block_size):
    result_df = ordered.running_totals(
        rows, ["key"], "at", {"total": col("amount")}, block_size
    )
    assert values(result_df, "key", "at", "total") == sorted(
        (key, pos, total)
        for key, positions in POSITIONS.items()
        for pos, total in zip(
            positions, accumulate(pos % 11 for pos in positions), strict=True
        )
    )


@parametrize_block_size
def test_find_consecutive_runs(rows, block_size):
    result_df = ordered.find_consecutive_runs(rows, ["key"], "at", "amount", block_size)
    assert values(result_df, "key", "first", "last", "peak") == sorted(
        (key, run[0], run[-1], max(pos % 11 for pos in run))
        for key in POSITIONS
        for run in runs_in(POSITIONS[key])
    )


@parametrize_block_size
def test_find_gaps(rows, block_size):
    expected = []
    for key, positions in POSITIONS.items():
        missing_positions = [
            pos for pos in range(positions[0], positions[-1]) if pos not in positions
        ]
        expected += [(key, run[0], run[-1]) for run in runs_in(missing_positions)] + [
            (key, positions[-1] + 1, None)
        ]
    assert values(
        ordered.find_gaps(rows, ["key"], "at", block_size), "key", "first", "last"
    ) == sorted(expected)


def test_latest_by_returns_entire_latest_row_per_key(rows):
    result_df = ordered.latest_by(rows, ["key"], "at", count_as="rows")
    expected = [
        (key, positions[-1], positions[-1] % 11, len(positions))
        for key, positions in POSITIONS.items()
    ]
    assert values(result_df, "key", "at", "amount", "rows") == sorted(expected)


@pytest.mark.parametrize(
    ("count", "marked"), [(2, ["B", "a"]), (4, [None, "B", "a", "é"])]
)
def test_mark_first_sorts_by_code_point_with_nulls_last(spark, count, marked):
    groups_df = create_small_df(
        spark,
        ({"name": name} for name in (None, "é", "a", "B")),
        "name string, size long",
    )
    assert (
        values(
            ordered.mark_first(groups_df, "name", count, "is_first").filter("is_first"),
            "name",
        )
        == marked
    )
