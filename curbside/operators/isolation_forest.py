"""An isolation forest over latitude and longitude (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008).

Each tree splits a small sample of locations at random until they are isolated. Outliers are isolated
after few splits, so a shallow leaf indicates an anomalous location. In two dimensions a leaf is a
rectangle, so a forest is stored as a table of leaves (`schemas.FOREST_LEAVES`). It has at most
`trees * sample_size` rows, regardless of the input size.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    count,
    explode,
    lit,
    pandas_udf,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from curbside.schemas import FOREST_LEAVES

# Ship this module's code with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters: the number of trees, the sample size per tree, and the random seed."""

    trees: int = 100
    sample_size: int = 256
    seed: int = 42


DEFAULT_FOREST = ForestSettings()


def fit(requests: DataFrame, settings: ForestSettings = DEFAULT_FOREST) -> DataFrame:
    """Fit a forest to the request locations and return its leaves. Each tree is built in a task from its own sample."""

    def fit_tree(sample: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(sample["tree"].iloc[0])
        points = sample[["latitude", "longitude"]].to_numpy()
        leaves = _grow_tree(points, np.random.default_rng([settings.seed, tree_id]))
        return pd.DataFrame(
            [(tree_id, *leaf) for leaf in leaves], columns=FOREST_LEAVES.names
        )

    return (
        draw_samples(requests, settings)
        .groupBy("tree")
        .applyInPandas(fit_tree, FOREST_LEAVES)
    )


def draw_samples(
    requests: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Sample `sample_size` request locations for each `tree`, or all of them if there are fewer.

    Sampling hashes the key, so it doesn't depend on row order, partitioning or task retries. Each
    request is a candidate for one tree, or for several if the table is small. A pre-filter keeps only
    about twice the rows that the trees need, so the shuffle size is independent of the table size. In
    the very unlikely case that a tree gets too few rows, sampling fails and another seed is needed.
    """
    row_count = max(requests.count(), 1)
    oversample_size = settings.trees * (2 * settings.sample_size + 64)
    trees_per_row = min(settings.trees, math.ceil(oversample_size / row_count))
    seed = lit(settings.seed)
    key = col("unique_key")
    return (
        requests.select(
            key,
            *_location(),
            explode(sequence(lit(1), lit(trees_per_row))).alias("offer")
        )
        .withColumn(
            "tree",
            (pmod(F.hash(seed, key), lit(settings.trees)) + col("offer"))
            % settings.trees,
        )
        .withColumn("draw", _hash_to_uniform(seed, key, col("tree")))
        .where(col("draw") < oversample_size / (row_count * trees_per_row))
        .withColumn(
            "place", row_number().over(Window.partitionBy("tree").orderBy("draw", key))
        )
        .where(col("place") <= settings.sample_size)
        .withColumn(
            "is_whole",
            count("*").over(Window.partitionBy("tree"))
            == min(row_count, settings.sample_size),
        )
        .where(assert_true("is_whole", "a tree's sample came out short").isNull())
        .select("tree", "latitude", "longitude")
    )


def score(leaves: DataFrame) -> Column:
    """Return the anomaly score of a row's location under a fitted forest, in (0, 1]. Null if the forest is empty."""
    forest = leaves.select(*FOREST_LEAVES.names).toArrow().to_pandas()
    if forest.empty:
        return lit(None).cast("double")

    @pandas_udf("double")
    def normalized_depth(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.Series]:
        grids = _DepthGrids(forest)
        for latitudes, longitudes in batches:
            yield pd.Series(
                grids.mean_depth(latitudes.to_numpy(), longitudes.to_numpy())
            )

    return F.pow(2.0, -normalized_depth(*_location()))


def _location() -> list[Column]:
    """Return the coordinates as model features. Nulls are imputed as 0, which is far from the city."""
    return [
        coalesce(col(name).cast("double"), lit(0.0)).alias(name)
        for name in ("latitude", "longitude")
    ]


def _hash_to_uniform(*columns: Column) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def _expected_depth(num_points: int) -> float:
    """Return the average path length needed to isolate one of `num_points` points with random splits."""
    if num_points <= 2:
        return float(num_points - 1)
    return (
        2 * (math.log(num_points - 1) + np.euler_gamma)
        - 2 * (num_points - 1) / num_points
    )


def _grow_tree(
    points: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[float, ...]]:
    """Yield a tree's leaves as (south, north, west, east, depth normalized by the expected depth).

    A leaf's north and east bounds are inclusive. If a leaf still contains several points, the
    expected depth needed to isolate them is added to its depth.
    """
    max_depth = math.ceil(math.log2(len(points)))
    expected_depth = _expected_depth(len(points))
    stack = [(points, [-math.inf, math.inf, -math.inf, math.inf], 0)]
    while stack:
        node_points, bounds, depth = stack.pop()
        mins = node_points.min(axis=0)
        maxs = node_points.max(axis=0)
        splittable_axes = np.flatnonzero(mins < maxs)
        if depth == max_depth or not len(splittable_axes):
            yield (
                *bounds,
                (
                    (depth + _expected_depth(len(node_points))) / expected_depth
                    if expected_depth
                    else 1.0
                ),
            )
            continue
        axis = splittable_axes[rng.integers(len(splittable_axes))]
        threshold = min(
            rng.uniform(mins[axis], maxs[axis]), math.nextafter(maxs[axis], -math.inf)
        )
        left_bounds = bounds.copy()
        right_bounds = bounds.copy()
        left_bounds[2 * axis + 1] = right_bounds[2 * axis] = threshold
        is_left = node_points[:, axis] <= threshold
        stack += [
            (node_points[is_left], left_bounds, depth + 1),
            (node_points[~is_left], right_bounds, depth + 1),
        ]


class _DepthGrids:
    """Stores each tree as a grid of depths, replacing tree traversal with three array lookups.

    A location is ranked once against the split thresholds of the whole forest. Each tree maps that
    rank to a row and column of its own, much coarser grid.
    """

    def __init__(self, forest: pd.DataFrame):
        self._norths = np.unique(forest["north"])
        self._easts = np.unique(forest["east"])
        self._trees = [
            self._grid(leaves.to_numpy()[:, 1:]) for _, leaves in forest.groupby("tree")
        ]

    def mean_depth(self, latitudes: np.ndarray, longitudes: np.ndarray) -> np.ndarray:
        row_ranks = self._norths.searchsorted(latitudes)
        column_ranks = self._easts.searchsorted(longitudes)
        total = np.zeros(len(latitudes))
        for depths, row_offsets, columns in self._trees:
            total += depths.take(
                row_offsets.take(row_ranks) + columns.take(column_ranks)
            )
        return total / len(self._trees)

    def _grid(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        north_bounds = np.unique(leaves[:, 1])
        east_bounds = np.unique(leaves[:, 3])
        rows = north_bounds.searchsorted(leaves[:, 0:2], "right")
        columns = east_bounds.searchsorted(leaves[:, 2:4], "right")
        depths = np.empty((len(north_bounds), len(east_bounds)))
        for row_range, column_range, depth in zip(
            rows, columns, leaves[:, 4], strict=True
        ):
            depths[slice(*row_range), slice(*column_range)] = depth
        return (
            depths.ravel(),
            north_bounds.searchsorted(self._norths) * len(east_bounds),
            east_bounds.searchsorted(self._easts),
        )
