"""Percentile thresholds: the score above which a given fraction of rows (the contamination) is anomalous."""

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, percentile_approx

CONTAMINATION = 0.3

_HISTOGRAM_BINS = 4096
_SKETCH_ACCURACY = 10_000

Score = float | Decimal


def exact_threshold(
    scored: DataFrame, contamination: float = CONTAMINATION
) -> float | None:
    """Return the linearly interpolated `1 - contamination` quantile of `score`, or None if there are no rows.

    Scores must be finite. Spark's `percentile` collects every distinct value in one task, so this
    refines histograms iteratively instead: each pass reads one column and narrows the range 4,096-fold.
    """
    if not 0 <= contamination <= 1:
        raise ValueError(f"contamination must lie between 0 and 1, not {contamination}")
    count, min_score, max_score = scored.agg(
        F.count("score"), F.min("score"), F.max("score")
    ).first()
    if not count:
        return None
    position = (1 - Fraction(str(contamination))) * (count - 1)
    lower, upper = _get_adjacent_scores(
        scored, math.floor(position), min_score, max_score
    )
    return float(Fraction(lower) + position % 1 * (Fraction(upper) - Fraction(lower)))


def filter_above_exact_threshold(
    scored: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Return the rows scoring strictly above `exact_threshold`, with the threshold as `cut`. Ties are excluded."""
    threshold = lit(exact_threshold(scored, contamination)).cast("double")
    return scored.filter(col("score").cast("double") > threshold).withColumn(
        "cut", threshold
    )


def approximate_threshold(
    scored: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Return one row with `total_rows`, an approximate threshold `cut`, and the exact `flagged_rows` count above it.

    The threshold comes from a quantile sketch and is an actual score, with a rank error of at most
    1 in 10,000. It is collected before rows are counted because the sketch is nondeterministic.
    """
    estimate = scored.agg(
        percentile_approx("score", 1 - contamination, _SKETCH_ACCURACY)
    ).first()[0]
    threshold = lit(estimate).cast(scored.schema["score"].dataType)
    return scored.agg(
        F.count("*").alias("total_rows"),
        threshold.alias("cut"),
        count_if(col("score") > threshold).alias("flagged_rows"),
    )


def _get_adjacent_scores(
    scored: DataFrame, rank: int, min_score: Score, max_score: Score
) -> tuple[Score, Score]:
    """Return the scores at zero-based `rank` and `rank + 1`, or the same score twice if `rank` is the last."""
    score = col("score")
    while float(min_score) < float(max_score):
        normalized_score = (score.cast("double") - float(min_score)) / (
            float(max_score) - float(min_score)
        )
        histogram = (
            scored.filter(score.between(min_score, max_score))
            .groupBy(floor(normalized_score * _HISTOGRAM_BINS).alias("bin"))
            .agg(
                F.count("*").alias("rows"),
                F.min(score).alias("lowest"),
                F.max(score).alias("highest"),
            )
        )
        bins = iter(sorted(histogram.collect()))
        while rank >= (current_bin := next(bins)).rows:
            rank -= current_bin.rows
        min_score = current_bin.lowest
        max_score = current_bin.highest
        if rank == current_bin.rows - 1:
            next_bin = next(bins, None)
            return max_score, max_score if next_bin is None else next_bin.lowest
        if current_bin.rows == 2:
            break
    return min_score, max_score
