"""Safe arithmetic expressions that never raise and are exact for integers."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pmod, try_divide


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. Also false for NaN, which Spark orders above infinity."""
    return (value > -math.inf) & (value < math.inf)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if either is null or the denominator is zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of `step`."""
    return value - pmod(value, lit(step))


def ceil_to(value: Column, step: int) -> Column:
    """Round an integer up to the nearest multiple of `step`."""
    return value + pmod(-value, lit(step))
