"""General-purpose conditional and lookup expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    create_map,
    lit,
    try_element_at,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def matching_conditions(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions, in input order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small constant mapping, returning null if it is absent."""
    if not mapping:
        return lit(None)
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), key
    )
