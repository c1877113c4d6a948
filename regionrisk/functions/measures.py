"""Arithmetic on case counts, where missing counts are treated as zero."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionrisk.schema import FEATURES, SOURCE_HEADERS


def null_to_zero(count: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(count, F.lit(0))


def sum_or_zero(count: Column | str) -> Column:
    """Sum a column over a group, returning 0 if there are no non-null values."""
    return null_to_zero(F.sum(count))


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return a `sum_or_zero` aggregate for each column, aliased to the original column name."""
    return [sum_or_zero(column).alias(column) for column in columns]


def added(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the terms, or null if any term is null."""
    return reduce(add, terms)


def feature_total(features: Sequence[str] = FEATURES) -> Column:
    """Return the row-wise sum of the features, treating nulls as 0."""
    return added(null_to_zero(feature) for feature in features)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0 or null."""
    return F.try_divide(F.try_multiply(F.lit(100.0), numerator), denominator)


def feature_map(features: Sequence[str] = FEATURES) -> Column:
    """Return a map of the non-null features, keyed by source CSV header."""
    headers = F.lit([SOURCE_HEADERS.get(feature, feature) for feature in features])
    return F.map_filter(
        F.map_from_arrays(headers, F.array(*features)),
        lambda _, value: value.isNotNull(),
    )
