"""Numeric column expressions that safely handle null, infinite and constant inputs."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrays_overlap,
    coalesce,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
    zip_with,
)

# Scores are rounded to this many decimals before comparison so that summation order cannot break ties.
COMPARISON_DECIMALS = 9


def is_finite(value: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. Never returns null."""
    magnitude = F.abs(value)
    return magnitude.isNotNull() & (magnitude < math.inf)


def all_finite(values: Column | str) -> Column:
    """Check that an array is non-null and all its elements are finite. Never returns null."""
    non_finite_values = array(lit(math.nan), lit(math.inf), lit(-math.inf))
    # Unlike ``forall``, ``arrays_overlap`` supports codegen. It returns null if the only invalid elements are nulls.
    return arrays_overlap(values, non_finite_values).eqNullSafe(False)


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array's elements."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array's elements, or null if it is empty."""
    return try_divide(array_sum(values), array_size(values))


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays in double precision."""
    return array_sum(zip_with(left, right, lambda a, b: a.cast("double") * b))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two arrays."""
    return array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two values, returning 0 if either is null or the denominator is zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a value to the closed range ``[lower, upper]``."""
    return least(greatest(value, lit(lower)), lit(upper))


def round_for_comparison(score: Column | str) -> Column:
    """Round a score so that floating-point noise does not make equal scores differ."""
    return F.round(score, COMPARISON_DECIMALS)


def population_stddev(value: Column | str) -> Column:
    """Aggregate function: return the population standard deviation, or exactly 0 if all values are equal."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate function: return the mean of ``value`` weighted by ``weight``, or null for empty input."""
    return try_divide(F.sum(value * weight), F.sum(weight))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 for empty input."""
    return coalesce(F.sum(value), lit(0))
