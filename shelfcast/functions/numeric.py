"""Numeric column expressions that do not raise under ANSI mode."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    call_function,
    coalesce,
    covar_pop,
    get,
    greatest,
    lit,
    log2,
    nanvl,
    sequence,
    signum,
    size,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None))


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def safe_sqrt(value: Column) -> Column:
    """Return the square root, or null for a negative number."""
    return nan_to_null(sqrt(value))


def divide_or_infinity(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null for 0/0 and signed infinity for any other division by zero."""
    zero_division_result = nan_to_null(numerator * denominator**-1)
    return when(denominator == 0, zero_division_result).otherwise(
        try_divide(numerator, denominator)
    )


def clamp(value: Column, lower: object, upper: object) -> Column:
    """Clamp a value to the range [`lower`, `upper`], preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def pearson_corr(left: Column, right: Column) -> Column:
    """Aggregate function: return the Pearson correlation over rows where both columns are non-null.

    The result is null if there are fewer than two such rows or either column is constant.
    """
    left, right = when(right.isNotNull(), left), when(left.isNotNull(), right)
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    return when(
        both_vary,
        try_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right)),
    )


def argmin_name(scores: Mapping[str, Column], tolerance: float = 0.0) -> Column:
    """Return the name of the lowest non-null score in each row, or null if all scores are null.

    Scores within a relative `tolerance` of the minimum count as tied. Ties resolve to the first name in `scores`.
    """
    min_score = array_min(array(*scores.values()))
    threshold = (
        min_score * (1 + tolerance * signum(min_score)) if tolerance else min_score
    )
    return coalesce(*[when(score <= threshold, name) for name, score in scores.items()])


def bisect_left(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array less than `value` using binary search; 0 if either input is null."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    highest_bit = log2(greatest(size(sorted_array), lit(1)) + 0.5).cast("int")
    return aggregate(sequence(highest_bit, lit(0), lit(-1)), lit(0), advance)


def look_up(key: Column, mapping: Mapping[object, object]) -> Column:
    """Look up `key` in a small static mapping to literals or columns, returning null if it is not found."""
    return coalesce(
        *[when(key == map_key, value) for map_key, value in mapping.items()]
    )
