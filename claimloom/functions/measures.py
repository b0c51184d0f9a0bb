"""Exact sums, full-precision means and ratios that handle division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, count, lit, try_divide

from claimloom.schemas import MONEY_TOTAL, POINTS, POINTS_TOTAL


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_score_points(value: Column | str) -> Column:
    """Cast a weight to score points with three decimal places, treating null as 0."""
    return coalesce_zero(value).cast(POINTS)


def sum_points(value: Column | str) -> Column:
    """Return the exact sum of score points, or 0 if there are none."""
    return coalesce_zero(F.sum(value)).cast(POINTS_TOTAL)


def sum_amounts(value: Column | str) -> Column:
    """Return the exact sum of monetary amounts, or 0 if there are none."""
    return coalesce_zero(F.sum(value)).cast(MONEY_TOTAL)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_mean(value: Column | str) -> Column:
    """Compute the mean from an exact sum, so it is independent of row order and not limited by decimal scale."""
    return safe_divide(F.sum(value), count(value))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact for values beyond floating-point precision."""
    return call_function("div", dividend, lit(divisor))


def page_count(record_count: Column, page_size: int) -> Column:
    """Return the number of pages needed for ``record_count`` records."""
    return integer_divide(record_count + (page_size - 1), page_size)
