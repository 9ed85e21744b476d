"""Means and percentages for reports. Uses decimal division so that exact halves round away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide


def rounded_ratio(
    numerator: Column, denominator: Column | str, decimals: int
) -> Column:
    """Divide a count or monetary sum by a count and round the result. Returns null if the denominator is 0."""
    return F.round(try_divide(numerator.cast("decimal(24,2)"), denominator), decimals)


def rounded_mean(column: str, decimals: int = 0) -> Column:
    """Aggregate an integer or monetary column to its rounded decimal mean, ignoring nulls."""
    return rounded_ratio(F.sum(column), count(column), decimals)


def percentage(part: Column, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total`` to one decimal place, or null if ``total`` is 0 or null."""
    return rounded_ratio(part.cast("bigint") * 100, total, 1).cast("double")
