"""Exact ratios and sums for counts and monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient using Spark SQL's ``div``."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as ``decimal(5,2)``, rounded half up, or null if the denominator is 0.

    Integer arithmetic avoids floating-point errors when rounding ties.
    """
    hundredths = integer_divide(numerator * 200 + denominator, denominator * 2)
    return F.when(denominator > 0, hundredths * F.lit(Decimal("0.01"))).cast(
        "decimal(5,2)"
    )


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to two decimal places."""
    return rounded_ratio(part * 100, total)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def widen_money(amount: Column) -> Column:
    """Widen an amount so that Spark sums it as ``decimal(38,2)``, avoiding overflow."""
    return amount.cast("decimal(28,2)")


def widen_integer(value: Column) -> Column:
    """Cast an integer to decimal so its sum can exceed 2**63, as with microsecond durations from bad timestamps."""
    return value.cast("decimal(28,0)")
