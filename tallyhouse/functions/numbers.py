"""Exact arithmetic for money and rates. Rounds half away from zero and avoids double rounding."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def literal_array(values: Iterable[float], element_type: str) -> Column:
    """Build a constant array. Unlike ``lit``, this avoids one JVM call per element."""
    return F.split(F.lit(" ".join(map(repr, values))), " ").cast(
        f"array<{element_type}>"
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide, truncating toward zero. Returns null if the divisor is zero."""
    return F.call_function("div", dividend, F.nullifzero(F.lit(divisor)))


def rounded_ratio(dividend: Column, divisor: Column, precision: int = 18) -> Column:
    """Round the exact quotient of integers or decimals to two decimal places. Returns null if the divisor is zero.

    Spark's ``/`` and ``avg`` apply their own rounding first, which can put the result off by a cent.
    """
    # Truncating the quotient to three decimal places is exact and leaves enough digits to round correctly.
    scaled = dividend * Decimal(1000)
    thousandths = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor)
    return (thousandths / 1000).cast(f"decimal({precision},2)")


def rounded_mean(value: Column | str, precision: int = 18) -> Column:
    """Aggregate function: return the exact mean of the non-null values, rounded to two decimal places."""
    return rounded_ratio(F.sum(value), F.count(value), precision)


def unrounded_mean(value: Column | str) -> Column:
    """Aggregate function: return the mean of decimals as a double, computed from their exact sum."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def repeatable_sum(value: Column, window: WindowSpec | None = None) -> Column:
    """Aggregate function: sum doubles independently of row order, provided the sum stays below eight billion.

    Values are quantised to multiples of 2**-20 (about 1e-6), so adding them introduces no floating-point error.
    """
    total = F.sum(F.rint(value * 2**20))
    return (total if window is None else total.over(window)) / 2**20


def apply_percent_change(amount: Column, percent: Column) -> Column:
    """Adjust an integer amount by ``percent`` and round to the nearest integer."""
    return F.round(
        amount.cast("decimal(19,0)") * (percent + 100) * Decimal("0.01")
    ).cast("bigint")
