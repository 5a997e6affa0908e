"""Exact decimal arithmetic, so that results do not depend on partitioning or summation order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
RATE_TYPE = "decimal(5,4)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows that match ``where``; 0 if there are none."""
    if where is not None:
        amount = F.when(where, as_column(amount))
    return coalesce_zero(F.sum(amount)).cast(TOTAL_TYPE)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` to two decimals; null if ``denominator`` is 0.

    Ties round away from zero. Spark rounds a decimal quotient to a fixed scale, and double rounding
    can push 8.004999... over an alert threshold. Subtracting the remainder first makes the division
    exact, and a quotient truncated to three decimals rounds to the same value as the full quotient.
    """
    scaled = as_column(numerator).cast("decimal(32,4)") * 100_000
    divisor = as_column(denominator).cast("decimal(32,4)")
    thousandths = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor)
    return F.round(thousandths * Decimal("0.001"), 2).cast(TOTAL_TYPE)


def growth_percent(value: Column | str, base: Column | str) -> Column:
    """Return the percentage change from ``base`` to ``value``; a negative base flips the sign."""
    return percent(as_column(value) - as_column(base), base)


def abs_exceeds(amount: Column | str, threshold: Decimal | float) -> Column:
    """Return whether the absolute value of ``amount`` is strictly greater than ``threshold``.

    Written as two comparisons because Parquet predicate pushdown supports those but not ``abs``.
    """
    amount = as_column(amount)
    threshold = Decimal(str(threshold))
    return (amount > threshold) | (amount < -threshold)
