"""Sums and means that do not depend on row order and are rounded at most once.

Spark's ``avg`` of a decimal keeps only four more places than its input, and its ``avg`` of a double
depends on the order of the rows. The means here divide an exact sum by a count instead.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

_NARROW_DIGITS = 8

# Scale factor that converts every declared measure to an integer.
_WHOLE = Decimal(10_000)


def exact_sum(df: DataFrame, column: str) -> Column:
    """Sum a column of ``df`` with enough precision for trillions of values.

    Spark adds ten digits of precision to a decimal sum, which an interest rate with three decimal
    places overflows after about 10^12 loans. Low-precision decimals are therefore summed as
    unscaled integers, which is also much faster than widening them.
    """
    data_type = df.schema[column].dataType
    if isinstance(data_type, DecimalType) and data_type.precision <= _NARROW_DIGITS:
        return F.expr(
            f"sum({_to_unscaled_bigint(column, data_type)}) * 1E-{data_type.scale}BD"
        )
    if isinstance(data_type, IntegralType):
        return widen_to_decimal(F.sum(column))
    return F.sum(column)


def widen_to_decimal(count: Column) -> Column:
    """Cast a count to decimal to avoid 64-bit overflow in multiplication."""
    return count.cast("decimal(20, 0)")


def ratio(total: Column, count: Column, places: int | None = None) -> Column:
    """Return ``total / count`` as a double, or null if the count is zero.

    If ``places`` is set, the exact quotient is rounded half away from zero, and a negative quotient
    that rounds to zero keeps its sign. Otherwise, both operands are scaled to integer values for
    the floating-point division, so that equal fractions give the same double.
    """
    if places is None:
        return F.try_divide((total * _WHOLE).cast("double"), count * float(_WHOLE))
    numerator = F.abs(total) * Decimal(2 * 10**places) + count
    unscaled_quotient = F.call_function("div", numerator, F.nullifzero(count * 2))
    return F.signum(total) * unscaled_quotient / 10**places


def mean(df: DataFrame, column: str, places: int | None = None) -> Column:
    """Return the mean of the non-null values in a column of ``df``."""
    return ratio(exact_sum(df, column), F.count(column), places)


def sample_variance(df: DataFrame, column: str) -> Column:
    """Return a low-precision decimal column's sample variance; null for fewer than two values."""
    data_type = df.schema[column].dataType
    unscaled = F.expr(_to_unscaled_bigint(column, data_type))
    count = widen_to_decimal(F.count(column))
    total = widen_to_decimal(F.sum(unscaled))
    sum_squares = F.sum(widen_to_decimal(unscaled * unscaled))
    numerator = (count * sum_squares - total * total).cast("double")
    return F.try_divide(numerator, count * (count - 1) * float(100**data_type.scale))


def partial_means(df: DataFrame, *columns: str) -> list[Column]:
    """Return partial sums and counts for :func:`merged_mean` to roll up into coarser groups."""
    sums = [exact_sum(df, name).alias(f"{name}_sum") for name in columns]
    counts = [F.count(name).alias(f"{name}_count") for name in columns]
    return sums + counts


def merged_mean(
    column: str, places: int | None = None, weight: str | None = None
) -> Column:
    """Merge :func:`partial_means` rows into a mean, optionally weighted by a ``weight`` column."""
    total = F.col(f"{column}_sum")
    count = F.col(f"{column}_count")
    if weight is not None:
        total = total * F.col(weight)
        count = widen_to_decimal(count) * F.col(weight)
    return ratio(F.sum(total), F.sum(count), places)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part * 100.0, total)


def _to_unscaled_bigint(column: str, data_type: DecimalType) -> str:
    return f"bigint(rint(double(`{column}`) * {10**data_type.scale}))"
