"""Number formatting for reports. Values round half away from zero, and nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(value: Column, places: int) -> Column:
    """Format with a fixed number of decimal places, e.g. ``1234.50``."""
    return _format_or_null(f"%.{places}f", value)


def format_scientific(value: Column) -> Column:
    """Format in scientific notation, e.g. ``1.23e-04``."""
    return _format_or_null("%.2e", value)


def format_thousands(value: Column) -> Column:
    """Format as an integer with thousands separators, e.g. ``123,456``."""
    return _format_or_null("%,.0f", value)


def format_dollars(value: Column) -> Column:
    """Format as whole dollars, e.g. ``$123,456``."""
    return F.concat(F.lit("$"), format_thousands(value))


def _format_or_null(pattern: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.format_string(pattern, value.cast("double")))
