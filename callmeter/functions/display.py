"""Rounding and number formatting for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(value: Column) -> Column:
    """Round to the nearest integer. Unlike Spark's `round`, ties go toward positive infinity."""
    return F.floor(value + 0.5)


def percent(part: Column, total: Column) -> Column:
    """Return 100 * part / total rounded half up to one decimal place, or 0 if `total` is 0.

    Rounding uses integer arithmetic to avoid floating-point error on ties.
    """
    tenths = F.call_function("div", part * 2000 + total, total * 2)
    return F.when(total > 0, tenths / 10).otherwise(0.0)


def format_with_unit(value: Column | str, decimals: int = 0, unit: str = "") -> Column:
    """Format a number with thousands separators and a unit suffix, such as '1,234 ms'."""
    return F.concat(F.format_number(value, decimals), F.lit(unit))
