"""Rounding rules used by the marts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(value: Column, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero (SQL ROUND)."""
    return F.round(value, places)


def round_half_even_tenths(value: Column) -> Column:
    """Round to one decimal with halves to even: rint(x * 10) / 10.

    This is how shares are displayed: 6.25 becomes 6.2 where ``F.round``
    would give 6.3.
    """
    return F.rint(value * F.lit(10.0)) / F.lit(10.0)


def round_tenths_half_even(tenths: Column) -> Column:
    """A value already counted in tenths, rounded to a whole tenth with
    halves to even and returned in units: rint(t) / 10."""
    return F.rint(tenths) / F.lit(10.0)
