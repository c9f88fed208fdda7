"""Money arithmetic in whole cents.

Prices and freight arrive as doubles with two decimals. Summing doubles gives
results that depend on the order rows are added in, which changes with the
partitioning. Every amount is therefore turned into a long count of cents
first, summed exactly, and turned back into a double only for output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column) -> Column:
    """Amount in whole cents as a long; NULL stays NULL, and NaN counts as NULL.

    ``rint`` is exact here: a two-decimal double times 100 lies within a
    rounding error of a whole number, never near a half.
    """
    return F.rint(F.when(~F.isnan(amount), amount) * F.lit(100)).cast("long")


def line_value_cents(price: Column, freight: Column) -> Column:
    """Line value (price + freight) in cents; NULL when either part is NULL."""
    return cents(price) + cents(freight)


def to_amount(cents_col: Column) -> Column:
    """Long cents back to a double amount (correctly rounded division)."""
    return cents_col.cast("double") / F.lit(100.0)
