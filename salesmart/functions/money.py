"""Money expressions: exact totals, means as doubles and decimal bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import TOTAL


def total(c: Column | str) -> Column:
    """Exact sum of non-NULL amounts as decimal(20,2); NULL when there are none."""
    return F.sum(c).cast(TOTAL)


def mean_as_double(sum_col: Column, count_col: Column) -> Column:
    """Sum divided by count as a double; NULL when the count is zero.

    The exact decimal sum is converted once, so the result does not depend on
    the order in which partial sums were combined.
    """
    return F.try_divide(sum_col.cast("double"), count_col)


def over_decimal_bound(c: Column, precision: int, scale: int) -> Column:
    """True when a value, rounded half up to ``scale`` places, does not fit
    ``decimal(precision, scale)``. NULL stays NULL (never a violation)."""
    limit = 10 ** (precision - scale)
    return F.abs(F.round(c, scale)) >= F.lit(limit)
