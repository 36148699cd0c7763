"""Column expressions shared by the operators (all built-in, JVM-side)."""

from salesmart.functions.calendar import (
    date_key,
    in_year,
    iso_day_of_week,
    month_index,
)
from salesmart.functions.money import mean_as_double, over_decimal_bound, total

__all__ = [
    "date_key",
    "in_year",
    "iso_day_of_week",
    "month_index",
    "mean_as_double",
    "over_decimal_bound",
    "total",
]
