"""Column expressions shared by the operators. All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from barsmith.functions.dates import (
    DATE_FORMAT, add_days, day_of_week, format_dates, iso_day_of_week,
    month_of_year, parse_dates,
)
from barsmith.functions.prices import cast_price, cast_volume, format_prices, round_prices
from barsmith.functions.random_walk import seeded_uniform

__all__ = [
    "DATE_FORMAT", "add_days", "day_of_week", "format_dates", "iso_day_of_week",
    "month_of_year", "parse_dates", "cast_price", "cast_volume", "format_prices",
    "round_prices", "seeded_uniform",
]
