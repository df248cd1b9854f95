"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
# Exactly ten characters: four, two and two ASCII digits separated by dashes.
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dates(c: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` parse: a real calendar day or NULL, never an error.

    Blanks, other separators, missing padding, non-ASCII digits and time parts
    all give NULL, whatever the session's ANSI setting.
    """
    c = _col(c)
    return F.when(c.rlike(_ISO_DAY), F.try_to_date(c, DATE_FORMAT))


def format_dates(c: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), DATE_FORMAT)


def day_of_week(c: Column | str) -> Column:
    """1 = Sunday through 7 = Saturday, the convention of the training features."""
    return F.dayofweek(_col(c))


def iso_day_of_week(c: Column | str) -> Column:
    """1 = Monday through 7 = Sunday."""
    return F.weekday(_col(c)) + F.lit(1)


def month_of_year(c: Column | str) -> Column:
    """Month, 1 to 12."""
    return F.month(_col(c))


def add_days(c: Column | str, days: Column | int) -> Column:
    """The date ``days`` calendar days later."""
    return F.date_add(_col(c), days if isinstance(days, Column) else F.lit(days))
