"""Month and quarter keys derived from dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(date_col: Column | str) -> Column:
    """Return the calendar month of a date or timestamp, e.g. ``2024-10``."""
    return F.date_format(F.to_date(date_col), "yyyy-MM")


def quarter_key(date_col: Column | str) -> Column:
    """Return the calendar quarter of a date, e.g. ``2024-Q4``; null for a null date."""
    return F.date_format(date_col, "yyyy-'Q'Q")
