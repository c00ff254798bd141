"""Column expressions for grant dates and years."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive year range covered by the standard reports.
FIRST_REPORT_YEAR = 2001
LAST_REPORT_YEAR = 2025

ISO_DATE = "yyyy-MM-dd"


def strict_date(text: Column, pattern: str = ISO_DATE) -> Column:
    """Parse a date that matches `pattern` exactly. Invalid input returns null and never raises."""
    if pattern == ISO_DATE:
        # A cast is much cheaper than a formatter, but without the regex it would accept '2018-6-9'.
        return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))
    return F.try_to_date(text, pattern)


def is_report_year(year_col: str = "year") -> Column:
    """Check whether `year_col` is within the year range covered by the standard reports."""
    return F.col(year_col).between(FIRST_REPORT_YEAR, LAST_REPORT_YEAR)


def week_start(moment: Column) -> Column:
    """Return the Monday on or before a wall-clock timestamp, regardless of session time zone."""
    day = moment.cast("date")
    return F.date_sub(day, F.weekday(day))
